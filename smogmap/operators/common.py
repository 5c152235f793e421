"""Join, ranking and sampling building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogmap.session import written


def join_checked(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a summary or dimension table whose size the planner learns first.

    The right side is written out and read back, so Spark broadcasts it only
    when its files are small enough and shuffles both sides otherwise.  Each
    call computes it anew and sees rows that landed since the last one.
    """
    return left.join(written(right), on, how)


ROWS_A_TASK = 1 << 19


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over so many tasks that each holds about ``ROWS_A_TASK`` of its ``rows``.

    For aggregations that merge few rows: Spark sizes their tasks by
    compressed bytes, and rows of zeros and nulls take far more in memory.
    """
    return df.repartition(8 + rows // ROWS_A_TASK, *keys)


def value_list(df: DataFrame, column: str) -> Column:
    """Sorted distinct values of a column as one array, without nulls.

    For values bounded by the calendar or a dimension table, never for facts.
    Nulls are left out at the end: Spark would move a filter on them before
    earlier steps and compute the column for every row.
    """
    found = df.select(column).distinct()
    return F.lit(sorted(r[0] for r in found.collect() if r[0] is not None)).cast(f"array<{found.dtypes[0][1]}>")


def first_token_list(text: Column) -> Column:
    """Blank-separated tokens of a text, ignoring leading, trailing and repeated blanks."""
    return F.filter(F.split(F.trim(text), " +"), lambda t: t != F.lit(""))


def cumulative_choices(entries: Column) -> Column:
    """Array of struct(hi, value) of (value, weight) pairs with positive weight.

    ``hi`` is the cumulative share of the weights up to and including the
    entry, in key order, so a uniform draw u picks the first entry with
    u < hi.  The last ``hi`` is exactly 1.
    """
    pos = F.array_sort(F.filter(entries, lambda e: e["value"] > 0))
    total = F.aggregate(pos, F.lit(0.0), lambda acc, e: acc + e["value"])
    cum = F.transform(
        pos,
        lambda e, i: F.struct(
            (F.aggregate(F.slice(pos, 1, i + 1), F.lit(0.0), lambda acc, x: acc + x["value"]) / total).alias("hi"),
            e["key"].alias("value"),
        ),
    )
    return cum


def pick_cumulative(choices: Column, u: Column) -> Column:
    """The value of the first choice whose cumulative share exceeds u."""
    hits = F.filter(choices, lambda c: c["hi"] > u)
    n = F.size(choices)
    return F.when(F.size(hits) > 0, hits.getItem(0)["value"]).otherwise(
        F.when(n > 0, F.element_at(choices, -1)["value"])
    )


def running_totals(df: DataFrame, keys: list[str], order: list[str], value: Column, out: str) -> DataFrame:
    """Running sum of positive values in each key's order, without one task per key.

    Adds ``out``, the sum up to and including the row, and the key's sum and
    row count as ``out_total`` and ``out_rows``.  Rows are dealt out in ranges
    of key and order; each range is summed on its own and starts from the sum
    of those before it.  The last row's ``out`` is exactly ``out_total``.
    """
    parts = df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id())
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = written(parts.withColumn(out, F.sum(value).over(inside)))
    sums = parts.groupBy(*keys, "_part").agg(F.max(out).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    whole = Window.partitionBy(*keys)
    starts = starts.select(*keys, "_part", "_before", F.max(F.col("_sum") + F.col("_before")).over(whole).alias(f"{out}_total"),
                           F.sum("_rows").over(whole).alias(f"{out}_rows"))
    return join_checked(parts, starts, [*keys, "_part"]).withColumn(out, F.col(out) + F.col("_before")).drop("_part", "_before")


def weighted_pick(draws: DataFrame, keys: list[str], u_col: str, choices: DataFrame,
                  value_col: str, weight_col: str, out_col: str) -> DataFrame:
    """Pick one choice per draw row with probability proportional to its weight.

    ``choices`` holds (keys, value, weight) rows.  Each key's choices are laid
    on [0, 1) by cumulative weight and cut into as many equal buckets as the
    key has choices; a draw joins only the choices overlapping its bucket, so
    the work stays proportional to draws plus choices however many choices a
    key holds, and no key's choices are gathered in one place.
    """
    w = choices.filter(F.col(weight_col) > 0)
    cum = running_totals(w, keys, [value_col], F.col(weight_col), "_sum").select(
        *keys, value_col, ((F.col("_sum") - F.col(weight_col)) / F.col("_sum_total")).alias("_lo"),
        (F.col("_sum") / F.col("_sum_total")).alias("_hi"), F.col("_sum_rows").alias("_nb"))
    buckets = F.sequence(
        F.floor(F.col("_lo") * F.col("_nb")).cast("long"),
        F.least(F.ceil(F.col("_hi") * F.col("_nb")).cast("long") - 1, F.col("_nb") - 1),
    )
    intervals = cum.select(*keys, value_col, "_lo", "_hi", "_nb",
                           F.explode(buckets).alias("_bucket"))
    sizes = cum.groupBy(*keys).agg(F.max("_nb").alias("_nb"))
    d = join_checked(draws, sizes, keys, "inner")
    d = d.withColumn("_bucket", F.least(F.floor(F.col(u_col) * F.col("_nb")).cast("long"), F.col("_nb") - 1))
    joined = d.drop("_nb").join(intervals, keys + ["_bucket"], "inner").filter(
        (F.col(u_col) >= F.col("_lo")) & (F.col(u_col) < F.col("_hi"))
    )
    return joined.drop("_lo", "_hi", "_nb", "_bucket").withColumnRenamed(value_col, out_col)


def spread_index(df: DataFrame, keys: list[str], order_col: str, salt_buckets: int = 64) -> DataFrame:
    """Number the rows of each key 0..n-1 (columns ``_idx`` and ``_n``) without one task per key.

    Rows are spread over ``salt_buckets`` hash buckets per key and numbered
    within (key, bucket); each bucket's offset comes from a small table of
    bucket counts.  The numbering is a bijection onto 0..n-1 that does not
    follow ``order_col`` across buckets, which is all a uniform draw by
    index needs.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(order_col)), F.lit(salt_buckets)))
    w = Window.partitionBy(*keys, "_salt").orderBy(order_col)
    salted = salted.withColumn("_r", F.row_number().over(w) - 1)
    counts = salted.groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = counts.select(
        *keys, "_salt",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        F.sum("_c").over(whole).alias("_n"),
    )
    out = salted.join(offsets, [*keys, "_salt"], "inner")
    return out.withColumn("_idx", (F.col("_off") + F.col("_r")).cast("long")).drop("_salt", "_r", "_off")
