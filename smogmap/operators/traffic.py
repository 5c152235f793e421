"""Traffic counts from stored passages: buckets, matrices, fallbacks and gap reports.

All operators take the *stored* passages (valid rows of each day's latest
batch, see ``smogmap.sources.passages``) unless they need the raw batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogmap.functions.clock import (
    at_seconds,
    bucket_start,
    freq_seconds,
    hour_seconds,
    hour_text_seconds,
    in_daily_window,
    seconds_of_day,
)
from smogmap.operators.common import join_checked, spread, value_list
from smogmap.session import written
from smogmap.sources.passages import classify, latest_batch_rows, latest_batches, restrict_days


def day_second(stored: DataFrame) -> Column:
    """Seconds since midnight of stored passages.

    Taken from ``tod_s`` where the rows still carry it: Spark may copy what a
    bucket is computed from into filters on every row, and parsing a timestamp
    there costs far more than reading an integer.
    """
    return F.col("tod_s") if "tod_s" in stored.columns else seconds_of_day(F.col("ts"))


def traffic_counts(stored: DataFrame, freq: str = "10 minutes", start_date=None, end_date=None,
                   window: tuple[int, int] | None = None) -> DataFrame:
    """Passages per box and tumbling bucket, labelled by the bucket start.

    Buckets are aligned to midnight and keyed by (day, seconds since
    midnight) integers, so later filters on the bucket time reduce to cheap
    integer tests on grouping keys.  ``window`` keeps buckets whose start
    lies in [start, end] seconds of the day (wrapping past midnight).  The
    aggregation is partial per task, so a box holding a large share of the
    rows costs no more than any other.
    """
    df = stored
    if start_date is not None:
        df = df.filter(F.col("measure_date") >= F.lit(str(start_date)).cast("date"))
    if end_date is not None:
        df = df.filter(F.col("measure_date") <= F.lit(str(end_date)).cast("date"))
    step = freq_seconds(freq)
    tod = day_second(df)
    df = df.withColumn("_b", (tod - tod % F.lit(step)).cast("int"))
    if window is not None:
        df = df.filter(in_daily_window(F.col("_b"), window[0], window[1]))
    counts = df.groupBy("box_id", "measure_date", "_b").agg(F.count(F.lit(1)).alias("vehicles"))
    return counts.select("box_id", at_seconds(F.col("measure_date"), F.col("_b")).alias("ts"), "vehicles")


BOX_LISTS = 64


def traffic_matrix(counts: DataFrame, boxes: DataFrame | list | None = None, buckets: DataFrame | None = None) -> DataFrame:
    """Counts of a set of boxes side by side per bucket, 0 where a box saw nothing.

    Long form (ts, box_id, vehicles) for the given boxes, or all with a count.
    A bucket is present when any of them has a passage in it.  The boxes are
    spread over ``BOX_LISTS`` lists, which every present bucket joins and
    unfolds; one aggregation then merges the counts, in tasks of a fixed size.
    """
    counts = written(counts.select("ts", "box_id", "vehicles"))
    if isinstance(boxes, list):
        boxes = counts.sparkSession.createDataFrame([(b,) for b in boxes], "box_id long")
    if boxes is None:
        boxes = counts.select("box_id").distinct()
    else:
        boxes = boxes.select("box_id").distinct()
        counts = join_checked(counts, boxes, "box_id", "left_semi")
    if buckets is None:
        buckets = counts.select("ts").distinct()
    boxes, buckets = written(boxes), written(buckets)
    lists = boxes.groupBy(F.pmod(F.xxhash64("box_id"), F.lit(BOX_LISTS)).alias("list")).agg(
        F.collect_list("box_id").alias("boxes"))
    every = F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, BOX_LISTS - 1))))
    zeros = join_checked(buckets.select("ts", every.alias("list")), lists, "list").select(
        "ts", F.explode("boxes").alias("box_id"), F.lit(0).cast("long").alias("vehicles"))
    return spread(zeros.unionByName(counts), boxes.count() * buckets.count(), "ts", "box_id").groupBy("ts", "box_id").agg(F.sum("vehicles").alias("vehicles"))


def current_traffic(stored: DataFrame, as_of, start_hour: str = "0:00", end_hour: str = "23:00",
                    boxes: DataFrame | None = None) -> DataFrame:
    """Hourly counts of a chosen day in a time-of-day window, with one fallback.

    The day is ``as_of`` when it has at least three distinct hourly buckets
    with a passage at any box and one of them starts in the window; otherwise
    the previous day, with no further fallback.
    """
    as_of = dt.date.fromisoformat(str(as_of))
    prev = as_of - dt.timedelta(days=1)
    start_s, end_s = hour_seconds(start_hour), hour_seconds(end_hour)
    counts = written(traffic_counts(stored, "1 hour", prev, as_of))
    day_of = F.to_date("ts")
    in_win = in_daily_window(seconds_of_day(F.col("ts")), start_s, end_s)
    probe = (
        counts.filter(day_of == F.lit(as_of))
        .agg(F.countDistinct("ts").alias("n"), F.max(in_win.cast("int")).alias("w"))
        .collect()[0]
    )
    day = as_of if (probe["n"] or 0) >= 3 and (probe["w"] or 0) == 1 else prev
    on_day = counts.filter(day_of == F.lit(day))
    boxes = on_day if boxes is None else boxes
    windowed = on_day.filter(in_win).select("ts", "box_id", "vehicles")
    buckets = windowed.select("ts").distinct()
    return traffic_matrix(windowed, boxes, buckets).withColumn("day_used", F.lit(day))


def day_status(passages: DataFrame, start_date="2025-09-01", end_date="2025-12-31") -> DataFrame:
    """Days of a range whose stored traffic must be loaded again.

    'missing' (no row), 'empty' (latest batch has no valid row) or 'partial'
    (latest batch fetched before the day ended).  Complete days are absent.
    """
    raw = restrict_days(passages, start_date, end_date)
    latest = latest_batches(raw)
    valid = (
        classify(latest_batch_rows(raw))
        .groupBy("date")
        .agg(F.sum(F.col("reason").isNull().cast("long")).alias("valid_rows"))
    )
    summary = latest.join(valid, "date", "left").select(
        F.col("date").try_cast("date").alias("date"), "fetched_at", "valid_rows"
    )
    spark = passages.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start_date)).cast("date"), F.lit(str(end_date)).cast("date"))).alias("date")
    )
    s = days.join(summary, "date", "left")
    status = (
        F.when(F.col("fetched_at").isNull(), F.lit("missing"))
        .when(F.coalesce(F.col("valid_rows"), F.lit(0)) == 0, F.lit("empty"))
        .when(F.col("fetched_at") < F.date_add("date", 1).cast("timestamp_ntz"), F.lit("partial"))
    )
    return s.select("date", status.alias("status"), F.col("fetched_at").alias("latest_fetch")).filter(
        F.col("status").isNotNull()
    )


def box_outage_days(passages: DataFrame, boxes: DataFrame) -> DataFrame:
    """Active boxes without any valid passage on a day whose latest batch is complete.

    Complete days number at most the days of the calendar, so they form one
    array that is expanded per active box; the observed (box, day)
    pairs are removed with an anti join.
    """
    latest = latest_batches(passages)
    complete = latest.filter(
        F.col("fetched_at") >= F.date_add(F.col("date").try_cast("date"), 1).cast("timestamp_ntz")
    ).select(F.col("date").try_cast("date").alias("date"))
    grid = boxes.filter(F.col("active")).withColumn("_days", value_list(complete, "date")).select(
        "box_id", F.explode("_days").alias("date")
    )
    seen = (
        classify(latest_batch_rows(passages))
        .filter(F.col("reason").isNull())
        .select(F.col("boxID").alias("box_id"), F.col("date").try_cast("date").alias("date"))
        .distinct()
    )
    return grid.join(seen, ["box_id", "date"], "left_anti")


def estimate_demand(scenarios: DataFrame, stored: DataFrame, default_vehicles: int = 1000) -> DataFrame:
    """Vehicles per scenario: the request's number, else the box's measured counts.

    The estimate sums the box's 10-minute counts on the end date whose start
    lies in the scenario's hour window.  Counts are aggregated before the join
    with the scenarios, so many scenarios on one box never multiply passages.
    """
    need = scenarios.filter(F.col("vehicle_number").isNull()).select(
        "sim_id", "box_id", F.col("end_date").alias("measure_date"),
        hour_text_seconds(F.col("start_hour")).alias("_s0"),
        hour_text_seconds(F.col("end_hour")).alias("_s1"),
    )
    keys = need.select("box_id", "measure_date").distinct()
    rows = join_checked(stored, keys, ["box_id", "measure_date"], "left_semi")
    counts = rows.groupBy("box_id", "measure_date", bucket_start(F.col("ts"), "10 minutes").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )
    est = (
        need.join(counts, ["box_id", "measure_date"], "inner")
        .filter(in_daily_window(seconds_of_day(F.col("bucket")), F.col("_s0"), F.col("_s1"))
                & (F.col("_s0") <= F.col("_s1")))
        .groupBy("sim_id")
        .agg(F.sum("n").alias("box_sum"))
    )
    out = scenarios.select("sim_id", "vehicle_number").join(est, "sim_id", "left")
    return out.select(
        "sim_id",
        F.coalesce("vehicle_number", "box_sum", F.lit(default_vehicles)).cast("long").alias("vehicles"),
        F.when(F.col("vehicle_number").isNotNull(), F.lit("given"))
        .when(F.col("box_sum").isNotNull(), F.lit("box_sum"))
        .otherwise(F.lit("default"))
        .alias("source"),
    )


def estimate_map_demand(scenarios: DataFrame, stored: DataFrame, share: float = 1.25, default_vehicles: int = 400) -> DataFrame:
    """Vehicles per scenario on the whole map: the request's number, else 1.25 times all boxes' counts.

    The counts are those of the end date's 10-minute buckets that start in the
    scenario's hours.  They are summed over the boxes before they meet the
    scenarios, so both sides are small.
    """
    s = scenarios.select(
        "sim_id", "vehicle_number", F.col("end_date").alias("measure_date"),
        hour_text_seconds(F.col("start_hour")).alias("_s0"), hour_text_seconds(F.col("end_hour")).alias("_s1"))
    second = day_second(stored)
    rows = join_checked(stored, s.select("measure_date").distinct(), "measure_date", "left_semi")
    counts = rows.groupBy("measure_date", (second - second % 600).alias("_start")).agg(F.count(F.lit(1)).alias("n"))
    found = s.join(counts, "measure_date").filter(F.col("_start").between(F.col("_s0"), F.col("_s1"))).groupBy("sim_id").agg(
        F.sum("n").alias("n"))
    estimate = F.coalesce(F.rint(F.col("n") * share).cast("long"), F.lit(default_vehicles).cast("long"))
    return s.join(found, "sim_id", "left").select(
        "sim_id", estimate.alias("estimate"), F.coalesce("vehicle_number", estimate).alias("vehicles"))


def keyed_json(counts: DataFrame) -> DataFrame:
    """One JSON document per box: {"yyyy-MM-dd HH:mm": {"vehicles": n}, ...}.

    A box's document has one member per hour of the span, so its size grows
    with time covered, not with the number of passages.
    """
    entry = F.struct(
        F.date_format("ts", "yyyy-MM-dd HH:mm").alias("key"),
        F.struct(F.col("vehicles").cast("long").alias("vehicles")).alias("value"),
    )
    return counts.groupBy("box_id").agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(entry)))).alias("doc")
    )


def write_keyed_json(docs: DataFrame, path: str) -> None:
    """Write one text line per box: the box id and its JSON document."""
    docs.write.mode("overwrite").json(path)
