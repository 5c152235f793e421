"""Counter passages: batch supersession, validation, quarantine and the day store.

A day is fetched in batches and every batch repeats the whole day known so
far, so only the rows of a day's latest batch count.  Rows of that batch are
valid when they name a box and carry a readable clock time; the others go to a
quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.functions.clock import at_seconds, passage_clock
from smogmap.operators.common import join_checked
from smogmap.sources.store import PartStore

STORED_COLUMNS = ["box_id", "ts", "entry_velocity", "average_velocity", "measure_date", "fetched_at"]


def restrict_days(passages: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Keep the raw rows of dates in [start_date, end_date]; the filter reaches the scan."""
    if start_date is not None:
        passages = passages.filter(F.col("date") >= F.lit(str(start_date)))
    if end_date is not None:
        passages = passages.filter(F.col("date") <= F.lit(str(end_date)))
    return passages


def latest_batches(passages: DataFrame) -> DataFrame:
    """One row per date: the fetched_at of its latest batch."""
    return passages.groupBy("date").agg(F.max("fetched_at").alias("fetched_at"))


def latest_batch_rows(passages: DataFrame) -> DataFrame:
    """The rows of each date's latest batch, repeated rows kept, plus ``day``, the date as such.

    The per-date summary has one row per calendar day, so it is broadcast
    after a size check and the fact rows are filtered without a shuffle.  Each
    date is parsed once there, not in every row.
    """
    latest = latest_batches(passages).withColumn("day", F.col("date").try_cast("date"))
    return join_checked(passages, latest, ["date", "fetched_at"])


def classify(rows: DataFrame) -> DataFrame:
    """Add day (unless there), _valid_time, _secs (seconds since midnight) and reason to raw passage rows."""
    if "day" not in rows.columns:
        rows = rows.withColumn("day", F.col("date").try_cast("date"))
    valid, secs = passage_clock(F.col("time"))
    valid = valid & F.col("day").isNotNull()
    return (
        rows.withColumn("_valid_time", valid)
        .withColumn("_secs", secs)
        .withColumn(
            "reason",
            F.when(F.col("boxID").isNull(), F.lit("no_box")).when(~F.col("_valid_time"), F.lit("bad_time")),
        )
    )


def to_stored(classified: DataFrame) -> DataFrame:
    """Valid classified rows in the stored passage layout, plus ``tod_s``.

    ``tod_s`` (seconds since midnight) lets bucketing work on integers; the
    stores keep only the stored columns.
    """
    day = F.col("day")
    return classified.filter(F.col("reason").isNull()).select(
        F.col("boxID").alias("box_id"),
        at_seconds(day, F.col("_secs")).alias("ts"),
        F.col("entryVelocity").alias("entry_velocity"),
        F.col("averageVelocity").alias("average_velocity"),
        day.alias("measure_date"),
        F.col("fetched_at"),
        F.col("_secs").alias("tod_s"),
    )


def stored_passages(passages: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Valid rows of each date's latest batch: the passages a day store holds."""
    rows = latest_batch_rows(restrict_days(passages, start_date, end_date))
    return to_stored(classify(rows))


def passage_quarantine(passages: DataFrame) -> DataFrame:
    """Rows of the latest batches that cannot be loaded, with the reason, columns unchanged."""
    rows = classify(latest_batch_rows(passages))
    return rows.filter(F.col("reason").isNotNull()).select(
        "date", "time", "boxID", "entryVelocity", "averageVelocity", "fetched_at", "reason"
    )


DAY_STORE = """date string, time string, box_id bigint, ts timestamp_ntz, entry_velocity double, average_velocity double,
fetched_at timestamp_ntz, reason string, source string, measure_date date"""
# Partition of rows whose date cannot be read; they are all quarantined.
NO_DAY = "1970-01-01"


def day_store(spark: SparkSession, path: str) -> PartStore:
    """Days of passages, each holding its latest batch: valid rows and quarantined ones."""
    return PartStore(spark, path, DAY_STORE, "measure_date", ["date"], ["fetched_at"])


def day_rows(passages: DataFrame, source: Column) -> DataFrame:
    """Raw passages in the layout of the day store, superseded batches left out.

    A quarantined row carries its reason and its time as written.
    """
    bad = F.col("reason").isNotNull()
    day = F.col("day")
    return classify(latest_batch_rows(passages.withColumn("source", source))).select(
        "date", F.when(bad, F.col("time")).alias("time"), F.col("boxID").alias("box_id"),
        F.when(~bad, at_seconds(day, F.col("_secs"))).alias("ts"),
        F.col("entryVelocity").alias("entry_velocity"), F.col("averageVelocity").alias("average_velocity"),
        "fetched_at", "reason", "source", F.coalesce(day, F.lit(NO_DAY).cast("date")).alias("measure_date"),
    )


def read_days(store: PartStore, start_date=None, end_date=None) -> DataFrame:
    """Valid passages of the day store; a date range prunes partitions."""
    df = store.rows()
    if start_date is not None:
        df = df.filter(F.col("measure_date") >= F.lit(str(start_date)).cast("date"))
    if end_date is not None:
        df = df.filter(F.col("measure_date") <= F.lit(str(end_date)).cast("date"))
    return df.filter(F.col("reason").isNull()).select(*STORED_COLUMNS)


def read_quarantine(store: PartStore) -> DataFrame:
    """Quarantined rows of the day store, columns as landed, with the reason."""
    return store.rows().filter(F.col("reason").isNotNull()).select(
        "date", "time", F.col("box_id").alias("boxID"), F.col("entry_velocity").alias("entryVelocity"),
        F.col("average_velocity").alias("averageVelocity"), "fetched_at", "reason")
