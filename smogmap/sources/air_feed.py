"""Air-sensor feed: monthly GeoJSON documents flattened to hourly readings.

Each document covers the calendar month of its measure_date.  A month may be
fetched several times; for every sensor and month only the newest document
holding that sensor's feature counts (ties go to the larger doc_id), and a
newer document replaces all readings of the older one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogmap.functions.clock import iso_local
from smogmap.schemas import AIR_BODY
from smogmap.session import written
from smogmap.sources.store import PartStore

# Metrics of the town's low-cost sensors; 'pm2.5' is stored as 'pm25'.
METRICS = ["no2", "pm25", "pm10", "o3", "temp", "hum"]
SENSOR_TYPE = "lcs"
MISSING_VALUE = -999.0
DOCUMENT_TASKS, DOCUMENTS_A_TASK = 8, 16


def parse_documents(air_feed: DataFrame) -> DataFrame:
    """Parse each document's body; adds ``doc`` (struct) and ``doc_month``.

    Documents are few and large: a file holds many in one piece that a single
    task reads, so they are dealt out over several files before they are
    parsed.  (Spark would move filters on parsed fields before a mere shuffle.)
    """
    air_feed = air_feed.select("doc_id", "measure_date", "fetched_at", "body")
    air_feed = written(air_feed.repartition(DOCUMENT_TASKS + air_feed.count() // DOCUMENTS_A_TASK, "doc_id"))
    parsed = F.from_json(
        F.col("body"), AIR_BODY, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    )
    return air_feed.select(
        "doc_id",
        "measure_date",
        "fetched_at",
        F.trunc(F.col("measure_date").try_cast("date"), "month").alias("doc_month"),
        parsed.alias("doc"),
    )


def unparsable_documents(air_feed: DataFrame) -> DataFrame:
    """Documents whose body is not readable GeoJSON, for the quarantine."""
    docs = parse_documents(air_feed)
    bad = F.col("doc").isNull() | F.col("doc._corrupt").isNotNull() | F.col("doc.features").isNull()
    return docs.filter(bad).select("doc_id", "measure_date", "fetched_at", F.lit("unparsable").alias("reason"))


def sensor_features(air_feed: DataFrame) -> DataFrame:
    """One row per sensor feature of type 'lcs' in each readable document."""
    docs = parse_documents(air_feed).filter(F.col("doc._corrupt").isNull())
    feats = docs.select(
        "doc_id", "fetched_at", "doc_month", F.explode("doc.features").alias("f")
    )
    return feats.filter(F.col("f.properties.type") == F.lit(SENSOR_TYPE)).select(
        F.col("f.properties.internal_id").try_cast("long").alias("sensor_id"),
        "doc_id",
        "fetched_at",
        "doc_month",
        F.col("f.geometry.coordinates").alias("coordinates"),
        F.col("f.properties.AQI").alias("aqi"),
        F.col("f.properties.timeValueSeries").alias("series"),
    ).filter(F.col("sensor_id").isNotNull())


def newest_features(features: DataFrame) -> DataFrame:
    """Keep, for each sensor and document month, the features of the newest document.

    A sensor-month holds a handful of documents, so the window groups are tiny.
    """
    w = Window.partitionBy("sensor_id", "doc_month")
    newest = features.withColumn("_newest", F.max(F.struct("fetched_at", "doc_id")).over(w))
    return newest.filter(
        (F.col("fetched_at") == F.col("_newest.fetched_at")) & (F.col("doc_id") == F.col("_newest.doc_id"))
    ).drop("_newest")


def points(features: DataFrame) -> DataFrame:
    """One row per series point, columns of the features kept; ts is null where nothing can be read."""
    kept = [c for c in features.columns if c not in ("series", "coordinates", "aqi")]
    pts = features.select(*kept, F.explode_outer("series").alias("metric", "pts")).select(
        *kept, F.when(F.col("metric") == "pm2.5", F.lit("pm25")).otherwise(F.col("metric")).alias("metric"),
        F.inline_outer("pts"),
    )
    value = F.nullif(F.col("value").try_cast("double"), F.lit(MISSING_VALUE))
    return pts.select(*kept, F.when(value.isNotNull(), iso_local(F.col("time"))).alias("ts"), "metric", value.alias("value"))


def hourly(pts: DataFrame) -> DataFrame:
    """One reading per sensor, hour and metric: the largest value where a time is repeated."""
    return pts.filter(F.col("ts").isNotNull()).groupBy("sensor_id", "ts", "metric").agg(
        F.max("value").alias("value")).withColumn("month", F.trunc(F.to_date("ts"), "month"))


def readings(air_feed: DataFrame) -> DataFrame:
    """Hourly readings of the newest documents: sensor_id, ts, metric, value, month."""
    return hourly(points(newest_features(sensor_features(air_feed))))


MONTH_STORE = """sensor_id bigint, ts timestamp_ntz, metric string, value double, fetched_at timestamp_ntz, doc_id bigint,
source string, doc_month date"""
# Partition of documents whose date cannot be read.
NO_MONTH = "1970-01-01"


def month_store(spark: SparkSession, path: str) -> PartStore:
    """Months of readings, each sensor's from its newest document of the month.

    A sensor whose newest document holds no reading keeps a row without a
    time, so its older readings are gone all the same.
    """
    return PartStore(spark, path, MONTH_STORE, "doc_month", ["sensor_id", "doc_month"], ["fetched_at", "doc_id"])


def month_rows(air_feed: DataFrame, source: Column) -> DataFrame:
    """Readings of the newest documents in the layout of the month store."""
    pts = points(newest_features(sensor_features(air_feed)))
    month = F.coalesce("doc_month", F.lit(NO_MONTH).cast("date"))
    return pts.withColumn("doc_month", month).groupBy("sensor_id", "doc_month", "fetched_at", "doc_id", "ts", "metric").agg(
        F.max("value").alias("value")).withColumn("source", source)


def read_months(store: PartStore) -> DataFrame:
    """The readings the month store holds: sensor_id, ts, metric, value, month."""
    return hourly(store.rows())
