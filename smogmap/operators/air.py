"""Operators over hourly air readings (sensor_id, ts, metric, value)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogmap.functions.clock import hour_seconds, in_daily_window, ntz_seconds, seconds_of_day
from smogmap.sources.air_feed import METRICS, newest_features, sensor_features

MISSING_OUT = -999.0


def aligned_readings(readings: DataFrame, metrics=METRICS) -> DataFrame:
    """One row per sensor and hour at which every metric has a reading."""
    wide = readings.groupBy("sensor_id", "ts").pivot("metric", list(metrics)).agg(F.max("value"))
    complete = None
    for m in metrics:
        cond = F.col(m).isNotNull()
        complete = cond if complete is None else complete & cond
    return wide.filter(complete).select("sensor_id", "ts", *metrics)


def readings_in_range(readings: DataFrame, start_date, end_date, start_hour: str = "0:00",
                      end_hour: str = "23:00") -> DataFrame:
    """Readings with start 00:00 < ts <= end 00:00 and time of day in the window.

    The month filter goes first so a partitioned store only reads the months
    overlapping the range, mid-month starts included.
    """
    start = dt.date.fromisoformat(str(start_date))
    end = dt.date.fromisoformat(str(end_date))
    lo = F.lit(start.isoformat()).cast("timestamp_ntz")
    hi = F.lit(end.isoformat()).cast("timestamp_ntz")
    tod = seconds_of_day(F.col("ts"))
    out = readings
    if "month" in readings.columns:
        out = out.filter(
            (F.col("month") >= F.lit(start.replace(day=1))) & (F.col("month") <= F.lit(end.replace(day=1)))
        )
    return out.filter(
        (F.col("ts") > lo) & (F.col("ts") <= hi)
        & in_daily_window(tod, hour_seconds(start_hour), hour_seconds(end_hour))
    ).select("sensor_id", "ts", "metric", "value")


def air_snapshot(air_feed: DataFrame, readings: DataFrame, as_of, metrics=METRICS) -> DataFrame:
    """Position, recent hourly readings and the feed's own index of every sensor.

    The window is the as_of day, widened to the day before when the sensor
    has fewer than three hours in it.  Readings are gathered per sensor only
    for those at most 48 hours.
    """
    as_of = dt.date.fromisoformat(str(as_of))
    day0 = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    day1 = F.lit((as_of + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    dayp = F.lit((as_of - dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")

    near = readings.filter((F.col("ts") >= dayp) & (F.col("ts") < day1))
    hours = near.groupBy("sensor_id", "ts").pivot("metric", list(metrics)).agg(F.max("value"))
    w = Window.partitionBy("sensor_id")
    hours = hours.withColumn(
        "_today", F.count(F.when(F.col("ts") >= day0, F.lit(1))).over(w)
    ).filter((F.col("_today") < 3) | (F.col("ts") >= day0))
    elem = F.struct(F.col("ts"), *[F.coalesce(F.col(m), F.lit(MISSING_OUT)).alias(m) for m in metrics])
    recent = hours.groupBy("sensor_id").agg(F.array_sort(F.collect_list(elem)).alias("readings"))

    feats = sensor_features(air_feed)
    w2 = Window.partitionBy("sensor_id")
    latest = feats.withColumn("_newest", F.max(F.struct("fetched_at", "doc_id")).over(w2)).filter(
        F.struct("fetched_at", "doc_id") == F.col("_newest")
    ).groupBy("sensor_id").agg(
        F.min(F.struct(
            F.col("coordinates").getItem(1).alias("lat"),
            F.col("coordinates").getItem(0).alias("lng"),
            F.col("aqi").alias("aqi"),
        )).alias("_pos")
    ).select("sensor_id", "_pos.lat", "_pos.lng", "_pos.aqi")
    empty = F.array().cast(recent.schema["readings"].dataType)
    return latest.join(recent, "sensor_id", "left").select(
        "sensor_id", "lat", "lng", "aqi", F.coalesce("readings", empty).alias("readings")
    )


def month_status(air_feed: DataFrame, start_month="2025-09-01", end_month="2025-12-01") -> DataFrame:
    """Sensor-months the store lacks ('missing') or holds only partly ('partial').

    Sensors are those of any document; months are the calendar months of the
    range.  The sensor-by-month grid is expanded per sensor from the month list.
    """
    feats = sensor_features(air_feed)
    non_empty = F.exists(F.map_values(F.col("series")), lambda pts: F.size(pts) > 0)
    holding = feats.filter(F.coalesce(non_empty, F.lit(False))).groupBy("sensor_id", "doc_month").agg(
        F.max("fetched_at").alias("latest_fetch")
    )
    first = dt.date.fromisoformat(str(start_month)).replace(day=1)
    last = dt.date.fromisoformat(str(end_month)).replace(day=1)
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    grid = feats.select("sensor_id").distinct().select("sensor_id", F.explode(months).alias("month"))
    s = grid.join(holding.withColumnRenamed("doc_month", "month"), ["sensor_id", "month"], "left")
    status = F.when(F.col("latest_fetch").isNull(), F.lit("missing")).when(
        F.col("latest_fetch") < F.add_months("month", 1).cast("timestamp_ntz"), F.lit("partial")
    )
    return s.select("sensor_id", "month", status.alias("status"), "latest_fetch").filter(
        F.col("status").isNotNull()
    )


def interpolate_hourly(readings: DataFrame) -> DataFrame:
    """Every whole hour between a series' first and last reading, gaps filled linearly.

    Each reading looks ahead to the next reading of its series (one window
    over the series) and emits itself plus the interpolated hours up to the
    next one, so no hourly grid has to be joined back.
    """
    w = Window.partitionBy("sensor_id", "metric").orderBy("ts")
    nxt = readings.select(
        "sensor_id", "metric", "ts", "value",
        F.lead("ts").over(w).alias("_nts"), F.lead("value").over(w).alias("_nv"),
    )
    last_hour = F.coalesce(F.col("_nts") - F.expr("INTERVAL 1 HOUR"), F.col("ts"))
    hours = nxt.withColumn(
        "_h", F.explode(F.sequence(F.col("ts"), F.greatest(last_hour, F.col("ts")), F.expr("INTERVAL 1 HOUR")))
    )
    t0 = ntz_seconds(F.col("ts"))
    t1 = ntz_seconds(F.col("_nts"))
    th = ntz_seconds(F.col("_h"))
    interp = F.col("value") + (F.col("_nv") - F.col("value")) * (th - t0) / (t1 - t0)
    filled = F.col("_h") != F.col("ts")
    return hours.select(
        "sensor_id", "metric", F.col("_h").alias("ts"),
        F.when(filled, interp).otherwise(F.col("value")).alias("value"),
        filled.alias("filled"),
    )


def lag_pairs(readings: DataFrame, look_back: int = 1) -> DataFrame:
    """Supervised pairs: the previous L readings and the next, per sensor and metric.

    Positions, not clock times, define neighbours.  Row p (0-based) yields a
    pair when L <= p < n - 1, so the last usable pair is left out.
    """
    w = Window.partitionBy("sensor_id", "metric").orderBy("ts")
    wn = Window.partitionBy("sensor_id", "metric")
    lags = [F.lag("value", k).over(w) for k in range(look_back, 0, -1)]
    df = readings.select(
        "sensor_id", "metric", "ts", "value",
        F.array(*lags).alias("x"),
        (F.row_number().over(w) - 1).alias("_p"),
        F.count(F.lit(1)).over(wn).alias("_n"),
    )
    return df.filter((F.col("_p") >= look_back) & (F.col("_p") < F.col("_n") - 1)).select(
        "sensor_id", "metric", "ts", "x", F.col("value").alias("y")
    )


__all__ = [
    "aligned_readings", "readings_in_range", "air_snapshot", "month_status",
    "interpolate_hourly", "lag_pairs", "newest_features",
]
