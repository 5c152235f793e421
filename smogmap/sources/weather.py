"""Hourly weather station products combined into one station table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.functions.clock import mess_datum
from smogmap.sources.store import PartStore

MISSING_VALUE = -999.0

# Source column -> output column, per product.
TEMPERATURE_COLUMNS = {"TT_TU": "wx_temp", "RF_TU": "wx_humidity"}
PRESSURE_COLUMNS = {"P": "pressure_nn", "P0": "pressure_station"}
WIND_COLUMNS = {"F": "wind_speed", "D": "wind_dir"}
PRODUCTS = {"temperature": TEMPERATURE_COLUMNS, "pressure": PRESSURE_COLUMNS, "wind": WIND_COLUMNS}
WEATHER_COLUMNS = ["wx_temp", "wx_humidity", "pressure_nn", "pressure_station", "wind_speed", "wind_dir"]


def product_rows(df: DataFrame, mapping: dict, *kept: str) -> DataFrame:
    """A product's rows with all weather columns, those of other products null."""
    cols = [F.col("STATIONS_ID").alias("station_id"), mess_datum(F.col("MESS_DATUM")).alias("ts")]
    for out in WEATHER_COLUMNS:
        src = next((k for k, v in mapping.items() if v == out), None)
        if src is None:
            cols.append(F.lit(None).cast("double").alias(out))
        else:
            cols.append(F.nullif(F.col(src), F.lit(MISSING_VALUE)).alias(out))
    return df.select(*cols, *kept)


def weather_table(temperature: DataFrame, pressure: DataFrame, wind: DataFrame) -> DataFrame:
    """One row per station and hour present in any product.

    The three products are stacked and collapsed with one aggregation instead
    of two full outer joins: one shuffle, partially aggregated map-side, and
    repeated rows collapse for free.
    """
    parts = [
        product_rows(temperature, TEMPERATURE_COLUMNS),
        product_rows(pressure, PRESSURE_COLUMNS),
        product_rows(wind, WIND_COLUMNS),
    ]
    stacked = reduce(DataFrame.unionByName, parts).filter(F.col("ts").isNotNull())
    return one_per_hour(stacked)


def one_per_hour(rows: DataFrame) -> DataFrame:
    return rows.groupBy("station_id", "ts").agg(*[F.max(c).alias(c) for c in WEATHER_COLUMNS])


STATION_STORE = f"ts timestamp_ntz, {', '.join(f'{c} double' for c in WEATHER_COLUMNS)}, station_id bigint"


def station_store(spark: SparkSession, path: str) -> PartStore:
    """Hourly weather by station; products landing at different times fill up the same hours."""
    return PartStore(spark, path, STATION_STORE, "station_id", ["station_id"], combine=one_per_hour)


def write_weather(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
