"""Simulator emission output flattened to geo-referenced samples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.functions.geo import network_to_lonlat
from smogmap.sources.store import PartStore

SAMPLE_COLUMNS = [
    "sim_id", "time_s", "vehicle_id", "eclass", "lat", "lng",
    "co2", "co", "hc", "nox", "pmx", "fuel", "speed",
]


# Sample column -> field of the simulator's vehicle struct.
FIELDS = {
    "vehicle_id": "id", "eclass": "eclass", "co2": "CO2", "co": "CO", "hc": "HC",
    "nox": "NOx", "pmx": "PMx", "fuel": "fuel", "speed": "speed",
}


def emission_samples(steps: DataFrame, columns: list[str] | None = None,
                     where: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """One row per vehicle and simulated second, with latitude and longitude.

    Only the vehicle fields behind the requested ``columns`` are read: each
    is taken from the array as its own array and the arrays are zipped before
    the explode, which lets the Parquet scan skip every other nested field.
    Null or empty arrays give no rows.  ``where`` keeps samples by their raw
    metres (x, y), before any other work is done on them.  Coordinates are projected back from
    the network frame with column arithmetic.
    """
    columns = list(columns or SAMPLE_COLUMNS)
    fields = [FIELDS[c] for c in columns if c in FIELDS]
    if "lat" in columns or "lng" in columns:
        fields += ["x", "y"]
    zipped = F.arrays_zip(*[F.col(f"vehicle.{f}").alias(f) for f in fields])
    if where:
        zipped = F.filter(zipped, lambda v: where(v["x"], v["y"]))
    source = [c for c in columns if c == "source"]
    flat = steps.select("sim_id", *source, F.col("time").alias("time_s"), F.explode(zipped).alias("v"))
    lng, lat = network_to_lonlat(F.col("v.x"), F.col("v.y"))
    exprs = {"sim_id": F.col("sim_id"), "time_s": F.col("time_s"), "lat": lat, "lng": lng}
    exprs.update({c: F.col(f"v.{f}") for c, f in FIELDS.items()})
    return flat.select(*[exprs.get(c, F.col(c)).alias(c) for c in columns])


SAMPLE_STORE = """time_s double, vehicle_id string, eclass string, lat double, lng double, co2 double, co double, hc double,
nox double, pmx double, fuel double, speed double, source string, sim_id string"""


def sample_store(spark: SparkSession, path: str) -> PartStore:
    """Emission samples by scenario; a file loaded again replaces its samples."""
    return PartStore(spark, path, SAMPLE_STORE, "sim_id", ["sim_id"])


def scenarios_without_samples(steps: DataFrame) -> DataFrame:
    """Simulated scenarios (rows in the output) that carry no vehicle sample: an error list."""
    n = F.coalesce(F.when(F.col("vehicle").isNotNull(), F.size("vehicle")), F.lit(0))
    return (
        steps.groupBy("sim_id")
        .agg(F.sum(n).alias("samples"))
        .filter(F.col("samples") == 0)
        .select("sim_id", F.lit("no emission samples").alias("error"))
    )
