"""Landed file formats read into the table layouts, and the XML export read back."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from smogmap.functions import clock
from smogmap.operators import features as feat


def test_export_round_trip(spark, sf001, scratch):
    from smogmap.plans.export import export_scenario_files
    from smogmap.plans.prepare import prepare_scenarios
    from smogmap.sources.tables import Tables

    prepared = prepare_scenarios(Tables(spark, sf001), seed=1)
    summary = {(r.sim_id, r.file): r.rows for r in export_scenario_files(prepared, scratch).collect()}
    trips = spark.read.format("xml").option("rowTag", "trip").load(f"{scratch}/trips")
    assert trips.count() == sum(v for (s, f), v in summary.items() if f == "trips")
    back = trips.select(F.col("sim_id").cast("string"), F.col("_id").cast("string").alias("vehicle_id"))
    assert back.exceptAll(prepared.typed_trips.select("sim_id", "vehicle_id")).count() == 0


def test_forward_fill_and_month_bounds(spark):
    rows = [("s", dt.datetime(2025, 9, 1, h), v) for h, v in zip(range(5), [None, 1.0, None, None, 4.0])]
    df = spark.createDataFrame(rows, "sim_id string, ts timestamp_ntz, v double")
    assert [r.v for r in feat.forward_fill(df, ["sim_id"], ["v"]).orderBy("ts").collect()] == [None, 1.0, 1.0, 1.0, 4.0]
    d = spark.createDataFrame([(dt.date(2020, 2, 15),)], "d date")
    first, last, nxt = clock.month_bounds(F.col("d"))
    r = d.select(first, last, nxt).first()
    assert tuple(r) == (dt.date(2020, 2, 1), dt.date(2020, 2, 29), dt.date(2020, 3, 1))
