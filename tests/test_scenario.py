"""Scenario keys, detector buckets, shortfalls and seeded draws."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from smogmap.operators import network as net
from smogmap.operators import scenario as sc
from smogmap.operators.common import running_totals
from smogmap.schemas import PASSAGES, SCENARIOS
from smogmap.sources import passages as pas
from smogmap.sources.tables import Tables

T = dt.datetime


def _scen(spark, rows):
    return spark.createDataFrame(rows, SCENARIOS)


def _row(sim, box=670, vehicles=None, timesteps=1200, start="7:00", end="8:00", fleet=None, src=None, dst=None,
         out=("no2",), inp=("temp",), model="lin-reg"):
    return (sim, box, vehicles, timesteps, start, end, dt.date(2025, 9, 1), dt.date(2025, 9, 2),
            fleet or {"a": 1.0}, src, dst, T(2025, 9, 3), model, list(out), list(inp))


def test_scenario_keys_normalize_hours_and_maps(spark):
    scen = _scen(spark, [
        _row("s1", start="7:00", fleet={"a": 0.5, "b": 0.5}),
        _row("s2", start="07:00", fleet={"b": 0.5, "a": 0.5}),
        _row("s3", start="07:00", fleet={"b": 0.5, "a": 0.5}, src={}),
        _row("s4", start="07:00", fleet={"b": 0.5, "a": 0.5}, inp=("hum", "temp")),
    ])
    demand = scen.select("sim_id", F.lit(10).cast("long").alias("vehicles"))
    got = {r.sim_id: (r.key, r.duplicates) for r in sc.scenario_keys(scen, demand).collect()}
    assert got["s1"][0] == got["s2"][0] and got["s1"][1] == 2
    assert got["s3"][0] != got["s1"][0] and got["s4"][0] != got["s1"][0]
    assert got["s3"][1] == 1


def test_shortfall_counts_passages_from_start_hour(spark):
    scen = _scen(spark, [_row("s1", timesteps=1200, start="7:00")])
    steps = spark.createDataFrame([("s1", 0.0, None)], "sim_id string, time double, vehicle array<struct<id:string>>")
    fetched = T(2025, 9, 3)
    p = [("2025-09-02", t, 670, 1.0, 1.0, fetched) for t in ["07:00:00", "07:01:00", "07:05:00", "07:09:59", "07:12:00", "06:59:59", "07:20:00"]]
    stored = pas.stored_passages(spark.createDataFrame(p, PASSAGES))
    log = spark.createDataFrame([("s1", "e1_670_0", 10.0, "v1"), ("s1", "e1_670_1", 700.0, "v2"),
                                 ("s1", "e1_670_0", 701.0, "v2"), ("s1", "e1_670_0", 702.0, "v3")],
                                "sim_id string, detector_id string, time double, vehicle_id string")
    got = [(r.bucket, r.measured, r.detected, r.shortfall) for r in
           sc.count_shortfall(scen, stored, steps, log).orderBy("bucket").collect()]
    assert got == [(0, 4, 1, 3), (1, 1, 3, 0)]
    cal = sc.calibration(sc.count_shortfall(scen, stored, steps, log)).first()
    assert (cal.n, cal.measured_total, cal.detected_total, cal.mae) == (2, 5, 4, 2.5)


def _within(share, p, n):
    return abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n) + 1 / n


def test_emission_class_draws_follow_weights_and_ignore_partitioning(spark):
    fleet = {"a": 0.5, "b": 0.3, "c": 0.2, "z": 0.0}
    scen = _scen(spark, [_row("s1", fleet=fleet)])
    vehicles = spark.range(20000).select(F.lit("s1").alias("sim_id"), F.col("id").cast("string").alias("vehicle_id"))
    a = sc.assign_emission_class(vehicles, scen, seed=5)
    b = sc.assign_emission_class(vehicles.repartition(7), scen, seed=5)
    assert a.exceptAll(b).count() == 0
    counts = {r.eclass: r["count"] for r in a.groupBy("eclass").count().collect()}
    assert "z" not in counts and set(counts) == {"a", "b", "c"}
    for k, w in fleet.items():
        if w > 0:
            assert _within(counts[k] / 20000, w / 1.0, 20000)
    c = sc.assign_emission_class(vehicles, scen, seed=6)
    assert a.exceptAll(c).count() > 0


def test_generated_trips_spacing_and_edge_shares(spark):
    weights = spark.createDataFrame(
        [("s1", "src", "e1", "a", 0.6), ("s1", "src", "e2", "b", 0.3), ("s1", "src", "e3", "b", 0.1),
         ("s1", "dst", "e4", "a", 1.0)],
        "sim_id string, kind string, edge_id string, zone_id string, weight double")
    scen = _scen(spark, [_row("s1", timesteps=3600, src={"a": 1.0}, dst={"a": 1.0})])
    demand = spark.createDataFrame([("s1", 5000)], "sim_id string, vehicles long")
    trips = sc.generate_trips(scen, demand, weights, seed=1).toPandas()
    assert len(trips) == 5000
    t = trips.assign(i=trips.vehicle_id.astype(int)).sort_values("i")
    assert (t.depart.to_numpy() == t.i.to_numpy() * 3600 / 5000).all()
    share = trips.from_edge.value_counts() / 5000
    for e, p in (("e1", 0.6), ("e2", 0.3), ("e3", 0.1)):
        assert _within(share[e], p, 5000)
    assert set(trips.to_edge) == {"e4"}


def test_top_up_vehicles_reuse_detected_routes(spark):
    short = spark.createDataFrame([("s1", 0, 0, 2, 0, 2), ("s1", 1, 600, 3, 1, 2)],
                                  "sim_id string, bucket int, bucket_start_s int, measured long, detected long, shortfall long")
    log = spark.createDataFrame([("s1", "e1_670_0", 10.0, "v1")], "sim_id string, detector_id string, time double, vehicle_id string")
    routes = spark.createDataFrame([("s1", "v1", 0.0, "a", "x"), ("s1", "v2", 5.0, "a", "y")],
                                   "sim_id string, vehicle_id string, depart double, type string, edges string")
    scen = _scen(spark, [_row("s1")])
    got = sorted((r.vehicle_id, r.depart, r.route_of, r.eclass) for r in sc.top_up_vehicles(short, log, routes, scen, 3).collect())
    assert [g[0] for g in got] == ["topup_0_0", "topup_0_1", "topup_600_0", "topup_600_1"]
    assert all(g[3] == "a" for g in got)
    assert [g[2] for g in got[2:]] == ["v1", "v1"]
    assert all(g[2] in ("v1", "v2") for g in got)


def test_detector_counts_zero_filled(spark, sf001):
    t = Tables(spark, sf001)
    d = sc.detector_counts(t.scenarios, t.emission_steps, t.detector_log)
    total = d.agg(F.sum("detected")).first()[0]
    sims = [r.sim_id for r in sc.simulated(t.emission_steps).collect()]
    inside = t.detector_log.filter(F.col("sim_id").isin(sims)).join(
        t.scenarios.select("sim_id", "timesteps"), "sim_id").filter(
        F.floor(F.col("time") / 600) < F.ceil(F.col("timesteps") / 600)).count()
    assert total == inside


def test_retime_departures_follow_measured_buckets(spark):
    through = spark.createDataFrame([("s1", f"v{i}", 1) for i in range(5)], "sim_id string, vehicle_id string, hits long")
    routes = spark.createDataFrame([("s1", f"v{i}", float(i), "a", "e") for i in range(5)],
                                   "sim_id string, vehicle_id string, depart double, type string, edges string")
    short = spark.createDataFrame([("s1", 0, 0, 2, 0, 2), ("s1", 1, 600, 1, 0, 1), ("s1", 2, 1200, 1, 0, 1)],
                                  "sim_id string, bucket int, bucket_start_s int, measured long, detected long, shortfall long")
    got = sorted((r.vehicle_id, r.bucket, r.new_depart) for r in sc.retime_departures(through, routes, short, 1).collect())
    assert [g[1] for g in got] == [0, 0, 1, 2, None]
    assert all(g[1] is None or g[1] * 600 <= g[2] < (g[1] + 1) * 600 for g in got)
    assert got[4][2] == 4.0


def test_spread_index_numbers_each_key_without_gaps(spark):
    from smogmap.operators.common import spread_index

    # One hot key with most rows and a few small keys.
    rows = [("hot", f"v{i}") for i in range(5000)] + [("a", "x"), ("a", "y"), ("b", "z")]
    df = spark.createDataFrame(rows, "sim_id string, vehicle_id string")
    got = spread_index(df, ["sim_id"], "vehicle_id", salt_buckets=16).toPandas()
    for key, grp in got.groupby("sim_id"):
        n = len(grp)
        assert sorted(grp._idx) == list(range(n))
        assert set(grp._n) == {n}


def test_running_totals_equal_sums_in_order(spark):
    rows = [(k, i, 0.1 * (i % 7 + 1)) for k, n in (("a", 500), ("b", 1), ("c", 30)) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, i long, v double").repartition(7)
    got = {(r.k, r.i): r for r in running_totals(df, ["k"], ["i"], F.col("v"), "s").collect()}
    for k, i, _ in rows:
        assert got[k, i].s == pytest.approx(sum(v for a, j, v in rows if a == k and j <= i))
        assert got[k, i].s_rows == sum(a == k for a, _, _ in rows)
    assert all(got[k, n].s == got[k, n].s_total for k, n in (("a", 499), ("b", 0), ("c", 29)))


def test_comparison_reaches_past_midnight_and_ends_with_the_run(spark):
    at = dt.datetime
    # Made-up run of 90 minutes from 23:00 on each of two observed days.
    scenario = spark.createDataFrame([("s", 1, 5400, "23:00", dt.date(2025, 9, 1), dt.date(2025, 9, 2))],
                                     "sim_id string, box_id long, timesteps int, start_hour string, start_date date, end_date date")
    passages = [(1, at(2025, 9, 1, 23, 30)), (1, at(2025, 9, 2, 0, 29, 59)), (1, at(2025, 9, 2, 0, 30)), (2, at(2025, 9, 1, 23, 30))]
    stored = spark.createDataFrame(passages, "box_id long, ts timestamp_ntz").withColumn("measure_date", F.to_date("ts"))
    log = spark.createDataFrame([("s", 10.0), ("s", 3600.0), ("s", 5400.0)], "sim_id string, time double")
    found = sc.hourly_comparison(scenario, stored, stored.select(F.col("measure_date").alias("day")).distinct(),
                                 spark.createDataFrame([("s",)], "sim_id string"), log)
    assert sorted((r.day.day, r.hour, r.simulated, r.measured, r.difference) for r in found.collect()) == [
        (1, 0, 1, 1, 0), (1, 1, 1, 1, 0), (2, 0, 1, 0, 1), (2, 1, 1, 0, 1)]
