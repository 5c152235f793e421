"""Emission grid, density, index views, top cells and approximate aggregates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogmap.operators import emissions as em
from smogmap.sources import emissions as em_src
from smogmap.sources.tables import Tables


def _samples(spark, rows):
    return spark.createDataFrame(
        rows,
        "sim_id string, time_s double, vehicle_id string, eclass string, lat double, lng double, "
        "co2 double, co double, hc double, nox double, pmx double, fuel double, speed double",
    )


def test_grid_sums_per_minute_and_cell(spark):
    rows = [("a", t, "v", "c", 48.1805, 11.7645, 1.0, 1.0, 0.0, 1000.0, 0.0, 1.0, 0.0) for t in (0.0, 59.0, 60.0)]
    g = sorted((r.minute, r.lat_cell, r.lng_cell, r.nox, r.fuel) for r in em.emission_grid(_samples(spark, rows)).collect())
    assert g == [(0, 48180, 11764, 2.0, 2.0), (1, 48180, 11764, 1.0, 1.0)]


def test_grid_conserves_mass(spark, sf001):
    s = em_src.emission_samples(Tables(spark, sf001).emission_steps)
    g = em.emission_grid(s)
    a = s.agg(F.sum("nox"), F.sum("fuel")).first()
    b = g.agg(F.sum("nox"), F.sum("fuel")).first()
    assert b[0] == pytest.approx(a[0] / 1000, rel=1e-9)
    assert b[1] == pytest.approx(a[1], rel=1e-9)


def test_scenario_without_samples_is_reported(spark):
    steps = spark.createDataFrame(
        [("a", 0.0, None), ("b", 0.0, [("v", "c", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0)])],
        "sim_id string, time double, vehicle array<struct<id:string,eclass:string,CO2:double,CO:double,HC:double,"
        "NOx:double,PMx:double,fuel:double,speed:double,x:double,y:double>>",
    )
    assert [r.sim_id for r in em_src.scenarios_without_samples(steps).collect()] == ["a"]


def test_top_cells_match_brute_force(spark, sf001):
    caqi = em.caqi_grid(em.emission_grid(em_src.emission_samples(Tables(spark, sf001).emission_steps)))
    pdf = caqi.toPandas()
    got = em.top_caqi_cells(caqi, 5).toPandas().sort_values(["sim_id", "rank"])
    for sim, grp in pdf.groupby("sim_id"):
        cells = grp.groupby(["lat_cell", "lng_cell"]).agg(peak=("caqi", "max")).reset_index()
        cells["peak_minute"] = [
            grp[(grp.lat_cell == r.lat_cell) & (grp.lng_cell == r.lng_cell) & (grp.caqi == r.peak)].minute.min()
            for r in cells.itertuples()
        ]
        exp = cells.sort_values(["peak", "lat_cell", "lng_cell"], ascending=[False, True, True]).head(5)
        mine = got[got.sim_id == sim]
        assert list(mine.lat_cell) == list(exp.lat_cell)
        assert list(mine.peak_minute) == list(exp.peak_minute)
        assert list(mine["rank"]) == list(range(1, len(exp) + 1))


def test_percentiles_within_rank_error(spark, sf001):
    caqi = em.caqi_grid(em.emission_grid(em_src.emission_samples(Tables(spark, sf001).emission_steps)))
    pdf = caqi.toPandas()
    for r in em.caqi_percentiles(caqi).collect():
        v = np.sort(pdf[pdf.sim_id == r.sim_id].caqi.to_numpy())
        share = np.mean(v <= r.value)
        assert abs(share - r.p) <= 0.01 + 1.0 / len(v)


def test_distinct_vehicles_close_to_exact(spark, sf001):
    s = em_src.emission_samples(Tables(spark, sf001).emission_steps)
    approx = em.distinct_vehicles_per_cell(s)
    exact = em.with_cells(s, 4).groupBy("sim_id", "lat_cell", "lng_cell").agg(F.countDistinct("vehicle_id").alias("x"))
    j = approx.join(exact, ["sim_id", "lat_cell", "lng_cell"]).toPandas()
    rel = (j.vehicles - j.x).abs() / j.x
    assert (rel <= 0.05).mean() >= 0.95 and rel.max() <= 0.15 and (j.vehicles >= 1).all()


def test_moments_null_for_single_minute(spark):
    m = spark.createDataFrame([("a", 1, 0, 1.0, 2.0, 3.0)], "sim_id string, box_id long, minute long, co double, nox double, pmx double")
    r = em.emission_moments(m).first()
    assert r.n == 1 and r.nox_mean == 2.0 and r.nox_var is None and r.pmx_std is None


def test_vehicles_of_a_busy_cell_are_counted_exactly(spark):
    seen = spark.range(30000).selectExpr("'a' AS sim_id", "50.0 AS lat", "19.0 AS lng", "string(id % 9973) AS vehicle_id")
    assert [r.vehicles for r in em.distinct_vehicles_per_cell(seen).collect()] == [9973]
