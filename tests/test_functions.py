"""Column expressions: index breakpoints, cell keys, projection and clock parsing."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogmap.functions import caqi, clock, geo


def _eval(spark, values, expr, typ="double"):
    df = spark.createDataFrame([(float(v),) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_nox_index_breakpoints(spark):
    assert _eval(spark, [0, 50, 100, 200, 400, 800], caqi.nox_index) == [0, 25, 50, 75, 100, 150]


def test_pm_index_breakpoints(spark):
    assert _eval(spark, [25, 50, 90, 180], caqi.pm_index) == pytest.approx([25, 50, 75, 100])


def test_co_index_breakpoints(spark):
    assert _eval(spark, [5000, 7500, 10000, 20000], caqi.co_index) == [25, 50, 75, 100]


def test_caqi_is_largest_and_skips_null(spark):
    df = spark.createDataFrame([(120.0, 30.0, 1000.0), (None, 30.0, 1000.0)], "nox double, pmx double, co double")
    got = [r.caqi for r in caqi.with_caqi(df).collect()]
    assert got == [55.0, 30.0]


def test_grid_cell_rounds_half_to_even(spark):
    got = _eval(spark, [11.7645, 48.1805, -0.0005, 0.0015], lambda c: geo.grid_cell(c, 3))
    assert got == [int(np.rint(v * 1000)) for v in [11.7645, 48.1805, -0.0005, 0.0015]]
    assert got[0] == 11764


def _meridian_arc(lat_deg, a=geo.WGS84_A, inv_f=geo.WGS84_INV_F, n=20000):
    """Meridian distance by Gauss-Legendre quadrature, independent of any series."""
    f = 1 / inv_f
    e2 = f * (2 - f)
    x, w = np.polynomial.legendre.leggauss(64)
    phi = math.radians(lat_deg)
    t = 0.5 * phi * (x + 1)
    integrand = a * (1 - e2) / (1 - e2 * np.sin(t) ** 2) ** 1.5
    return 0.5 * phi * float(np.sum(w * integrand))


def test_projection_on_central_meridian_matches_arc_length(spark):
    lats = [47.0, 48.5, 50.2, 52.0]
    rows = [(geo.UTM32_LON0, lat) for lat in lats]
    df = spark.createDataFrame(rows, "lng double, lat double")
    e, n = geo.UTM32.to_projected(F.col("lng"), F.col("lat"))
    got = df.select(e.alias("e"), n.alias("n")).collect()
    for lat, r in zip(lats, got):
        assert r.e == pytest.approx(geo.UTM_FALSE_EASTING, abs=1e-6)
        assert r.n == pytest.approx(geo.UTM_K0 * _meridian_arc(lat), abs=1e-4)


def test_projection_round_trip_within_a_micrometre(spark):
    rng = np.random.default_rng(7)
    rows = [(float(x), float(y)) for x, y in zip(rng.uniform(-5000, 60000, 200), rng.uniform(-5000, 60000, 200))]
    df = spark.createDataFrame(rows, "x double, y double")
    lng, lat = geo.network_to_lonlat(F.col("x"), F.col("y"))
    back = df.select("x", "y", lng.alias("lng"), lat.alias("lat"))
    x2, y2 = geo.lonlat_to_network(F.col("lng"), F.col("lat"))
    err = back.select(F.max(F.abs(F.col("x") - x2)).alias("ex"), F.max(F.abs(F.col("y") - y2)).alias("ey")).first()
    assert err.ex < 1e-6 and err.ey < 1e-6


def test_projection_is_conformal_scale_at_offset_point(spark):
    # Away from the meridian the scale factor in x and y must agree (conformality).
    df = spark.createDataFrame([(8.2, 50.2)], "lng double, lat double")
    d = 1e-5
    pts = [(8.2, 50.2), (8.2 + d, 50.2), (8.2, 50.2 + d)]
    df = spark.createDataFrame(pts, "lng double, lat double")
    e, n = geo.UTM32.to_projected(F.col("lng"), F.col("lat"))
    p = [(r.e, r.n) for r in df.select(e.alias("e"), n.alias("n")).collect()]
    f = 1 / geo.WGS84_INV_F
    e2 = f * (2 - f)
    phi = math.radians(50.2)
    nu = geo.WGS84_A / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    rho = geo.WGS84_A * (1 - e2) / (1 - e2 * math.sin(phi) ** 2) ** 1.5
    kx = math.hypot(p[1][0] - p[0][0], p[1][1] - p[0][1]) / (nu * math.cos(phi) * math.radians(d))
    ky = math.hypot(p[2][0] - p[0][0], p[2][1] - p[0][1]) / (rho * math.radians(d))
    assert kx == pytest.approx(ky, rel=1e-6)


def test_passage_clock_accepts_only_valid_times(spark):
    # Made-up clock texts covering the accepted and rejected forms.
    texts = ["7:05:09", "07:05:09", " 08:59:02 ", "23:59:59", "24:00:00", "12:60:00", "--:--:--", "7.15.00", "", None, "7:5:09"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    valid, secs = clock.passage_clock(F.col("t"))
    got = [(r[0], r[1]) for r in df.select(valid, secs).collect()]
    assert [g[0] for g in got] == [True, True, True, True, False, False, False, False, False, False, False]
    assert got[0][1] == 7 * 3600 + 5 * 60 + 9
    assert got[2][1] == 8 * 3600 + 59 * 60 + 2


def test_daily_window_wraps_midnight(spark):
    hours = [6, 7, 8, 10, 11]
    df = spark.createDataFrame([(h * 3600,) for h in hours], "s int")
    keep = [r[0] for r in df.filter(clock.in_daily_window(F.col("s"), 7 * 3600, 10 * 3600)).collect()]
    assert keep == [7 * 3600, 8 * 3600, 10 * 3600]
    wrap = [r[0] for r in df.filter(clock.in_daily_window(F.col("s"), 10 * 3600, 7 * 3600)).collect()]
    assert wrap == [6 * 3600, 7 * 3600, 10 * 3600, 11 * 3600]


def test_ntz_seconds_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-10-26 03:00:00",)], "t string").select(F.to_timestamp_ntz("t").alias("ts"))
    got = df.select(clock.ntz_seconds(F.col("ts"))).first()[0]
    assert got == int(dt.datetime(2025, 10, 26, 3, tzinfo=dt.timezone.utc).timestamp())
