"""Air-feed flattening, newest-document rule, alignment, snapshot, interpolation and lag pairs."""

import datetime as dt
import json

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from smogmap.operators import air as air_ops
from smogmap.schemas import AIR_FEED
from smogmap.sources import air_feed as src

T = dt.datetime


def _doc(features):
    return json.dumps({"type": "FeatureCollection", "features": features})


def _feature(sensor, series, kind="lcs", aqi=1, lng=8.2, lat=50.2):
    return {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [lng, lat]},
        "properties": {"type": kind, "internal_id": str(sensor), "name": "s", "AQI": aqi, "timeValueSeries": series},
    }


def _feed(spark):
    # Made-up documents: September fetched twice (the later one wins for sensor 1,
    # sensor 2 only appears in the earlier one), plus a broken body.
    sep_old = _doc([
        _feature(1, {"no2": [{"time": "2025-09-01T00:00:00", "value": 5.0}]}),
        _feature(2, {"pm2.5": [{"time": "2025-09-01T00:00:00", "value": 7.0},
                               {"time": "2025-09-01T00:00:00", "value": 9.0},
                               {"time": "2025-09-01T01:00:00", "value": -999},
                               {"time": "2025-09-01T02:00:00", "value": None},
                               {"time": "2025-09-01T03:00:00"}]}),
        _feature(3, {"no2": [{"time": "2025-09-01T00:00:00", "value": 1.0}]}, kind="station"),
    ])
    sep_new = _doc([_feature(1, {"no2": [{"time": "2025-09-01T01:00:00", "value": 6.0}]}, aqi="fair")])
    rows = [
        (1, "2025-09-01", T(2025, 9, 10), sep_old),
        (2, "2025-09-15", T(2025, 10, 2), sep_new),
        (3, "2025-10-01", T(2025, 10, 5), "{not json"),
    ]
    return spark.createDataFrame(rows, AIR_FEED)


def test_readings_follow_newest_document_per_sensor_month(spark):
    got = sorted((r.sensor_id, r.ts, r.metric, r.value) for r in src.readings(_feed(spark)).collect())
    assert got == [
        (1, T(2025, 9, 1, 1), "no2", 6.0),
        (2, T(2025, 9, 1, 0), "pm25", 9.0),
    ]


def test_unparsable_documents_are_quarantined(spark):
    assert [r.doc_id for r in src.unparsable_documents(_feed(spark)).collect()] == [3]


def test_snapshot_position_index_and_padding(spark):
    feed = _feed(spark)
    snap = {r.sensor_id: r for r in air_ops.air_snapshot(feed, src.readings(feed), "2025-09-01").collect()}
    assert set(snap) == {1, 2}
    assert snap[1].aqi == "fair" and snap[2].aqi == "1"
    assert (snap[1].lat, snap[1].lng) == (50.2, 8.2)
    r = snap[2].readings[0]
    assert r.pm25 == 9.0 and r.no2 == -999.0


def test_aligned_requires_every_metric(spark):
    rows = [(1, T(2025, 9, 1, h), m, float(h)) for h in range(3) for m in src.METRICS if not (h == 1 and m == "o3")]
    df = spark.createDataFrame(rows, "sensor_id long, ts timestamp_ntz, metric string, value double")
    got = sorted(r.ts.hour for r in air_ops.aligned_readings(df).collect())
    assert got == [0, 2]


def test_interpolation_matches_pandas_time_interpolation(spark):
    rng = np.random.default_rng(3)
    hours = sorted(rng.choice(200, 40, replace=False))
    base = pd.Timestamp("2025-09-01")
    rows = [(1, (base + pd.Timedelta(hours=int(h))).to_pydatetime(), "no2", float(rng.normal(20, 5))) for h in hours]
    df = spark.createDataFrame(rows, "sensor_id long, ts timestamp_ntz, metric string, value double")
    got = air_ops.interpolate_hourly(df).toPandas().sort_values("ts")
    ref = pd.Series([r[3] for r in rows], index=pd.DatetimeIndex([r[1] for r in rows]))
    ref = ref.reindex(pd.date_range(ref.index[0], ref.index[-1], freq="h")).interpolate(method="time")
    assert len(got) == len(ref)
    assert np.allclose(got["value"].to_numpy(), ref.to_numpy(), rtol=1e-12, atol=1e-9)
    assert got["filled"].sum() == len(ref) - len(rows)


def test_lag_pairs_brute_force(spark):
    rows = [(1, T(2025, 9, 1, h), "no2", float(v)) for h, v in zip([0, 1, 5, 6, 9], [1, 2, 3, 4, 5])]
    df = spark.createDataFrame(rows, "sensor_id long, ts timestamp_ntz, metric string, value double")
    got = sorted((list(r.x), r.y) for r in air_ops.lag_pairs(df, 1).collect())
    assert got == [([1.0], 2.0), ([2.0], 3.0), ([3.0], 4.0)]
    got2 = sorted((list(r.x), r.y) for r in air_ops.lag_pairs(df, 2).collect())
    assert got2 == [([1.0, 2.0], 3.0), ([2.0, 3.0], 4.0)]


def test_month_status(spark):
    got = sorted((r.sensor_id, r.month, r.status) for r in air_ops.month_status(_feed(spark), "2025-09-01", "2025-10-01").collect())
    assert got == [
        (1, dt.date(2025, 10, 1), "missing"),
        (2, dt.date(2025, 9, 1), "partial"),
        (2, dt.date(2025, 10, 1), "missing"),
    ]


def test_readings_in_range_half_open_days(spark):
    rows = [(1, T(2025, 1, 1, 0), "no2", 1.0), (1, T(2025, 1, 3, 0), "no2", 2.0), (1, T(2025, 1, 3, 7), "no2", 3.0)]
    df = spark.createDataFrame(rows, "sensor_id long, ts timestamp_ntz, metric string, value double")
    got = [r.value for r in air_ops.readings_in_range(df, "2025-01-01", "2025-01-03").collect()]
    assert got == [2.0]


def test_documents_of_one_file_are_parsed_in_several_tasks(spark):
    feed = spark.createDataFrame([(i, "2025-09-01", None, _doc([])) for i in range(64)],
                                 "doc_id long, measure_date string, fetched_at timestamp_ntz, body string").coalesce(1)
    tasks = src.parse_documents(feed).select(F.spark_partition_id()).distinct().count()
    assert tasks > 1
