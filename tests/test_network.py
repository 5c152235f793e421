"""Zones, edge weights, routes, lane segments and the tile join for nearest lanes."""

import math

import pytest
from pyspark.sql import functions as F

from smogmap.operators import network as net
from smogmap.schemas import BOXES, LANES, SCENARIOS, ZONES
from smogmap.sources.tables import Tables


def test_zone_edges_split_runs_of_blanks(spark):
    z = spark.createDataFrame([("a", 1, "  e1  e2 e1 "), ("b", 1, "e3")], ZONES)
    got = sorted((r.zone_id, r.edge_id, r.list_length) for r in net.zone_edges(z).collect())
    assert got == [("a", "e1", 3), ("a", "e2", 3), ("b", "e3", 1)]


def _scenario(spark, src, dst):
    import datetime as dt

    return spark.createDataFrame(
        [("s1", 670, None, 3600, "7:00", "8:00", dt.date(2025, 9, 1), dt.date(2025, 9, 2), {"c": 1.0}, src, dst,
          dt.datetime(2025, 9, 3), "lin-reg", ["no2"], ["temp"])],
        SCENARIOS,
    )


def test_edge_weights_first_zone_wins(spark):
    zones = spark.createDataFrame([("a", 1, "e1 e2 e3"), ("b", 1, "e3 e4"), ("c", 2, "e9")], ZONES)
    boxes = spark.createDataFrame([(670, 1, 48.0, 11.0, None, 1, ["e1"], True)], BOXES)
    sc = _scenario(spark, {"a": 0.6, "b": 0.8, "zz": 1.0}, None)
    got = {(r.kind, r.edge_id): (r.zone_id, r.weight) for r in net.edge_weights(sc, boxes, zones).collect()}
    assert got == {
        ("src", "e1"): ("a", pytest.approx(0.2)), ("src", "e2"): ("a", pytest.approx(0.2)),
        ("src", "e3"): ("a", pytest.approx(0.2)), ("src", "e4"): ("b", pytest.approx(0.4)),
    }
    problems = sorted((r.kind, r.zone_id, r.problem) for r in net.validate_zones(sc, boxes, zones).collect())
    assert problems == [("dst", None, "absent"), ("src", "zz", "unknown")]


def test_lane_segments_offsets(spark):
    lanes = spark.createDataFrame([("l_0", "l", 0, 7.0, 10.0, "0,0 3,4  3,4 3,6")], LANES)
    got = [(r.seq, r.seg_length, r.start_offset) for r in net.lane_segments(lanes).orderBy("seq").collect()]
    assert got == [(0, 5.0, 0.0), (1, 0.0, 5.0), (2, 2.0, 5.0)]


def _brute_nearest(boxes, lanes, radius=10.0):
    out = {}
    for b in boxes:
        best = None
        for l in lanes:
            pts = [tuple(map(float, p.split(","))) for p in l["shape"].split()]
            off = 0.0
            lane_best = None
            for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
                dx, dy = x2 - x1, y2 - y1
                l2 = dx * dx + dy * dy
                t = 0.0 if l2 == 0 else min(max(((b["px"] - x1) * dx + (b["py"] - y1) * dy) / l2, 0.0), 1.0)
                d = math.hypot(b["px"] - (x1 + t * dx), b["py"] - (y1 + t * dy))
                if lane_best is None or d < lane_best[0]:
                    lane_best = (d, off + t * math.sqrt(l2))
                off += math.sqrt(l2)
            if lane_best[0] <= radius and (best is None or (lane_best[0], l["lane_id"]) < (best[0], best[1])):
                best = (lane_best[0], l["lane_id"], lane_best[1])
        out[b["box_id"]] = best
    return out


def test_nearest_lane_equals_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    pts = [r.asDict() for r in net.box_points(t.boxes).collect()]
    lanes = [r.asDict() for r in t.lanes.collect()]
    exp = _brute_nearest(pts, lanes)
    got = {r.box_id: r for r in net.nearest_lane(t.boxes, t.lanes).collect()}
    assert set(got) == set(exp)
    for box, e in exp.items():
        if e is None:
            assert got[box].lane_id is None
        else:
            assert got[box].lane_id == e[1]
            assert got[box].distance == pytest.approx(e[0], abs=1e-9)
            assert got[box].pos == pytest.approx(e[2], abs=1e-9)


def test_nearest_lane_point_cases(spark):
    # A box 4 m beside a lane at offset 30 matches; one 11 m away does not.
    from smogmap.functions.geo import network_to_lonlat

    pts = spark.createDataFrame([(1, 30.0, 4.0), (2, 30.0, 11.0)], "box_id long, x double, y double")
    lng, lat = network_to_lonlat(F.col("x"), F.col("y"))
    boxes = pts.select("box_id", F.lit(1).cast("long").alias("district_id"), lat.alias("lat"), lng.alias("lng"),
                       F.lit(None).cast("long").alias("air_sensor_id"), F.lit(1).cast("long").alias("station_id"),
                       F.array(F.lit("e")).alias("edges"), F.lit(True).alias("active"))
    lanes = spark.createDataFrame([("e_0", "e", 0, 100.0, 10.0, "0,0 100,0")], LANES)
    got = {r.box_id: r for r in net.nearest_lane(boxes, lanes).collect()}
    assert got[1].lane_id == "e_0" and got[1].distance == pytest.approx(4.0, abs=1e-6) and got[1].pos == pytest.approx(30.0, abs=1e-6)
    assert got[2].lane_id is None and got[2].distance is None
    dets = net.place_detectors(boxes, lanes).collect()
    assert [(d.box_id, d.detector_id, d.lane_id) for d in dets] == [(1, "e1_1_0", "e_0")]


def test_routes_through_box_counts_hits(spark):
    import datetime as dt

    routes = spark.createDataFrame([("s1", "0", 1.0, "c", "x e1 y e1"), ("s1", "1", 2.0, "c", "-e1 z")],
                                   "sim_id string, vehicle_id string, depart double, type string, edges string")
    boxes = spark.createDataFrame([(670, 1, 48.0, 11.0, None, 1, ["e1"], True)], BOXES)
    sc = _scenario(spark, None, None)
    got = [(r.vehicle_id, r.hits) for r in net.routes_through_box(routes, sc, boxes).collect()]
    assert got == [("0", 2)]
    edges = [(r.seq, r.edge_id) for r in net.route_edges(routes.filter("vehicle_id = '0'")).orderBy("seq").collect()]
    assert edges == [(0, "x"), (1, "e1"), (2, "y"), (3, "e1")]
