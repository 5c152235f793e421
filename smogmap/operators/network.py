"""Road network tables: zones, edges, routes, lane geometry and box-to-lane matching."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogmap.functions.geo import lonlat_to_network
from smogmap.operators.common import first_token_list, join_checked

KINDS = ("src", "dst")


def zone_edges(zones: DataFrame) -> DataFrame:
    """One row per zone and distinct edge of its blank-separated list, with the list length."""
    tokens = first_token_list(F.col("edges"))
    return zones.select(
        "zone_id", "district_id", F.size(tokens).cast("long").alias("list_length"),
        F.explode(F.array_distinct(tokens)).alias("edge_id"),
    ).select("zone_id", "district_id", "edge_id", "list_length")


def scenario_weights(scenarios: DataFrame, boxes: DataFrame) -> DataFrame:
    """(sim_id, box_id, district_id, kind, weights) for 'src' and 'dst' of each scenario."""
    kinds = scenarios.select(
        "sim_id", "box_id",
        F.explode(F.array(
            F.struct(F.lit("src").alias("kind"), F.col("src_weights").alias("weights")),
            F.struct(F.lit("dst").alias("kind"), F.col("dst_weights").alias("weights")),
        )).alias("k"),
    ).select("sim_id", "box_id", "k.kind", "k.weights")
    return join_checked(kinds, boxes.select("box_id", "district_id"), "box_id", "inner")


def validate_zones(scenarios: DataFrame, boxes: DataFrame, zones: DataFrame) -> DataFrame:
    """Problems of each scenario's zone weights against its district's zones.

    'missing': a district zone without a weight; 'unknown': a weight for a
    name that is not a district zone; 'absent': the map is null.
    """
    kinds = scenario_weights(scenarios, boxes)
    z = zones.select("district_id", "zone_id")
    absent = kinds.filter(F.col("weights").isNull()).select(
        "sim_id", "kind", F.lit(None).cast("string").alias("zone_id"), F.lit("absent").alias("problem")
    )
    present = kinds.filter(F.col("weights").isNotNull())
    keys = present.select("sim_id", "kind", "district_id", F.explode(F.map_keys("weights")).alias("zone_id"))
    unknown = keys.join(z, ["district_id", "zone_id"], "left_anti").select(
        "sim_id", "kind", "zone_id", F.lit("unknown").alias("problem")
    )
    missing = (
        present.join(z, "district_id", "inner")
        .filter(~F.array_contains(F.map_keys("weights"), F.col("zone_id")))
        .select("sim_id", "kind", "zone_id", F.lit("missing").alias("problem"))
    )
    return absent.unionByName(unknown).unionByName(missing)


def edge_weights(scenarios: DataFrame, boxes: DataFrame, zones: DataFrame) -> DataFrame:
    """Origin and destination weight per scenario and edge.

    Each weighted zone of the box's district spreads its weight evenly over
    the tokens of its edge list; an edge in several zones takes the zone whose
    id sorts first.
    """
    kinds = scenario_weights(scenarios, boxes).filter(F.col("weights").isNotNull())
    per_zone = kinds.select("sim_id", "kind", "district_id", F.explode("weights").alias("zone_id", "weight"))
    ze = zone_edges(zones)
    spread = per_zone.join(ze, ["district_id", "zone_id"], "inner").select(
        "sim_id", "kind", "edge_id", "zone_id", (F.col("weight") / F.col("list_length")).alias("weight")
    )
    best = spread.groupBy("sim_id", "kind", "edge_id").agg(F.min(F.struct("zone_id", "weight")).alias("b"))
    return best.select("sim_id", "kind", "edge_id", F.col("b.zone_id").alias("zone_id"), F.col("b.weight").alias("weight"))


def route_edges(routes: DataFrame) -> DataFrame:
    """One row per vehicle and position of its route, in route order."""
    return routes.select(
        "sim_id", "vehicle_id", F.posexplode(first_token_list(F.col("edges"))).alias("seq", "edge_id"),
        "depart", "type",
    ).select("sim_id", "vehicle_id", F.col("seq").cast("int"), "edge_id", "depart", "type")


def box_edges(scenarios: DataFrame, boxes: DataFrame) -> DataFrame:
    """(sim_id, box_id, box_edges) of each scenario."""
    return join_checked(
        scenarios.select("sim_id", "box_id"), boxes.select("box_id", F.col("edges").alias("box_edges")),
        "box_id", "inner",
    )


def routes_through_box(routes: DataFrame, scenarios: DataFrame, boxes: DataFrame) -> DataFrame:
    """Vehicles whose route uses an edge watched by the scenario's box, with the hit count.

    The box edges (one or two per scenario) are attached to each route with a
    checked broadcast and matched inside the row, so routes are never exploded
    or shuffled.
    """
    r = join_checked(routes, box_edges(scenarios, boxes), "sim_id", "inner")
    hits = F.size(F.filter(first_token_list(F.col("edges")), lambda t: F.array_contains(F.col("box_edges"), t)))
    return r.select("sim_id", "vehicle_id", hits.cast("long").alias("hits")).filter(F.col("hits") > 0)


def lane_segments(lanes: DataFrame) -> DataFrame:
    """Straight segments of every lane polyline with their start offset along the lane."""
    pts = F.transform(
        first_token_list(F.col("shape")),
        lambda p: F.struct(
            F.split(p, ",").getItem(0).cast("double").alias("x"),
            F.split(p, ",").getItem(1).cast("double").alias("y"),
        ),
    )
    df = lanes.select("lane_id", "edge_id", pts.alias("_pts"))
    n = F.size("_pts")
    idx = F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))

    def seg(i):
        a = F.col("_pts").getItem(i)
        b = F.col("_pts").getItem(i + 1)
        dx = b["x"] - a["x"]
        dy = b["y"] - a["y"]
        return F.struct(
            i.alias("seq"), a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2"),
            F.sqrt(dx * dx + dy * dy).alias("seg_length"),
        )

    df = df.select("lane_id", "edge_id", F.transform(idx, seg).alias("_segs"))
    with_offsets = F.transform(
        F.col("_segs"),
        lambda s, i: F.struct(
            s["seq"].alias("seq"), s["x1"].alias("x1"), s["y1"].alias("y1"), s["x2"].alias("x2"), s["y2"].alias("y2"),
            s["seg_length"].alias("seg_length"),
            F.aggregate(F.slice(F.col("_segs"), 1, i), F.lit(0.0), lambda acc, e: acc + e["seg_length"]).alias("start_offset"),
        ),
    )
    return df.select("lane_id", "edge_id", F.inline(with_offsets)).select(
        "lane_id", "edge_id", F.col("seq").cast("int"), "x1", "y1", "x2", "y2", "seg_length", "start_offset"
    )


def box_points(boxes: DataFrame) -> DataFrame:
    """Boxes in the network's metre frame: box_id, px, py."""
    x, y = lonlat_to_network(F.col("lng"), F.col("lat"))
    return boxes.select("box_id", x.alias("px"), y.alias("py"))


def lane_candidates(boxes: DataFrame, lanes: DataFrame, radius: float = 10.0, tile: float = 50.0) -> DataFrame:
    """Every lane within ``radius`` metres of each box: box_id, lane_id, distance, pos.

    Segments are assigned to the square tiles they pass within reach of, and
    boxes to the tile they stand in; the equi-join on tile keys replaces an
    all-pairs comparison.  Distance is to the closest point of the lane
    polyline; pos is the length along the lane to that point.
    """
    segs = lane_segments(lanes)
    reach = radius + tile * math.sqrt(2.0) / 2.0
    tx = F.explode(F.sequence(
        F.floor((F.least("x1", "x2") - radius) / tile).cast("long"),
        F.floor((F.greatest("x1", "x2") + radius) / tile).cast("long"),
    ))
    ty = F.explode(F.sequence(
        F.floor((F.least("y1", "y2") - radius) / tile).cast("long"),
        F.floor((F.greatest("y1", "y2") + radius) / tile).cast("long"),
    ))
    tiles = segs.select("*", tx.alias("tx")).select("*", ty.alias("ty"))
    cx = (F.col("tx") + 0.5) * tile
    cy = (F.col("ty") + 0.5) * tile
    tiles = tiles.filter(_segment_distance(cx, cy)[0] <= reach)
    pts = box_points(boxes).select(
        "box_id", "px", "py",
        F.floor(F.col("px") / tile).cast("long").alias("tx"), F.floor(F.col("py") / tile).cast("long").alias("ty"),
    )
    pairs = pts.join(tiles, ["tx", "ty"], "inner")
    d, t = _segment_distance(F.col("px"), F.col("py"))
    pairs = pairs.select(
        "box_id", "lane_id", d.alias("distance"), (F.col("start_offset") + t * F.col("seg_length")).alias("pos"), "seq"
    ).filter(F.col("distance") <= radius)
    best = pairs.groupBy("box_id", "lane_id").agg(F.min(F.struct("distance", "seq", "pos")).alias("b"))
    return best.select("box_id", "lane_id", F.col("b.distance").alias("distance"), F.col("b.pos").alias("pos"))


def _segment_distance(px, py):
    """(distance, t) from a point to the segment (x1, y1)-(x2, y2); t in [0, 1] along it."""
    dx = F.col("x2") - F.col("x1")
    dy = F.col("y2") - F.col("y1")
    l2 = dx * dx + dy * dy
    raw = ((px - F.col("x1")) * dx + (py - F.col("y1")) * dy) / F.when(l2 > 0, l2)
    t = F.when(l2 > 0, F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))
    qx = F.col("x1") + t * dx
    qy = F.col("y1") + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy)), t


def nearest_lane(boxes: DataFrame, lanes: DataFrame, radius: float = 10.0) -> DataFrame:
    """Each box's nearest lane within ``radius`` (ties to the smaller lane_id), or nulls."""
    cand = lane_candidates(boxes, lanes, radius)
    best = cand.groupBy("box_id").agg(F.min(F.struct("distance", "lane_id", "pos")).alias("b"))
    return boxes.select("box_id").join(best, "box_id", "left").select(
        "box_id", F.col("b.lane_id").alias("lane_id"), F.col("b.distance").alias("distance"), F.col("b.pos").alias("pos")
    )


def place_detectors(boxes: DataFrame, lanes: DataFrame, radius: float = 10.0) -> DataFrame:
    """Two induction loops per box: e1_<box>_0 on the nearest lane, e1_<box>_1 on the next one."""
    cand = lane_candidates(boxes, lanes, radius)
    w = Window.partitionBy("box_id").orderBy("distance", "lane_id")
    ranked = cand.withColumn("_r", F.row_number().over(w) - 1).filter(F.col("_r") < 2)
    return ranked.select(
        "box_id",
        F.concat(F.lit("e1_"), F.col("box_id").cast("string"), F.lit("_"), F.col("_r").cast("string")).alias("detector_id"),
        "lane_id", "pos",
    )
