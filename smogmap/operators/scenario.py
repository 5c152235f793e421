"""Scenario tables: keys, detector buckets, shortfalls and seeded vehicle draws.

Draws are hashes of a seed and the row identity (see ``smogmap.functions.draws``),
so the same seed yields the same vehicles on any partitioning or retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogmap.functions.clock import hour_text_seconds
from smogmap.functions.draws import uniform01
from smogmap.operators.common import (
    cumulative_choices,
    join_checked,
    pick_cumulative,
    running_totals,
    spread_index,
    weighted_pick,
)
from smogmap.operators.traffic import day_second
from smogmap.session import written

BUCKET_S = 600


def scenario_keys(scenarios: DataFrame, demand: DataFrame) -> DataFrame:
    """A key per scenario over all resolved parameters, and how many scenarios share it.

    The key hashes a canonical JSON text: hours as seconds since midnight,
    weight maps as key-sorted entry lists (a null map is omitted, an empty
    one is an empty list) and the key lists in their given order.
    """
    s = scenarios.join(demand.select("sim_id", "vehicles"), "sim_id", "left")

    def entries(c):
        return F.array_sort(F.map_entries(F.col(c)))

    canon = F.to_json(F.struct(
        F.col("box_id"), F.col("vehicles"), F.col("timesteps"),
        hour_text_seconds(F.col("start_hour")).alias("start_s"),
        hour_text_seconds(F.col("end_hour")).alias("end_s"),
        F.col("start_date").cast("string").alias("start_date"),
        F.col("end_date").cast("string").alias("end_date"),
        F.col("model"),
        entries("vehicle_distribution").alias("fleet"),
        entries("src_weights").alias("src"),
        entries("dst_weights").alias("dst"),
        F.col("output_keys"), F.col("input_keys"),
    ))
    keyed = s.select("sim_id", F.sha2(canon, 256).alias("key"))
    dup = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("duplicates"))
    return keyed.join(dup, "key", "inner").select("sim_id", "key", "duplicates")


def simulated(steps: DataFrame) -> DataFrame:
    """sim_id of every scenario with simulator output (partially aggregated before the shuffle)."""
    return steps.select("sim_id").distinct()


def bucket_grid(scenarios: DataFrame, steps: DataFrame) -> DataFrame:
    """(sim_id, box_id, bucket) for buckets 0 .. ceil(timesteps / 600) - 1 of simulated scenarios."""
    nb = F.ceil(F.col("timesteps") / BUCKET_S).cast("int")
    s = scenarios.join(simulated(steps), "sim_id", "left_semi")
    return s.select(
        "sim_id", "box_id", "start_hour", "end_date",
        F.explode(F.when(nb > 0, F.sequence(F.lit(0), nb - 1)).otherwise(F.array().cast("array<int>"))).alias("bucket"),
    )


def detector_counts(scenarios: DataFrame, steps: DataFrame, detector_log: DataFrame) -> DataFrame:
    """Detections per 600-second bucket over both loops of each simulated scenario's box."""
    counts = detector_log.groupBy(
        "sim_id", F.floor(F.col("time") / BUCKET_S).cast("int").alias("bucket")
    ).agg(F.count(F.lit(1)).alias("detected"))
    grid = bucket_grid(scenarios, steps)
    return grid.join(counts, ["sim_id", "bucket"], "left").select(
        "sim_id", "box_id", "bucket", F.coalesce("detected", F.lit(0)).cast("long").alias("detected")
    )


def detected_vehicles(detector_log: DataFrame) -> DataFrame:
    """Distinct vehicles per scenario and 600-second bucket with first sighting and detections."""
    return detector_log.groupBy(
        "sim_id", F.floor(F.col("time") / BUCKET_S).cast("int").alias("bucket"), "vehicle_id"
    ).agg(F.min("time").alias("first_seen"), F.count(F.lit(1)).alias("detections"))


def count_shortfall(scenarios: DataFrame, stored: DataFrame, steps: DataFrame, detector_log: DataFrame) -> DataFrame:
    """Measured vs detected vehicles per scenario bucket and the shortfall max(0, m - d).

    Measured passages are counted per box, day and minute before meeting the
    scenarios (bucket edges fall on whole minutes since hours are H:mm), so
    scenarios sharing a box and day never multiply the passages.
    """
    grid = bucket_grid(scenarios, steps).withColumn("_s0", hour_text_seconds(F.col("start_hour")))
    keys = grid.select("box_id", F.col("end_date").alias("measure_date")).distinct()
    rows = join_checked(stored, keys, ["box_id", "measure_date"], "left_semi")
    per_minute = rows.groupBy(
        "box_id", "measure_date", (F.hour("ts") * 60 + F.minute("ts")).alias("_min")
    ).agg(F.count(F.lit(1)).alias("_n"))
    starts = grid.select("sim_id", "box_id", F.col("end_date").alias("measure_date"), "_s0").distinct()
    rel = F.col("_min") * 60 - F.col("_s0")
    measured = (
        starts.join(per_minute, ["box_id", "measure_date"], "inner")
        .filter(rel >= 0)
        .groupBy("sim_id", F.floor(rel / BUCKET_S).cast("int").alias("bucket"))
        .agg(F.sum("_n").alias("measured"))
    )
    detected = detector_counts(scenarios, steps, detector_log).select("sim_id", "bucket", "detected")
    out = grid.select("sim_id", "bucket").join(measured, ["sim_id", "bucket"], "left").join(
        detected, ["sim_id", "bucket"], "left"
    )
    m = F.coalesce("measured", F.lit(0)).cast("long")
    d = F.coalesce("detected", F.lit(0)).cast("long")
    return out.select(
        "sim_id", "bucket", (F.col("bucket") * BUCKET_S).cast("int").alias("bucket_start_s"),
        m.alias("measured"), d.alias("detected"), F.greatest(m - d, F.lit(0)).cast("long").alias("shortfall"),
    )


def calibration(shortfall: DataFrame) -> DataFrame:
    """Per scenario: buckets, measured and detected totals, and mean absolute bucket error."""
    return shortfall.groupBy("sim_id").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.sum("measured").cast("long").alias("measured_total"),
        F.sum("detected").cast("long").alias("detected_total"),
        F.avg(F.abs(F.col("measured") - F.col("detected"))).alias("mae"),
    )


def hourly_comparison(scenarios: DataFrame, stored: DataFrame, days: DataFrame, steps: DataFrame,
                      detector_log: DataFrame) -> DataFrame:
    """Simulated and measured vehicles per simulated scenario, observed day and simulated hour.

    ``days`` are the dates with any passage.  Hour h covers the seconds from
    3600 h after the scenario's start hour; the last one ends with the
    simulation, on both sides.
    """
    length = F.col("timesteps").cast("long")
    s = written(scenarios.join(simulated(steps), "sim_id", "left_semi").filter(length > 0).select(
        "sim_id", "box_id", length.alias("length"), hour_text_seconds(F.col("start_hour")).cast("long").alias("start"),
        F.explode(F.when(F.col("start_date") <= F.col("end_date"), F.sequence("start_date", "end_date"))).alias("day")))
    s = join_checked(s, days, "day", "left_semi")
    counted = join_checked(detector_log, s.select("sim_id", "length").distinct(), "sim_id").filter(
        (F.col("time") >= 0) & (F.col("time") < F.col("length")))
    detected = counted.groupBy("sim_id", F.floor(F.col("time") / 3600).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("simulated"))

    # A run may reach into later days; each of its days meets the passages of every date it covers.
    dates = F.sequence(F.lit(0), F.floor((F.col("start") + F.col("length") - 1) / 86400).cast("int"))
    covered = s.select("*", F.explode(dates).alias("later")).withColumn("measure_date", F.date_add("day", F.col("later")))
    per_second = join_checked(stored, covered.select("box_id", "measure_date").distinct(), ["box_id", "measure_date"], "left_semi") \
        .groupBy("box_id", "measure_date", day_second(stored).cast("long").alias("second")).agg(F.count(F.lit(1)).alias("n"))
    since = F.col("second") + F.col("later").cast("long") * 86400 - F.col("start")
    measured = per_second.join(covered, ["box_id", "measure_date"]).filter((since >= 0) & (since < F.col("length"))).groupBy(
        "sim_id", "day", F.floor(since / 3600).cast("int").alias("hour")).agg(F.sum("n").alias("measured"))

    hours = s.select("sim_id", "day", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("length") / 3600) - 1).cast("int"))).alias("hour"))
    a, b = (F.coalesce(c, F.lit(0)).cast("long") for c in ("simulated", "measured"))
    return hours.join(detected, ["sim_id", "hour"], "left").join(measured, ["sim_id", "day", "hour"], "left").select(
        "sim_id", "day", "hour", a.alias("simulated"), b.alias("measured"), (a - b).alias("difference"))


def class_choices(scenarios: DataFrame) -> DataFrame:
    """(sim_id, _classes): each scenario's emission classes on cumulative shares."""
    return scenarios.select("sim_id", cumulative_choices(F.map_entries("vehicle_distribution")).alias("_classes"))


def assign_emission_class(vehicles: DataFrame, scenarios: DataFrame, seed: int = 0) -> DataFrame:
    """Draw each vehicle's emission class from its scenario's relative weights.

    A class list has one entry per emission class, so it travels with each
    vehicle row (checked broadcast) and the draw happens inside the row.
    """
    v = join_checked(vehicles.select("sim_id", "vehicle_id"), class_choices(scenarios), "sim_id", "inner")
    u = uniform01(seed, F.col("sim_id"), F.col("vehicle_id"), F.lit("eclass"))
    return v.select("sim_id", "vehicle_id", pick_cumulative(F.col("_classes"), u).alias("eclass"))


def generate_trips(scenarios: DataFrame, demand: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """n evenly spaced trips per scenario with origin and destination edges drawn by weight.

    Trip i departs at i * timesteps / n.  Edges are drawn with the bucketed
    range join of ``weighted_pick``, which scales with trips plus edges.
    """
    s = scenarios.filter(F.col("src_weights").isNotNull() & F.col("dst_weights").isNotNull()).select(
        "sim_id", "timesteps"
    ).join(demand.select("sim_id", F.col("vehicles").alias("_n")), "sim_id", "inner").filter(F.col("_n") > 0)
    trips = s.select(
        "sim_id", "timesteps", "_n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("_i")
    ).select(
        "sim_id",
        F.col("_i").cast("string").alias("vehicle_id"),
        (F.col("_i") * F.col("timesteps") / F.col("_n")).alias("depart"),
    )
    trips = trips.withColumn("_u_src", uniform01(seed, F.col("sim_id"), F.col("vehicle_id"), F.lit("src")))
    trips = trips.withColumn("_u_dst", uniform01(seed, F.col("sim_id"), F.col("vehicle_id"), F.lit("dst")))
    src = weights.filter(F.col("kind") == "src").select("sim_id", "edge_id", "weight")
    dst = weights.filter(F.col("kind") == "dst").select("sim_id", "edge_id", "weight")
    trips = weighted_pick(trips, ["sim_id"], "_u_src", src, "edge_id", "weight", "from_edge")
    trips = weighted_pick(trips, ["sim_id"], "_u_dst", dst, "edge_id", "weight", "to_edge")
    return trips.select("sim_id", "vehicle_id", "depart", "from_edge", "to_edge")


def top_up_vehicles(shortfall: DataFrame, detector_log: DataFrame, routes: DataFrame, scenarios: DataFrame,
                    seed: int = 0) -> DataFrame:
    """One new vehicle per unit of shortfall, reusing a drawn route and drawing a class.

    The route comes from a vehicle detected at the box in the previous
    bucket when there is one, otherwise from any vehicle of the scenario;
    both are uniform draws by index into a numbered candidate list.
    """
    need = shortfall.filter(F.col("shortfall") > 0).select(
        "sim_id", "bucket", "bucket_start_s",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("shortfall") - 1)).alias("_j"),
    ).select(
        "sim_id", "bucket",
        F.concat(F.lit("topup_"), F.col("bucket_start_s").cast("string"), F.lit("_"), F.col("_j").cast("string")).alias("vehicle_id"),
        F.col("bucket_start_s").cast("double").alias("depart"),
    ).withColumn("_u", uniform01(seed, F.col("sim_id"), F.col("vehicle_id"), F.lit("route")))

    seen = detector_log.select(
        "sim_id", F.floor(F.col("time") / BUCKET_S).cast("int").alias("_prev"), "vehicle_id"
    ).distinct()
    wa = Window.partitionBy("sim_id", "_prev").orderBy("vehicle_id")
    seen = seen.select(
        "sim_id", "_prev", F.col("vehicle_id").alias("_cand_a"),
        (F.row_number().over(wa) - 1).alias("_ia"), F.count(F.lit(1)).over(Window.partitionBy("sim_id", "_prev")).alias("_na"),
    )
    na = seen.select("sim_id", "_prev", "_na").distinct()
    pool = spread_index(routes.select("sim_id", "vehicle_id"), ["sim_id"], "vehicle_id").select(
        "sim_id", F.col("vehicle_id").alias("_cand_b"), F.col("_idx").cast("int").alias("_ib"), F.col("_n").alias("_nb"),
    )
    nb = pool.select("sim_id", "_nb").distinct()

    d = need.withColumn("_prev", F.col("bucket") - 1).join(na, ["sim_id", "_prev"], "left").join(nb, "sim_id", "left")
    d = d.withColumn("_ia", F.when(F.col("_na") > 0, F.floor(F.col("_u") * F.col("_na")).cast("int")))
    d = d.withColumn("_ib", F.when(F.col("_na").isNull(), F.floor(F.col("_u") * F.col("_nb")).cast("int")))
    d = d.join(seen.select("sim_id", "_prev", "_ia", "_cand_a"), ["sim_id", "_prev", "_ia"], "left")
    d = d.join(pool.select("sim_id", "_ib", "_cand_b"), ["sim_id", "_ib"], "left")
    d = d.select("sim_id", "vehicle_id", "depart", F.coalesce("_cand_a", "_cand_b").alias("route_of"))
    classes = assign_emission_class(d.select("sim_id", "vehicle_id"), scenarios, seed)
    return d.join(classes, ["sim_id", "vehicle_id"], "left").select("sim_id", "vehicle_id", "depart", "route_of", "eclass")


def retime_departures(through_box: DataFrame, routes: DataFrame, shortfall: DataFrame, seed: int = 0) -> DataFrame:
    """Move departures of vehicles passing the box into the measured 10-minute buckets.

    Vehicles passing the box are numbered by departure; the measured counts
    per bucket, accumulated, say which bucket the r-th vehicle belongs to.
    The vehicle then departs at a hashed offset inside that bucket.  Vehicles
    beyond the measured total keep their departure.  A scenario's bucket list
    has ceil(timesteps / 600) entries and travels with each vehicle row.
    """
    v = through_box.select("sim_id", "vehicle_id").join(routes.select("sim_id", "vehicle_id", "depart"),
                                                         ["sim_id", "vehicle_id"], "inner")
    v = running_totals(v, ["sim_id"], ["depart", "vehicle_id"], F.lit(1).cast("long"), "_r").withColumn("_r", F.col("_r") - 1)
    wc = Window.partitionBy("sim_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = shortfall.select("sim_id", "bucket", F.sum("measured").over(wc).alias("hi"))
    lists = cum.groupBy("sim_id").agg(F.array_sort(F.collect_list(F.struct("hi", "bucket"))).alias("_cum"))
    v = join_checked(v, lists, "sim_id", "left")
    hit = F.filter(F.col("_cum"), lambda c: c["hi"] > F.col("_r"))
    bucket = F.when(F.size(hit) > 0, hit.getItem(0)["bucket"])
    u = uniform01(seed, F.col("sim_id"), F.col("vehicle_id"), F.lit("retime"))
    new = bucket * BUCKET_S + F.floor(u * BUCKET_S)
    return v.select(
        "sim_id", "vehicle_id", "depart", bucket.alias("bucket"),
        F.coalesce(new.cast("double"), F.col("depart")).alias("new_depart"),
    )
