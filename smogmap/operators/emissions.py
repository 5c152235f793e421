"""Emission grids, density maps and air-quality index views of simulator samples.

Samples are keyed by integer map cells (coordinates times 10^3 or 10^4,
rounded half to even), so every grouping and join is on exact integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogmap.functions.caqi import with_caqi
from smogmap.functions.geo import grid_cell, lonlat_to_network
from smogmap.operators.common import join_checked
from smogmap.sources.emissions import emission_samples

POLLUTANTS = ["co2", "co", "nox", "pmx"]
GRID_KEYS = ["sim_id", "minute", "lat_cell", "lng_cell"]
GRID_COLUMNS = GRID_KEYS + POLLUTANTS + ["fuel"]
INDEX_COLUMNS = ["nox_index", "pm_index", "co_index", "caqi"]


def _grid_sums():
    return [(F.sum(p) / 1000.0).alias(p) for p in POLLUTANTS] + [F.sum("fuel").alias("fuel")]


def with_cells(samples: DataFrame, decimals: int) -> DataFrame:
    return samples.withColumn("lat_cell", grid_cell(F.col("lat"), decimals)).withColumn(
        "lng_cell", grid_cell(F.col("lng"), decimals)
    )


def emission_grid(samples: DataFrame) -> DataFrame:
    """Sums per scenario, simulated minute and 1/1000-degree cell.

    The four pollutants are divided by 1000 after summing; fuel is the plain
    sum.  One shuffle, partially aggregated in each task.
    """
    s = with_cells(samples, 3).withColumn("minute", F.floor(F.col("time_s") / 60).cast("long"))
    return s.groupBy(*GRID_KEYS).agg(*_grid_sums())


def traffic_density(samples: DataFrame) -> DataFrame:
    """Samples (vehicle-seconds) per scenario and 1/10000-degree cell."""
    s = with_cells(samples, 4)
    return s.groupBy("sim_id", "lat_cell", "lng_cell").agg(F.count(F.lit(1)).alias("samples"))


def caqi_grid(grid: DataFrame) -> DataFrame:
    """Grid rows with the three sub-indices and the overall index (the largest)."""
    return with_caqi(grid).select(*GRID_COLUMNS, *INDEX_COLUMNS)


def scenario_box_cells(scenarios: DataFrame, boxes: DataFrame) -> DataFrame:
    """(sim_id, box_id, lat_cell, lng_cell): each scenario's box cell at 1/1000 degree."""
    b = boxes.select(
        "box_id", grid_cell(F.col("lat"), 3).alias("lat_cell"), grid_cell(F.col("lng"), 3).alias("lng_cell")
    )
    return scenarios.select("sim_id", "box_id").join(b, "box_id", "inner")


# More than half the diagonal of a 1/1000-degree cell, in metres.
CELL_REACH = 100.0
CELL_SUMS = ["sim_id", "time_s", "lat", "lng", "co", "nox", "pmx"]


def samples_near_boxes(steps: DataFrame, scenarios: DataFrame, boxes: DataFrame) -> DataFrame:
    """Samples that can lie in their scenario's box cell, chosen in metres before any is projected."""
    x, y = lonlat_to_network(F.col("lng_cell") / 1000.0, F.col("lat_cell") / 1000.0)
    centres = scenario_box_cells(scenarios, boxes).select("sim_id", x.alias("box_x"), y.alias("box_y"))
    return emission_samples(join_checked(steps, centres, "sim_id"), CELL_SUMS, lambda x, y: (
        F.abs(x - F.col("box_x")) <= CELL_REACH) & (F.abs(y - F.col("box_y")) <= CELL_REACH))


def box_emission_minutes(samples: DataFrame, scenarios: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per-minute co, nox and pmx (already divided by 1000) in each scenario's box cell.

    Samples are first reduced to the box cells by a broadcast semi-join on
    integer keys (one cell per scenario), so only those samples reach the
    aggregation; the result equals the box cell's rows of the full grid.
    """
    cells = scenario_box_cells(scenarios, boxes)
    s = with_cells(samples, 3)
    s = join_checked(s, cells, ["sim_id", "lat_cell", "lng_cell"], "inner")
    s = s.withColumn("minute", F.floor(F.col("time_s") / 60).cast("long"))
    return s.groupBy("sim_id", "box_id", "minute").agg(
        *[(F.sum(p) / 1000.0).alias(p) for p in ["co", "nox", "pmx"]]
    )


def scenarios_without_box_emissions(minutes: DataFrame, steps: DataFrame) -> DataFrame:
    """Simulated scenarios with no emission row in their box cell: an error list."""
    simulated = steps.select("sim_id").distinct()
    return simulated.join(minutes.select("sim_id").distinct(), "sim_id", "left_anti").select(
        "sim_id", F.lit("no emissions in the box cell").alias("error")
    )


def box_caqi_series(minutes: DataFrame) -> DataFrame:
    """Index series per scenario and minute in the box's cell."""
    return with_caqi(minutes).select("sim_id", "box_id", "minute", *INDEX_COLUMNS)


def top_caqi_cells(caqi: DataFrame, k: int = 10) -> DataFrame:
    """Each scenario's k cells with the largest peak index.

    The peak and its earliest minute come from one aggregation per cell; the
    rank filter below is planned with a partial per-task limit before the
    shuffle, so a scenario with many cells never sends them all to one task.
    """
    from pyspark.sql import Window

    per_cell = caqi.groupBy("sim_id", "lat_cell", "lng_cell").agg(
        F.max(F.struct(F.col("caqi"), (-F.col("minute")).alias("neg_minute"))).alias("p")
    ).select(
        "sim_id", "lat_cell", "lng_cell",
        F.col("p.caqi").alias("peak"), (-F.col("p.neg_minute")).alias("peak_minute"),
    )
    w = Window.partitionBy("sim_id").orderBy(F.col("peak").desc(), "lat_cell", "lng_cell")
    return (
        per_cell.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("sim_id", F.col("rank").cast("int"), "lat_cell", "lng_cell", "peak", "peak_minute")
    )


def caqi_summary(caqi: DataFrame) -> DataFrame:
    """Per scenario: cell-minutes, peak and mean index, and the shares above index 50 and 75."""
    return caqi.groupBy("sim_id").agg(
        F.count(F.lit(1)).alias("cell_minutes"),
        F.max("caqi").alias("peak"),
        F.avg("caqi").alias("mean"),
        F.avg((F.col("caqi") > 50).cast("double")).alias("share_above_50"),
        F.avg((F.col("caqi") > 75).cast("double")).alias("share_above_75"),
    )


def caqi_percentiles(caqi: DataFrame, ps=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the index over each scenario's cell-minutes.

    Mergeable quantile sketches are built per task and combined, with a rank
    error of about 1/accuracy of the rows.
    """
    q = caqi.groupBy("sim_id").agg(
        F.percentile_approx("caqi", list(ps), accuracy).alias("q")
    )
    return q.select(
        "sim_id",
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("q").alias("value"))),
    )


def distinct_vehicles_per_cell(samples: DataFrame) -> DataFrame:
    """Distinct vehicles per scenario and 1/10000-degree cell.

    A cell sees few vehicles, so listing each once takes far less memory than
    a sketch per cell, and the counts are exact.  A cell whose samples name no
    vehicle counts one.
    """
    cell = ["sim_id", "lat_cell", "lng_cell"]
    once = with_cells(samples, 4).select(*cell, "vehicle_id").distinct()
    return once.groupBy(*cell).agg(F.greatest(F.count("vehicle_id"), F.lit(1)).cast("long").alias("vehicles"))


def emission_moments(minutes: DataFrame) -> DataFrame:
    """Minute count, mean, sample variance and deviation of nox and pmx per scenario."""
    return minutes.groupBy("sim_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("nox").alias("nox_mean"), F.var_samp("nox").alias("nox_var"), F.stddev_samp("nox").alias("nox_std"),
        F.avg("pmx").alias("pmx_mean"), F.var_samp("pmx").alias("pmx_var"), F.stddev_samp("pmx").alias("pmx_std"),
    ).select(
        "sim_id", "n", "nox_mean",
        *[F.when(F.col("n") > 1, F.col(c)).alias(c) for c in ["nox_var", "nox_std"]],
        "pmx_mean",
        *[F.when(F.col("n") > 1, F.col(c)).alias(c) for c in ["pmx_var", "pmx_std"]],
    )


def emission_totals_by_class(samples: DataFrame) -> DataFrame:
    """Distinct vehicles, samples and plain sums per scenario and emission class."""
    return samples.groupBy("sim_id", "eclass").agg(
        F.countDistinct("vehicle_id").alias("vehicles"),
        F.count(F.lit(1)).alias("samples"),
        *[F.sum(c).alias(c) for c in ["co2", "co", "hc", "nox", "pmx", "fuel"]],
    )


def pending_scenarios(scenarios: DataFrame, steps: DataFrame) -> DataFrame:
    """Requested scenarios without simulator output yet."""
    simulated = steps.select("sim_id").distinct()
    return scenarios.join(simulated, "sim_id", "left_anti").select("sim_id", "box_id", "requested_at")
