"""Jobs over a folder of input tables: one function per query, each ``(spark, tables_dir)``.

Jobs that write a store keep it below the session's shared work folder
(``spark.checkpoint.dir``), in a sub-folder that belongs to the input folder,
and return the stored table read back.  Parameters that a job does not take
from its caller default to the whole span of the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.operators import air as air_ops
from smogmap.operators import emissions as em
from smogmap.operators import features as feat
from smogmap.operators import models
from smogmap.operators import network as net
from smogmap.operators import scenario as sc
from smogmap.operators import traffic as tr
from smogmap.plans.stores import ScenarioStores, now, store_root
from smogmap.session import dataset_dir, written
from smogmap.sources import air_feed as air_src
from smogmap.sources import emissions as em_src
from smogmap.sources import passages as pas
from smogmap.sources import weather as wx_src
from smogmap.sources.tables import Tables

# The calendar span the feeds are loaded for; reports over "all dates" use it.
SPAN_START = "2025-09-01"
SPAN_END = "2025-12-31"
DEFAULT_SEED = 20250901


def _stored(t: Tables) -> DataFrame:
    return pas.stored_passages(t.passages)


def _readings(t: Tables) -> DataFrame:
    return air_src.readings(t.air_feed)


def weather(t: Tables) -> DataFrame:
    """Hourly weather of every station."""
    return wx_src.weather_table(t.wx_temperature, t.wx_pressure, t.wx_wind)


def _samples(t: Tables, columns=None) -> DataFrame:
    return em_src.emission_samples(t.emission_steps, columns)


GRID_INPUT = ["sim_id", "time_s", "lat", "lng", "co2", "co", "nox", "pmx", "fuel"]
CELL_INPUT = ["sim_id", "lat", "lng"]


def box_minutes(t: Tables) -> DataFrame:
    """Emissions per minute in each scenario's box cell."""
    return em.box_emission_minutes(em.samples_near_boxes(t.emission_steps, t.scenarios, t.boxes), t.scenarios, t.boxes)


def _stored_for(t: Tables, first: str = "end_date", later_days: int = 0) -> DataFrame:
    """Stored passages from the scenarios' first to their last end date; other days are not read."""
    lo, hi = t.scenarios.agg(F.min(first), F.max(F.date_add("end_date", later_days))).first()
    return pas.stored_passages(t.passages, lo, hi)


def _demand(t: Tables) -> DataFrame:
    return tr.estimate_demand(t.scenarios, _stored_for(t))


# ---------------------------------------------------------------- passages

def ingest_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land passages into the day store (latest batch per day), bad rows quarantined with their reason."""
    store = pas.day_store(spark, dataset_dir(spark, tables_dir, "passages"))
    store.merge(pas.day_rows(Tables(spark, tables_dir).passages, F.lit("passages")))
    return pas.read_days(store)


def passage_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pas.passage_quarantine(Tables(spark, tables_dir).passages)


def traffic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.traffic_counts(_stored(Tables(spark, tables_dir)), "10 minutes")


def traffic_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.traffic_matrix(tr.traffic_counts(_stored(Tables(spark, tables_dir)), "10 minutes"))


def current_traffic(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Hourly counts of the latest stored day (or ``as_of``), with the one-day fallback."""
    t = Tables(spark, tables_dir)
    if as_of is None:
        as_of = t.passages.select("date").distinct().agg(F.max(F.col("date").try_cast("date"))).collect()[0][0]
    as_of = dt.date.fromisoformat(str(as_of))
    return tr.current_traffic(pas.stored_passages(t.passages, as_of - dt.timedelta(days=1), as_of), as_of)


def missing_traffic_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.day_status(Tables(spark, tables_dir).passages, SPAN_START, SPAN_END)


def box_outage_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tr.box_outage_days(t.passages, t.boxes)


def estimate_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _demand(Tables(spark, tables_dir))


def estimate_map_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tr.estimate_map_demand(t.scenarios, _stored_for(t))


def export_keyed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts per box as one JSON document per box, written and returned."""
    docs = tr.keyed_json(tr.traffic_counts(_stored(Tables(spark, tables_dir)), "1 hour"))
    path = dataset_dir(spark, tables_dir, "keyed_json")
    tr.write_keyed_json(docs, path)
    return spark.read.schema("box_id bigint, doc string").json(path)


# ---------------------------------------------------------------- air and weather

def ingest_air_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the feed into the month-partitioned readings store; quarantine bad documents."""
    t = Tables(spark, tables_dir)
    store = air_src.month_store(spark, dataset_dir(spark, tables_dir, "air_readings"))
    store.merge(written(air_src.month_rows(t.air_feed, F.lit("air_feed"))))
    air_src.unparsable_documents(t.air_feed).write.mode("overwrite").parquet(
        dataset_dir(spark, tables_dir, "air_quarantine")
    )
    return air_src.read_months(store)


def aligned_air_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return air_ops.aligned_readings(_readings(Tables(spark, tables_dir)))


def air_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """State of every sensor as of the last day with readings (or ``as_of``)."""
    t = Tables(spark, tables_dir)
    r = _readings(t)
    if as_of is None:
        as_of = r.agg(F.max(F.to_date("ts"))).collect()[0][0] or dt.date.fromisoformat(SPAN_END)
    return air_ops.air_snapshot(t.air_feed, r, as_of)


def air_readings_in_range(spark: SparkSession, tables_dir: str, start_date=SPAN_START, end_date=SPAN_END,
                          start_hour="0:00", end_hour="23:00") -> DataFrame:
    return air_ops.readings_in_range(_readings(Tables(spark, tables_dir)), start_date, end_date, start_hour, end_hour)


def missing_air_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return air_ops.month_status(Tables(spark, tables_dir).air_feed, SPAN_START, SPAN_END)


def interpolate_air_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return air_ops.interpolate_hourly(_readings(Tables(spark, tables_dir)))


def lag_pairs(spark: SparkSession, tables_dir: str, look_back: int = 1) -> DataFrame:
    return air_ops.lag_pairs(_readings(Tables(spark, tables_dir)), look_back)


def ingest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the three station products into the weather table, written and returned."""
    path = dataset_dir(spark, tables_dir, "weather")
    wx_src.write_weather(weather(Tables(spark, tables_dir)), path)
    return spark.read.parquet(path)


def _observations(t: Tables, **kw) -> DataFrame:
    return feat.hourly_observations(t.boxes, t.passages, _stored(t), _readings(t), weather(t), **kw)


def hourly_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _observations(Tables(spark, tables_dir))


# ---------------------------------------------------------------- emissions

def emission_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _samples(Tables(spark, tables_dir))


def emission_sample_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em_src.scenarios_without_samples(Tables(spark, tables_dir).emission_steps)


def emission_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.emission_grid(_samples(Tables(spark, tables_dir), GRID_INPUT))


def traffic_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.traffic_density(_samples(Tables(spark, tables_dir), CELL_INPUT))


def caqi_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.caqi_grid(em.emission_grid(_samples(Tables(spark, tables_dir), GRID_INPUT)))


def box_emission_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_minutes(Tables(spark, tables_dir))


def box_emission_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return em.scenarios_without_box_emissions(box_minutes(t), t.emission_steps)


def box_caqi_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.box_caqi_series(box_minutes(Tables(spark, tables_dir)))


def top_caqi_cells(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return em.top_caqi_cells(caqi_grid(spark, tables_dir), k)


def scenario_caqi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.caqi_summary(caqi_grid(spark, tables_dir))


def approx_caqi_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.caqi_percentiles(caqi_grid(spark, tables_dir))


def approx_distinct_vehicles_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.distinct_vehicles_per_cell(_samples(Tables(spark, tables_dir), CELL_INPUT + ["vehicle_id"]))


def emission_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.emission_moments(box_emission_minutes(spark, tables_dir))


def scenario_emission_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.emission_totals_by_class(_samples(Tables(spark, tables_dir)))


def pending_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return em.pending_scenarios(t.scenarios, t.emission_steps)


# ---------------------------------------------------------------- network and scenario preparation

def scenario_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sc.scenario_keys(t.scenarios, _demand(t))


def validate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return net.validate_zones(t.scenarios, t.boxes, t.zones)


def zone_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net.zone_edges(Tables(spark, tables_dir).zones)


def edge_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return net.edge_weights(t.scenarios, t.boxes, t.zones)


def route_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net.route_edges(Tables(spark, tables_dir).routes)


def routes_through_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return net.routes_through_box(t.routes, t.scenarios, t.boxes)


def lane_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net.lane_segments(Tables(spark, tables_dir).lanes)


def nearest_lane(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return net.nearest_lane(t.boxes, t.lanes)


def place_detectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector placement, also written as simulator detector definitions (XML)."""
    from smogmap.plans.export import write_detectors

    t = Tables(spark, tables_dir)
    det = net.place_detectors(t.boxes, t.lanes)
    write_detectors(det, dataset_dir(spark, tables_dir, "detectors_xml"))
    return det


def detector_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sc.detector_counts(t.scenarios, t.emission_steps, t.detector_log)


def detected_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.detected_vehicles(Tables(spark, tables_dir).detector_log)


def _shortfall(t: Tables) -> DataFrame:
    return sc.count_shortfall(t.scenarios, _stored_for(t), t.emission_steps, t.detector_log)


def count_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _shortfall(Tables(spark, tables_dir))


def simulation_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.calibration(_shortfall(Tables(spark, tables_dir)))


def scenario_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulated against measured vehicles for every hour of a scenario on each observed day."""
    t = Tables(spark, tables_dir)
    days = written(t.passages.select("date").distinct()).select(F.col("date").try_cast("date").alias("day")).distinct()
    longest = t.scenarios.agg(F.max("timesteps")).first()[0] or 0
    stored = _stored_for(t, "start_date", 1 + longest // 86400)
    return sc.hourly_comparison(t.scenarios, stored, days, t.emission_steps, t.detector_log)


def assign_emission_class(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sc.assign_emission_class(t.routes, t.scenarios, seed)


def generate_trips(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    t = Tables(spark, tables_dir)
    weights = net.edge_weights(t.scenarios, t.boxes, t.zones)
    return sc.generate_trips(t.scenarios, _demand(t), weights, seed)


def top_up_vehicles(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sc.top_up_vehicles(_shortfall(t), t.detector_log, t.routes, t.scenarios, seed)


def retime_departures(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    t = Tables(spark, tables_dir)
    through = net.routes_through_box(t.routes, t.scenarios, t.boxes)
    return sc.retime_departures(through, t.routes, _shortfall(t), seed)


def prepare_scenario(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    from smogmap.plans.prepare import prepare_scenarios

    return prepare_scenarios(Tables(spark, tables_dir), seed).typed_trips


def export_scenario_files(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    from smogmap.plans.export import export_scenario_files as export
    from smogmap.plans.prepare import prepare_scenarios

    prepared = prepare_scenarios(Tables(spark, tables_dir), seed)
    return export(prepared, dataset_dir(spark, tables_dir, "scenario_files"))


# ---------------------------------------------------------------- stores

def _stores(spark: SparkSession, tables_dir: str) -> ScenarioStores:
    return ScenarioStores(spark, store_root(dataset_dir(spark, tables_dir)))


def scenario_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and store grid, density and index of simulated scenarios not stored yet."""
    t = Tables(spark, tables_dir)
    stores = _stores(spark, tables_dir)
    fill_scenario_stores(t, stores)
    return store_summary(t, stores)


def fill_scenario_stores(t: Tables, stores: ScenarioStores) -> None:
    """Write the missing scenarios to the three emission stores, then commit them."""
    simulated = sc.simulated(t.emission_steps)
    done = None
    for s in ("grid", "density", "caqi"):
        v = stores.visible(s).select("sim_id")
        done = v if done is None else done.join(v, "sim_id", "inner")
    todo = simulated.join(done, "sim_id", "left_anti").persist()
    if todo.limit(1).count() == 0:
        todo.unpersist()
        return
    created = now()
    steps = t.emission_steps.join(todo, "sim_id", "left_semi")
    grid = em.emission_grid(em_src.emission_samples(steps, GRID_INPUT)).persist()
    stores.write("grid", grid, created)
    stores.write("density", em.traffic_density(em_src.emission_samples(steps, CELL_INPUT)), created)
    stores.write("caqi", em.caqi_grid(grid), created)
    for s in ("grid", "density", "caqi"):
        stores.commit(s, todo, created)
    grid.unpersist()
    todo.unpersist()


def store_summary(t: Tables, stores: ScenarioStores) -> DataFrame:
    simulated = sc.simulated(t.emission_steps).withColumn("simulated", F.lit(True))
    out = t.scenarios.select("sim_id").join(simulated, "sim_id", "left")
    for s, name in (("grid", "grid_rows"), ("density", "density_rows")):
        counts = stores.read(s).groupBy("sim_id").agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, "sim_id", "left")
    return out.select(
        "sim_id", F.coalesce("simulated", F.lit(False)).alias("simulated"),
        F.coalesce("grid_rows", F.lit(0)).cast("long").alias("grid_rows"),
        F.coalesce("density_rows", F.lit(0)).cast("long").alias("density_rows"),
    )


def purge_scenarios(spark: SparkSession, tables_dir: str, sim_ids: list | None = None) -> DataFrame:
    """Remove scenarios from all four stores; returns the rows each store held before.

    Without an explicit list every requested scenario is purged: the stores
    are filled first and then reset, so the report shows what each held.
    """
    stores = _stores(spark, tables_dir)
    if sim_ids is not None:
        return stores.purge(spark.createDataFrame([(s,) for s in sim_ids], "sim_id string"), now())
    t = Tables(spark, tables_dir)
    fill_scenario_stores(t, stores)
    feature_table(spark, tables_dir)
    return stores.purge(t.scenarios, now())


# ---------------------------------------------------------------- features and models

def _feature_inputs(t: Tables):
    """Observations and box-cell minutes of the requested scenarios.

    Observations are built only for the scenarios' boxes and within their
    overall date bounds, so the date filter reaches the passage scan.
    """
    bounds = t.scenarios.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    boxes = t.boxes.join(t.scenarios.select("box_id").distinct(), "box_id", "left_semi")
    obs_all = feat.hourly_observations(boxes, t.passages, pas.stored_passages(t.passages, bounds.lo, bounds.hi),
                                       _readings(t), weather(t), start_date=bounds.lo, end_date=bounds.hi)
    obs = written(feat.scenario_observations(obs_all, t.scenarios))
    return obs, box_minutes(t)


def oversample_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs, minutes = _feature_inputs(Tables(spark, tables_dir))
    return feat.oversample_hourly(minutes, obs)


def compute_features(t: Tables) -> DataFrame:
    obs, minutes = _feature_inputs(t)
    return feat.feature_table(obs, feat.oversample_hourly(minutes, obs))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of simulated scenarios, computed only for scenarios not stored yet."""
    t = Tables(spark, tables_dir)
    stores = _stores(spark, tables_dir)
    have = stores.visible("features").select("sim_id")
    todo = sc.simulated(t.emission_steps).join(have, "sim_id", "left_anti").persist()
    if todo.limit(1).count() > 0:
        created = now()
        scen = t.scenarios.join(todo, "sim_id", "left_semi")
        t2 = ScenarioSubset(t, scen)
        stores.write("features", compute_features(t2), created)
        stores.commit("features", todo, created)
    todo.unpersist()
    return stores.read("features").join(t.scenarios, "sim_id", "left_semi").select("sim_id", *feat.TABLE_COLUMNS)


class ScenarioSubset(Tables):
    """Tables with the scenarios restricted to a subset."""

    def __init__(self, base: Tables, scenarios: DataFrame):
        super().__init__(base.spark, base.dir)
        self._scen = scenarios

    def __getattr__(self, name):
        if name == "scenarios":
            return self._scen
        return super().__getattr__(name)


def train_test_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feat.train_test_cut(feature_table(spark, tables_dir), t.scenarios)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    f = feature_table(spark, tables_dir)
    return feat.standardize_features(f, feat.train_test_cut(f, t.scenarios))


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feat.minmax_scale(feature_table(spark, tables_dir), t.scenarios)


def linear_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    f = feature_table(spark, tables_dir)
    return models.linear_prediction(f, feat.train_test_cut(f, t.scenarios), t.scenarios)


def mlp_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    f = feature_table(spark, tables_dir)
    return models.mlp_prediction(f, feat.train_test_cut(f, t.scenarios), t.scenarios)


def sequence_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.sequence_forecast(models.sequence_fits(feature_table(spark, tables_dir), t.scenarios))


def sequence_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.sequence_errors(models.sequence_fits(feature_table(spark, tables_dir), t.scenarios))


def prediction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test errors of every requested prediction, stored together with the scenarios' traffic density."""
    t = Tables(spark, tables_dir)
    f = feature_table(spark, tables_dir)
    cut = feat.train_test_cut(f, t.scenarios)
    report = written(models.prediction_report(
        t.scenarios, f,
        models.linear_prediction(f, cut, t.scenarios),
        models.mlp_prediction(f, cut, t.scenarios),
        models.sequence_forecast(models.sequence_fits(f, t.scenarios)),
    ))
    folder = dataset_dir(spark, tables_dir, "prediction_report")
    report.write.mode("overwrite").parquet(f"{folder}/report")
    report_density(spark, tables_dir).write.mode("overwrite").parquet(f"{folder}/density")
    return report


def report_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic-density map that goes with each reported scenario; rejected ones have none."""
    t = Tables(spark, tables_dir)
    reported = t.scenarios.filter(F.col("model").isin(list(models.SUPPORTED_MODELS)))
    return em.traffic_density(_samples(t, CELL_INPUT)).join(reported, "sim_id", "left_semi")
