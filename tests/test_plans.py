"""Physical plans: no all-pairs joins, no row-at-a-time Python, no single-task windows."""

import os

import pytest
from pyspark.sql import functions as F

from smogmap.plans import jobs
from smogmap.streaming import jobs as stream_jobs

QUERIES = [
    "ingest_air_feed", "aligned_air_readings", "air_snapshot", "air_readings_in_range", "missing_air_months",
    "interpolate_air_hourly", "ingest_weather", "hourly_observations", "lag_pairs", "emission_samples",
    "emission_grid", "traffic_density", "caqi_grid", "box_emission_minutes", "box_caqi_series", "top_caqi_cells",
    "approx_caqi_percentiles", "approx_distinct_vehicles_per_cell", "scenario_keys", "validate_zones",
    "zone_edges", "edge_weights", "route_edges", "routes_through_box", "lane_segments", "nearest_lane",
    "place_detectors", "pending_scenarios", "oversample_hourly", "feature_table", "train_test_cut",
    "standardize_features", "minmax_scale", "linear_prediction", "mlp_prediction", "sequence_forecast",
    "prediction_report", "emission_moments", "detector_counts", "detected_vehicles", "count_shortfall",
    "simulation_calibration", "assign_emission_class", "generate_trips", "top_up_vehicles", "retime_departures",
    "prepare_scenario", "scenario_store", "scenario_emission_totals", "ingest_passages", "traffic_counts",
    "traffic_matrix", "current_traffic", "missing_traffic_days", "box_outage_days", "estimate_demand",
    "export_keyed_json", "passage_quarantine", "scenario_caqi_summary", "emission_sample_errors",
    "box_emission_errors", "sequence_forecast_errors", "report_density",
]
PYTHON_ALLOWED = {"linear_prediction", "mlp_prediction", "sequence_forecast", "prediction_report",
                  "sequence_forecast_errors"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan
    assert "SinglePartition" not in plan, "a window or aggregate runs in one task"


def test_grid_scan_reads_only_needed_columns(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(jobs.emission_grid(spark, sf0001))
    scan = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "CO2:double" in scan and "fuel:double" in scan and "x:double" in scan
    vehicle = scan[scan.index("vehicle:"):]
    assert "eclass" not in vehicle and "speed" not in vehicle and "HC:" not in vehicle and "<id:" not in vehicle


def test_day_range_reaches_the_scan(spark, sf0001):
    from smogmap.operators import traffic as tr
    from smogmap.sources import passages as pas
    from smogmap.sources.tables import Tables

    t = Tables(spark, sf0001)
    plan = _plan(tr.traffic_counts(pas.stored_passages(t.passages, "2025-10-01", "2025-10-07")))
    assert "GreaterThanOrEqual(date,2025-10-01)" in plan and "LessThanOrEqual(date,2025-10-07)" in plan


def test_day_store_range_prunes_partitions(spark, sf0001, scratch):
    from smogmap.sources import passages as pas
    from smogmap.sources.tables import Tables

    raw = Tables(spark, sf0001).passages
    store = pas.day_store(spark, f"{scratch}/days")
    store.merge(pas.day_rows(raw, F.lit("feed")))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(pas.read_days(store, "2025-10-01", "2025-10-07"))
    filters = plan[plan.index("PartitionFilters: "):].split("], ")[0]
    assert "measure_date" in filters and "2025-10-01" in filters and "2025-10-07" in filters


@pytest.mark.parametrize("name", ["estimate_map_demand", "scenario_comparison"])
def test_passage_times_are_parsed_once(spark, sf0001, name):
    assert "hour(" not in _plan(getattr(jobs, name)(spark, sf0001))


@pytest.mark.parametrize("name", ["traffic_matrix", "hourly_observations"])
def test_filled_grids_are_merged_in_tasks_of_a_fixed_size(spark, sf0001, name):
    assert "REPARTITION_BY_NUM" in _plan(getattr(jobs, name)(spark, sf0001))


def test_features_build_their_observations_once(spark, sf0001):
    from smogmap.sources.tables import Tables

    observations, _ = jobs._feature_inputs(Tables(spark, sf0001))
    assert "Exchange" not in _plan(observations)
