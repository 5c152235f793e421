"""Scenario stores: compute only what is missing, never twice, purge cleanly."""

from pyspark.sql import functions as F

from smogmap.plans import jobs
from smogmap.plans.stores import ScenarioStores, now
from smogmap.sources.tables import Tables


def test_store_fill_is_idempotent_and_purge_is_selective(spark, sf001, scratch):
    t = Tables(spark, sf001)
    stores = ScenarioStores(spark, scratch)
    jobs.fill_scenario_stores(t, stores)
    first = {r.sim_id: r for r in jobs.store_summary(t, stores).collect()}
    jobs.fill_scenario_stores(t, stores)
    second = {r.sim_id: r for r in jobs.store_summary(t, stores).collect()}
    assert first == second
    simulated = sorted(s for s, r in first.items() if r.simulated)
    assert all(first[s].grid_rows > 0 and first[s].density_rows > 0 for s in simulated)
    assert all(r.grid_rows == 0 for r in first.values() if not r.simulated)
    log = stores.log("grid").groupBy("sim_id").count().collect()
    assert all(r["count"] == 1 for r in log)

    victim, keep = simulated[0], simulated[1:]
    report = {(r.sim_id, r.store): r.rows_removed for r in stores.purge(
        spark.createDataFrame([(victim,), (victim,), ("unknown",)], "sim_id string"), now()).collect()}
    assert report[(victim, "grid")] == first[victim].grid_rows
    assert report[("unknown", "grid")] == 0 and report[(victim, "features")] == 0
    after = {r.sim_id: r for r in jobs.store_summary(t, stores).collect()}
    assert after[victim].grid_rows == 0 and after[victim].density_rows == 0
    assert all(after[s] == first[s] for s in keep)
    caqi = stores.read("caqi")
    assert caqi.filter(F.col("sim_id") == victim).count() == 0

    jobs.fill_scenario_stores(t, stores)
    again = {r.sim_id: r for r in jobs.store_summary(t, stores).collect()}
    assert again == first


def test_purged_rows_leave_the_files_and_ids_stay_text(spark, scratch):
    stores, ids = ScenarioStores(spark, scratch), spark.createDataFrame([("007",), ("7",)], "sim_id string")
    assert stores.read("density").count() == 0
    created = now()
    stores.write("density", ids.selectExpr("sim_id", "1L lat_cell", "2L lng_cell", "3L samples"), created)
    stores.commit("density", ids, created)
    removed = stores.purge(ids.filter("sim_id = '007'").unionAll(ids.filter("sim_id = '007'")), now()).collect()
    assert sorted((r.sim_id, r.store, r.rows_removed) for r in removed) == [
        ("007", "caqi", 0), ("007", "density", 1), ("007", "features", 0), ("007", "grid", 0)]
    files = spark.read.schema("samples long, sim_id string").parquet(stores.data_path("density"))
    assert sorted(tuple(r) for r in files.collect() if r.samples) == [(3, "7")]
    assert [(r.sim_id, r.samples) for r in stores.read("density").collect()] == [("7", 3)]
