"""Features as known at request time, and their refresh after late data."""

import datetime as dt

from pyspark.sql import functions as F

from smogmap.operators import features as feat
from smogmap.plans import jobs
from smogmap.plans.refresh import changes, refresh, store_known_features
from smogmap.plans.stores import ScenarioStores
from smogmap.sources.tables import Tables


class Known(Tables):
    """Tables as one scenario saw them: only what was fetched up to its request."""

    def __getattr__(self, name):
        rows = super().__getattr__(name)
        if name == "scenarios":
            return rows.filter(F.col("sim_id") == self.asked.sim_id)
        return rows.filter(F.col("fetched_at") <= F.lit(self.asked.requested_at)) if name in ("passages", "air_feed") else rows


def test_refresh_brings_known_features_up_to_date(spark, sf0001, scratch):
    t, stores = Tables(spark, sf0001), ScenarioStores(spark, scratch)
    store_known_features(t, stores)
    columns = ["sim_id", *feat.TABLE_COLUMNS]
    before = stores.read("features").select(*columns).toPandas()
    asked = t.scenarios.join(t.emission_steps.select("sim_id").distinct(), "sim_id", "left_semi").collect()
    assert asked
    for scenario in asked[:2]:
        known = Known(spark, sf0001)
        known.asked = scenario
        wanted = jobs.compute_features(known).select(*columns)
        held = stores.read("features").select(*columns).filter(F.col("sim_id") == scenario.sim_id)
        assert [r.rows_changed for r in changes(held, wanted).collect()] in ([0], [])
    report = {r.sim_id: r for r in refresh(t, stores).collect()}
    assert report.keys() == {s.sim_id for s in asked}
    assert {s: r.rows_before for s, r in report.items() if r.rows_before} == before.groupby("sim_id").size().to_dict()
    now = stores.read("features").select(*columns)
    assert changes(now, jobs.compute_features(t).select(*columns)).filter("rows_changed > 0").count() == 0
    again = refresh(t, stores).collect()
    assert all(r.rows_changed == 0 and r.rows_before == r.rows_after == report[r.sim_id].rows_after for r in again)


def test_changed_hours_are_counted(spark):
    rows = [("a", 1, dt.datetime(2025, 9, 1, h), v, False) for h, v in enumerate([1.0, 2.0, None, 4.0])]
    schema = "sim_id string, box_id long, ts timestamp_ntz, x double, filled boolean"
    old = spark.createDataFrame(rows, schema)
    new = spark.createDataFrame([rows[0], ("a", 1, rows[1][2], 2.0 + 1e-12, False), ("a", 1, rows[2][2], 3.0, False),
                                 ("b", 1, rows[0][2], 1.0, False)], schema)
    assert sorted(map(tuple, changes(old, new).collect())) == [("a", 4, 3, 2), ("b", 0, 1, 1)]
