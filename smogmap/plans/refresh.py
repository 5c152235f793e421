"""Stored feature tables brought up to date after late passage batches and air documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.operators import features as feat
from smogmap.operators import scenario
from smogmap.plans import jobs
from smogmap.plans.stores import ScenarioStores, new_root, now
from smogmap.session import written
from smogmap.sources.tables import Tables

TOLERANCE = 1e-9


def store_known_features(t: Tables, stores: ScenarioStores) -> None:
    """Store the features of simulated scenarios not stored yet, from what was known when each was requested."""
    missing = scenario.simulated(t.emission_steps).join(stores.visible("features"), "sim_id", "left_anti")
    asked = written(t.scenarios.join(missing, "sim_id", "left_semi"))
    obs = written(feat.observations_as_known(t.boxes, t.passages, t.air_feed, jobs.weather(t), asked))
    minutes = jobs.box_minutes(jobs.ScenarioSubset(t, asked))
    known = feat.feature_table(obs, feat.oversample_hourly(minutes, obs))
    created = now()
    stores.write("features", known, created)
    stores.commit("features", asked, created)


def _differs(column: str, kind: str) -> Column:
    old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
    if kind != "double":
        return ~old.eqNullSafe(new)
    apart = F.abs(old - new) > TOLERANCE * F.greatest(F.abs(old), F.abs(new))
    return F.coalesce(apart, old.isNotNull() | new.isNotNull())


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per scenario the feature rows before and after, and how many hours differ between them.

    An hour differs when only one side has it or any column does; numbers
    may be apart by rounding.
    """
    keys = ["sim_id", "ts"]
    both = before.alias("old").join(after.alias("new"), keys, "full")
    differs = F.lit(False)
    for name, kind in before.dtypes:
        if name not in keys:
            differs = differs | _differs(name, kind)
    one = F.lit(1)
    return both.groupBy("sim_id").agg(
        F.count(F.when(F.col("old.box_id").isNotNull(), one)).alias("rows_before"),
        F.count(F.when(F.col("new.box_id").isNotNull(), one)).alias("rows_after"),
        F.count(F.when(differs, one)).alias("rows_changed"))


def refresh(t: Tables, stores: ScenarioStores) -> DataFrame:
    """Replace the stored features of scenarios whose inputs have changed; returns what changed.

    Features are computed anew for every simulated scenario and compared
    with the stored rows hour by hour; equal scenarios are not written.
    """
    simulated = written(t.scenarios.join(scenario.simulated(t.emission_steps), "sim_id", "left_semi"))
    columns = ["sim_id", *feat.TABLE_COLUMNS]
    after = written(jobs.compute_features(jobs.ScenarioSubset(t, simulated)).select(*columns))
    before = stores.read("features").select(*columns).join(simulated, "sim_id", "left_semi")
    found = written(changes(before, after))
    changed = found.filter("rows_changed > 0").select("sim_id")
    created = now()
    # A scenario left without rows gets an empty one, which replaces its partition.
    gone = found.filter("rows_changed > 0 and rows_after = 0").select("sim_id")
    stores.write("features", after.join(changed, "sim_id", "left_semi").unionByName(gone, allowMissingColumns=True), created)
    stores.commit("features", changed, created)
    zero = F.lit(0).cast("long")
    return simulated.select("sim_id").join(found, "sim_id", "left").select(
        "sim_id", *[F.coalesce(c, zero).alias(c) for c in ("rows_before", "rows_after", "rows_changed")])


def refresh_features(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store features as known at request time, then refresh them from the whole tables.

    ``root`` is a store kept from earlier runs; by default a new one shows
    all that has changed since the scenarios were requested.
    """
    t = Tables(spark, tables_dir)
    stores = ScenarioStores(spark, root or new_root(spark))
    store_known_features(t, stores)
    return refresh(t, stores)
