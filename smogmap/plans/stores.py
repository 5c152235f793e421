"""Result stores keyed by scenario, with an append-only commit log.

Each store is a Parquet table partitioned by ``sim_id`` whose rows carry the
``created_at`` of the run that wrote them.  A scenario's rows become visible
only once a commit record (sim_id, created_at, action='add') is appended to
the store's log, after its data has been written.  Consequences:

* a rerun computes only scenarios without a visible commit;
* a run stopped half-way leaves no visible partial scenario, and its rerun
  replaces the half-written partitions by dynamic partition overwrite;
* purging appends action='purge' records, from which on the scenario is
  invisible, and then replaces its partition by one empty row, so that none
  of its results is left in the files.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogmap.operators.common import join_checked
from smogmap.operators.features import FEATURE_COLUMNS, FILLED_TARGETS
from smogmap.session import work_dir, written
from smogmap.sources.store import read_or_empty

_SUMS = "minute bigint, lat_cell bigint, lng_cell bigint, co2 double, co double, nox double, pmx double, fuel double"
STORES = {
    "grid": _SUMS,
    "density": "lat_cell bigint, lng_cell bigint, samples bigint",
    "caqi": f"{_SUMS}, nox_index double, pm_index double, co_index double, caqi double",
    "features": ", ".join(["box_id bigint, ts timestamp_ntz", *(f"{c} double" for c in FEATURE_COLUMNS),
                           *(f"filled_{t} boolean" for t in FILLED_TARGETS)]),
}

_LOG_SCHEMA = T.StructType([
    T.StructField("sim_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("action", T.StringType()),
])


class ScenarioStores:
    """The grid, density, index and feature stores below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def data_path(self, store: str) -> str:
        return f"{self.root}/{store}"

    def log_path(self, store: str) -> str:
        return f"{self.root}/_log/{store}"

    def log(self, store: str) -> DataFrame:
        return read_or_empty(self.spark, self.log_path(store), _LOG_SCHEMA)

    def visible(self, store: str) -> DataFrame:
        """(sim_id, created_at) of scenarios whose latest log record is an 'add'."""
        w = Window.partitionBy("sim_id")
        lg = self.log(store)
        latest = lg.withColumn("_last", F.max("created_at").over(w)).filter(F.col("created_at") == F.col("_last"))
        adds = latest.groupBy("sim_id", "created_at").agg(F.min("action").alias("_a"), F.max("action").alias("_b"))
        return adds.filter((F.col("_a") == "add") & (F.col("_b") == "add")).select("sim_id", "created_at")

    def read(self, store: str) -> DataFrame:
        """Visible rows of a store; none before its first write.

        A partition emptied by a purge or a refresh holds one row without values.
        """
        schema = T.StructType.fromDDL(f"{STORES[store]}, created_at timestamp_ntz, sim_id string")
        rows = read_or_empty(self.spark, self.data_path(store), schema)
        rows = rows.filter(F.col(schema.names[0]).isNotNull())
        return join_checked(rows, self.visible(store), ["sim_id", "created_at"], "left_semi")

    def write(self, store: str, rows: DataFrame, created_at: dt.datetime) -> None:
        """Write rows (with sim_id) under created_at, replacing those scenarios' partitions."""
        columns = T.StructType.fromDDL(STORES[store]).names
        (
            rows.select(*columns, F.lit(created_at).cast("timestamp_ntz").alias("created_at"), "sim_id")
            .hint("rebalance", "sim_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sim_id")
            .parquet(self.data_path(store))
        )

    def purge(self, sim_ids: DataFrame, created_at: dt.datetime) -> DataFrame:
        """Remove the listed scenarios from every store; returns the rows each held before."""
        listed = written(sim_ids.select("sim_id").filter("sim_id is not null").distinct())
        reports = []
        for store, schema in STORES.items():
            held = join_checked(self.read(store), listed, "sim_id", "left_semi").groupBy("sim_id").agg(
                F.count(F.lit(1)).alias("n"))
            report = written(listed.join(held, "sim_id", "left").select(
                "sim_id", F.lit(store).alias("store"), F.coalesce("n", F.lit(0)).cast("long").alias("rows_removed")))
            self.commit(store, listed, created_at, action="purge")
            # A scenario whose write never ended has rows too, though none is visible.
            there = read_or_empty(self.spark, self.data_path(store), T.StructType.fromDDL("sim_id string")).distinct()
            empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(schema).fields]
            self.write(store, listed.join(written(there), "sim_id", "left_semi").select(*empty, "sim_id"), created_at)
            reports.append(report)
        return reduce(DataFrame.unionAll, reports)

    def commit(self, store: str, sim_ids: DataFrame, created_at: dt.datetime, action: str = "add") -> None:
        """Append commit records for the given scenarios (a DataFrame with sim_id)."""
        (
            sim_ids.select("sim_id").distinct()
            .select("sim_id", F.lit(created_at).cast("timestamp_ntz").alias("created_at"), F.lit(action).alias("action"))
            .coalesce(1)
            .write.mode("append")
            .parquet(self.log_path(store))
        )


def now() -> dt.datetime:
    """Run timestamp (UTC wall clock, microsecond precision)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def new_root(spark: SparkSession) -> str:
    """A folder for stores that belong to one run."""
    return f"{work_dir(spark)}/smogmap/runs/{uuid.uuid4().hex}"


def store_root(base: str) -> str:
    return os.path.join(base, "scenario_stores")
