"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "smogmap") -> SparkSession:
    """A local session with the settings the library assumes (UTC clock, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting names a folder every executor can reach;
    stores, stream checkpoints and lineage cuts live below it, so a later
    application finds them again.  (Spark's own checkpoint folder is a
    per-application sub-folder of it.)  Only when the session names none (a
    local run) is a fresh folder created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    folder = tempfile.mkdtemp(prefix="smogmap-work-")
    if sc is not None:
        sc.setCheckpointDir(folder)
    return folder


def written(df: DataFrame) -> DataFrame:
    """``df`` written to a fresh folder below the work folder and read back.

    The planner then knows its true size, and nothing stays cached.
    """
    path = f"{work_dir(df.sparkSession)}/smogmap/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Version of the stored layouts and their semantics; a change gets new folders
# instead of reading stores written under other rules.
STORE_VERSION = "v2"


def dataset_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder below the work folder that belongs to one input data set."""
    place = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return "/".join([work_dir(spark), "smogmap", STORE_VERSION, tag, *parts])
