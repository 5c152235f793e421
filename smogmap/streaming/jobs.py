"""Streaming ingestion of passages, air documents and emission output.

Every job reads its feed with ``readStream`` and merges each micro-batch into
its store in ``foreachBatch``.  Rows name the batch they came in, so a
replayed batch replaces itself, and newer versions replace older ones whatever
the order they land in.  The stream checkpoint makes a restart resume at the
first unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.operators import emissions as em
from smogmap.operators import traffic as tr
from smogmap.schemas import AIR_FEED, EMISSION_STEPS, PASSAGES
from smogmap.session import dataset_dir, written
from smogmap.sources import air_feed as air_src
from smogmap.sources import emissions as em_src
from smogmap.sources import passages as pas
from smogmap.sources.store import read_or_empty
from smogmap.sources.tables import table_path


def _overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _run(spark: SparkSession, schema, source: str, checkpoint: str, apply, max_files: int | None) -> None:
    """Drain a file source: a folder of Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Spark streams from folders and patterns; this pattern also fits a single file.
    source = source.rstrip("/")
    source = f"{source[:-1]}[{source[-1]}]"
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- passages

class PassageStream:
    """Day store, quarantine and 10-minute counts kept current from landing passage batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        root = root.rstrip("/")
        self.days = pas.day_store(spark, f"{root}/days")
        self.counts = f"{root}/counts"
        self.checkpoint = f"{root}/_checkpoint"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changed = self.days.merge(pas.day_rows(batch, F.lit(f"batch {batch_id}")))
        counts = tr.traffic_counts(pas.read_days(self.days).join(changed, "measure_date", "left_semi"), "10 minutes")
        # A row without a box for each changed day, so that a day left without passages is replaced too.
        markers = changed.select(
            F.lit(None).cast("long").alias("box_id"), F.lit(None).cast("timestamp_ntz").alias("ts"),
            F.lit(0).cast("long").alias("vehicles"), "measure_date",
        )
        _overwrite(counts.withColumn("measure_date", F.to_date("ts")).unionByName(markers), self.counts, "measure_date")

    def run(self, source: str, max_files: int | None = None) -> None:
        _run(self.spark, PASSAGES, source, self.checkpoint, self.apply, max_files)

    def read_days(self) -> DataFrame:
        return pas.read_days(self.days)

    def read_counts(self) -> DataFrame:
        schema = "box_id bigint, ts timestamp_ntz, vehicles bigint, measure_date date"
        return read_or_empty(self.spark, self.counts, schema).filter(F.col("box_id").isNotNull()).drop("measure_date")

    def read_quarantine(self) -> DataFrame:
        return pas.read_quarantine(self.days)


def _passage_stream(spark: SparkSession, tables_dir: str) -> PassageStream:
    s = PassageStream(spark, dataset_dir(spark, tables_dir, "streams", "passages"))
    s.run(table_path(tables_dir, "passages"))
    return s


def stream_ingest_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the passage stream over the landed table and return the day store."""
    return _passage_stream(spark, tables_dir).read_days()


def stream_traffic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the passage stream over the landed table and return the 10-minute counts."""
    return _passage_stream(spark, tables_dir).read_counts()


# ---------------------------------------------------------------- air documents

class AirStream:
    """Readings store kept current from landing air-feed documents."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        root = root.rstrip("/")
        self.months = air_src.month_store(spark, f"{root}/months")
        self.checkpoint = f"{root}/_checkpoint"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.months.merge(written(air_src.month_rows(batch, F.lit(f"batch {batch_id}"))))

    def run(self, source: str, max_files: int | None = None) -> None:
        _run(self.spark, AIR_FEED, source, self.checkpoint, self.apply, max_files)

    def read(self) -> DataFrame:
        return air_src.read_months(self.months)


def stream_air_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the air-document stream over the landed feed and return the readings."""
    s = AirStream(spark, dataset_dir(spark, tables_dir, "streams", "air"))
    s.run(table_path(tables_dir, "air_feed"))
    return s.read()


# ---------------------------------------------------------------- emission output

RAW_SUMS = ["co2", "co", "nox", "pmx", "fuel"]
PARTIALS = """sim_id string, minute bigint, lat_cell bigint, lng_cell bigint, co2 double, co double, nox double, pmx double,
fuel double, batch_id bigint"""


class EmissionStream:
    """Minute-by-cell emission grid built from streaming simulator output.

    Each micro-batch stores its partial sums under its batch_id; the grid is
    the sum of all partials, so late or out-of-order steps count exactly once
    and no unbounded streaming state is kept.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partials = f"{self.root}/partials"
        self.checkpoint = f"{self.root}/_checkpoint"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        samples = em_src.emission_samples(batch, ["sim_id", "time_s", "lat", "lng", *RAW_SUMS])
        s = em.with_cells(samples, 3).withColumn("minute", F.floor(F.col("time_s") / 60).cast("long"))
        partial = s.groupBy(*em.GRID_KEYS).agg(*[F.sum(c).alias(c) for c in RAW_SUMS])
        _overwrite(partial.withColumn("batch_id", F.lit(batch_id).cast("long")), self.partials, "batch_id")

    def run(self, source: str, max_files: int | None = None) -> None:
        _run(self.spark, EMISSION_STEPS, source, self.checkpoint, self.apply, max_files)

    def read(self) -> DataFrame:
        p = read_or_empty(self.spark, self.partials, PARTIALS)
        g = p.groupBy(*em.GRID_KEYS).agg(*[F.sum(c).alias(c) for c in RAW_SUMS])
        return g.select(*em.GRID_KEYS, *[(F.col(c) / 1000.0).alias(c) for c in em.POLLUTANTS], "fuel")


def stream_emission_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the emission stream over the landed output and return the grid."""
    s = EmissionStream(spark, dataset_dir(spark, tables_dir, "streams", "emissions"))
    s.run(table_path(tables_dir, "emission_steps"))
    return s.read()
