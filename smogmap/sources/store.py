"""Partitioned tables that come out the same in whatever order their sources are loaded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogmap.session import written


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table with its declared schema; no rows before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class PartStore:
    """A Parquet table partitioned by ``part`` that keeps each key's newest version.

    ``key`` columns decide the partition (a date its day, a sensor and month
    its month); ``version`` columns tell which rows of a key are newer.  Every
    row names the ``source`` it came from: loading a source again replaces its
    rows, and other sources' rows of the same version stay.  Without a source
    column all rows stay and ``combine`` reduces old and new ones together.
    Key, version, source and partition columns are never null.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, part: str, key: list[str],
                 version: list[str] | None = None, combine: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.path, self.part, self.key = spark, path.rstrip("/"), part, key
        self.version, self.combine = version or [], combine
        self.schema = T.StructType.fromDDL(schema)

    def rows(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema)

    def merge(self, new: DataFrame) -> DataFrame:
        """Bring the partitions of the new rows up to date; returns the values of those written.

        Only these partitions are read.  Those whose stored versions are all
        newer stay untouched.
        """
        new = new.select(*self.schema.names)
        keyed = [*self.key, *self.version]
        source = ["source"] if "source" in self.schema.names else []
        loaded = written(new.select(*dict.fromkeys([self.part, *keyed, *source])).distinct())
        first, last = loaded.agg(F.min(self.part), F.max(self.part)).first()
        if first is None:
            return loaded.select(self.part)
        old = self.rows().filter(F.col(self.part).between(first, last))
        old = old.join(loaded.select(self.part).distinct(), self.part, "left_semi")
        if source:
            old = old.join(loaded, keyed + source, "left_anti")
        rows = old.unionByName(new)
        if self.version:
            known = old.select(*keyed).unionByName(loaded.select(*keyed))
            newest = written(known.groupBy(*self.key).agg(F.max(F.struct(*self.version)).alias("v"))
                             .select(*self.key, "v.*"))
            rows = rows.join(newest, keyed, "left_semi")
            loaded = loaded.join(newest, keyed, "left_semi")
        changed = written(loaded.select(self.part).distinct())
        rows = rows.join(changed, self.part, "left_semi")
        if self.combine:
            rows = self.combine(rows)
        (
            # Spark splits large partitions over several tasks and joins small ones.
            rows.select(*self.schema.names).hint("rebalance", self.part)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.part)
            .parquet(self.path)
        )
        return changed
