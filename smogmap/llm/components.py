"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import saved


def _towards_minimum(pairs: DataFrame, keep: str) -> tuple[DataFrame, DataFrame]:
    """Neighbours moved to the smallest node around each a, and that node for each a."""
    low = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.join(low, "a").filter(keep).select(F.col("b").alias("a"), F.col("m").alias("b")), low


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (long columns a and b).

    The component is its smallest node.  Each pass links larger neighbours,
    then smaller ones, to the smallest neighbour, so the number of passes grows
    with the logarithm of the longest chain.  No component is gathered.
    """
    current = saved(spark, edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = current.union(current.select("b", "a"))
        large, _ = _towards_minimum(both, "b > a")
        large = saved(spark, large.filter("a <> b").distinct(), "large")
        small, low = _towards_minimum(large, "b <> m")
        current = saved(spark, small.union(low).filter("a <> b").distinct(), "small")
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
