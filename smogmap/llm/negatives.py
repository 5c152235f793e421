"""Hard negatives of anchor vectors, by exact integer scores from subset-sum tables.

Whole components are stored as bit planes: one byte holds one bit of eight
neighbouring components.  For every group of eight components an anchor has a
table of its 256 subset sums, so a score is one lookup per byte, and the planes
are added up by doubling.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import numbered, saved
from smogmap.llm.ranking import Best, in_blocks, merged, padded, with_vectors

ANCHORS_PER_TABLE = 256
ROWS_PER_LOOKUP = 1024
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def bit_planes(components: np.ndarray, planes: int) -> np.ndarray:
    """(row, plane, group) bytes of whole components in two's complement, sign plane first."""
    bits = components[:, None, :] >> np.arange(planes)[::-1, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The components behind ``bit_planes``, filled up with zeros to whole groups."""
    weights = 1 << np.arange(planes.shape[1], dtype=np.int64)[::-1]
    weights[0] *= -1
    return np.einsum("p,rpd->rd", weights, np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64))


def subset_sums(components: np.ndarray, kind: type) -> np.ndarray:
    """(group, byte, anchor): sum of the anchor's components whose bit is set in the byte."""
    groups = components.reshape(len(components), -1, 8).transpose(1, 2, 0).astype(kind)
    sums = np.zeros((len(groups), 256, len(components)), kind)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(row, anchor) inner products by table lookups."""
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    for plane in range(planes.shape[1]):
        total <<= 1
        for group, table in enumerate(sums):
            total += table[planes[:, plane, group]]
        if plane == 0:
            np.negative(total, total)
    return total


def parts_of(found: int, size: int):
    return (slice(i, i + size) for i in range(0, found, size))


def best_in_windows(rows: DataFrame, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, same: bool, k: int,
                    planes: int, kind: type) -> DataFrame:
    """(slot, score, id, rank): the best ``k`` rows of each anchor's score windows.

    ``low`` and ``high`` are (anchor, window) bounds, both included; slot is
    the position in them.  Only rows of the anchor's own label count, or only
    those of other labels.
    """
    windows = low.shape[1]
    labels, own = anchors["label"].to_numpy(), anchors["row"].to_numpy()
    packed = np.frombuffer(b"".join(anchors["planes"]), np.uint8).reshape(len(anchors), planes, -1)

    def search(batches):
        components = from_planes(packed)
        best = Best(low.size, k, LOWEST)
        bars = best.bar.reshape(low.shape)
        for batch in batches:
            data = np.frombuffer(b"".join(batch["planes"]), np.uint8).reshape(len(batch), planes, -1)
            label, row, ids = (batch[c].to_numpy() for c in ("label", "row", "id"))
            if same:
                sets = [(np.flatnonzero(label == x), np.flatnonzero(labels == x)) for x in np.intersect1d(label, labels)]
            else:
                sets = [(np.arange(len(label)), np.arange(len(labels)))]
            for among, wanted in sets:
                for part in parts_of(len(wanted), ANCHORS_PER_TABLE):
                    a = wanted[part]
                    sums = subset_sums(components[a], kind)
                    for some in parts_of(len(among), ROWS_PER_LOOKUP):
                        r = among[some]
                        s = scores(sums, data[r])
                        least = np.maximum(low[a], bars[a])
                        i, j = np.nonzero((s >= least.min(1)) & (s <= high[a].max(1)))
                        fits = (row[r[i]] != own[a[j]]) & ((label[r[i]] == labels[a[j]]) == same)
                        i, j = i[fits], j[fits]
                        s = s[i, j].astype(np.int64)
                        n, w = np.nonzero((s[:, None] >= least[j]) & (s[:, None] <= high[a[j]]))
                        best.add(a[j[n]] * windows + w, s[n], ids[r[i[n]]])
        yield best.frame()

    return merged(rows.mapInPandas(search, "slot long, score long, id long"), k)


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", scale: int = 256, positives: int = 5,
                   negatives: int = 5, least_percent: int = 80, block: int = 50_000) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its closest rows of the same label.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Components are floor(scale * x); a negative scores
    from ``least_percent`` of the positive's score up to that score.  Ids are
    whole numbers.  Rows with a null id, label or vector, or a null or
    non-finite component, take no part; shorter vectors count as filled up
    with zeros.  Equal scores go by smaller id, repeated rows stay separate
    rows, and other columns are ignored.  Without anchors or rows the result
    is empty.  Components too large for 64-bit scores are an error.

    All rows are read once for each ``block`` of anchors, twice over: first
    for the positives, then for the negatives below them.
    """
    usable = with_vectors(rows, id_col, vector_col).filter(F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), is_anchor.alias("anchor"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    size, low, high = usable.agg(F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    groups = max(1, -(-(size or 0) // 8))
    planes = max((low or 0).bit_length(), (high or 0).bit_length()) + 1
    bits = 2 * planes + (8 * groups).bit_length()
    if bits > 63:
        raise ValueError(f"components from {low} to {high} are too large for 64-bit scores")

    def pack(batches):
        for batch in batches:
            v = np.array(batch.pop("v").to_list(), np.int64).reshape(len(batch), -1)
            yield batch.assign(planes=[p.tobytes() for p in bit_planes(v, planes)])

    packed = numbered(spark, usable.withColumn("v", padded(F.col("v"), 8 * groups, "long")).mapInPandas(
        pack, "id long, label long, anchor boolean, planes binary"), "row")
    kind = np.int32 if bits < 32 else np.int64
    found = []
    for anchors in in_blocks(packed.filter("anchor"), "row", block):
        everything = np.full((len(anchors), 1), LOWEST), np.full((len(anchors), 1), HIGHEST)
        near = saved(spark, best_in_windows(packed, anchors, *everything, True, positives, planes, kind), "positives")
        own = near.toPandas()
        low, high = np.full((2, len(anchors), positives), HIGHEST)
        high[:] = LOWEST
        at = own["slot"].to_numpy(), own["rank"].to_numpy() - 1
        high[at] = own["score"]
        low[at] = -(-least_percent * own["score"] // 100)
        names = spark.createDataFrame(pd.DataFrame({"anchor": np.arange(len(anchors)), "anchor_id": anchors["id"]}))
        pairs = near.join(names, near["slot"] == names["anchor"]).select(
            "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
            (F.col("slot") * positives + F.col("rank") - 1).alias("slot"))
        hard = best_in_windows(packed, anchors, low, high, False, negatives, planes, kind)
        found.append(saved(spark, pairs.join(hard, "slot").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives"))
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    return reduce(DataFrame.unionAll, found)


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, after every seventh row moved to the next of ten labels."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(spark, rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
