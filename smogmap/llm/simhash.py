"""SimHash near-duplicates found through unequal pigeonhole partitions of the bits."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import ascii_words, free_name, numbered_by_id, saved, whole_text
from smogmap.llm.components import components

BITS = 64


def fingerprint(text: str, width: int) -> int:
    """Signed 64-bit majority fingerprint of a text's word shingles; 0 without words."""
    words = ascii_words(text)
    if not words:
        return 0
    if len(words) < width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and the 64 x 64 counts of bits set together."""

    def partial(batches):
        total = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            raw = batch["fp"].to_numpy(dtype="<i8")
            bits = np.unpackbits(raw.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(raw)
        yield pd.DataFrame({"cell": range(BITS * BITS + 1), "n": np.append(total.ravel(), rows)})

    cells = prints.mapInPandas(partial, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        flat[cell] = n
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def correlated_groups(rows: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` near-equal groups, putting correlated bits together."""
    p = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    strength = np.abs(together / max(rows, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free = list(range(BITS))
    groups = []
    for part in range(parts):
        group = [free.pop(0)]
        while len(group) < BITS // parts + (part < BITS % parts):
            best = max(free, key=lambda b: strength[b, group].sum())
            free.remove(best)
            group.append(best)
        groups.append(group)
    return groups


def allocate(rows: int, together: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with the number of bits that may differ in each, at the least estimated work.

    With thresholds t_i over m groups that add up to max_distance - m + 1, any
    two fingerprints within ``max_distance`` agree up to t_i bits in some group
    i.  Work is the probes sent plus the expected candidates; a table over
    (groups done, thresholds spent) finds the cheapest split, and the cheapest
    number of groups wins.
    """
    p = np.diag(together) / max(rows, 1)
    best = None
    for parts in range(2, max_distance + 2):
        table = {0: (0.0, [])}
        for group in correlated_groups(rows, together, parts):
            differ = np.array([1.0])
            for q in 2 * p[group] * (1 - p[group]):
                differ = np.convolve(differ, [1 - q, q])
            after = {}
            for spent, (cost, chosen) in table.items():
                for t in range(-1, max_distance + 1):
                    probes = rows * sum(comb(len(group), k) for k in range(t + 1))
                    work = cost + probes + rows * rows * differ[:t + 1].sum() / 2
                    if spent + t not in after or work < after[spent + t][0]:
                        after[spent + t] = (work, chosen + [(group, t)])
            table = after
        found = table[max_distance - parts + 1]
        if best is None or found[0] < best[0]:
            best = found
    return [(group, t) for group, t in best[1] if t >= 0]


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs a < b of distinct fingerprints (column fp) differing in at most ``max_distance`` bits.

    The planner takes the probes for no larger than the fingerprints, of which
    each sends many, so the join asks for a merge instead of a broadcast.
    """
    rows, together = bit_counts(prints)
    index, probes = None, None
    for number, (group, t) in enumerate(allocate(rows, together, max_distance)):
        flips = [_signed(c) for k in range(t + 1) for c in combinations(group, k)]
        key = F.col("fp").bitwiseAND(F.lit(_signed(group)))
        held = prints.select(F.lit(number).alias("part"), key.alias("key"), F.col("fp").alias("b"))
        sent = prints.select("fp", key.alias("own"), F.explode(F.lit(flips).cast("array<bigint>")).alias("flip")).select(
            F.lit(number).alias("part"), F.col("own").bitwiseXOR(F.col("flip")).alias("key"), F.col("fp").alias("a"))
        index = held if index is None else index.union(held)
        probes = sent if probes is None else probes.union(sent)
    return probes.join(index.hint("merge"), ["part", "key"]).filter(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    ).select("a", "b").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 4, max_distance: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) per row: groups of texts linked by close fingerprints.

    ``component_id`` is the smallest id reachable over links.  Equal
    fingerprints are one node, so thousands of copies cost one comparison.
    A null text counts as empty; texts without words share fingerprint zero.
    Repeated rows and ids each keep their row; a group of null ids only has a
    null component.  An empty table gives an empty result.
    """
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    of_text = F.pandas_udf(prints, "long")
    rows = saved(spark, docs.select(F.col(id_col).alias("doc_id"), of_text(whole_text(text_col)).alias("fp")), "prints")
    distinct = saved(spark, rows.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct")
    groups = components(spark, close_pairs(distinct.select("fp"), max_distance))
    placed = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = saved(spark, placed.join(least, "component").select("fp", "component_id"), "labels")
    return rows.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(spark: SparkSession, docs: DataFrame, text_col: str = "text", width: int = 4,
                  max_distance: int = 4, id_col: str | None = None) -> DataFrame:
    """The documents with one row left of every near-duplicate group.

    With ``id_col``, a column of unique whole numbers, the smallest id stays
    and the documents need not be copied to number them.
    """
    row = free_name(docs, "_row")
    known = numbered_by_id(spark, docs, id_col, row)
    groups = near_duplicates(spark, known, row, text_col, width, max_distance)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(row))
    return known.join(first, row, "left_semi").drop(row)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles and four bits."""
    return near_duplicates(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
