"""Vectors and short best lists shared by the searches over all rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a vector without null or non-finite components."""
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return rows.filter(F.col(id_col).isNotNull() & ~odd)


def padded(vector: Column, size: int, kind: str) -> Column:
    """The vector filled up with zeros to ``size`` components."""
    return F.slice(F.concat(vector.cast(f"array<{kind}>"), F.array_repeat(F.lit(0).cast(kind), size)), 1, size)


def in_blocks(queries: DataFrame, row: str, size: int):
    """The queries as data frames of about ``size`` rows, so that each can be sent to every task."""
    blocks = -(-queries.count() // size)
    for block in range(blocks):
        yield queries.filter(F.pmod(F.xxhash64(row), F.lit(blocks)) == block).toPandas()


class Best:
    """The first ``k`` rows of each group: highest score, then smallest id.

    ``bar`` is the score of a group's k-th row so far; rows below it can be
    left out.  New rows are merged once they outnumber the rows held, so the
    cost of merging stays in proportion to the rows added.
    """

    def __init__(self, groups: int, k: int, lowest):
        self.k = k
        self.bar = np.full(groups, lowest)
        self.new, self.size = [], 0
        self.held = [np.empty(0, np.int64), np.empty(0, self.bar.dtype), np.empty(0, np.int64)]

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.new.append((group, score, ids))
        self.size += len(group)
        if self.size > max(1 << 18, len(self.held[0])):
            self.merge()

    def merge(self) -> None:
        group, score, ids = (np.concatenate([h, *n]) for h, n in zip(self.held, zip(*self.new))) if self.new else self.held
        order = np.lexsort((ids, -score, group))
        group = group[order]
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.empty(0, np.int64)
        place = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
        kept = order[place < self.k]
        self.bar[group[place == self.k - 1]] = score[order[place == self.k - 1]]
        self.held = [group[place < self.k], score[kept], ids[kept]]
        self.new, self.size = [], 0

    def frame(self) -> pd.DataFrame:
        self.merge()
        return pd.DataFrame(dict(zip(["slot", "score", "id"], self.held)))


def merged(partial: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each slot over the lists of all tasks, numbered from 1 in ``rank``."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return partial.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
