"""Nearest neighbours by an inverted multi-index over two halves of each vector.

Each half has its own small set of centroids; a row lies in the cell of its two
nearest ones.  A query opens cells in the order of their summed squared distance
until it has seen its share of all rows, and ranks the rows of the open cells by
their true distance.
"""

from __future__ import annotations

import heapq
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import numbered, saved
from smogmap.llm.ranking import Best, in_blocks, merged, padded, with_vectors

SAMPLE = 20_000
PENDING = 1 << 16


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids, started from evenly spaced distinct points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(count, len(distinct))).astype(int)]
    for _ in range(rounds):
        nearest = squared(points, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        order = np.argsort(nearest, kind="stable")
        filled = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[filled]
        centres[filled] = np.add.reduceat(points[order], starts) / sizes[filled, None]
    return centres


class Cells:
    """Centroids of the two halves, and the order in which a query opens their pairs."""

    def __init__(self, sample: np.ndarray, count: int):
        self.half = (sample.shape[1] + 1) // 2
        self.parts = [centroids(p, count) for p in (sample[:, :self.half], sample[:, self.half:])]
        self.shape = tuple(len(p) for p in self.parts)

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [squared(v, c) for v, c in zip((vectors[:, :self.half], vectors[:, self.half:]), self.parts)]

    def of(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(1) for d in self.distances(vectors))
        return first * self.shape[1] + second

    def reach(self, first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> float:
        """Summed distance of the last pair opened before ``wanted`` rows are seen.

        The heap holds the next pair of every row of centroids begun so far.
        """
        rows, columns = np.argsort(first), np.argsort(second)
        a, b, counts = first[rows].tolist(), second[columns].tolist(), sizes[np.ix_(rows, columns)].tolist()
        heap, seen, reach = [(a[0] + b[0], 0, 0)], 0, 0.0
        while heap and seen < wanted:
            reach, i, j = heapq.heappop(heap)
            seen += counts[i][j]
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return reach


def needed_share(cells: Cells, sample: np.ndarray, k: int, recall: float, queries: int = 256) -> float:
    """Share of all rows to open so that the given part of the true neighbours is among them.

    Measured on the sample, where neighbours lie farther apart than among all
    rows, so the share errs on the safe side.
    """
    asked = sample[:queries]
    far = squared(asked, sample)
    np.fill_diagonal(far, np.inf)
    first, second = cells.distances(asked)
    where = cells.of(sample)
    opened = first[:, where // cells.shape[1]] + second[:, where % cells.shape[1]]
    near = np.take_along_axis(opened, np.argpartition(far, min(k, far.shape[1] - 1), axis=1)[:, :k], 1)
    seen = [np.searchsorted(np.sort(o), n, "right") for o, n in zip(opened, near)]
    return float(np.quantile(np.concatenate(seen), recall)) / len(sample)


def nearest(spark: SparkSession, rows: DataFrame, is_query: Column, id_col: str = "vec_id",
            vector_col: str = "embedding", k: int = 10, count: int = 64, recall: float = 0.96,
            block: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest other rows found, by Euclidean distance.

    ``count`` centroids per half are trained on the ``SAMPLE`` rows with the
    smallest hashed ids, and the share of rows a query opens is set there for
    the wanted ``recall``; every row is in the index.  Ids are whole numbers.
    Rows with a null id, a null or zero vector, or a null or non-finite
    component, take no part; shorter vectors count as filled up with zeros.
    Equal distances go by smaller id, repeated rows stay separate rows, and
    other columns are ignored.  Without queries or rows the result is empty.
    """
    usable = with_vectors(rows, id_col, vector_col).filter(F.exists(vector_col, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("asked"), F.col(vector_col).alias("v"))
    size = max(2, usable.agg(F.max(F.size("v"))).first()[0] or 0)
    known = numbered(spark, usable.withColumn("v", padded(F.col("v"), size, "double")), "row")
    sample = known.orderBy(F.xxhash64("id", "row")).limit(SAMPLE).select("v").toPandas()["v"]
    if len(sample) < 2:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array(sample.to_list())
    cells = Cells(sample, count)
    share = needed_share(cells, sample, k, recall)

    def place(batches):
        for batch in batches:
            v = np.array(batch.pop("v").to_list())
            yield batch.assign(cell=cells.of(v), v=[x.tobytes() for x in v])

    index = saved(spark, known.mapInPandas(place, "id long, asked boolean, row long, cell int, v binary")
                  .sortWithinPartitions("cell"), "index")
    sizes = np.zeros(cells.shape, np.int64)
    for cell, rows_in in index.groupBy("cell").count().collect():
        sizes.flat[cell] = rows_in
    wanted = max(int(np.ceil(share * sizes.sum())), k + 1)

    def open_cells(batches):
        for batch in batches:
            first, second = cells.distances(np.frombuffer(b"".join(batch["v"])).reshape(len(batch), -1))
            yield batch.assign(reach=[cells.reach(a, b, sizes, wanted) for a, b in zip(first, second)])

    queries = index.filter("asked").select("id", "row", "v").repartition(spark.sparkContext.defaultParallelism, "row")
    queries = saved(spark, queries.mapInPandas(open_cells, "id long, row long, v binary, reach double"), "queries")
    found = []
    for some in in_blocks(queries, "row", block):
        near = merged(index.mapInPandas(ranked(cells, some, k), "slot long, score double, id long"), k)
        names = queries.select(F.col("row").alias("slot"), F.col("id").alias("query_id"))
        found.append(saved(spark, near.join(names, "slot").select(
            "query_id", "rank", F.col("id").alias("vec_id"), (-F.col("score")).alias("score")), "nearest"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionAll, found)


def ranked(cells: Cells, queries: pd.DataFrame, k: int):
    """A task's work: the best ``k`` rows of its open cells for every query, named by the query's row."""
    packed, reach, own = b"".join(queries["v"]), queries["reach"].to_numpy(), queries["row"].to_numpy()

    def search(batches):
        asked = np.frombuffer(packed).reshape(len(own), -1)
        first, second = cells.distances(asked)
        first, second, limit = first.T.copy(), second.T.copy(), reach * (1 + 1e-9) + 1e-12
        lengths = (asked * asked).sum(1)
        best = Best(len(own), k, -np.inf)
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch["v"])).reshape(len(batch), -1)
            squares = (vectors * vectors).sum(1)
            row, ids, cell = (batch[c].to_numpy() for c in ("row", "id", "cell"))
            order = np.argsort(cell, kind="stable")
            for run in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
                i, j = divmod(int(cell[run[0]]), cells.shape[1])
                near = np.flatnonzero(first[i] + second[j] <= limit)
                step = max(1, PENDING // max(1, len(near)))
                for r in (run[s:s + step] for s in range(0, len(run) if len(near) else 0, step)):
                    both = squares[r][:, None] + lengths[near]
                    rough = both - 2 * vectors[r] @ asked[near].T
                    # The product is rounded; the margin keeps every row that could still be among the best.
                    a, b = np.nonzero(rough <= best.bar[near] ** 2 + 1e-9 * both)
                    a, b = r[a], near[b]
                    other = row[a] != own[b]
                    a, b = a[other], b[other]
                    apart = vectors[a] - asked[b]
                    best.add(b, -np.sqrt((apart * apart).sum(1)), ids[a])
        yield best.frame().assign(slot=lambda f: own[f["slot"]])

    return search


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
