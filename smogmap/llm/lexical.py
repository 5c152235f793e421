"""Ranked lexical search turned round: documents stream through an index of the items."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import numbered, saved, whole_text
from smogmap.llm.ranking import in_blocks, merged

# Terms are runs of ASCII letters, digits and any characters beyond ASCII; only A-Z is lower-cased.
TO_TERMS = bytes(c | 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
SCORES_AT_ONCE = 1 << 21


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(TO_TERMS).split()


def counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, times): each document's length, and its counts of the known terms."""

    def count(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = terms_of(text)
                known = [(vocabulary[w], c) for w, c in Counter(words).items() if w in vocabulary]
                rows.append((len(words), [t for t, _ in known], [c for _, c in known]))
            yield pd.DataFrame(rows, columns=["n", "terms", "times"]).assign(id=batch["id"].to_numpy())

    return docs.mapInPandas(count, "id long, n long, terms array<int>, times array<long>")


class ItemIndex:
    """For each term the items that hold it, with their counts."""

    def __init__(self, texts: list[str]):
        self.vocabulary: dict[bytes, int] = {}
        entries = [(self.vocabulary.setdefault(term, len(self.vocabulary)), item, times)
                   for item, text in enumerate(texts) for term, times in Counter(terms_of(text)).items()]
        term, self.item, self.times = np.array(sorted(entries), np.int64).reshape(-1, 3).T
        self.start = np.searchsorted(term, np.arange(len(self.vocabulary) + 1))
        self.items = len(texts)

    def scores(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, docs: int) -> np.ndarray:
        """(item, document) sums of the documents' term values, repeats in the item included."""
        size = self.start[term + 1] - self.start[term]
        entry = np.arange(size.sum()) + np.repeat(self.start[term] - np.cumsum(size) + size, size)
        total = np.zeros(self.items * docs, np.int64)
        np.add.at(total, self.item[entry] * docs + np.repeat(doc, size), self.times[entry] * np.repeat(value, size))
        return total.reshape(self.items, docs)


def best_documents(index: ItemIndex, slots: np.ndarray, weight: np.ndarray, n_docs: int, n_terms: int, k: int):
    """A task's work: a heap of at most ``k`` documents for every item, named by its slot."""

    def search(batches):
        heaps = [[] for _ in range(index.items)]
        bar = np.ones(index.items, np.int64)
        at_once = max(1, SCORES_AT_ONCE // index.items)
        for whole in batches:
            for batch in (whole[i:i + at_once] for i in range(0, len(whole), at_once)):
                ids = batch["id"].to_numpy()
                sizes = batch["terms"].map(len).to_numpy()
                doc = np.repeat(np.arange(len(batch)), sizes)
                term, times = (np.concatenate(batch[c].to_list()).astype(np.int64) for c in ("terms", "times"))
                norm = np.array([75 + 25 * n * n_docs // n_terms for n in batch["n"].tolist()], np.int64)
                value = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[doc]))
                total = index.scores(doc, term, value, len(batch))
                for item in np.flatnonzero(total.max(1) >= bar):
                    near = np.flatnonzero(total[item] >= bar[item])
                    heap = heaps[item]
                    for d in near[np.lexsort((ids[near], -total[item, near]))[:k]].tolist():
                        entry = int(total[item, d]), -int(ids[d])
                        if len(heap) < k:
                            heapq.heappush(heap, entry)
                        else:
                            heapq.heappushpop(heap, entry)
                    if len(heap) == k:
                        bar[item] = heap[0][0]
        rows = [(slot, score, -low) for slot, heap in zip(slots.tolist(), heaps) for score, low in heap]
        yield pd.DataFrame(rows, columns=["slot", "score", "id"])

    return search


def found_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", k: int = 20,
                    block: int = 10_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that score highest for each item.

    The score is BM25 in whole numbers, with k1 1.2 and b 0.25.  Documents are
    read once for each ``block`` of items.  Document ids are whole numbers;
    equal scores go by smaller id, and repeated documents are separate rows.
    Null and empty texts hold no term and are never found, like documents
    without an id, which still count for the term weights.  Equal rows of
    items give one result; items without a known term give none.  Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    wanted = numbered(spark, items.select(F.col(item_col).alias("item_id"), whole_text(item_text_col).alias("text"))
                      .distinct(), "row")
    found = []
    for some in in_blocks(wanted, "row", block):
        index = ItemIndex(some["text"].to_list())
        counts = saved(spark, counted(texts, index.vocabulary), "counts")
        n_docs, n_terms = counts.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
        weight = np.zeros(len(index.vocabulary), np.int64)
        for term, held in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
        work = best_documents(index, some["row"].to_numpy(), weight, n_docs, n_terms, k)
        heaps = counts.filter("id is not null and size(terms) > 0").mapInPandas(work, "slot long, score long, id long")
        found.append(saved(spark, merged(heaps, k).join(wanted, F.col("slot") == wanted["row"]).select(
            "item_id", "rank", F.col("id").alias("doc_id"), "score"), "found"))
    if not found:
        kind = dict(wanted.dtypes)["item_id"]
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that score highest for each benchmark item."""
    return found_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
