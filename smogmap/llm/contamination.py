"""Benchmark items found inside documents by MinHash containment."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import in_batches, saved, whole_text

WORD = re.compile(r"\w+")


def shingles(text: str, widths: list[int]) -> np.ndarray:
    """Distinct hashes of the runs of words of each width, sorted."""
    words = [w.encode() for w in WORD.findall(text.lower())]
    hashes = [xxhash.xxh64_intdigest(b" ".join(run)) for n in widths for run in zip(*(words[i:] for i in range(n)))]
    return np.unique(np.array(hashes, dtype=np.uint64)).view(np.int64)


def sketch_size(n: int, containment: float) -> int:
    """Smallest hashes that a text of ``n`` shingles needs in its sketch.

    A document holding the given share of the shingles misses too few of them
    to miss the whole sketch.  Texts of one size class (a power of two) share
    the size of the largest.
    """
    largest = 1 << (n - 1).bit_length()
    return min(n, int((1 - containment) * largest + 1e-9) + 1)


def contained_items(spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", width: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) where a document holds at least that share of an item's shingles.

    Items (item_id, text) shorter than ``width`` words are one shingle as a
    whole; items without words match nothing, nor do null texts.  Repeated
    rows of items or documents give one pair per id.
    """

    def of_items(batches):
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                size = min(width, len(WORD.findall(text)))
                if size:
                    h = shingles(text, [size])
                    order = np.argsort(h.view(np.uint64))
                    yield pd.DataFrame({"item_id": item, "width": size, "n": len(h), "h": h[order],
                                        "sketch": np.arange(len(h)) < sketch_size(len(h), containment)})

    kind = dict(items.dtypes)["item_id"]
    wanted = saved(spark, items.select("item_id", whole_text("text").alias("text")).mapInPandas(
        of_items, f"item_id {kind}, width int, n int, h long, sketch boolean"), "items")
    widths = [r[0] for r in wanted.select("width").distinct().collect()]

    def of_docs(batches):
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                h = shingles(text, widths)
                yield {"doc_id": np.full(len(h), doc), "h": h}

    doc_kind = dict(docs.dtypes)[id_col]
    every = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text")) \
        .mapInPandas(lambda b: in_batches(of_docs(b)), f"doc_id {doc_kind}, h long")
    found = saved(spark, every.join(wanted.select("h").distinct(), "h", "left_semi").distinct(), "found")
    candidates = found.join(wanted.filter("sketch"), "h").select("doc_id", "item_id", "n").distinct()
    return (candidates.join(wanted.select("item_id", "n", "h").distinct(), ["item_id", "n"]).join(found, ["doc_id", "h"])
            .groupBy("doc_id", "item_id", "n").agg(F.count("*").alias("hits"))
            .filter(F.col("hits") >= F.lit(containment) * F.col("n") - 1e-9)
            .groupBy("doc_id", "item_id").agg(F.max(F.col("hits") / F.col("n")).alias("containment")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items held by each document, at five words and a containment of 0.8."""
    return contained_items(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
