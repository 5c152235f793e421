"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm import contamination, packing, quality, repeats, simhash
from smogmap.llm.common import free_name, numbered, numbered_by_id, saved


def pass_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does."""
    rows, verdict = quality.judge(spark, docs, docs.columns)
    return rows.filter(F.col(verdict)["kept"]).drop(verdict)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.keep_one_each(spark, docs, id_col="doc_id")


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages seen earlier; a document with nothing left goes."""
    rows, found = repeats.remove_repeats(spark, docs, as_text=True)
    part = F.col(found)
    text = F.when(part["n_removed"] > 0, part["kept"]).otherwise(F.col("text"))
    return rows.filter((part["n_removed"] == 0) | (part["n_removed"] < part["n_bytes"])).withColumn("text", text) \
        .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    row = free_name(docs, "_row")
    known = numbered_by_id(spark, docs, "doc_id", row)
    items = numbered(spark, spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("text"), "item_id")
    leaks = contamination.contained_items(spark, known, items, row)
    return known.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").drop(row)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 tokens with their ids; the vocabulary folder is TOKENIZER_DIR."""
    return packing.training_sequences(spark, docs, packing.default_tokenizer())


STAGES = [
    ("quality_rules", pass_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", drop_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), name)
    return docs
