"""Document quality rules with a verdict per host."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import free_name, saved, whole_text

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, dup_line_chars long"


def text_counts(text: str) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, words in repeated trigrams, lines with a word."""
    words = text.encode().split()
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated, reach = 0, 0
    for i, window in enumerate(windows):
        if often[window] > 1:
            repeated += i + 3 - max(i, reach)
            reach = i + 3
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines))


def repeated_line_chars(text: str) -> int:
    """Characters, without blanks, of lines that occur earlier in the text."""
    return sum((n - 1) * (len(line) - sum(map(line.count, BLANKS))) for line, n in Counter(text.split("\n")).items() if n > 1)


def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(*text_counts(t), repeated_line_chars(t)) for t in texts], columns=[c.split()[0] for c in COUNTS.split(", ")])


def host_prior(failures: DataFrame) -> tuple[float, float]:
    """Beta prior of failure rates by the method of moments over hosts (columns n, bad)."""
    rate = F.col("bad") / F.col("n")
    row = failures.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    mean = min(max(row[0] or 0.0, 0.01), 0.99)
    between = (row[1] or 0.0) - mean * (1 - mean) * (row[2] or 0.0)
    strength = min(max(mean * (1 - mean) / max(between, 1e-6) - 1, 2.0), 1000.0)
    return mean * strength, (1 - mean) * strength


def judge(spark: SparkSession, docs: DataFrame, keep: list[str], host_col: str = "source", text_col: str = "text",
          max_host_rate: float = 0.8) -> tuple[DataFrame, str]:
    """Columns ``keep`` of every document plus one struct column of counts and verdicts, and its name.

    A document fails the base rules with under 50 words or over half of them in
    repeated trigrams.  It fails a rule, too, with more than one symbol per ten
    words or over 30 % of its characters in repeated lines; short lines that
    recur in a long text do no harm.  Failures are counted per host and the rate is shrunk to the prior over all hosts; a host whose rate exceeds
    ``max_host_rate`` loses all its documents.  Null texts are empty; a null host is a host of
    its own; an empty table gives an empty result.
    """
    out, host = free_name(docs, "_quality"), free_name(docs, "_host")
    rows = saved(spark, docs.select(*keep, F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias(host),
                                    F.pandas_udf(_counts, COUNTS)(whole_text(text_col)).alias(out)), "counts")
    q = F.col(out)
    base = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    failed = base | (10 * q["n_symbols"] > q["n_words"]) | (10 * q["dup_line_chars"] > 3 * q["word_chars"])
    hosts = saved(spark, rows.groupBy(host).agg(F.count("*").alias("n"), F.sum(failed.cast("long")).alias("bad")), "hosts")
    a, b = host_prior(hosts)
    rates = hosts.select(host, ((F.col("bad") + a) / (F.col("n") + a + b)).alias("host_rate"))
    judged = rows.join(rates, host).withColumn(out, F.struct(
        f"{out}.*", base.alias("base_failed"), F.col("host_rate"),
        (~failed & (F.col("host_rate") <= max_host_rate)).alias("kept")))
    return judged.select(*keep, out), out


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows, q = judge(spark, docs, ["doc_id"])
    return rows.select("doc_id", *(f"{q}.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")))
