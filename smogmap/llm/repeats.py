"""Removal of byte passages that occur earlier in the same collection.

Every 100-byte string is owned by the smallest hash among the 33-byte strings
in it.  Neighbouring strings with one owner form a segment, so a text has few
segments and equal strings always lie in segments with equal owners.  Equal
segments collapse first.  A string reaches at least half of its other bytes to
the left or to the right of its owner, so only strings whose owner has the same
bytes on that side in a different segment are compared one by one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import free_name, in_batches, numbered_by_id, remove_steps, saved, steps_folder, whole_text

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CODES = np.random.default_rng(7).integers(1, 1 << 63, size=256, dtype=np.uint64)
BLOCK = 1 << 17


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class Rolling:
    """Hashes of any substring of a block of bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(CODES[data] * _powers(BASE, len(data)), out=self.sums[1:])
        self.back = _powers(INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def owners(hashes: np.ndarray, span: int) -> np.ndarray:
    """Position of the leftmost smallest value in every window of ``span`` values."""
    value, place, width = hashes, np.arange(len(hashes)), 1
    while width < span:
        step = min(width, span - width)
        right = value[step:] < value[:-step]
        place = np.where(right, place[step:], place[:-step])
        value = np.where(right, value[step:], value[:-step])
        width += step
    return place


def segments(data: bytes, length: int):
    """Arrays of a text's segments, one block of the text at a time.

    Owner hash, segment hash, first start, last start, last start of the
    strings that reach further to the left of the owner, and a hash of the
    owner with the bytes that these share, and one with those the others share.
    """
    gram = length // 3
    side = (length - gram + 1) // 2
    raw = np.frombuffer(data, dtype=np.uint8)
    for base in range(0, len(raw) - length + 1, BLOCK):
        block = raw[base:base + BLOCK + length - 1]
        rolling = Rolling(block)
        at = np.arange(len(block) - gram + 1)
        grams = rolling.of(at, at + gram)
        place = owners(grams, length - gram + 1)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        whole = rolling.of(first, last + length)
        own = place[first]
        left = rolling.of(np.maximum(own - side, 0), own + gram).astype(np.uint32).view(np.int32)
        right = rolling.of(own, np.minimum(own + gram + side, len(block))).astype(np.uint32).view(np.int32)
        yield (grams[own].view(np.int64), (whole + (last - first).astype(np.uint64)).view(np.int64),
               first + base, last + base, np.clip(own - side, first - 1, last) + base, left, right)


def removed_runs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs covered by the given half-open ranges."""
    runs: list[list[int]] = []
    for i in np.argsort(starts, kind="stable"):
        if runs and starts[i] <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], int(ends[i]))
        else:
            runs.append([int(starts[i]), int(ends[i])])
    return [(a, b) for a, b in runs]


def later_runs(first: np.ndarray, last: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last values of the runs left of the disjoint ranges ``first`` to ``last`` without the values ``new``."""
    sizes = last - first + 1
    starts = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    left = np.setdiff1d(starts, new, assume_unique=True)
    left.sort()
    edges = np.flatnonzero(np.diff(left) != 1)
    return left[np.concatenate([[0], edges + 1])[:len(left)].astype(int)], left[np.append(edges, len(left) - 1)[:len(left)].astype(int)]


def repeated_ranges(spark: SparkSession, texts: DataFrame, length: int) -> DataFrame:
    """(row, ranges) of bytes covered by strings that start earlier; ``texts`` has row and text."""
    found = steps_folder(spark)

    def owned(batches):
        for batch in batches:
            for text in batch["text"]:
                for owner, *_ in segments(text.encode(), length):
                    yield {"owner": owner}

    def cut(batches):
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                for owner, whole, first, last, middle, left, right in segments(text.encode(), length):
                    yield {"owner": owner, "whole": whole, "row": np.full(len(first), row), "first": first, "last": last,
                           "middle": middle, "left": left, "right": right}

    # Most owners occur once, and their strings with them; only the others' segments are kept.
    steps = steps_folder(spark)
    again = saved(spark, texts.select("text").mapInPandas(lambda b: in_batches(owned(b)), "owner long").groupBy("owner").agg(
        F.count("*").alias("n")).filter("n > 1").select("owner"), "owners", steps)
    parts = saved(spark, texts.mapInPandas(
        lambda b: in_batches(cut(b)), "owner long, whole long, row long, first long, last long, middle long, left int, right int").join(
        again, "owner", "left_semi"), "segments", steps)
    heads = saved(spark, parts.groupBy("owner", "whole").agg(
        F.min(F.struct("row", "first", "last", "middle", "left", "right")).alias("head"), F.count("*").alias("copies")), "heads", steps)
    copied = saved(spark, parts.join(heads.filter("copies > 1"), ["owner", "whole"]).filter(
        "row <> head.row or first <> head.first").select("row", "first", "last"), "copied", found)

    halves = heads.select("owner", "head.*").selectExpr("owner", "row", """inline(array(
        named_struct('to_left', true, 'bytes', left, 'first', first, 'last', middle),
        named_struct('to_left', false, 'bytes', right, 'first', middle + 1, 'last', last)))""").filter("first <= last")
    half = ["owner", "to_left", "bytes"]
    shared = halves.groupBy(half).agg(F.count("*").alias("kinds")).filter("kinds > 1").select(half)
    doubtful = halves.join(shared, half, "left_semi").select("row", F.struct("owner", "first", "last").alias("s"))
    lists = saved(spark, doubtful.groupBy("row").agg(F.collect_list("s").alias("todo")), "lists", found)
    remove_steps(spark, steps)

    def strings(batches):
        for batch in batches:
            for row, text, *todo in zip(*(batch[c] for c in ("row", "text", "first", "last", "owner"))):
                raw = np.frombuffer(text.encode(), dtype=np.uint8)
                todo = sorted(zip(*(column.tolist() for column in todo)))
                at = 0
                while at < len(todo):
                    base, stop = todo[at][0], at
                    while stop < len(todo) and todo[stop][1] < base + 2 * BLOCK:
                        stop += 1
                    rolling = Rolling(raw[base:todo[stop - 1][1] + length])
                    starts = np.concatenate([np.arange(a, b + 1) for a, b, _ in todo[at:stop]])
                    owner = np.repeat([o for _, _, o in todo[at:stop]], [b - a + 1 for a, b, _ in todo[at:stop]])
                    hashes = rolling.of(starts - base, starts - base + length).view(np.int64)
                    yield {"owner": owner, "string": hashes, "row": np.full(len(starts), row), "first": starts}
                    at = stop

    # Only the first place of each string is kept; all other strings of the doubtful segments are repeats.
    strung = texts.join(lists, "row").select("row", "text", "todo.first", "todo.last", "todo.owner").mapInPandas(
        lambda b: in_batches(strings(b)), "owner long, string long, row long, first long")
    earliest = saved(spark, strung.groupBy("owner", "string").agg(F.min(F.struct("row", "first")).alias("head")).select(
        "head.*"), "earliest", found).groupBy("row").agg(F.collect_list("first").alias("new"))

    def later(batches):
        for batch in batches:
            for row, first, last, new in zip(*(batch[c] for c in ("row", "first", "last", "new"))):
                start, end = later_runs(first, last, new)
                yield {"row": np.full(len(start), row), "first": start, "last": end}

    repeated = lists.join(earliest, "row", "left").select(
        "row", "todo.first", "todo.last", F.coalesce("new", F.array().cast("array<long>")).alias("new")).mapInPandas(
        lambda b: in_batches(later(b)), "row long, first long, last long")
    ranges = saved(spark, copied.union(repeated).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("ranges")), "ranges")
    remove_steps(spark, found)
    return ranges


def remove_repeats(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 100, as_text: bool = False) -> tuple[DataFrame, str]:
    """The documents plus one struct column (kept bytes, n_bytes, n_removed, n_spans), and its name.

    With ``as_text`` the kept bytes come as text.  A cut can split a character; its stray bytes are left out.

    Removes each byte inside a ``length``-byte string that also starts earlier,
    by smaller id or earlier in the same text.  Rows with equal or null ids are
    put in a fixed order.  Null and short texts keep all their bytes; an empty
    table gives an empty result.  Strings are told apart by 128 bits of hashes.
    """
    row, out = free_name(docs, "_row"), free_name(docs, "_repeats")
    known = numbered_by_id(spark, docs, id_col, row)
    texts = known.select(F.col(row).alias("row"), whole_text(text_col).alias("text"))
    ranges = repeated_ranges(spark, texts, length).select(F.col("row").alias(row), F.col("ranges").alias(out))

    def strip(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts, ends in zip(texts, first, last):
            data = text.encode()
            runs = [] if starts is None else removed_runs(starts, ends + length)
            edges = [0, *(e for run in runs for e in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((kept.decode("utf-8", "ignore") if as_text else kept, len(data), len(data) - len(kept), len(runs)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    # Called nondeterministic so that Spark runs it once: a filter on the counts would strip every text again.
    stripped = F.pandas_udf(strip, f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long").asNondeterministic()
    return known.join(ranges, row, "left").withColumn(out, stripped(whole_text(text_col), F.col(f"{out}.first"), F.col(f"{out}.last"))).drop(row), out


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document as repeats of earlier 100-byte strings."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rows, r = remove_repeats(spark, docs)
    return rows.select("doc_id", f"{r}.n_bytes", f"{r}.n_removed", f"{r}.n_spans",
                       F.sha2(f"{r}.kept", 256).alias("kept_sha256"))
