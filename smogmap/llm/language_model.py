"""A hashed maximum-entropy language model trained and applied over all documents.

The probability of a word is that of its class, given the words before it,
times its share of the class.  Frequent words are classes of their own; all
others share classes by hash.  Shares are smoothed counts of the training text.
Classes lie in groups: one softmax over hashed n-gram and skip features picks
the group, a second one the class within it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import ascii_words, in_batches, numbered_by_id, remove_steps, saved, steps_folder, whole_text

WIDTH = 16
CLASSES = WIDTH * WIDTH
OWN_CLASSES = SHARED_CLASSES = CLASSES // 2
ROWS = 1 << 17
CHUNK = 1 << 24
BLOCK = 512
STEP = 4096
PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
# Distances of the earlier words in each feature: two n-grams and three skips.
FEATURES = [(1,), (1, 2), (2,), (3,), (1, 3)]


def word_hashes(text: str) -> np.ndarray:
    """One hash per word and that of the empty word for the end."""
    digests = b"".join(map(xxhash.xxh64_digest, [*ascii_words(text), b""]))
    return np.frombuffer(digests, dtype=">u8").astype(np.uint64)


def contexts(words: np.ndarray) -> np.ndarray:
    """A hash of each word's context, one row per feature."""
    padded = np.concatenate([np.zeros(3, dtype=np.uint64), words])
    out = np.empty((len(FEATURES), len(words)), dtype=np.uint64)
    for feature, distances in enumerate(FEATURES):
        mixed = np.full(len(words), feature + 1, dtype=np.uint64)
        for d in distances:
            mixed = (mixed ^ padded[3 - d:len(padded) - d]) * PRIMES[d - 1]
        out[feature] = mixed
    return out


def choices(before: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both choices of every word, that of its group and that within it: weight rows, prior row and outcome."""
    group, member = np.divmod(classes, WIDTH)
    within = (before ^ (group + 1).astype(np.uint64) * PRIMES[0]) * PRIMES[1]
    rows = (np.concatenate([before, within], axis=1) >> np.uint64(40)) % np.uint64(ROWS)
    return rows.astype(np.int64), np.concatenate([np.zeros_like(group), group + 1]), np.concatenate([group, member])


@dataclass
class Classes:
    """Words with a class of their own (sorted hashes); log probabilities of the groups, then of each group's classes."""

    own: np.ndarray
    prior: np.ndarray

    def of(self, words: np.ndarray) -> np.ndarray:
        shared = (OWN_CLASSES + words % np.uint64(SHARED_CLASSES)).astype(np.int64)
        if not len(self.own):
            return shared
        at = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
        return np.where(self.own[at] == words, at, shared)


def log_probabilities(weights: np.ndarray, prior: np.ndarray, rows: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Log probability of every outcome (rows) in every choice (columns)."""
    scores = np.take(prior, node, axis=0)
    for feature in rows:
        scores += np.take(weights, feature, axis=0)
    # Sums over long rows are far faster than one short sum per choice.
    scores = np.ascontiguousarray(scores.T)
    scores -= scores.max(axis=0)
    return scores - np.log(np.exp(scores).sum(axis=0))


def put_rows(table: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    """``table[at] = values``, copying each row as one item."""
    row = np.dtype((np.void, table.itemsize * table.shape[1]))
    table.view(row)[at, 0] = values.view(row)[:, 0]


def train_part(texts, classes: Classes, weights: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Adaptive gradient steps over the texts; returns the weights and how often each row was used."""
    weights = weights.copy()
    size = np.full(weights.shape, 1.0, dtype=np.float32)
    used = np.zeros(ROWS)
    place = np.zeros(ROWS, dtype=np.int64)

    def step(words: list[np.ndarray], before: list[np.ndarray]) -> None:
        x, y = np.concatenate(before, axis=1), classes.of(np.concatenate(words))
        for start in range(0, len(y), STEP):
            part, node, goal = choices(x[:, start:start + STEP], y[start:start + STEP])
            slope = np.exp(log_probabilities(weights, classes.prior, part, node))
            slope[goal, np.arange(len(goal))] -= 1
            flat = part.ravel()
            n = np.bincount(flat, minlength=ROWS)
            touched = np.flatnonzero(n > 0)
            place[touched] = np.arange(len(touched))
            at = place[flat]
            sums = np.empty((WIDTH, len(touched)), dtype=np.float32)
            for outcome in range(WIDTH):
                sums[outcome] = np.bincount(at, np.tile(slope[outcome], len(part)))
            total = np.ascontiguousarray(sums.T)
            grown = np.take(size, touched, axis=0)
            grown += total * total
            put_rows(size, touched, grown)
            total *= rate
            total /= np.sqrt(grown, out=grown)
            put_rows(weights, touched, np.subtract(np.take(weights, touched, axis=0), total, out=total))
            used[touched] += n[touched]

    words, before, held = [], [], 0
    for text in texts:
        words.append(word_hashes(text))
        before.append(contexts(words[-1]))
        held += len(words[-1])
        if held >= STEP:
            step(words, before)
            words, before, held = [], [], 0
    if words:
        step(words, before)
    return weights, used


def train(texts: DataFrame, classes: Classes, rounds: int = 1, rate: float = 0.15) -> np.ndarray:
    """Weights after ``rounds`` passes: partitions train side by side, then average by use of each row.

    The weights have a fixed size of 8 MB, whatever the size of the corpus.
    """
    weights = np.zeros((ROWS, WIDTH), dtype=np.float32)
    for _ in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(weights)

        def learn(batches):
            seen = (text for batch in batches for text in batch["text"])
            learned, used = train_part(seen, classes, shared.value, rate)
            for block in range(0, ROWS, BLOCK):
                n = used[block:block + BLOCK]
                if n.any():
                    total = learned[block:block + BLOCK] * n[:, None]
                    yield pd.DataFrame({"block": [block], "n": [n.tobytes()], "total": [total.astype(np.float32).tobytes()]})

        def average(parts: pd.DataFrame) -> pd.DataFrame:
            n = sum(np.frombuffer(b) for b in parts["n"])
            total = sum(np.frombuffer(b, dtype=np.float32).astype(float) for b in parts["total"]).reshape(BLOCK, WIDTH)
            mean = (total / np.maximum(n, 1)[:, None]).astype(np.float32)
            return pd.DataFrame({"block": [parts["block"].iloc[0]], "mean": [mean.tobytes()]})

        blocks = texts.select("text").mapInPandas(learn, "block int, n binary, total binary").groupBy("block").applyInPandas(
            average, "block int, mean binary").collect()
        for block, mean in blocks:
            weights[block:block + BLOCK] = np.frombuffer(mean, dtype=np.float32).reshape(BLOCK, WIDTH)
    return weights


def score_documents(spark: SparkSession, docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts, unigram base score and model score (log10) of every document.

    ``held_out`` is a boolean column of the documents that the model must not
    learn from.  Null texts hold the end token only.  Repeated rows are scored
    each; without training documents every word is unknown.  A word never seen
    in training gets the share of one unseen word of its class.
    """
    texts = numbered_by_id(spark, docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), whole_text(text_col).alias("text")), "doc_id", "row")
    # Chunks of about equal size, so that each needs only the counts of its own words.
    chunks = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // CHUNK + 1
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(chunks)))

    def count(batches):
        for batch in batches:
            for chunk, part in batch.groupby("chunk"):
                words = [word_hashes(text) for text in part["text"]]
                learned = np.repeat(~part["held_out"].to_numpy(dtype=bool), [len(w) for w in words])
                word, at = np.unique(np.concatenate(words), return_inverse=True)
                yield {"chunk": np.full(len(word), chunk), "word": word.view(np.int64), "n": np.bincount(at, learned).astype(np.int64)}

    steps = steps_folder(spark)
    seen = saved(spark, texts.select("chunk", "held_out", "text").mapInPandas(
        lambda b: in_batches(count(b)), "chunk long, word long, n long").groupBy("chunk", "word").agg(F.sum("n").alias("n")), "seen", steps)
    counts = saved(spark, seen.groupBy("word").agg(F.sum("n").alias("c")).filter("c > 0"), "counts", steps)
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = [r[0] for r in counts.orderBy(F.desc("c"), "word").limit(OWN_CLASSES).collect()]
    own = np.sort(np.array(frequent, dtype=np.int64).view(np.uint64))

    def assign(words: pd.Series) -> pd.Series:
        return pd.Series(Classes(own, own).of(words.to_numpy(dtype=np.int64).view(np.uint64)), dtype="int32")

    class_of = F.pandas_udf(assign, "int")
    sizes = np.zeros((2, CLASSES))
    for cls, c, v in counts.groupBy(class_of("word").alias("class")).agg(F.sum("c"), F.count("*")).collect():
        sizes[:, cls] = c, v
    # A class of one frequent word has no unseen words; shared classes keep room for one each.
    mass = sizes[0] + 0.5 * (sizes[1] + (np.arange(CLASSES) >= OWN_CLASSES))
    mass = np.maximum(mass, 1e-9).reshape(WIDTH, WIDTH)
    groups = mass.sum(axis=1)
    prior = np.log(np.vstack([groups / groups.sum(), mass / groups[:, None]])).astype(np.float32)
    classes = Classes(own, prior)
    weights = spark.sparkContext.broadcast(train(texts.filter("not held_out"), classes))

    def apply(part: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("word")
        listed, c = np.append(known["word"].to_numpy(dtype=np.int64), 0), np.append(known["c"].to_numpy(dtype=np.int64), 0)
        out = []
        for text in part["text"]:
            words, score = word_hashes(text), 0.0
            at = np.searchsorted(listed[:-1], words.view(np.int64))
            n = np.where(listed[at] == words.view(np.int64), c[at], 0)
            before, cls = contexts(words), classes.of(words)
            for start in range(0, len(words), STEP):
                rows, node, goal = choices(before[:, start:start + STEP], cls[start:start + STEP])
                logs = log_probabilities(weights.value, prior, rows, node)
                score += float(logs[goal, np.arange(len(goal))].sum(dtype=float))
            out.append((len(words), int((n > 0).sum()), float(np.log10((n + 0.5) / (total + 0.5 * (distinct + 1))).sum()),
                        score / np.log(10) + float(np.log10((n + 0.5) / mass.ravel()[cls]).sum())))
        scores = pd.DataFrame(out, columns=["n_tokens", "n_known", "base_score", "score"])
        return pd.concat([part[["row"]].reset_index(drop=True), scores], axis=1)

    known = seen.join(counts, "word").select("chunk", "word", "c")
    scores = saved(spark, texts.select("chunk", "row", "text").groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(
        apply, "row long, n_tokens long, n_known long, base_score double, score double"), "scores")
    remove_steps(spark, steps)
    return texts.select("row", "doc_id", "held_out").join(scores, "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; one in five, chosen by a checksum of its id, is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_documents(spark, docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
