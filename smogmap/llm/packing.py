"""Token sequences filled by best-fit decreasing."""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import free_name, in_batches, numbered, saved, whole_text

SHARD = 200_000
PIECE = "piece int, start long, length long, ids binary"


# Between a letter and a sign that belongs to another token; not before an apostrophe or in a special token's name.
TOKEN_EDGE = re.compile(rb"(?<=[A-Za-z])(?=[!-&(-/:;=-@\[-`{}~])")
KNOWN_WORDS = 200_000


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds:
    """Token ids of texts, each word tokenized once while it is remembered.

    For vocabularies that ignore case and white space and never join letters
    with signs, so a text's ids are those of its words in turn.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark runs a task per core; threads inside a task only cost time.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def of(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), "<u4").tolist()

    def packed(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        words = TOKEN_EDGE.sub(b" ", text.encode()).split()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        mixed = []
        for word in {w for w in words if w not in self.known}:
            if word.isalpha():
                self.known[word] = packed_ids([t.id for t in self.tokenizer.model.tokenize(word.lower().decode())])
            else:
                mixed.append(word)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in mixed], add_special_tokens=False)
        self.known.update(zip(mixed, (packed_ids(e.ids) for e in found)))
        return b"".join([self.known[word] for word in words])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids): each text's ids and the end id, cut only beyond ``capacity``.

    ``ids`` are little-endian 32-bit numbers; a null text is the end id alone.
    """

    def cut(batches):
        words = WordIds(tokenizer)
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.frombuffer(words.packed(text) + packed_ids([end_id]), "<u4")
                starts = range(0, len(ids), capacity)
                parts = [ids[s:s + capacity] for s in starts]
                yield {"doc_id": np.full(len(parts), doc, dtype=object), "piece": np.arange(len(parts)), "start": starts,
                       "length": [len(p) for p in parts], "ids": np.array([p.tobytes() for p in parts], dtype=object)}

    kind = dict(docs.dtypes)[id_col]
    # Ids travel as text, since pandas would turn integers beside nulls into floats.
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), whole_text(text_col).alias("text"))
    return texts.mapInPandas(lambda b: in_batches(cut(b), 1 << 11), f"doc_id string, {PIECE}").withColumn(
        "doc_id", F.col("doc_id").cast(kind))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of every length, placed longest first into the tightest bin with room.

    The leaves of a segment tree are the possible remaining capacities and hold
    whether a bin is open there, so the tightest one is found in
    log2(capacity) steps.
    """
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            tree[node] += by
            node >>= 1

    def tightest(need: int) -> int:
        node = need + leaves
        if tree[node]:
            return need
        while node > 1:
            if not node & 1 and tree[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
                return node - leaves
            node >>= 1
        return -1

    bins = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        room = tightest(need)
        if room < 0:
            number, room = used, capacity
            used += 1
        else:
            number = open_bins[room].pop()
            change(room, -1)
        bins[i], offsets[i] = number, capacity - room
        if room > need:
            open_bins[room - need].append(number)
            change(room - need, 1)
    return bins, offsets


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset, gapless from 0 in each sequence.

    Pieces are spread evenly over groups of about 200,000 that are packed side
    by side, so a task holds a bounded group and only the last sequences of a
    group stay part empty.  An empty table gives an empty result.
    """
    group = free_name(pieces, "_group")
    rows = saved(spark, pieces.withColumn("doc_id", F.col("doc_id").cast("string")).withColumn(
        group, F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-rows.count() // SHARD))

    def fill(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(group)
        bins, offsets = best_fit(batch["length"].to_numpy(), capacity)
        number = int(batch["_shard"].iloc[0])
        return batch.drop(columns=[group, "_shard"]).assign(sequence_id=bins + (number << 32), offset=offsets)

    schema = ", ".join(f"`{c}` {t}" for c, t in rows.drop(group).dtypes) + ", sequence_id long, offset long"
    return rows.withColumn("_shard", F.pmod(F.xxhash64(group), F.lit(groups))).groupBy("_shard") \
        .applyInPandas(fill, schema).withColumn("doc_id", F.col("doc_id").cast(dict(pieces.dtypes)["doc_id"]))


def packed_sequences(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Place of every document piece, with a checksum of its ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(spark, pieces)


def training_sequences(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Document pieces in their places, with their token ids as little-endian 32-bit numbers.

    Only lengths are packed; the ids follow by the number of their piece.
    """
    pieces = numbered(spark, token_pieces(docs, tokenizer), "_piece")
    packed = pack(spark, pieces.drop("ids"))
    return packed.join(pieces.select("_piece", "ids", F.crc32("ids").alias("ids_crc32")), "_piece").drop("_piece")


def default_tokenizer() -> str:
    """Vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packed_sequences(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
