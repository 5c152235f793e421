"""WARC archives of pages, and a globally ordered index of their captures."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import saved, whole_text
from smogmap.session import work_dir

END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = ("url_key string, captured_at string, page_id string, url string, payload_bytes long, payload_digest string, "
         "record_type string, refers_to string, run string, position long")
ORDER = ["url_key", "captured_at", "page_id", "position"]


def write_archives(spark: SparkSession, pages: DataFrame, min_bytes: int = 0, records_per_file: int = 5000,
                   captured_at: str = "1970-01-01T00:00:00Z") -> str:
    """Write one record per page (page_id, url, html) and return the new folder of gzip archives.

    Of equal payloads of at least ``min_bytes`` bytes, the smallest page_id is
    stored and the others point to it.  A null html is empty.  Line breaks in a
    url are percent-encoded.  A null id is stored as an empty one.
    """
    html = whole_text("html")
    rows = pages.select(F.col("page_id").cast("string").alias("id"), "page_id",
                        F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"),
                        html.alias("html"), F.octet_length(html).alias("bytes"), F.sha1(html.cast("binary")).alias("sha"))
    groups = saved(spark, rows.filter(F.col("bytes") >= min_bytes).groupBy("sha").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1").select("sha", "first"), "payloads")

    def base32(shas: pd.Series) -> pd.Series:
        return shas.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode())

    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    block = F.when(again, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce("id", F.lit("")), F.lit(">\r\nWARC-Target-URI: "), F.col("url"),
        F.lit(f"\r\nWARC-Date: {captured_at}\r\nWARC-Payload-Digest: sha1:"), F.pandas_udf(base32, "string")("sha"),
        F.lit("\r\nX-Payload-Length: "), F.col("bytes").cast("string"),
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT}\r\nWARC-Refers-To: <urn:page:"),
                               F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END), block)
    folder = f"{work_dir(spark)}/smogmap/llm/{uuid.uuid4().hex}/archives"
    rows.join(groups, "sha", "left").select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip") \
        .option("maxRecordsPerFile", records_per_file).text(folder)
    return folder


def url_key(url: str) -> str:
    """Sort key with the host's labels reversed: com,example)/path."""
    host, _, rest = url.split("://", 1)[-1].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")/" + rest


def read_records(archive: bytes):
    """(headers, payload) of every record; the archive is decompressed as it is read."""
    stream = gzip.open(io.BytesIO(archive))
    while stream.readline():
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(len(END))
        yield headers, block[len(HTTP):]


class LoserTree:
    """Merge sorted lists; each step replays one path of ``log2(k)`` matches."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs, self.at, self.k = runs, [0] * len(runs), len(runs)
        self.losers = [-1] * self.k
        for run in range(self.k):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        if self.at[a] >= len(self.runs[a]):
            return False
        return self.at[b] >= len(self.runs[b]) or self.runs[a][self.at[a]] <= self.runs[b][self.at[b]]

    def _play(self, run: int) -> None:
        node = (run + self.k) // 2
        while node:
            other = self.losers[node]
            if other < 0:
                self.losers[node] = run
                return
            if self._before(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.losers[0] = run

    def __iter__(self):
        for _ in range(sum(map(len, self.runs))):
            run = self.losers[0]
            yield self.runs[run][self.at[run]]
            self.at[run] += 1
            self._play(run)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of all archives in ``folder``, ordered by URL key, time and page.

    Every archive gives one sorted run.  Runs are cut at common key ranges, and
    each range is merged from its run pieces, so no task holds the whole index.
    The page belongs to the key, so captures of one hot URL spread over ranges.
    """

    def run_of(file):
        name, data = file
        entries = []
        for position, (h, payload) in enumerate(read_records(data)):
            stored = h["WARC-Type"] == "response"
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if stored else h["WARC-Payload-Digest"][5:]
            entries.append((url_key(h["WARC-Target-URI"]), h["WARC-Date"], h["WARC-Record-ID"][10:-1] or None,
                            h["WARC-Target-URI"], len(payload) if stored else int(h["X-Payload-Length"]), digest,
                            h["WARC-Type"], None if stored else h["WARC-Refers-To"][10:-1], name, position))
        return sorted(entries, key=lambda e: (e[0], e[1], e[2] or "", e[9]))

    names = [c.split()[0] for c in ENTRY.split(", ")]
    files = spark.sparkContext.binaryFiles(folder, spark.sparkContext.defaultParallelism)
    runs = saved(spark, spark.createDataFrame(files.filter(lambda f: f[0].endswith(".gz")).flatMap(run_of), ENTRY), "runs")

    def merge(batches):
        pieces: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                key = (row[0], row[1], row[2] or "", row[8], row[9])
                pieces.setdefault(row[8], []).append((key, row))
        if pieces:
            merged = LoserTree(list(pieces.values()))
            rows = [row for _, row in merged]
            for start in range(0, len(rows), 10_000):
                yield pd.DataFrame(rows[start:start + 10_000], columns=names)

    return runs.repartitionByRange(*ORDER).sortWithinPartitions("run", *ORDER).mapInPandas(merge, ENTRY)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to an archive and read back its index entry."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    kind = dict(pages.dtypes)["page_id"]
    return capture_index(spark, write_archives(spark, pages)).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind),
        "url_key", "captured_at")
