"""Streams give the batch result whatever the arrival order, split and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from smogmap.operators import emissions as em
from smogmap.operators import traffic as tr
from smogmap.plans.compare import frames_match
from smogmap.sources import air_feed as air_src
from smogmap.sources import emissions as em_src
from smogmap.sources import passages as pas
from smogmap.sources.tables import Tables
from smogmap.streaming.jobs import AirStream, EmissionStream, PassageStream


def _land(df, folder, key, order):
    """Write one Parquet file per key value into folder, in the given order of keys."""
    os.makedirs(folder, exist_ok=True)
    for i, k in enumerate(order):
        part = df.filter(F.col(key) == F.lit(k))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{i}")
        src = [f for f in os.listdir(f"{folder}/_tmp_{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/_tmp_{i}/{src}", f"{folder}/part-{i:04d}.parquet")


def test_passage_stream_equals_batch_with_late_batches_and_restart(spark, sf001, scratch):
    from pyspark.sql import Window

    t = Tables(spark, sf001)
    raw = t.passages
    # Eight landing files, each holding every eighth fetch; landing the groups of
    # newer fetches first makes older batches of the same days arrive late.
    grouped = raw.withColumn("_g", F.dense_rank().over(Window.orderBy("fetched_at")) % 8)
    landing = f"{scratch}/landing"
    _land(grouped.drop(), landing, "_g", [7, 5, 3, 1])
    stream = PassageStream(spark, f"{scratch}/store")
    stream.run(landing, max_files=2)
    _land(grouped, f"{scratch}/more", "_g", [6, 4, 2, 0])
    for f in sorted(os.listdir(f"{scratch}/more")):
        if f.endswith(".parquet"):
            os.rename(f"{scratch}/more/{f}", f"{landing}/late-{f}")
    restarted = PassageStream(spark, f"{scratch}/store")
    restarted.run(landing, max_files=3)
    stored = pas.stored_passages(raw)
    ok, msg = frames_match(restarted.read_days().toPandas(), stored.select(*pas.STORED_COLUMNS).toPandas())
    assert ok, msg
    ok, msg = frames_match(restarted.read_counts().toPandas(), tr.traffic_counts(stored, "10 minutes").toPandas())
    assert ok, msg
    q = restarted.read_quarantine().drop("date").toPandas()
    ok, msg = frames_match(q, pas.passage_quarantine(raw).drop("date").toPandas())
    assert ok, msg


def test_emission_stream_counts_every_step_once(spark, sf001, scratch):
    steps = Tables(spark, sf001).emission_steps.withColumn("_k", (F.col("time") % 3).cast("int"))
    landing = f"{scratch}/landing"
    _land(steps, landing, "_k", [2, 0, 1])
    s = EmissionStream(spark, f"{scratch}/store")
    s.run(landing, max_files=1)
    s.run(landing, max_files=1)
    batch = em.emission_grid(em_src.emission_samples(steps.drop("_k")))
    ok, msg = frames_match(s.read().toPandas(), batch.toPandas(), rel=1e-9, abs_=1e-9)
    assert ok, msg


def test_air_stream_newest_document_wins_in_any_order(spark, sf001, scratch):
    feed = Tables(spark, sf001).air_feed
    ids = sorted((r[0] for r in feed.select("doc_id").collect()), reverse=True)
    landing = f"{scratch}/landing"
    _land(feed, landing, "doc_id", ids)
    s = AirStream(spark, f"{scratch}/store")
    s.run(landing, max_files=1)
    ok, msg = frames_match(s.read().toPandas(), air_src.readings(feed).toPandas())
    assert ok, msg
