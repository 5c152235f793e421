"""Passage supersession, validation, counts, matrices, fallbacks and gap reports."""

import datetime as dt

from pyspark.sql import functions as F

from smogmap.operators import traffic as tr
from smogmap.schemas import BOXES, PASSAGES
from smogmap.sources import passages as pas

T = dt.datetime


def _passages(spark, rows):
    return spark.createDataFrame(rows, PASSAGES)


def _batches(spark):
    # Day 1 fetched twice (the later batch supersedes); day 2 fetched once mid-day.
    early = T(2025, 9, 1, 12, 0)
    late = T(2025, 9, 2, 2, 0)
    mid = T(2025, 9, 2, 12, 0)
    rows = [
        ("2025-09-01", "07:00:00", 670, 40.0, 41.0, early),
        ("2025-09-01", "07:00:00", 670, 40.0, 41.0, late),
        ("2025-09-01", "07:09:59", 670, 30.0, None, late),
        ("2025-09-01", "07:09:59", 670, 30.0, None, late),
        ("2025-09-01", " 7:35:00", 671, None, 20.0, late),
        ("2025-09-01", "24:00:00", 671, 1.0, 1.0, late),
        ("2025-09-01", "08:00:00", None, 1.0, 1.0, late),
        ("2025-09-02", "10:00:00", 999, 1.0, 1.0, mid),
    ]
    return _passages(spark, rows)


def test_stored_passages_keep_latest_batch_valid_rows(spark):
    s = pas.stored_passages(_batches(spark)).collect()
    assert len(s) == 5
    assert {r.box_id for r in s} == {670, 671, 999}
    assert all(r.fetched_at in (T(2025, 9, 2, 2, 0), T(2025, 9, 2, 12, 0)) for r in s)
    assert T(2025, 9, 1, 7, 35) in {r.ts for r in s}


def test_quarantine_lists_invalid_rows_of_latest_batch_only(spark):
    q = pas.passage_quarantine(_batches(spark)).collect()
    assert sorted((r.time, r.reason) for r in q) == [("08:00:00", "no_box"), ("24:00:00", "bad_time")]


def test_counts_and_matrix_fill_zeros(spark):
    counts = tr.traffic_counts(pas.stored_passages(_batches(spark)), "10 minutes")
    got = {(r.box_id, r.ts): r.vehicles for r in counts.collect()}
    assert got[(670, T(2025, 9, 1, 7, 0))] == 3
    assert got[(671, T(2025, 9, 1, 7, 30))] == 1
    m = tr.traffic_matrix(counts, [670, 671]).collect()
    cells = {(r.ts, r.box_id): r.vehicles for r in m}
    assert cells[(T(2025, 9, 1, 7, 0), 671)] == 0
    assert cells[(T(2025, 9, 1, 7, 30), 670)] == 0
    assert (T(2025, 9, 1, 7, 10), 670) not in cells
    assert len(m) == 2 * 2


def test_counts_conserve_rows(spark, sf001):
    from smogmap.sources.tables import Tables

    t = Tables(spark, sf001)
    stored = pas.stored_passages(t.passages)
    total = tr.traffic_counts(stored, "1 hour").agg(F.sum("vehicles")).first()[0]
    assert total == stored.count()


def test_current_traffic_falls_back_once(spark):
    fetched = T(2025, 9, 3, 3, 0)
    rows = [("2025-09-01", f"{h:02d}:10:00", 670, 1.0, 1.0, fetched) for h in (6, 7, 8)]
    rows += [("2025-09-02", "07:10:00", 670, 1.0, 1.0, fetched), ("2025-09-02", "09:10:00", 671, 1.0, 1.0, fetched)]
    stored = pas.stored_passages(_passages(spark, rows))
    got = tr.current_traffic(stored, "2025-09-02", "7:00", "10:00").collect()
    assert {r.day_used for r in got} == {dt.date(2025, 9, 1)}
    assert sorted((r.ts.hour, r.box_id, r.vehicles) for r in got) == [(7, 670, 1), (8, 670, 1)]
    got2 = tr.current_traffic(stored, "2025-09-01", "7:00", "10:00").collect()
    assert {r.day_used for r in got2} == {dt.date(2025, 9, 1)}


def test_day_status(spark):
    rows = [
        ("2025-09-01", "07:00:00", 670, 1.0, 1.0, T(2025, 9, 2, 1, 0)),
        ("2025-09-02", "07:00:00", 670, 1.0, 1.0, T(2025, 9, 2, 12, 0)),
        ("2025-09-03", "--:--:--", 670, 1.0, 1.0, T(2025, 9, 4, 1, 0)),
    ]
    got = {r.date: (r.status, r.latest_fetch) for r in tr.day_status(_passages(spark, rows), "2025-09-01", "2025-09-04").collect()}
    assert got == {
        dt.date(2025, 9, 2): ("partial", T(2025, 9, 2, 12, 0)),
        dt.date(2025, 9, 3): ("empty", T(2025, 9, 4, 1, 0)),
        dt.date(2025, 9, 4): ("missing", None),
    }


def test_box_outage_days(spark):
    rows = [
        ("2025-09-01", "07:00:00", 670, 1.0, 1.0, T(2025, 9, 2, 1, 0)),
        ("2025-09-02", "07:00:00", 671, 1.0, 1.0, T(2025, 9, 3, 1, 0)),
        ("2025-09-03", "07:00:00", 671, 1.0, 1.0, T(2025, 9, 3, 9, 0)),
    ]
    boxes = spark.createDataFrame(
        [(670, 1, 48.0, 11.0, None, 1, ["e"], True), (671, 1, 48.0, 11.0, None, 1, ["f"], True),
         (672, 1, 48.0, 11.0, None, 1, ["g"], False)], BOXES)
    got = sorted((r.box_id, r.date) for r in tr.box_outage_days(_passages(spark, rows), boxes).collect())
    assert got == [(670, dt.date(2025, 9, 2)), (671, dt.date(2025, 9, 1))]


def test_keyed_json_sums_to_passages(spark, sf001):
    import json

    from smogmap.sources.tables import Tables

    t = Tables(spark, sf001)
    stored = pas.stored_passages(t.passages)
    docs = tr.keyed_json(tr.traffic_counts(stored, "1 hour")).collect()
    total = sum(v["vehicles"] for d in docs for v in json.loads(d.doc).values())
    assert total == stored.count()
    first = json.loads(docs[0].doc)
    assert all(len(k) == 16 and k[10] == " " for k in first)


def test_batches_landed_later_are_seen_in_the_same_session(spark, scratch):
    """Made-up passages: a second batch of a day replaces the first one."""
    from smogmap.sources.passages import latest_batch_rows

    folder = f"{scratch}/passages"
    batch = "select '2025-09-01' date, '07:00:00' time, 1L boxID, timestamp_ntz'{}' fetched_at from range({})"
    spark.sql(batch.format("2025-09-01 12:00:00", 2)).write.parquet(folder)
    assert latest_batch_rows(spark.read.parquet(folder)).count() == 2
    spark.sql(batch.format("2025-09-02 12:00:00", 5)).write.mode("append").parquet(folder)
    assert latest_batch_rows(spark.read.parquet(folder)).count() == 5


def test_dates_are_parsed_once_a_day(spark, sf0001):
    from smogmap.sources.passages import stored_passages

    plan = stored_passages(spark.read.parquet(f"{sf0001}/passages.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    assert "as date)" not in plan
