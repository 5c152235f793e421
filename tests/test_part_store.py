"""Stores come out the same in every load order, and reloading changes nothing."""

import datetime as dt
import itertools
import json

from pyspark.sql import functions as F

from smogmap.sources import air_feed as air
from smogmap.sources import passages as pas
from smogmap.sources.tables import Tables
from smogmap.streaming import jobs as streams

RAW = "date string, time string, boxID long, entryVelocity double, averageVelocity double, fetched_at timestamp_ntz"


def rows_of(df):
    return sorted(map(str, df.collect()))


def at(day, hour=0):
    return dt.datetime(2025, 9, day, hour)


# Made-up batches: each repeats its day; the second day's newest batch has no valid row.
BATCHES = {
    "morning": [("2025-09-01", "7:00:00", 1, 30.0, 30.0, at(1, 12))],
    "night": [("2025-09-01", "7:00:00", 1, 30.0, 30.0, at(2)), ("2025-09-01", "19:00:00", 2, 40.0, None, at(2)),
              ("2025-09-01", "25:00:00", 2, 40.0, None, at(2)), ("2025-09-02", "8:00:00", 1, 1.0, 1.0, at(2, 12))],
    "late": [("2025-09-02", "--:--:--", 1, 1.0, 1.0, at(9)), ("no day", "8:00:00", 1, 1.0, 1.0, at(9))],
}


def test_day_store_does_not_depend_on_load_order(spark, scratch):
    whole = spark.createDataFrame(sum(BATCHES.values(), []), RAW)
    wanted = rows_of(pas.stored_passages(whole).select(*pas.STORED_COLUMNS)), rows_of(pas.passage_quarantine(whole))
    for n, order in enumerate(itertools.permutations(BATCHES)):
        store = pas.day_store(spark, f"{scratch}/{n}")
        for name in [*order, order[0]]:
            store.merge(pas.day_rows(spark.createDataFrame(BATCHES[name], RAW), F.lit("feed")))
        assert (rows_of(pas.read_days(store)), rows_of(pas.read_quarantine(store))) == wanted, order


def test_parts_of_one_batch_add_up_and_replace_themselves(spark, scratch):
    store = pas.day_store(spark, scratch)
    parts = {"a": BATCHES["night"][:1] * 2, "b": BATCHES["night"][1:3]}
    for source in "abab":
        changed = store.merge(pas.day_rows(spark.createDataFrame(parts[source], RAW), F.lit(source)))
        assert [str(r[0]) for r in changed.collect()] == ["2025-09-01"]
    assert pas.read_days(store).count() == 3 and pas.read_quarantine(store).count() == 1
    assert store.merge(pas.day_rows(spark.createDataFrame(BATCHES["morning"], RAW), F.lit("c"))).count() == 0


def document(doc_id, day, value, sensor="7"):
    points = [{"time": "2025-09-03T01:00:00", "value": value}]
    body = {"features": [{"geometry": {"coordinates": [8.0, 50.0]},
                          "properties": {"type": "lcs", "internal_id": sensor, "timeValueSeries": {"no2": points}}}]}
    return doc_id, "2025-09-01", at(day), json.dumps(body)


def test_month_that_lost_its_readings_is_empty(spark, scratch):
    # Made-up documents: the newest one of sensor 7 holds only a missing value.
    docs = [document(1, 4, 11.0), document(2, 5, -999), document(3, 4, 5.0, "8")]
    for n, order in enumerate(itertools.permutations(docs)):
        store = air.month_store(spark, f"{scratch}/{n}")
        for doc in order:
            feed = spark.createDataFrame([doc], "doc_id long, measure_date string, fetched_at timestamp_ntz, body string")
            store.merge(air.month_rows(feed, F.lit("feed")))
        assert [(r.sensor_id, r.value) for r in air.read_months(store).collect()] == [(8, 5.0)]


def test_streams_read_folders_and_single_files(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    t.passages.repartition(3).write.parquet(f"{scratch}/tables/passages.parquet")
    t.air_feed.repartition(2).write.parquet(f"{scratch}/tables/air_feed.parquet")
    t.emission_steps.repartition(2).write.parquet(f"{scratch}/tables/emission_steps.parquet")
    for job in (streams.stream_ingest_passages, streams.stream_traffic_counts, streams.stream_air_readings):
        assert rows_of(job(spark, f"{scratch}/tables")) == rows_of(job(spark, sf0001)), job
    grids = [streams.stream_emission_grid(spark, d) for d in (f"{scratch}/tables", sf0001)]
    assert grids[0].count() == grids[1].count() > 0
