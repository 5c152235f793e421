"""Properties: partitioning never changes a result, reloads are idempotent, parsing follows its rule."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smogmap.functions.clock import passage_clock
from smogmap.operators import emissions as em
from smogmap.operators import traffic as tr
from smogmap.plans.compare import frames_match
from smogmap.sources import emissions as em_src
from smogmap.sources import passages as pas
from smogmap.sources.tables import Tables


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    raw = Tables(spark, sf001).passages
    a = tr.traffic_counts(pas.stored_passages(raw), "10 minutes").toPandas()
    b = tr.traffic_counts(pas.stored_passages(raw.repartition(13, "boxID")), "10 minutes").toPandas()
    c = tr.traffic_counts(pas.stored_passages(raw.repartition(5)), "10 minutes").toPandas()
    assert frames_match(a, b)[0] and frames_match(a, c)[0]


def test_grid_does_not_depend_on_partitioning(spark, sf001):
    steps = Tables(spark, sf001).emission_steps
    a = em.emission_grid(em_src.emission_samples(steps)).toPandas()
    b = em.emission_grid(em_src.emission_samples(steps.repartition(11, "time"))).toPandas()
    ok, msg = frames_match(a, b, rel=1e-9, abs_=1e-9)
    assert ok, msg


def test_day_store_reload_is_idempotent(spark, sf001, scratch):
    raw = Tables(spark, sf001).passages
    store = pas.day_store(spark, f"{scratch}/days")
    store.merge(pas.day_rows(raw, F.lit("feed")))
    first = pas.read_days(store).toPandas()
    store.merge(pas.day_rows(raw, F.lit("feed")))
    second = pas.read_days(store).toPandas()
    assert frames_match(first, second)[0]
    one_day = raw.filter(F.col("date") == "2025-10-01")
    store.merge(pas.day_rows(one_day, F.lit("feed")))
    third = pas.read_days(store).toPandas()
    assert frames_match(first, third)[0]


def _valid(text):
    if text is None:
        return False
    t = text.strip(" ")
    m = re.fullmatch(r"(\d{1,2}):(\d{2}):(\d{2})", t)
    return bool(m) and int(m.group(1)) <= 23 and int(m.group(2)) <= 59 and int(m.group(3)) <= 59


CLOCKS = st.one_of(
    st.none(),
    st.builds(lambda h, m, s, pad, lead, trail: f"{lead}{h:0{pad}d}:{m:02d}:{s:02d}{trail}",
              st.integers(0, 30), st.integers(0, 70), st.integers(0, 70), st.sampled_from([1, 2]),
              st.sampled_from(["", " ", "  "]), st.sampled_from(["", " "])),
    st.text(alphabet="0123456789:. -", max_size=10),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(CLOCKS, min_size=1, max_size=40))
def test_clock_validity_follows_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    valid, secs = passage_clock(F.col("t"))
    got = [(r[0], r[1]) for r in df.select(valid, secs).collect()]
    for text, (v, s) in zip(texts, got):
        assert v == _valid(text), text
        if v:
            h, m, sec = (int(x) for x in text.strip(" ").split(":"))
            assert s == h * 3600 + m * 60 + sec
