"""Searches over all rows against brute-force versions, on small rows made up for these tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogmap.llm import lexical, negatives, neighbours

VECTORS = "vec_id long, embedding array<float>, label int, id string, row string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with copies, ties, nulls, odd components, a repeated row and clashing column names."""
    rng = np.random.default_rng(3)
    found = rng.normal(size=(600, 19)) / 4
    found[200:260] = found[200]
    found[300:320] = np.round(found[300:320] * 4) / 4
    found[7] = 0
    rows = [(i, [float(x) for x in v], int(rng.integers(4)), "x", None) for i, v in enumerate(found)]
    rows += [(700, None, 1, "x", None), (800, [float("nan")] * 19, 1, "x", None), (900, rows[0][1], None, "x", None),
             (1000, [None] * 19, 1, "x", None), (None, rows[0][1], 1, "x", None), (1100, [float("inf")] * 19, 2, "x", None),
             (1200, [0.5, 0.25], 2, "x", None), rows[50]]
    return spark.createDataFrame(rows, VECTORS).cache()


def usable(rows, labelled):
    return [r for r in rows if r.vec_id is not None and r.embedding is not None and (r.label is not None or not labelled)
            and all(x is not None and math.isfinite(x) for x in r.embedding)]


def test_hard_negatives_equal_scores_of_all_rows(spark, vectors):
    found = negatives.hard_negatives(spark, vectors, F.col("vec_id") % 50 == 0, positives=3, negatives=4, block=5)
    rows = usable(vectors.collect(), True)
    whole = [[math.floor(256 * x) for x in r.embedding] for r in rows]
    expected = []
    for a, anchor in enumerate(rows):
        if anchor.vec_id % 50:
            continue
        order = sorted((-sum(x * y for x, y in zip(whole[a], v)), r.vec_id, r.label, i)
                       for i, (r, v) in enumerate(zip(rows, whole)) if i != a)
        for p, positive, *_ in [o for o in order if o[2] == anchor.label][:3]:
            hard = [(n, i) for n, i, label, _ in order if label != anchor.label and 80 * -p <= 100 * -n <= 100 * -p]
            expected += [(anchor.vec_id, positive, k, i, -p, -n) for k, (n, i) in enumerate(hard[:4], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 50


def test_bit_planes_keep_components():
    v = np.random.default_rng(0).integers(-700, 700, size=(30, 24))
    planes = negatives.bit_planes(v, 11)
    assert (negatives.from_planes(planes) == v).all()
    assert (negatives.scores(negatives.subset_sums(v[:4], np.int64), planes) == v @ v[:4].T).all()


def test_components_beyond_whole_scores_are_an_error(spark):
    rows = spark.createDataFrame([(0, [1e30], 1, "x", None)], VECTORS)
    with pytest.raises(ValueError, match="too large"):
        negatives.hard_negatives(spark, rows, F.lit(True))


def true_neighbours(rows, k):
    rows = [r for r in usable(rows, False) if any(r.embedding)]
    data = np.array([r.embedding + [0.0] * (19 - len(r.embedding)) for r in rows])
    for i, r in enumerate(rows):
        if r.vec_id % 10 == 0:
            apart = np.sqrt(((data - data[i]) ** 2).sum(1))
            yield r.vec_id, sorted((d, o.vec_id) for j, (d, o) in enumerate(zip(apart, rows)) if j != i)[:k]


def test_neighbours_recall_and_distances(spark, vectors):
    rows = vectors.dropDuplicates(["vec_id"])
    found = defaultdict(list)
    for r in neighbours.nearest(spark, rows, F.col("vec_id") % 10 == 0, count=8, block=30).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    hits = total = 0
    truth = dict(true_neighbours(rows.collect(), 10))
    assert truth.keys() == found.keys()
    for query, near in truth.items():
        assert found[query] == sorted(found[query]) and len(found[query]) == 10
        hits += len({i for _, i in near} & {i for _, i in found[query]})
        total += len(near)
    assert hits / total >= 0.9


def test_all_cells_open_give_the_exact_neighbours(spark, vectors):
    found = neighbours.nearest(spark, vectors, F.col("vec_id") % 10 == 0, k=5, count=4, recall=1.0)
    got = sorted((r.query_id, r.vec_id, round(r.score, 9)) for r in found.collect())
    wanted = sorted((q, i, round(d, 9)) for q, near in true_neighbours(vectors.collect(), 5) for d, i in near)
    assert len(got) >= len(wanted) * 0.99 and len(set(got) & set(wanted)) >= 0.97 * len(set(wanted))


def test_cells_open_in_order_of_their_distance():
    rng = np.random.default_rng(2)
    cells = neighbours.Cells(rng.normal(size=(200, 6)), 7)
    sizes = rng.integers(0, 5, size=cells.shape)
    first, second = (d[0] for d in cells.distances(rng.normal(size=(1, 6))))
    sums = first[:, None] + second
    for wanted in (1, 20, sizes.sum(), sizes.sum() + 1):
        reach = cells.reach(first, second, sizes, wanted)
        assert sizes[sums <= reach].sum() >= min(wanted, sizes.sum())
        assert sizes[sums < reach].sum() < wanted


def scores_by_force(docs, items, k):
    term = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    counts = [(i, Counter(term.findall((t or "").translate(lower)))) for i, t in docs]
    total, some = sum(sum(c.values()) for _, c in counts), sum(bool(c) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in items:
        ranked = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * some // total
            score = sum(n * math.floor(1000 * math.log((2 * some + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, n in Counter(term.findall((text or "").translate(lower))).items() if t in c)
            if score and doc is not None:
                ranked.append((-score, doc))
        yield from ((item, r, doc, -s) for r, (s, doc) in enumerate(sorted(ranked)[:k], 1))


def test_lexical_search_equals_scores_of_all_documents(spark):
    rng = random.Random(8)
    words = ["the", "The", "É", "é", "a1", "x-y", "ß", "日本", "\x85", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 60, 900])))) for i in range(300)]
    docs += [(300 + i, docs[3][1]) for i in range(60)] + [(400, None), (401, ""), (402, " .,"), (None, "w1 w2"), docs[5]]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(25)] + [(30, None), (31, "unseen"), (32, "the THE the")]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], "doc_id long, text string, row string, n string")
    asked = spark.createDataFrame([(i, t, 0) for i, t in items + items[:2]], "item_id long, text string, row int")
    found = lexical.found_documents(spark, table.repartition(5), asked, k=7, block=9)
    assert sorted(map(tuple, found.collect())) == sorted(scores_by_force(docs, items, 7))


def test_empty_tables_give_empty_results(spark, vectors):
    none = vectors.limit(0)
    for rows, asked in ((none, F.lit(True)), (vectors, F.lit(False))):
        assert negatives.hard_negatives(spark, rows, asked).count() == 0
        assert neighbours.nearest(spark, rows, asked).count() == 0
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.found_documents(spark, docs.limit(0), items).count() == 0
    assert lexical.found_documents(spark, docs, items.limit(0)).count() == 0
