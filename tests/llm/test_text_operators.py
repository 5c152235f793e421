"""Text operators against brute-force versions on small rows made up for these tests."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogmap.llm import contamination, html_text, language_model, licenses, packing, quality, repeats, simhash, urls, warc

DOCS = "doc_id long, text string, source string, row string, _row long"


def word_text(rng, n, vocabulary=40):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with exact and near copies, nulls, empty texts and repeated rows."""
    rng = random.Random(5)
    texts = [word_text(rng, rng.choice([1, 3, 30, 80, 400]), 500) for _ in range(40)]
    texts += texts[:10] + [t + " tail" for t in texts[10:25]] + [None, "", "  \n", "é ü " * 30]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-6:], DOCS).cache()


def groups_by_force(prints, max_distance):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(prints, 2):
        if bin(int(prints[a], 16) ^ int(prints[b], 16)).count("1") <= max_distance:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: root(i) for i in prints}


def test_near_duplicate_groups_equal_all_pairs(spark, docs):
    rows = simhash.near_duplicates(spark, docs).collect()
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert len(rows) == docs.count()
    assert {r.doc_id: r.component_id for r in rows} == groups_by_force(prints, 4)
    kept = simhash.keep_one_each(spark, docs)
    assert kept.count() == len({r.component_id for r in rows}) and kept.columns == docs.columns


def test_unequal_partitions_lose_no_pair(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-2**62, 2**62, size=60)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(63, size=4, replace=False)) for b in base]
    prints = sorted({*map(int, base), *near})
    found = {tuple(r) for r in simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fp long"), 4).collect()}
    assert found == {(a, b) for a, b in itertools.combinations(prints, 2) if bin((a ^ b) & (2**64 - 1)).count("1") <= 4}
    for rows in (10, 10**6, 10**10):
        plan = simhash.allocate(rows, np.full((64, 64), rows / 4.0) + np.eye(64) * rows / 4, 4)
        assert sum(t + 1 for _, t in plan) == 5


def test_probes_for_close_fingerprints_are_not_gathered_on_the_driver(spark):
    prints = spark.range(500).select(F.xxhash64("id").alias("fp"))
    assert "Broadcast" not in simhash.close_pairs(prints, 4)._jdf.queryExecution().executedPlan().toString()


def strip_by_force(texts, length):
    seen, out = set(), []
    for data in texts:
        gone = set()
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone.update(range(i, i + length))
            seen.add(part)
        out.append(bytes(b for i, b in enumerate(data) if i not in gone))
    return out


def test_repeats_equal_a_search_of_every_string(spark):
    rng = random.Random(3)
    shared = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (12, 30, 45)]
    texts = ["".join(rng.choice([rng.choice(shared), "".join(rng.choice("abcd") for _ in range(9))]) for _ in range(8))
             for _ in range(60)] + ["a" * 90, "ab" * 40, "", None, "short"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows, r = repeats.remove_repeats(spark, df, length=12)
    found = {x[0]: bytes(x[1]) for x in rows.select("doc_id", f"{r}.kept").collect()}
    assert [found[i] for i in range(len(texts))] == strip_by_force([(t or "").encode() for t in texts], 12)


def test_blocks_of_a_long_text_lose_no_repeat(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 64)
    data = bytes(random.Random(2).choice(b"abc") for _ in range(500))
    parts = list(repeats.segments(data, 20))
    starts = np.concatenate([np.arange(a, b + 1) for _, _, first, last, *_ in parts for a, b in zip(first, last)])
    assert (starts == np.arange(481)).all()


def test_equal_strings_share_the_bytes_beside_their_owner():
    rng, seen, again = random.Random(1), {}, 0
    for _ in range(60):
        data = bytes(rng.choice(b"abc") for _ in range(90))
        for owner, _, first, last, middle, left, right in repeats.segments(data, 12):
            for o, a, b, m, to_left, to_right in zip(owner, first, last, middle, left, right):
                for start in range(a, b + 1):
                    half = (o, start <= m, to_left if start <= m else to_right)
                    again += data[start:start + 12] in seen
                    assert seen.setdefault(data[start:start + 12], half) == half
    assert again


def test_contained_items_equal_a_full_comparison(spark):
    rng = random.Random(9)
    items = [word_text(rng, n, 300) for n in (3, 8, 20, 60)] + ["", None, "only"]
    texts = []
    for _ in range(30):
        words = (rng.choice(items[:4]) + " " + word_text(rng, 200, 300)).split()
        words[rng.randrange(12)] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", "x only y"]
    found = contamination.contained_items(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                          spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    wanted = set()
    for (d, text), (i, item) in itertools.product(enumerate(texts), enumerate(items)):
        width = min(5, len((item or "").split()))
        grams = lambda t: {tuple((t or "").split()[k:k + width]) for k in range(len((t or "").split()) - width + 1)}
        if width and len(grams(item) & grams(text)) >= 0.8 * len(grams(item)):
            wanted.add((d, i))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == wanted


def test_word_ids_equal_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 50)
    words = packing.WordIds(packing.default_tokenizer())
    rng = random.Random(3)
    parts = ["It's", "we'LL", "a.b", "x<|endoftext|>y", "<|ENDOFTEXT|>", "e\u0301.", "e\u0338", "a=\u0338b", "9km", "don't-stop", "\u00a0", "\x1c",
             "ΣΑΣ", "İx", "\n", "...", "(a)", "|", "<", ">", "'", "s", "ß,", "漢字。", "\u0301", "_", "🙂k", "\t", " "]
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(3000))]
    for text in texts:
        assert words.of(text) == words.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_sequences_hold_every_token_once(spark, docs):
    pieces = packing.token_pieces(docs, packing.default_tokenizer(), capacity=64)
    rows = packing.pack(spark, pieces, capacity=64).toPandas()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 64
    assert rows["length"].sum() == pieces.agg(F.sum("length")).first()[0]
    assert rows["sequence_id"].nunique() <= 1.05 * rows["length"].sum() / 64 + 1


def test_best_fit_takes_the_tightest_bin():
    lengths = np.random.default_rng(0).integers(1, 101, size=500)
    bins, _ = packing.best_fit(lengths, 100)
    room, wanted = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 100) - lengths[i])
    assert len(room) == bins.max() + 1


def test_quality_counts_and_host_verdict(spark):
    assert quality.text_counts("a b c a b c d\n#x\n#x\n \n") == (9, 11, 2, 1, 6, 3)
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "bad" if i < 200 else good, "spam", "", 0) for i in range(201)] + [(300 + i, good, None, "", 0) for i in range(50)]
    judged, q = quality.judge(spark, spark.createDataFrame(rows, DOCS), ["doc_id"])
    assert {r[0] for r in judged.filter(F.col(q)["kept"]).select("doc_id").collect()} == set(range(300, 350))


def test_a_short_repeated_line_does_not_reject_a_long_text(spark):
    prose = " ".join(f"word{i}" for i in range(120))
    texts = [f"short line\n{prose}\nshort line", f"{prose}\n{prose}\nend"]
    rows = [(i, t, f"s{i}", "", 0) for i, t in enumerate(texts)]
    judged, q = quality.judge(spark, spark.createDataFrame(rows, DOCS), ["doc_id"])
    assert {r[0]: r[1] for r in judged.select("doc_id", f"{q}.kept").collect()} == {0: True, 1: False}


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://b.example/x", "line\r\n\r\nWARC/1.1\r\n"), (2, "http://A.example/y\n", "same é"), (3, None, "same é"),
             (4, "http://a.example/", None), (5, "nohost", ""), (None, "http://a.example/z", "n")]
    index = warc.capture_index(spark, warc.write_archives(spark, spark.createDataFrame(pages, "page_id long, url string, html string")))
    rows = {r.page_id: r for r in index.collect()}
    assert {k: (r.payload_bytes, r.record_type, r.refers_to) for k, r in rows.items()} == {
        "1": (18, "response", None), "2": (7, "response", None), "3": (7, "revisit", "2"),
        "4": (0, "response", None), "5": (0, "revisit", "4"), None: (1, "response", None)}
    import base64
    assert rows["3"].payload_digest == base64.b32encode(hashlib.sha1("same é".encode()).digest()).decode()
    keys = [r.url_key for r in index.collect()]
    assert keys == sorted(keys)


def test_loser_tree_merges_in_order():
    rng = random.Random(0)
    for k in range(1, 9):
        runs = [sorted((rng.randrange(50),) for _ in range(rng.randrange(12))) for _ in range(k)]
        assert list(warc.LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_main_text_leaves_boilerplate_out():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First
    line <b>bold</b>.<p>Second<script>x="</p>"</script></article><section id=comments><p>Nice post</p></section>
    <footer>(c)</footer>"""
    assert html_text.main_text(page) == "A & B\nFirst line bold.\nSecond"
    for odd in ("", "<![foo bar", "<a <b>", "</", "<script>x", "&#xD800;"):
        html_text.main_text(odd)


def test_wrappers_and_open_heads_do_not_empty_a_page():
    prose = [" ".join(f"word{i}" for i in range(n, n + 60)) for n in (0, 60, 120)]
    body = "".join(f"<p>{p}</p>" for p in prose)
    nav = "<nav><a href=/>Home</a></nav>"
    aside = '<div class="sidebar"><p>Other things to read here</p></div>'
    for page in (f"<html><head><title>T</title><body>{nav}{body}", f"<head><title>T</title><meta charset=utf-8>{nav}{body}",
                 f"<title>T</title></head><body><form action=/>{nav}{body}<input></form>",
                 f'<body><div class="page has-sidebar">{nav}{body}{aside}</div>'):
        assert html_text.main_text(page) == "\n".join(prose)
    assert html_text.main_text(f"<article>{prose[0]}</article><div id=comments>{body * 3}</div>") == prose[0]


def test_cut_equals_the_best_of_all_labellings():
    rng = random.Random(4)
    for _ in range(30):
        scores = [rng.uniform(-3, 3) for _ in range(7)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(7), 2) if rng.random() < 0.4]

        def cost(labels):
            return sum(s if s > 0 and not x else -s if s < 0 and x else 0 for s, x in zip(scores, labels)) + sum(
                w for a, b, w in edges if labels[a] != labels[b])

        assert cost(html_text.source_side(scores, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=7))))


def test_model_beats_word_counts_on_unseen_texts(spark):
    rng = random.Random(6)
    phrases = ["the red fox runs", "a blue bird sings", "one old man reads"]
    rows = [(i, " ".join(rng.choice(phrases) for _ in range(60))) for i in range(60)] + [(60, None), (61, "unknown")]
    out = language_model.score_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 1)
    held = out.filter("held_out and doc_id < 60").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.8 * held[1] and out.count() == 62


def test_training_step_adds_up_the_slopes_of_every_row():
    m, rng = language_model, random.Random(8)
    text = word_text(rng, 300)
    prior = np.log(np.full((m.WIDTH + 1, m.WIDTH), 1 / m.WIDTH, dtype=np.float32))
    classes = m.Classes(np.array([], dtype=np.uint64), prior)
    start = np.random.default_rng(8).normal(size=(m.ROWS, m.WIDTH)).astype(np.float32)
    weights, used = m.train_part([text], classes, start, 0.1)
    words = m.word_hashes(text)
    rows, node, goal = m.choices(m.contexts(words), classes.of(words))
    total, times = np.zeros(start.shape), np.zeros(m.ROWS)
    for choice, (at, outcome) in enumerate(zip(node, goal)):
        places = rows[:, choice]
        odds = np.exp(prior[at] + start[places].sum(axis=0, dtype=float))
        slope = odds / odds.sum() - (np.arange(m.WIDTH) == outcome)
        for place in places:
            total[place] += slope
            times[place] += 1
    assert np.allclose(weights, start - 0.1 * total / np.sqrt(1 + total ** 2), atol=1e-5) and (used == times).all()


def test_url_verdicts(spark):
    addresses = ["http://X.Example.org/es/1?q", "https://example.org/en/12", "http://a.com/de/1", "http://a.com/x", None, "nohost"]
    pages = spark.createDataFrame([(i, u, '<a href="http://a.com/">') for i, u in enumerate(addresses)],
                                  "page_id long, url string, html string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(spark, pages).collect()}
    assert rows[0] == ("x.example.org", "/es/1", "example.org/es/", "block")
    assert rows[1][2:] == ("example.org/en/1", "block") and rows[2][2:] == ("com/de/", "block")
    assert rows[3][2] is None and rows[4] == rows[5] == ("", "", None, "allow")


def test_licenses_come_from_headers_then_directories(spark):
    files = [("a/LICENSE", "Released under the MIT License"), ("a/b/x.py", "code here"), ("a/b/y.py", "# Licensed under CC BY-NC 4.0\ncode"),
             ("z/x.py", "the code"), (None, None)]
    rows = licenses.license_scan(spark, spark.createDataFrame(files, "path string, text string")).select("path", "license_scan.*").collect()
    assert {r.path: (r.license, r.origin) for r in rows} == {
        "a/LICENSE": ("MIT", "header"), "a/b/x.py": ("MIT", "directory"), "a/b/y.py": ("CC-BY-NC-4.0", "header"),
        "z/x.py": (None, None), None: (None, None)}


def test_documents_inherit_the_license_text_of_their_source(spark, scratch):
    mit, isc = (f"Copyright A\n{text}" for text in (licenses.MIT, licenses.ISC))
    rows = [(1, "one", mit), (2, "one", "plain prose"), (3, "one", "prose\nLicensed under CC BY-NC 4.0."), (4, "two", "plain prose"),
            (5, "two", mit + "\nand much more prose" * 100), (6, "both", mit), (7, "both", isc), (8, "both", "plain prose"), (9, None, mit), (10, None, None)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.license, r.origin) for r in licenses.document_licenses(spark, scratch).collect()}
    assert found == {1: ("MIT", "header"), 2: ("MIT", "directory"), 3: ("CC-BY-NC-4.0", "header"), 4: (None, None), 5: ("MIT", "header"),
                     6: ("MIT", "header"), 7: ("ISC", "header"), 8: (None, None), 9: ("MIT", "header"), 10: (None, None)}


def test_standard_license_wordings_are_told_apart(spark):
    texts = dict((license, text) for license, level, text in licenses.known_templates() if level == licenses.FULL)
    gpl = """/* This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version %s
 * of the License, or (at your option) any later version.
 */\nint main() {}"""
    wanted = {
        "MIT License": "MIT", "BSD 3-Clause License": "BSD-3-Clause", "# SPDX-License-Identifier: MIT\ncode": "MIT",
        "// SPDX-License-Identifier: GPL-2.0-or-later\ncode": "GPL-2.0", gpl % 2: "GPL-2.0", gpl % 3: "GPL-3.0",
        "MIT License\n\nCopyright (c) 2020 A\n\n" + licenses.MIT: "MIT", "Copyright A\n" + licenses.BSD_2 + "\nTHIS SOFTWARE": "BSD-2-Clause",
        "Copyright A\n" + licenses.BSD_3 + "\nTHIS SOFTWARE": "BSD-3-Clause",
        "# " + licenses.MPL_HEADER.replace("\n", "\n# ") + "\nimport a": "MPL-2.0",
        "Licensed under the GNU General Public License, version 2": "GPL-2.0", "License": None, "the terms of the trade": None,
        **{text: license for license, text in texts.items()}}
    files = spark.createDataFrame([(f"{i}/x", t) for i, t in enumerate(wanted)], "path string, text string")
    rows = licenses.license_scan(spark, files).select("path", "license_scan.license").collect()
    assert {int(r.path[:-2]): r.license for r in rows} == dict(enumerate(wanted.values()))


def test_every_operator_takes_empty_tables(spark, docs):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicates(spark, none).count() == 0
    assert repeats.remove_repeats(spark, none)[0].count() == 0
    assert quality.judge(spark, none, ["doc_id"])[0].count() == 0
    assert contamination.contained_items(spark, docs, items).count() == 0
    assert packing.packed_sequences(spark, none, packing.default_tokenizer()).count() == 0
    assert language_model.score_documents(spark, none, F.lit(False)).count() == 0
    assert warc.capture_index(spark, warc.write_archives(spark, pages)).count() == 0
    assert urls.judge_urls(spark, pages).count() == 0
    assert html_text.extract_text(pages).count() == 0
    assert licenses.license_scan(spark, none.withColumn("path", F.lit("a"))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_keeps_sequences_whole(spark, data_root, folder):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, os.path.join(data_root, folder)).toPandas()
    assert len(rows) and (rows.groupby("sequence_id")["length"].sum() <= 2048).all()


def test_void_elements_add_no_space_and_deep_nesting_stays_small():
    page = "<p>super<wbr>cali pic<img src=x>ture one<br>two</p>"
    assert html_text.main_text(f"<article>{page}</article>") == "supercali picture one two"
    deep = html_text.Blocks()
    deep.feed("<div class=sidebar>" * 40_000 + "far inside")
    deep.end_block()
    html_text.weigh_suspects(deep.blocks, deep.suspects)
    assert len(deep.suspects) == 40_000 and deep.blocks[0].text == "far inside"


def test_training_sequences_carry_their_ids(spark, docs):
    rows = packing.training_sequences(spark, docs, packing.default_tokenizer()).toPandas()
    words = packing.WordIds(packing.default_tokenizer())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in rows[rows.piece == 0].itertuples():
        ids = np.frombuffer(row.ids, "<u4")
        assert ids.tolist() == (words.of(texts[row.doc_id]) + [0])[:2048] and len(ids) == row.length
        assert row.ids_crc32 == zlib.crc32(row.ids)
    assert len(rows) == packing.packed_sequences(spark, docs, packing.default_tokenizer()).count()


def test_pipeline_strips_every_text_once(spark, docs):
    import corpus_pipeline

    plan = corpus_pipeline.drop_repeats(spark, docs.select("doc_id", "text"), "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_text_without_repeats_drops_the_rest_of_a_cut_character(spark):
    # The second text repeats the first byte of its last character only.
    texts = spark.createDataFrame([(1, "abcdefghij\u00e9"), (2, "xabcdefghij\u00e8")], "doc_id long, text string")
    rows, r = repeats.remove_repeats(spark, texts, length=11, as_text=True)
    assert sorted((x.doc_id, x[r].kept, x[r].n_removed) for x in rows.collect()) == [(1, "abcdefghij\u00e9", 0), (2, "x", 11)]


def test_unique_ids_and_sorted_copies_find_the_same_repeats(spark):
    rng = random.Random(3)
    shared = word_text(rng, 40)
    rows = [(i, word_text(rng, 30) + (shared if i % 3 else "")) for i in range(20)]
    as_long, as_text = (spark.createDataFrame(rows, "doc_id long, text string").selectExpr(f"{e} doc_id", "text")
                        for e in ("doc_id", "lpad(string(doc_id), 3, '0')"))
    found = [sorted((int(r[0]), r[1]) for r in repeats.remove_repeats(spark, t)[0].select(
        "doc_id", "_repeats.n_removed").collect()) for t in (as_long.repartition(4), as_text.repartition(3))]
    assert found[0] == found[1] and sum(n for _, n in found[0]) > 0
