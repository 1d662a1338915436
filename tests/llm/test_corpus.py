"""Sharding, mixing, scoring, archiving and searching on small tables."""

from __future__ import annotations

import base64
import gzip
import hashlib
import heapq
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campusflow.llm import curriculum, language_mixture, quality, sharding, vector_search, web_archive
from campusflow.llm.storage import stored
from campusflow.llm.text_blocks import blocks


def test_shards(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("kept out").alias("slot"))
    tree = sharding.even_tree(12)
    rows = sharding.shard_documents(docs, tree, sharding.with_new_region(tree)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 12)
    assert sorted(slots) == list(range(12)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 250 < sum(r.grown_shard == 12 for r in rows) < 520


def test_weight_change_moves_only_to_the_heavier_side(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"))
    tree = sharding.even_tree(20)
    heavier = [s._replace(weight=2.0) if s.region == 1 else s for s in tree]
    moved = sharding.shard_documents(docs, tree, heavier).filter("shard != grown_shard").collect()
    assert moved and all(r.grown_shard >= 10 for r in moved)


def test_shards_of_odd_rows(docs, no_docs, corpus):
    assert sharding.shard_documents(docs, sharding.even_tree(3)).count() == len(corpus)
    assert sharding.shard_documents(no_docs, sharding.even_tree(3)).count() == 0


def test_source_targets(spark):
    sizes = {"a": 10, "b": 1000, "c": 400, "d": 2000, None: 50}
    rows = curriculum.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    want, left = {}, sum(sizes.values())
    while True:  # share, fix those above their limit, share the rest again
        rest = [s for s in sizes if s not in want]
        share = {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        full = [s for s in rest if share[s] > 3 * sizes[s]]
        if not full:
            break
        for s in full:
            want[s] = 3 * sizes[s]
            left -= want[s]
    want |= share
    assert {r.source: pytest.approx(r.target) for r in rows} == want


def test_mixture(docs, no_docs, corpus):
    plan = curriculum.plan_mixture(docs).cache()
    rows = plan.collect()
    assert len(rows) == len(corpus)
    taken, largest = Counter(), Counter()
    for r in rows:
        source = r["row"]["source"]
        taken[source] += r["size"] * len(r.moments)
        largest[source] = max(largest[source], r["size"])
        assert len(r.moments) <= 3 and all(0 <= m <= 1 for m in r.moments)
    for r in rows:
        assert abs(taken[r["row"]["source"]] - r.target) <= largest[r["row"]["source"]]
    ordered = curriculum.training_order(plan)
    assert ordered.columns == docs.columns and ordered.count() == sum(len(r.moments) for r in rows)
    assert curriculum.training_order(curriculum.plan_mixture(no_docs)).count() == 0


def test_slots_keep_the_training_order(spark, docs):
    uses = [(m, r["row"]["doc_id"]) for r in curriculum.plan_mixture(docs.dropna()).collect() for m in r.moments]
    mixture = stored(corpus_pipeline.mix_sources(spark, docs.dropna().repartition(3), ""), "mixture")
    shards = defaultdict(list)
    for r in corpus_pipeline.assign_shards(spark, mixture, "").orderBy("shard", "slot").collect():
        shards[r.shard].append((r.slot, r.doc_id))
    of = {doc_id: shard for shard, rows in shards.items() for _, doc_id in rows}
    want = defaultdict(list)
    for _, doc_id in sorted(uses):
        want[of[doc_id]].append((len(want[of[doc_id]]), doc_id))
    assert shards == want


def marked_text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 90))]
    return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)


def test_quality_on_held_out_texts(spark, docs, no_docs):
    rng = random.Random(3)
    rows = [(i, marked_text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(quality.labelled_texts(table, table.select("doc_id", "quality")))
    scored = quality.score(table, model).filter(quality.held_out(F.col("doc_id"))).collect()
    assert len(scored) > 40
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in scored) / len(scored) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score(docs, model).collect())
    assert quality.drop_poor(docs, model).columns == docs.columns
    always_good = quality.train(table.select("text", F.lit(1).alias("label")))
    assert {r.score > 0.9 for r in quality.score(docs, always_good).collect()} == {True}
    nothing = quality.train(table.select("text", F.lit(None).cast("int").alias("label")))
    assert {r.score for r in quality.score(docs, nothing).collect()} == {0.5}
    assert quality.drop_poor(no_docs, model).count() == 0


def test_languages(spark, docs, no_docs):
    rng = random.Random(4)
    letters = {"aa": "abcdefgh", "bb": "mnopqrst"}
    text = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))
    rows = [(lang, text(lang, 80)) for lang in letters for _ in range(30)]
    model = language_mixture.learn(spark.createDataFrame(rows, "lang string, text string"))
    tests = [(1, text("aa", 40)), (2, text("bb", 40)), (3, text("aa", 30) + " " + text("bb", 10)), (4, "123 ?!"), (5, None)]
    got = {r.doc_id: r for r in language_mixture.identify(
        spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "aa", "und", "und"]
    assert got[3].languages["bb"] == pytest.approx(0.25, abs=0.05) and list(got[1].languages) == ["aa"]
    assert language_mixture.identify(docs, language_mixture.learn(no_docs)).filter("lang_pred != 'und'").count() == 0


def test_rare_languages_are_learned(spark):
    rows = [("aa", f"abc bcd {i}") for i in range(3000)] + [("bb", "mno nop"), ("cc", "xyz yzx"), ("cc", "zxy yzx")]
    model = language_mixture.learn(spark.createDataFrame(rows, "lang string, text string"), training_rows=20)
    assert model.languages == ["aa", "bb", "cc"]


def test_a_third_language_can_help_where_a_second_does_not():
    block = next(blocks(pa.array(["aaa " * 24 + "bbb " * 12 + "ccc " * 4])))
    low, grams = language_mixture._trigrams(block)
    # Log-likelihood of a letter in each language: the first two are much alike.
    table = np.zeros((language_mixture.BUCKETS, 3), dtype=np.float32)
    for letter, fits in zip(b"abc", [(0, -0.05, -3), (-0.15, 0, -3), (-3, -3, 0)]):
        table[grams[low == letter]] = fits
    share = language_mixture.proportions(block, language_mixture.Model(["a", "b", "c"], table))
    assert share[0, 2] == pytest.approx(0.1, abs=0.02)


def test_a_very_long_text_has_the_mixture_of_its_parts():
    rng = np.random.default_rng(2)
    model = language_mixture.Model(["a", "b", "c"], rng.normal(-8, 2, (language_mixture.BUCKETS, 3)).astype(np.float32))
    part = " ".join(random.Random(2).choices(["some", "words", "in", "several", "tongues", "été"], k=400)) + " "
    short, long = (next(blocks(pa.array([text]))) for text in (part * 20, part * 4000))  # 50 kB and 10 MB
    assert language_mixture.proportions(long, model) == pytest.approx(language_mixture.proportions(short, model), abs=0.01)


def test_loser_tree():
    rng = random.Random(1)
    for n in range(7):
        runs = [sorted((rng.randrange(20), i) for _ in range(rng.randrange(9))) for i in range(n)]
        assert list(web_archive.merge_runs([iter(r) for r in runs])) == list(heapq.merge(*runs))


def test_archives_round_trip(spark):
    urls = ["http://b.org/x?q=1", "https://a.org/", None, "no url\n", "http://[bad", "http://a.org/é"]
    rows = [(i, urls[i % 6], ["<p>same</p>", f"page {i} é\r\n\r\n", None, ""][i % 4]) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    index = web_archive.write_archives(pages.withColumn("captured", F.timestamp_seconds("page_id")))
    history = web_archive.capture_history(index).collect()
    keys = [(r.url_key, r.captured, r.page_id) for r in history]
    assert keys == sorted(keys) and len(keys) == 40
    first = {}
    for r in web_archive.read_archives(index).orderBy("page_id").collect():
        payload = (rows[r.page_id][2] or "").encode()
        holder = first.setdefault(payload, r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if holder == r.page_id else ("revisit", holder))
        assert r.html == (payload.decode() if holder == r.page_id else None)


def test_archives_state_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        pages = spark.createDataFrame([(1, "http://a.org", "x"), (2, None, None)], "page_id long, url string, html string")
        when = F.when(F.col("page_id") == 1, F.timestamp_seconds(F.lit(86_400)))
        index = web_archive.write_archives(pages.withColumn("captured", when)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    dates = {}
    for r in index:
        with open(r.file.removeprefix("file:"), "rb") as f:
            f.seek(r.start)
            dates[r.page_id] = web_archive.parse_record(gzip.decompress(f.read(r.length)))["warc-date"]
    assert dates == {1: "1970-01-02T00:00:00Z", 2: "1970-01-01T00:00:00Z"}
    none = web_archive.write_archives(pages.limit(0).withColumn("captured", when))
    assert web_archive.read_archives(web_archive.capture_history(none)).count() == 0


def test_nearest_vectors(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)], "x") for i in range(300)] + [(i, [0.5] * 8, "x") for i in range(300, 330)]
    rows += [(400, None, "x"), (401, [None] * 8, "x"), (402, [math.nan] * 8, "x"), (403, [math.inf] * 8, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    codes = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.collect() if r.vec_id < 400}
    want = set()
    for q in range(0, 330, 10):
        best = sorted((-sum(a * b for a, b in zip(codes[q], c)), v) for v, c in codes.items() if v != q)[:5]
        want |= {(q, i + 1, v, -s) for i, (s, v) in enumerate(best)}
    assert set(map(tuple, vector_search.top_k(table, F.col("vec_id") % 10 == 0).collect())) == want
    assert vector_search.top_k(table.filter("vec_id >= 400"), F.col("vec_id") >= 0).count() == 0
    few = vector_search.top_k(table.filter("vec_id < 3"), F.col("vec_id") == 0).collect()
    scores = sorted((-sum(a * b for a, b in zip(codes[0], codes[v])), v) for v in (1, 2))
    assert sorted(map(tuple, few)) == [(0, i + 1, v, -s) for i, (s, v) in enumerate(scores)]
