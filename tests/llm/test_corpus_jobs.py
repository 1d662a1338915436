"""The corpus jobs over a small folder of tables, each column against a value
worked out in plain Python. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from campusflow.llm import corpus_jobs

DOCS = "doc_id long, text string, lang string, source string, row string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_Z = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def documents(corpus):
    """Unique ids, as the table promises, and odd texts."""
    rows = {r[0]: r for r in corpus if r[0] is not None}
    rng = random.Random(8)
    rows |= {2000 + i: (2000 + i, "$$ %% ## " * rng.randint(5, 40), "en", "a", "x") for i in range(40)}
    return list(rows.values())


@pytest.fixture(scope="module")
def items(documents):
    """Passages of documents, one shorter than a window, one without words, one null."""
    words = [WORD.findall((r[1] or "").translate(A_Z)) for r in documents[:30:6]]
    return [(i, " ".join(w[3:18]).upper()) for i, w in enumerate(words)] + [(50, "One more!"), (51, "..."), (52, None)]


@pytest.fixture(scope="module")
def folder(spark, documents, items, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": (documents, DOCS), "benchmark": (items, "item_id long, text string"),
        "labels": ([(r[0], int(r[0] < 2000), 0) for r in documents], "doc_id long, quality int, toxic int"),
        "pages": ([(i, f"http://a.org/{i}", [None, "", "<p>é</p>"][i % 3]) for i in range(9)], "page_id long, url string, html string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_shards(spark, folder, documents):
    found = {r.doc_id: r for r in corpus_jobs.run_document_shards(spark, folder).collect()}
    slots = defaultdict(list)
    for doc_id, text, *_ in documents:
        r, data = found.pop(doc_id), (text or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert not found and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_contamination(spark, folder, documents, items):
    found = {tuple(r) for r in corpus_jobs.run_benchmark_contamination(spark, folder).collect()}
    windows = defaultdict(set)
    for item, text in items:
        words = WORD.findall((text or "").translate(A_Z))
        for i in range(max(1, len(words) - 9)) if words else ():
            windows[tuple(words[i: i + 10])].add(item)
    want = set()
    for doc_id, text, *_ in documents:
        words, hit, hitters = WORD.findall((text or "").translate(A_Z)), set(), set()
        for window, who in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i: i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    hitters |= who
        names = ",".join(sorted(map(str, hitters)))
        want.add((doc_id, len(words), len(hit), len(hitters), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    assert found == want and sum(r[-1] for r in want) > 3


def test_mixture(spark, folder, documents):
    rows = corpus_jobs.run_curriculum_mixture(spark, folder).collect()
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in documents}
    total = Counter()
    for r in documents:
        total[r[3]] += size[r[0]]
    source, taken, target = {r[0]: r[3] for r in documents}, Counter(), {}
    assert len(rows) == len(documents)
    for r in rows:
        assert (r.size, r.source_size) == (size[r.doc_id], total[source[r.doc_id]])
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(total.values()))
    largest = max(size.values())
    assert all(abs(taken[s] - target[s]) <= 2 * largest and target[s] <= 3 * total[s] + 1e-6 for s in total)


def test_near_duplicates(spark, folder, documents):
    sets = {}
    for doc_id, text, *_ in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(A_Z))
        sets[doc_id] = {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = {tuple(r) for r in corpus_jobs.run_near_duplicates(spark, folder).collect()}
    assert found == {(d, len(s), group[d], group[d] == d) for d, s in sets.items()}


def test_scores_and_languages(spark, folder, documents):
    scores = {r.doc_id: r for r in corpus_jobs.run_quality_scores(spark, folder).collect()}
    languages = {r.doc_id: r for r in corpus_jobs.run_languages(spark, folder).collect()}
    assert len(scores) == len(languages) == len(documents)
    for doc_id, text, *_ in documents:
        fold = zlib.crc32(str(doc_id).encode())
        r, own = scores[doc_id], languages[doc_id]
        assert r.held_out == (fold % 5 == 0) and r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1
        assert own.held_out == (fold % 4 == 2) and 0 <= own.score <= 1
        assert (own.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_pages(spark, folder):
    found = sorted(map(tuple, corpus_jobs.run_page_archives(spark, folder).collect()))
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    data = [b"", b"", "<p>é</p>".encode()]
    assert found == [(i, len(data[i % 3]), digest(data[i % 3]), "response" if i in (0, 2) else "revisit",
                      None if i in (0, 2) else (2 if i % 3 == 2 else 0)) for i in range(9)]


def test_pipeline_from_start_to_end(spark, folder, documents):
    rows = corpus_pipeline.run(spark, folder).collect()
    known = {r[0]: r[1] for r in documents}
    assert rows and all(known[r.doc_id] == r.text and r.doc_id < 2000 for r in rows)  # symbols alone are no good text
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    leaked = {r.doc_id for r in corpus_jobs.run_benchmark_contamination(spark, folder).collect() if r.contaminated}
    copies = {r.doc_id for r in corpus_jobs.run_near_duplicates(spark, folder).collect() if not r.kept}
    assert not leaked & {r.doc_id for r in rows} and len(copies & {r.doc_id for r in rows}) < len(copies) / 2


def test_pipeline_without_documents(spark, folder, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
