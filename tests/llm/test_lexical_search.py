"""Word search against a plain scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from campusflow.llm.lexical_search import best_positions, impact_lists, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_Z = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(A_Z))


def by_hand(docs, queries, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in set(queries):
        scores = []
        for doc_id, c in counts:
            score = 0
            for t in set(terms(text)) & c.keys():
                m = 50 + 50 * c.total() * n_docs // n_words
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("k", [1, 5, 500])
def test_ranks_like_a_full_scan(spark, docs, corpus, k):
    texts = [(r[0], r[1]) for r in corpus]
    queries = [(i, texts[i * 7][1]) for i in range(6)] + [(90, "ÉA one ONE zzz"), (91, None), (92, ""), (93, "unknownword")]
    queries += [(90, "ÉA one ONE zzz")]  # asked twice
    found = search(docs, spark.createDataFrame(queries, "item_id long, text string"), k)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(texts, queries, k)


def test_very_long_text_and_ties(spark):
    texts = [(i, "same words here") for i in range(40, 0, -1)] + [(99, "other words " * 400_000)]
    queries = [(1, "same here other")]
    found = search(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), 5)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(texts, queries, 5)


def test_empty_tables(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert search(docs, none).count() == 0
    assert search(no_docs, spark.createDataFrame([(1, "one")], none.schema)).count() == 0


def test_reading_stops_early_without_missing_anything():
    rng = np.random.default_rng(3)
    n, n_terms = 5000, 3
    starts = np.arange(n + 1) * n_terms
    impacts = (rng.pareto(1.0, n * n_terms) * 100).astype(np.int64)
    lists = impact_lists(starts, np.tile(np.arange(n_terms), n), impacts, n_terms)
    docs, scores = best_positions(lists, np.arange(n_terms), 10, 1)
    totals = impacts.reshape(n, n_terms).sum(axis=1)
    assert len(docs) < n / 2
    assert (scores == totals[docs]).all() and set(np.flatnonzero(totals >= np.sort(totals)[-10])) <= set(docs)
