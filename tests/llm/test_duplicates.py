"""Near-duplicates, repeated lines, repeated passages and benchmark leaks
against brute-force versions on small corpora."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from campusflow.llm import decontamination, line_dedup, near_duplicates, repeated_passages
from campusflow.llm.components import connected_components


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 3), (9, 8), (8, 9), (20, 21)] + [(100, i) for i in range(101, 140)] + [(139, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {n: 1 for n in (1, 2, 3, *range(100, 140))} | {8: 8, 9: 8, 20: 20, 21: 20}


def test_near_duplicates(docs, corpus):
    sets = [shingles(r[1]) for r in corpus]
    group = list(range(len(corpus)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    ids = [min((r[0] for r, g in zip(corpus, group) if g == own and r[0] is not None), default=None) for own in group]
    want = Counter((r[0], len(s), i) for r, s, i in zip(corpus, sets, ids))
    rows = near_duplicates.near_duplicate_groups(docs)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows.collect()) == want
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    wordless = {r for r, s in zip(corpus, sets) if not s}
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + len(wordless)


def test_repeated_lines(docs, corpus):
    lines, want = [], Counter()
    for i, (doc_id, text, *_) in enumerate(sorted(corpus, key=lambda r: (r[0] is not None, r[0] or 0))):
        for at, line in enumerate((text or "").split("\n")):
            lines.append((i, doc_id, at, frozenset(w for w in line.split(" ") if w)))
    gone = {(i, at) for i, doc_id, at, words in lines if words and any(
        (-1 if d is None else d, a) < (-1 if doc_id is None else doc_id, at)
        and 100 * len(words & other) >= 85 * len(words | other) for _, d, a, other in lines)}
    want = Counter(doc_id for i, doc_id, at, _ in lines if (i, at) in gone)
    got = line_dedup.drop_repeated_lines(docs).selectExpr("row.doc_id", "size(removed) n").collect()
    assert len(got) == len(corpus)
    assert {r.doc_id: r.n for r in got if r.n} == dict(want)


@pytest.mark.parametrize("similarity", [60, 75, 85, 100])
def test_lines_that_differ_by_few_words(spark, similarity):
    rng = random.Random(similarity)
    lines = []
    for _ in range(40):  # short and long lines, each with some words taken out or added
        words = rng.sample([f"w{i}" for i in range(300)], rng.randint(1, 40))
        for changes in range(4):
            lines.append(" ".join(rng.sample(words, len(words))))
            words = words[1:] if rng.random() < 0.5 and len(words) > 1 else [*words, f"new{changes}"]
    rng.shuffle(lines)
    sets = [set(line.split()) for line in lines]
    want = {i for i, a in enumerate(sets) if any(100 * len(a & b) >= similarity * len(a | b) for b in sets[:i])}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = line_dedup.drop_repeated_lines(docs, similarity).filter("size(removed) > 0").select("row.doc_id").collect()
    assert {r.doc_id for r in got} == want


def test_unlike_lines_of_common_words_do_not_meet(spark, monkeypatch):
    tables = {}
    keep = line_dedup.stored
    monkeypatch.setattr(line_dedup, "stored", lambda df, label: tables.setdefault(label, keep(df, label)))
    rng = random.Random(3)
    words = [f"w{i}" for i in range(2000)]
    docs = spark.createDataFrame([(i, " ".join(rng.sample(words, 30))) for i in range(1000)], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(docs).filter("size(removed) > 0").count() == 0
    moved = [df for label, df in tables.items() if label.startswith("shared-") and "line" in df.columns]
    assert len(moved) == 1 and moved[0].count() < 1000


def test_repeated_passages(docs, corpus):
    texts = [(r[0], (r[1] or "").encode()) for r in corpus]
    seen = Counter(t[i:i + 100] for _, t in texts for i in range(len(t) - 99))
    want = Counter()
    for doc_id, t in texts:
        gone = {i + k for i in range(len(t) - 99) if seen[t[i:i + 100]] > 1 for k in range(100)}
        kept = bytes(b for i, b in enumerate(t) if i not in gone)
        want[doc_id, len(t), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeated_passages.remove_repeats(docs, length=100).collect())) == want


def test_copies_of_a_text_are_marked_once(spark, corpus, monkeypatch):
    tables = {}
    keep = repeated_passages.stored
    monkeypatch.setattr(repeated_passages, "stored", lambda df, label: tables.setdefault(label, keep(df, label)))
    text = corpus[0][1] * 3
    docs = spark.createDataFrame([(i, text) for i in range(300)], "doc_id long, text string").repartition(4)
    rows = repeated_passages.remove_repeats(docs).collect()
    assert len(rows) == 300 and {r.n_removed for r in rows} == {len(text)}
    marks = tables["stretches"].groupBy("key", "first").count()
    assert marks.count() > 1 and marks.filter("count > 1").count() == 0


def test_periodic_text_repeats_within_itself(spark):
    docs = spark.createDataFrame([(1, "the " * 200), (2, "x" * 199)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeated_passages.remove_repeats(docs).collect()} == {1: 800, 2: 0}


def test_benchmark_leaks(spark, docs, corpus):
    # Made-up Greek with initials, whose capital sigma has two lower-case forms.
    greek = "Ο Κ.Σ. Νέος και ο Α.Σ. Παλιός με τον Γ.Σ. Μικρό"
    corpus = [*corpus, (910, greek, "el", "a", "x"), (911, "είπε ο Λ.Σ. Ψηλός", "el", "a", "x")]
    docs = spark.createDataFrame(corpus, docs.schema)
    items = [(1, " ".join(corpus[0][1].upper().split()[3:18])), (2, corpus[5][1]), (3, "No id here"), (4, None), (5, "..."),
             (None, "éß 漢字"), (6, "changed"), (7, greek), (8, "Λ.Σ. Ψηλός")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t))
    windows = [(i, w[s:s + 10]) for i, t in items for w in [words(t)] if w for s in range(max(1, len(w) - 9))]
    want = Counter()
    for doc_id, text, *_ in corpus:
        w = words(text)
        at = [(i, s, len(x)) for i, x in windows for s in range(len(w) - len(x) + 1) if w[s:s + len(x)] == x]
        want[doc_id, len(w), len({s + k for _, s, n in at for k in range(n)}),
             tuple(sorted({str(i) for i, *_ in at if i is not None}))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination_report(docs, table).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    clean = decontamination.drop_leaks(docs, table)
    assert clean.columns == docs.columns
    assert clean.count() == sum(n for (_, _, hit, _), n in want.items() if not hit)


def test_empty_tables(spark, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.drop_near_duplicates(no_docs), line_dedup.drop_repeated_lines(no_docs),
                   repeated_passages.remove_repeats(no_docs), decontamination.contamination_report(no_docs, items)):
        assert result.count() == 0


def test_leak_of_a_very_long_text(spark):
    rng = random.Random(3)
    text = " ".join(f"w{rng.randrange(1 << 20):x}" for _ in range(60_000))
    docs = spark.createDataFrame([(1, "Before. " + text), (2, "again " * 60_000)], "doc_id long, text string")
    report = decontamination.contamination_report(docs, spark.createDataFrame([("a", text), ("b", "short one")], "item_id string, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in report.collect()} == {
        1: (60_001, 60_000, ["a"]), 2: (60_000, 0, [])}
