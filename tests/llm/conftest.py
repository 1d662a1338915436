"""Small corpora made up for these tests: copies, near copies, odd rows."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, row string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls in every column, blank texts, repeated rows and repeated ids."""
    return [(900, None, None, None, None), (901, "", "en", "a", ""), (902, " \n\t ", "en", None, "x"),
            (903, "one", "en", "b", "x"), (903, "one", "en", "b", "x"), (903, "one more", "en", "b", "x"),
            (None, "no id here at all", "en", "c", "x"), (904, "éß 漢字 ÉA", "de", "c", "x")]


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for i in range(60):
        words = sentence(rng, rng.randint(20, 120)).split()
        rows.append((10 * i, " ".join(words), "en", f"s{i % 4}", "x"))
        if i % 5 == 0:  # an exact copy and near copies
            rows.append((10 * i + 1, " ".join(words), "en", f"s{i % 4}", "x"))
            for k in (2, 3, 4):
                near = words.copy()
                near[rng.randrange(len(near))] = "changed"
                rows.append((10 * i + k, "\n".join([" ".join(near[:15]), " ".join(near[15:])]), "en", "s1", "x"))
    return rows + odd_rows()


@pytest.fixture()
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCS)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
