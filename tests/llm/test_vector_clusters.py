"""K-means over subvector dictionaries against plain integer k-means."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from campusflow.llm.vector_clusters import cluster_vectors

VECTORS = "vec_id long, embedding array<double>, cluster string"


def by_hand(rows, k, rounds, scale):
    rows = [(v, [math.floor(x * scale) for x in e]) for v, e, _ in rows
            if e and len(e) == 4 and all(x is not None and math.isfinite(x) for x in e)]
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [e for _, e in first]
    nearest = lambda e: min((sum((a - b) ** 2 for a, b in zip(e, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, e in rows:
            groups.setdefault(nearest(e)[1], []).append(e)
        for i, members in groups.items():
            centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    found = [(v, *nearest(e)) for v, e in rows]
    total = lambda i: sum(d for _, d, c in found if i in (c, None))
    return sorted((v, c, d, total(c), total(None), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for v, d, c in found)


@pytest.mark.parametrize("k,rounds", [(5, 3), (1, 1), (1000, 2), (6, 0)])
def test_same_clusters_as_plain_k_means(spark, k, rounds):
    rng = random.Random(k)
    rows = [(i, [rng.gauss(i % 5, 0.5) for _ in range(4)], "x") for i in range(200)]
    rows += [(1000 + i, [0.5, -0.25, 0.0, 1.0], "x") for i in range(50)]  # one vector many times
    rows += [(7, rows[7][1], "x")]  # a repeated row
    rows += [(2000, None, "x"), (2001, [], "x"), (2002, [1.0], "x"), (2003, [1.0, None, 1.0, 1.0], "x"),
             (2004, [1.0, float("nan"), 1.0, 1.0], "x"), (2005, [1.0, float("inf"), 1.0, 1.0], None)]
    found = cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), k, rounds, dimensions=4, scale=8)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, k, rounds, 8)


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], VECTORS)).count() == 0
