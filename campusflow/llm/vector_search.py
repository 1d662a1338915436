"""Exact top-k search by inner product over a pivot-distance index.

Vectors are put on a sphere (one more component makes all lengths equal), where
the largest inner product is the smallest distance. Each is keyed by its
nearest pivot and the distance to it, and the sorted keys are cut into annuli
of bounded size. A query first searches the annulus it lies in. The k-th score
found there bounds the distance of any better vector, and the triangle
inequality rules out every annulus that is farther from the query than that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from campusflow.llm.storage import stored

N_PIVOTS = 32  # taken from the distinct vectors by hash
ANNULUS_ROWS = 1024
QUERY_BLOCK = 256
SCALE = 256


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``code``, the vector's components times 256 rounded down.

    Null vectors and vectors with null, infinite or NaN components are left
    out; identical rows count once.
    """
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    code = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return vectors.filter(F.col("embedding").isNotNull() & fit).select("vec_id", code.alias("code")).distinct()


def _matrix(codes, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(codes), width))
    for row, code in zip(out, codes):
        row[: len(code)] = code
    return out


def _on_sphere(m: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack([m, np.sqrt(np.maximum(0.0, longest - (m * m).sum(axis=1)))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(0.0, squares))


def _best(scores: np.ndarray, ids: list, own: int, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of one query, ties to the smaller id. ``ids``
    lists the ids that share each vector; the query's own id is left out."""
    floor = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -np.inf
    found = [(-int(scores[i]), int(v)) for i in np.flatnonzero(scores >= floor) for v in ids[i] if v != own]
    return [(-s, v) for s, v in sorted(found)[:k]]


def top_k(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` best matches of every query among all other vectors.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on ``vec_id``. Returns ``query_id, rank, vec_id, score``, the score being
    the inner product of the quantised vectors. Ties go to the smaller id, and
    a query with fewer than ``k`` others gets them all. See ``quantised`` for
    vectors that take no part. No vectors give no rows.
    """
    codes = stored(quantised(vectors), "codes")
    # Of vectors that many rows share, the k + 1 smallest ids are enough.
    by_id = W.Window.partitionBy("code").orderBy("vec_id")
    shared = (codes.withColumn("n", F.row_number().over(by_id)).filter(F.col("n") <= k + 1)
              .groupBy("code").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    length = F.aggregate("code", F.lit(0.0), lambda a, x: a + x * x)
    longest, width = codes.agg(F.max(length), F.max(F.size("code"))).first()
    longest, width = longest or 0.0, width or 0
    chosen = codes.select("code").distinct().orderBy(F.xxhash64("code"), "code").limit(N_PIVOTS).collect()
    pivots = _on_sphere(_matrix([r[0] for r in chosen], width), longest)

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            if len(df):
                d = _distances(_on_sphere(_matrix(df["code"], width), longest), pivots)
                yield df.assign(pivot=d.argmin(axis=1), distance=d.min(axis=1))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            for pivot, ring in df.groupby("pivot"):
                for a in range(0, len(ring), ANNULUS_ROWS):
                    part = ring.iloc[a: a + ANNULUS_ROWS]
                    yield pd.DataFrame({"pivot": [pivot], "low": part["distance"].min(), "high": part["distance"].max(),
                                        "ids": [list(part["ids"])], "codes": [list(part["code"])]})

    keyed = shared.mapInPandas(locate, "code array<double>, ids array<long>, pivot int, distance double")
    keyed = stored(keyed, "keyed-vectors")
    annuli = stored(
        keyed.repartitionByRange("pivot", "distance", "code").sortWithinPartitions("pivot", "distance")
        .mapInPandas(cut, "pivot int, low double, high double, ids array<array<long>>, codes array<array<double>>")
        .withColumn("annulus", F.monotonically_increasing_id()), "annuli")

    def search_home(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query's k-th best score within its own annulus."""
        for df in frames:
            m = _matrix(df["code"], width)
            bound = [-np.inf] * len(df)
            for annulus, rows in df.reset_index(drop=True).groupby("annulus"):
                ring = _matrix(rows["codes"].iloc[0], width)
                for i in rows.index:
                    best = _best(ring @ m[i], rows["ids"].iloc[0], df["vec_id"].iloc[i], k)
                    bound[i] = best[-1][0] if len(best) == k else -np.inf
            yield pd.DataFrame({"vec_id": df["vec_id"], "code": df["code"], "bound": bound})

    queries = codes.filter(is_query).join(keyed.select("code", "pivot", "distance"), "code")
    home = queries.join(annuli, "pivot").filter("distance between low and high").dropDuplicates(["vec_id", "code"])
    home = home.select("vec_id", "code", "annulus", "ids", "codes").mapInPandas(
        search_home, "vec_id long, code array<double>, bound double")

    def reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks of queries, with the distances at each pivot that may hold better vectors."""
        for df in frames:
            for a in range(0, len(df), QUERY_BLOCK):
                part = df.iloc[a: a + QUERY_BLOCK]
                m = _matrix(part["code"], width)
                d = _distances(np.column_stack([m, np.zeros(len(m))]), pivots)
                bound = part["bound"].to_numpy()
                radius = np.sqrt(np.maximum(0.0, (m * m).sum(axis=1) + longest - 2 * bound))[:, None]
                slack = 1e-6 * (1 + d)  # rounding must not exclude anything
                yield pd.DataFrame({"vec_ids": [part["vec_id"].tolist()], "query_codes": [list(part["code"])],
                                    "bounds": [bound.tolist()], "near": [(d - radius - slack).min(axis=0).tolist()],
                                    "far": [(d + radius + slack).max(axis=0).tolist()]})

    blocks = stored(home.mapInPandas(
        reach, "vec_ids array<long>, query_codes array<array<double>>, bounds array<double>, "
               "near array<double>, far array<double>"), "query-blocks")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            out = []
            for r in df.itertuples():
                scores = _matrix(r.query_codes, width) @ _matrix(r.codes, width).T
                for i, (own, bound) in enumerate(zip(r.vec_ids, r.bounds)):
                    if scores[i].max() >= bound:
                        out += [(own, v, s) for s, v in _best(scores[i], r.ids, own, k) if s >= bound]
            yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    rings = (blocks.select("*", F.posexplode(F.arrays_zip("near", "far")).alias("pivot", "reach"))
             .join(annuli, "pivot").filter("high >= reach.near and low <= reach.far"))
    found = rings.select("vec_ids", "query_codes", "bounds", "ids", "codes").mapInPandas(
        search, "query_id long, vec_id long, score long")
    order = W.Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
