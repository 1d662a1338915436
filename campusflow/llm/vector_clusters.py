"""K-means over dictionaries of subvectors.

Vectors are cut into blocks of two dimensions. Within a run of vectors, each
block has few distinct subvectors, so a run is stored losslessly as one small
dictionary per block and a code per vector and block. A round computes the exact
distance from each dictionary entry to every centroid once; a vector's distance
is the sum over its codes. Integers throughout keep every sum exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from campusflow.llm.storage import stored

DIMENSIONS = 64
SCALE = 64
WIDTH = 2  # dimensions in a block
RUN_ROWS = 4096

_CODE = "array<array<int>>"


def usable(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id, embedding`` of the vectors that have exactly ``dimensions``
    components, none of them null, infinite or NaN."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter((F.size("embedding") == dimensions) & finite).select("vec_id", "embedding")


def _whole(values: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(values.astype(np.float64) * scale).astype(np.int64)


def _encode(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Runs of vectors as ``ids, entries, codes``: for each block its distinct
    subvectors, laid end to end, and the entry that each vector has there."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), RUN_ROWS):
                run = batch.slice(start, RUN_ROWS)
                whole = _whole(run.column("embedding").flatten().to_numpy(), scale).reshape(len(run), dimensions)
                entries, codes = [], []
                for at in range(0, dimensions, WIDTH):
                    found, code = np.unique(whole[:, at: at + WIDTH], axis=0, return_inverse=True)
                    entries.append(found.ravel())
                    codes.append(code.ravel().astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run.column("vec_id")], pa.list_(run.column("vec_id").type)),
                     pa.array([entries], pa.list_(pa.list_(pa.int64()))), pa.array([codes], pa.list_(pa.list_(pa.int32())))],
                    ["ids", "entries", "codes"])

    ids = vectors.select(F.array("vec_id").alias("ids")).schema["ids"]
    return vectors.mapInArrow(encode, StructType([ids, *StructType.fromDDL(f"entries array<array<long>>, codes {_CODE}")]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]]:
    """The ids of each run, and the subvectors and codes of its blocks."""
    for batch in batches:
        for i in range(len(batch)):
            entries, codes = (batch.column(name)[i].values for name in ("entries", "codes"))
            yield batch.column("ids")[i].values, [
                (e.values.to_numpy().reshape(-1, WIDTH), c.values.to_numpy()) for e, c in zip(entries, codes)]


def _nearest(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid; ties go to the smaller number."""
    total = np.zeros((len(blocks[0][1]), len(centroids)), dtype=np.int64)
    for b, (entries, codes) in enumerate(blocks):
        gap = entries[:, None] - centroids[None, :, b * WIDTH: (b + 1) * WIDTH]
        total += (gap * gap).sum(axis=2)[codes]
    return total.argmin(axis=1), total.min(axis=1)


def _moved(runs: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of each cluster's mean."""
    k, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, dimensions), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for _, blocks in _runs(batches):
            cluster, _ = _nearest(blocks, centroids)
            sizes += np.bincount(cluster, minlength=k)
            for b, (entries, codes) in enumerate(blocks):
                n = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries))
                sums[:, b * WIDTH: (b + 1) * WIDTH] += n.reshape(k, -1) @ entries
        number, place = np.divmod(np.arange(k * dimensions), dimensions)
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array(place), pa.array(sums.ravel()), pa.array(sizes[number])], ["cluster", "place", "total", "n"])

    sums = runs.mapInArrow(add, "cluster long, place long, total long, n long").groupBy("cluster", "place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))
    out = centroids.copy()
    for cluster, place, total, n in sums.collect():  # one number for each component of a centroid
        if n:
            out[cluster, place] = total // n
    return out


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = DIMENSIONS,
                    scale: int = SCALE) -> DataFrame:
    """Assign every usable vector to one of ``k`` clusters.

    ``vectors`` needs ``vec_id`` and ``embedding``; see ``usable`` for rows that
    take no part. Components are multiplied by ``scale`` and rounded down; the
    results must lie within 2**27 of zero. The first centroids are the vectors with the
    smallest SHA-256 of ``1:<vec_id>`` (fewer than ``k`` if there are fewer
    vectors). Repeated rows each count. Returns ``vec_id, cluster, distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid_sha256``. No vectors give no rows.
    """
    if dimensions % WIDTH:
        raise ValueError(f"dimensions must be a multiple of {WIDTH}")
    chosen = usable(vectors, dimensions)
    runs = stored(_encode(chosen, dimensions, scale), "vector-runs")
    draw = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = chosen.orderBy(draw, "embedding").limit(k).select("embedding").collect()
    centroids = _whole(np.array([r[0] for r in first]).reshape(len(first), dimensions), scale)
    if len(first):
        for _ in range(rounds):
            centroids = _moved(runs, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _runs(batches):
            cluster, distance = _nearest(blocks, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    schema = StructType([StructField("vec_id", vectors.schema["vec_id"].dataType),
                         *StructType.fromDDL("cluster int, distance long")])
    found = stored(runs.mapInArrow(assign, schema), "vector-clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = found.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), digests[c]) for c in sorted(inertia)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
