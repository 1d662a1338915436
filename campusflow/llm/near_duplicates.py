"""Near-duplicate documents: MinHash with banding, then exact confirmation.

Two documents are linked when their sets of word shingles overlap by at least
``min_similarity`` (Jaccard). Every document gets ``N_HASHES`` minima of
universal hashes over its set; documents that agree on all minima of a band
become candidates, a sketch of the signature drops hopeless candidates, and the
full sets decide. Groups are the connected components of the confirmed links.

Documents with the same shingle set are one node, so thousands of copies cost
one comparison. Inside a band's bucket every member is first compared with one
hub only, the member that shares most with the rest. Members that are still in
different components are then compared with each other: finer sketches are
tested inside the join, so only pairs near the threshold ever become rows. No
link between groups is lost, and a large group never expands into all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.storage import content_keys, stored, whole_row
from campusflow.llm.text_blocks import blocks, mix, space_words

KEYS = ["key_a", "key_b"]
SHINGLE_WORDS = 5
N_HASHES = 128
BAND_ROWS = 4  # 32 bands of 4 minima miss a pair of similarity 0.75 about 5 times in a million
FINE_HASHES = 1024
# A sketch keeps one bit of each minimum. Pairs are dropped when their sketches
# differ by more than this many standard deviations from what two sets exactly
# at the threshold would show (about 3 in 100,000 such pairs).
SKETCH_DEVIATIONS = 4.0

_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """For each block of texts, the sorted distinct shingle hashes of each text.

    A text with fewer than ``SHINGLE_WORDS`` words has its whole word sequence
    as one shingle; a text without words, or null, has none.
    """
    for block in blocks(column):
        words, first = space_words(block)
        n = len(words)
        chain = np.zeros(max(0, n - SHINGLE_WORDS + 1), dtype=np.uint64)
        for j in range(SHINGLE_WORDS):
            chain = chain * _STEP + words[j: j + len(chain)]
        chain = mix(chain)
        sets = []
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= SHINGLE_WORDS:
                sets.append(np.unique(chain[a: b - SHINGLE_WORDS + 1]))
            elif b > a:
                whole = np.array([b - a], dtype=np.uint64)
                for w in words[a:b]:
                    whole = mix(whole * _STEP + w)
                sets.append(whole)
            else:
                sets.append(words[:0])
        yield sets


def minima(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Minima of ``n_hashes`` universal hashes, one row per non-empty set."""
    shingles = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    factors = mix(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    offsets = mix(np.arange(1 << 20, (1 << 20) + n_hashes, dtype=np.uint64))
    out = np.empty((len(sets), n_hashes), dtype=np.uint64)
    for i in range(n_hashes):
        out[:, i] = np.minimum.reduceat(shingles * factors[i] + offsets[i], starts)
    return out >> np.uint64(32)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ``BAND_ROWS`` minima."""
    bands = signatures.reshape(len(signatures), -1, BAND_ROWS)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for j in range(BAND_ROWS):
        keys = mix(keys * _STEP + bands[:, :, j])
    return keys.view(np.int64)


def sketches(signatures: np.ndarray) -> np.ndarray:
    """The lowest bit of every minimum, packed into 64-bit integers."""
    return np.packbits((signatures & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)


def _rows(values: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for sets in shingle_sets(batch.column("text")):
            some = [s for s in sets if len(s)]
            signatures = minima(some, N_HASHES) if some else np.empty((0, N_HASHES), dtype=np.uint64)
            row = pa.array(np.cumsum([len(s) > 0 for s in sets]) - 1, mask=np.array([not len(s) for s in sets]))
            node = pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in some], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(at, len(sets)) for c in ("doc_id", *KEYS)),
                 pa.array([len(s) for s in sets], pa.int64()), node.take(row),
                 _rows(sketches(signatures)).take(row), _rows(band_keys(signatures)).take(row)],
                names=["doc_id", *KEYS, "n_shingles", "node", "sketch", "bands"])
            at += len(sets)


def _fine_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for sets in shingle_sets(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(at, len(sets)), _rows(sketches(minima(sets, FINE_HASHES)))],
                names=["node", "sketch"])
            at += len(sets)


def _overlapping(min_similarity: int):
    """Keep pairs of texts whose full shingle sets are similar enough."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([s for sets in shingle_sets(batch.column(c)) for s in sets] for c in ("text_a", "text_b"))
            near = []
            for a, b in zip(left, right):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * shared >= min_similarity * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return keep


def _sketches_agree(n_hashes: int, min_similarity: int) -> Column:
    """Whether the sketches of ``x`` and ``y`` allow the wanted similarity."""
    differ = (1 - min_similarity / 100) / 2  # chance that one bit differs at the threshold
    most = n_hashes * differ + SKETCH_DEVIATIONS * math.sqrt(n_hashes * differ * (1 - differ))
    bits = "+".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(n_hashes // 64))
    return F.expr(f"{bits} <= {math.ceil(most)}")


def _confirmed(pairs: DataFrame, texts: DataFrame, min_similarity: int) -> DataFrame:
    """The candidate ``pairs`` (a, b) of nodes whose full sets are similar enough."""
    text = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    return stored(
        pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")
        .mapInArrow(_overlapping(min_similarity), "a binary, b binary"), "links")


def near_duplicate_groups(docs: DataFrame, min_similarity: int = 75) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``min_similarity`` is a percentage. Returns one row per input row:
    ``doc_id, key_a, key_b, n_shingles, component, component_id``. The keys are
    ``content_keys`` of id and text, ``component`` tells the groups apart, and
    ``component_id`` is the smallest ``doc_id`` of the group.

    Null, empty and blank texts have no shingles and stand alone. Repeated
    rows and equal texts fall into one group. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", *content_keys("doc_id", "text"))
    prints = stored(docs.mapInArrow(
        _fingerprint, "doc_id long, key_a long, key_b long, n_shingles long, node binary, sketch array<long>, bands array<long>"),
        "signatures")
    # Documents with the same set share a node: take its bands once.
    nodes = prints.filter("node is not null").groupBy("node").agg(
        F.min(F.struct(*KEYS, "sketch", "bands")).alias("one")).select("node", "one.*")
    members = nodes.select("node", "sketch", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = stored(members.join(sizes, "band"), "buckets")

    central = shared.groupBy("node").agg(F.sum("n").alias("shares"))
    ranked = shared.join(central, "node").select("band", "node", "sketch", "shares")
    hubs = ranked.groupBy("band").agg(F.max(F.struct("shares", "node", "sketch")).alias("hub")).select("band", "hub.*")
    pairs = stored(
        ranked.alias("x").join(hubs.alias("y"), "band")
        .filter((F.col("x.node") != F.col("y.node")) & _sketches_agree(N_HASHES, min_similarity))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), "candidates")
    source = nodes.join(shared.select("node").distinct(), "node").select("node", *KEYS)
    texts = stored(docs.join(source, KEYS).select("node", "text").dropDuplicates(["node"]), "texts")
    links = _confirmed(pairs, texts, min_similarity)
    groups = stored(connected_components(links), "groups")

    # Buckets that still hold several groups: compare their members across groups.
    placed = (shared.select("band", "node").join(groups, "node", "left")
              .select("band", "node", F.coalesce("component", "node").alias("component")))
    spread = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = stored(placed.join(spread.filter("low != high").select("band"), "band"), "mixed-buckets")
    fine = stored(texts.join(mixed.select("node").distinct(), "node").select("node", "text")
                  .mapInArrow(_fine_sketch, "node binary, sketch array<long>"), "sketches")
    mixed = mixed.join(fine, "node").join(nodes.select("node", "bands"), "node")
    across = stored(
        mixed.alias("x").join(mixed.alias("y"), "band")
        .filter((F.col("x.component") < F.col("y.component")) & _sketches_agree(FINE_HASHES, min_similarity)
                & F.expr("array_min(array_intersect(x.bands, y.bands)) = x.band"))  # a pair counts once
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), "candidates")
    groups = connected_components(links.union(_confirmed(across, texts, min_similarity)))

    placed = prints.select("doc_id", *KEYS, "n_shingles", "node").join(groups, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    first = placed.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return placed.join(first, "component", "left").select(
        "doc_id", *KEYS, "n_shingles", "component", F.coalesce("first_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, min_similarity: int = 75) -> DataFrame:
    """``docs`` with one row per group of near-duplicates, the one with the
    smallest ``doc_id``; columns unchanged. Rows without words stand alone and
    stay; identical rows count as one."""
    groups = near_duplicate_groups(docs, min_similarity)
    alone = F.when(F.col("n_shingles") == 0, F.struct("key_a", "key_b"))
    first = F.min(F.struct("doc_id", "key_a", "key_b")).alias("first")
    kept = stored(groups.groupBy("component", alone).agg(first).select("first.key_a", "first.key_b"), "kept")
    rows = docs.select(whole_row(docs), *content_keys("doc_id", "text"))
    return rows.join(kept, KEYS).dropDuplicates(KEYS).select("row.*")
