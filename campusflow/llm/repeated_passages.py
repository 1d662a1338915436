"""Removal of passages that occur more than once, by sorted suffixes.

A byte goes when a string of ``length`` bytes that covers it also starts
elsewhere in the corpus. Sorting all suffixes would move the corpus hundreds
of times over, so suffixes are first sorted in stretches: neighbouring
suffixes with the same smallest hash in their first ``length`` bytes form a
stretch, and equal suffixes lie in stretches with equal hashes. Stretches are
range-partitioned by that leading token with sampled splitters and sorted in
their partition. Equal neighbours are repeated as a whole; a stretch that only
shares its leading token with others is opened, and its single suffixes are
range-partitioned, sorted and compared in the same way, across partition
boundaries too.

Bytes are compared by 64-bit hashes, and texts are told apart by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.storage import stored
from campusflow.llm.text_blocks import Block, blocks, rolling, span_hash

TOKEN_BYTES = 70  # length of the strings whose smallest hash is a suffix's leading token
_POSITION = np.uint64((1 << 24) - 1)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, in linear time: every
    window is the end of one chunk and the start of the next."""
    n = len(values) - width + 1
    chunks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    chunks[: len(values)] = values
    chunks = chunks.reshape(-1, width)
    left = np.minimum.accumulate(chunks, axis=1).ravel()
    right = np.minimum.accumulate(chunks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1: width - 1 + n])


def stretches(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of a block: text index, first and last suffix (positions in
    the text), leading token and a hash of all bytes that the suffixes cover."""
    n = len(block.data)
    if n < length:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
    sums = rolling(block.data)
    at = np.arange(n - TOKEN_BYTES + 1)
    # The low bits hold the position, so the leftmost of equal hashes wins.
    hashes = (span_hash(sums, at, at + TOKEN_BYTES) & ~_POSITION) | (at.astype(np.uint64) & _POSITION)
    tokens = _window_minima(hashes, length - TOKEN_BYTES + 1)
    text = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))[: len(tokens)]
    at = at[: len(tokens)]
    whole = np.flatnonzero(at + length <= block.offsets[text + 1])  # suffixes long enough
    if not len(whole):
        return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
    opens = np.ones(len(whole), dtype=bool)
    opens[1:] = (tokens[whole][1:] != tokens[whole][:-1]) | (text[whole][1:] != text[whole][:-1])
    first = whole[opens]
    last = whole[np.append(np.flatnonzero(opens)[1:] - 1, len(whole) - 1)]
    codes = span_hash(sums, first, last + length)
    chosen = first + ((tokens[first] - first.astype(np.uint64)) & _POSITION).astype(np.int64)
    tokens = span_hash(sums, chosen, chosen + TOKEN_BYTES)
    start = block.offsets[text[first]]
    return text[first], first - start, last - start, tokens.view(np.int64), codes.view(np.int64)


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out a partition's third and later copies of a text: two already
    show that all of it is repeated."""
    seen: dict[int, int] = {}
    for batch in batches:
        needed = []
        for i, key in enumerate(batch.column("key").to_pylist()):
            copies = seen.get(key, 0)
            if copies < 2:
                seen[key] = copies + 1
                needed.append(i)
        yield batch if len(needed) == batch.num_rows else batch.take(pa.array(needed, pa.int64()))


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _first_copies(batches):
            keys = batch.column("key").to_numpy()
            for block in blocks(batch.column("text")):
                text, *columns = stretches(block, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[block.first + text], pa.int64()), pa.array(columns[0], pa.int32()),
                     pa.array(columns[1], pa.int32()), pa.array(columns[2]), pa.array(columns[3])],
                    names=["key", "first", "last", "token", "code"])

    return cut


def _whole(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray] | None:
    """A sorted partition's columns; None if it has no rows."""
    parts = [b for b in batches if b.num_rows]
    table = pa.Table.from_batches(parts) if parts else None
    return table and {c: table.column(c).to_numpy() for c in table.column_names}


def _same_as_before(*columns: np.ndarray) -> np.ndarray:
    same = np.zeros(len(columns[0]), dtype=bool)
    same[1:] = np.logical_and.reduce([c[1:] == c[:-1] for c in columns])
    return same


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the stretches of a partition, sorted by token and code: ``whole``
    if an equal one exists, ``open`` if its suffixes must be looked at. Copies
    of a text share a key, and each of their stretches is returned once."""
    c = _whole(batches)
    if c is None:
        return
    token = _same_as_before(c["token"])
    code = token & _same_as_before(c["code"])
    whole = code | np.append(code[1:], False)
    group = np.cumsum(~token) - 1
    kinds = np.bincount(group, weights=~code)  # distinct stretches with this token
    # What the neighbouring partitions hold of the first and last token is unknown.
    open_ = ~code & ((kinds[group] > 1) | (group == 0) | (group == group[-1]))
    keep = (whole | open_) & ~(code & _same_as_before(c["key"], c["first"]))
    yield pa.RecordBatch.from_arrays(
        [pa.array(x[keep]) for x in (c["key"], c["first"], c["last"], whole, open_)],
        names=["key", "first", "last", "whole", "open"])


def _spans(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First and last suffix of every span, for each text of a batch."""
    upto = np.cumsum(column.value_lengths().to_numpy())[:-1]
    flat = column.flatten()
    return zip(*(np.split(flat.field(i).to_numpy(), upto) for i in (0, 1)))


def _open(length: int):
    """List the single suffixes of the stretches in ``spans``."""

    def open_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = list(_spans(batch.column("spans")))
            keys = batch.column("key").to_numpy()
            for block in blocks(batch.column("text")):
                sums = rolling(block.data)
                for i in range(block.first, block.last):
                    start = block.offsets[i - block.first]
                    at = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(*spans[i])]))
                    codes = span_hash(sums, start + at, start + at + length).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), keys[i])), pa.array(at, pa.int32()), pa.array(codes)],
                        names=["key", "first", "code"])

    return open_


def _compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the repeated suffixes of a partition sorted by code, and its first
    and last suffix, whose equals may lie next door."""
    c = _whole(batches)
    if c is None:
        return
    same = _same_as_before(c["code"])
    repeated = same | np.append(same[1:], False)
    edge = np.zeros(len(same), dtype=bool)
    edge[[0, -1]] = True
    keep = repeated | edge
    yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (c["key"], c["first"], c["code"], repeated, edge)],
                                     names=["key", "first", "code", "repeated", "edge"])


def _remove(length: int):
    """Cut the repeated spans out of the texts."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for text, (first, last) in zip(texts, _spans(batch.column("spans"))):
                n = len(text) + 1
                opened = np.bincount(first, minlength=n) - np.bincount(last + length, minlength=n)
                gone = np.cumsum(opened)[:-1] > 0
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                out.append((int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.int64()),
                 pa.array([hashlib.sha256(o[2]).hexdigest() for o in out], pa.string())],
                names=["key", "n_removed", "n_spans", "kept_sha256"])

    return remove


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """What is left of every text once repeated passages are gone.

    ``docs`` needs ``doc_id`` and ``text``, read as UTF-8 bytes. Returns one
    row per input row: ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed
    runs) and ``kept_sha256`` of the bytes that stay. Passages never cross
    texts; overlapping repeats count, also within one text; all copies go.
    Null reads as empty; texts shorter than ``length`` stay whole.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    long = rows.select("key", "text").filter(F.octet_length("text") >= length)
    order = ["token", "code", "key", "first"]
    marked = stored(
        long.mapInArrow(_cut(length), "key long, first int, last int, token long, code long")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_compare_stretches, "key long, first int, last int, whole boolean, open boolean"), "stretches")
    spans = lambda df: df.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    # Copies go before the join, which would bring them all to one task.
    texts = stored(long.dropDuplicates(["key"]).join(marked.select("key").distinct(), "key"), "texts")

    suffixes = (texts.join(spans(marked.filter("open")), "key").select("key", "text", "spans")
                .mapInArrow(_open(length), "key long, first int, code long"))
    order = ["code", "key", "first"]
    found = stored(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_compare_suffixes, "key long, first int, code long, repeated boolean, edge boolean"), "suffixes")
    # At most two edges a partition.
    shared = found.filter("edge").groupBy("code").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    late = found.filter("edge and not repeated").join(shared, "code")
    single = found.filter("repeated").select("key", "first").union(late.select("key", "first"))

    covered = spans(marked.filter("whole").select("key", "first", "last").union(
        single.select("key", "first", F.col("first").alias("last"))))
    changed = texts.join(covered, "key").select("key", "text", "spans").mapInArrow(
        _remove(length), "key long, n_removed long, n_spans long, kept_sha256 string")
    whole = rows.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"),
                        F.sha2("text", 256).alias("sha256"))
    return whole.join(stored(changed, "changed-texts"), "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))
