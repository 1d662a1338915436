"""Removal of repeated lines by an exact set-similarity join.

A line is the set of its words, ordered by rarity in the corpus. Each word that
only one of two lines has breaks at most two pairs of neighbours in that order,
so similar lines share one of their first, rarest pairs. Few other lines do,
since both words are rare. Lines that meet at such a pair are compared by
length, by the words still ahead of it (positional filter) and by 256-bit maps of
their words, all inside the join; the full sets then decide. A line goes when an
earlier line is at least ``min_similarity`` similar (Jaccard).

Words are hashed and sorted with numpy on Arrow batches; joins and grouping are
Spark's. Of all lines only a hash with their place and 32-bit codes of their rare
pairs are shuffled; more moves for lines that share a pair, and full word sets for
lines that came close to another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from campusflow.llm.storage import content_keys, stored, whole_row
from campusflow.llm.text_blocks import Block, blocks, mix, rolling, span_hash, word_bounds

RARITY_BUCKETS = 1 << 16
MIN_SIMILARITY = 85
# Bit maps that leave out most rows before a shuffle have 16 bits a key, but no
# more than 2**30 in all (128 MB). Joins afterwards leave out the rest.
MAX_BITS = 30

_SPACE, _BREAK = 32, 10
_MAP = ("a", "b", "c", "d")  # a bit map of 256 bits in four numbers
_PLACE = f"key_a long, key_b long, at int, line long, n int, map struct<{', '.join(f'{c}: long' for c in _MAP)}>, runs array<int>"
# A word's code has 44 bits, which leaves 20 to number the lines sorted together.
_CODE_BITS, _LINES = np.uint64(44), 1 << 20


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start of each word, and the index of each text's first word."""
    starts, ends, first = word_bounds(block, (block.data == _SPACE) | (block.data == _BREAK))
    return span_hash(rolling(block.data), starts, ends), starts, first


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(RARITY_BUCKETS - 1)).astype(np.int64)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(RARITY_BUCKETS, dtype=np.int64)
    for batch in batches:
        for block in blocks(batch.column("text")):
            counts += np.bincount(_bucket(_words(block)[0]), minlength=RARITY_BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "words"])


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of every word bucket by how often its words occur in all texts,
    the rarest first. ``RARITY_BUCKETS`` numbers, however large the corpus."""
    counts = np.zeros(RARITY_BUCKETS, dtype=np.int64)
    found = docs.select("text").mapInArrow(_bucket_counts, "bucket long, words long")
    for bucket, words in found.groupBy("bucket").agg(F.sum("words")).collect():
        counts[bucket] = words
    ranks = np.empty(RARITY_BUCKETS, dtype=np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(RARITY_BUCKETS, dtype=np.uint64)
    return ranks


class LineSets:
    """The lines of a block that have words: text and position of each line,
    and its distinct word codes, rare words first, from ``starts`` on."""

    def __init__(self, block: Block, ranks: np.ndarray):
        hashes, at, first = _words(block)
        breaks = np.flatnonzero(block.data == _BREAK)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        before = np.searchsorted(breaks, at)
        new_line = np.diff(before + text, prepend=-1) != 0  # grows with every line break and every text
        line = np.cumsum(new_line) - 1
        # Rank in the high bits, hash in the low ones: sorting puts rare words first.
        codes = (ranks[_bucket(hashes)] << np.uint64(28)) | (hashes >> np.uint64(36))
        codes |= line.astype(np.uint64) << _CODE_BITS
        for part in np.split(codes, np.searchsorted(line, np.arange(_LINES, line.max(initial=0) + 1, _LINES))):
            part.sort()
        codes = codes[np.diff(codes, prepend=~codes[:1]) != 0]
        line = codes >> _CODE_BITS
        self.codes = codes & ((np.uint64(1) << _CODE_BITS) - np.uint64(1))
        self.starts = np.flatnonzero(np.diff(line, prepend=~line[:1]) != 0)
        self.sizes = np.diff(self.starts, append=len(self.codes))
        self.text = text[new_line]
        self.at = (before - np.searchsorted(breaks, block.offsets)[text])[new_line]

    def lines(self) -> np.ndarray:
        """One hash per line; equal word sets, equal hash."""
        return mix(np.add.reduceat(mix(self.codes), self.starts)).view(np.int64)

    def maps(self) -> pa.Array:
        """A bit map per line with one bit set for each of its words."""
        bits, part = np.uint64(1) << (self.codes & np.uint64(63)), (self.codes >> np.uint64(6)) & np.uint64(3)
        parts = [np.bitwise_or.reduceat(np.where(part == i, bits, np.uint64(0)), self.starts).view(np.int64) for i in range(4)]
        return pa.StructArray.from_arrays([pa.array(p) for p in parts], _MAP)

    def all_codes(self) -> pa.Array:
        """The codes of each line, as lists."""
        return pa.ListArray.from_arrays(np.append(self.starts, len(self.codes)).astype(np.int32), self.codes.view(np.int64))

    def runs(self, min_similarity: int) -> pa.Array:
        """Codes of the first runs of neighbouring words of each line, as lists:
        so many that any similar line has one of them among its own."""
        # Less similar short lines may share no pair, so single words are taken there.
        length = 2 if min_similarity >= 75 else 1
        spare = (100 - min_similarity) * self.sizes
        count = np.where(spare >= min_similarity, length * spare // 100 + 1, 0)  # 0: only an equal set is similar
        offsets = np.concatenate(([0], np.cumsum(count)))
        at = np.arange(offsets[-1]) + np.repeat(self.starts - offsets[:-1], count)
        codes = mix(self.codes[at])
        if length == 2:
            codes = mix(codes + self.codes[at + 1])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), codes.astype(np.uint32).view(np.int32))


def _line_sets(batch: pa.RecordBatch, ranks: np.ndarray) -> Iterator[tuple[pa.RecordBatch, LineSets]]:
    """The line sets of each block of a batch, with the row that each line is from."""
    others = batch.drop_columns(["text"])
    for block in blocks(batch.column("text")):
        sets = LineSets(block, ranks)
        if len(sets.starts):
            yield others.take(pa.array(sets.text + block.first)), sets


def _places(docs: DataFrame, ranks: np.ndarray, min_similarity: int) -> DataFrame:
    """Every line with words: where it is, its set's hash, size, map and rare runs."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in _line_sets(batch, ranks):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("key_a"), rows.column("key_b"), pa.array(sets.at.astype(np.int32)),
                     pa.array(sets.lines()), pa.array(sets.sizes.astype(np.int32)), sets.maps(),
                     sets.runs(min_similarity)],
                    ["doc_id", "key_a", "key_b", "at", "line", "n", "map", "runs"])

    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *StructType.fromDDL(_PLACE)])
    return docs.select("doc_id", *content_keys("doc_id", "text"), "text").mapInArrow(find, schema)


def _bit_map(keys: DataFrame) -> Broadcast:
    """A bit map with the bit of every value of ``keys``, a column of hashes, set."""
    keys = keys.toDF("key").select(F.col("key").cast("long"))
    size = 1 << min(MAX_BITS, max(16, (16 * keys.count()).bit_length()))
    words = keys.select(F.shiftright(F.col("key").bitwiseAND(size - 1), 6).alias("word"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias(
        "bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(size // 64, dtype=np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` have their bit set: all that the map was made of, and few others."""
    keys = keys.astype(np.int64, copy=False).view(np.uint64)
    return (bits[(keys >> np.uint64(6)) & np.uint64(len(bits) - 1)] >> (keys & np.uint64(63))) & np.uint64(1) != 0


def _shared_runs(places: DataFrame, firsts: DataFrame) -> DataFrame:
    """The rare runs of each line set that other sets have among theirs too, from
    the set's first line. A few copies of that line may come with it."""
    spot = lambda key, at: F.xxhash64("line", key, at).alias("spot")
    first = _bit_map(firsts.select(spot("first.key_a", "first.at")))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_marked(first.value, batch.column("spot").to_numpy())))
            yield pa.RecordBatch.from_arrays([batch.column("runs").flatten()], ["code"])

    found = places.select(spot("key_a", "at"), "runs").mapInArrow(codes, "code int")
    shared = _bit_map(stored(found.groupBy("code").count().filter("count > 1").select("code"), "shared-codes"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_marked(first.value, batch.column("spot").to_numpy())))
            sizes = batch.column("runs").value_lengths().to_numpy()
            codes = batch.column("runs").flatten().to_numpy()
            at = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            good = _marked(shared.value, codes)
            rows = batch.drop_columns(["spot", "runs"]).take(pa.array(np.repeat(np.arange(len(batch)), sizes)[good]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(at[good].astype(np.int32)), pa.array(codes[good])],
                                             [*rows.schema.names, "at", "code"])

    rows = places.select("line", F.struct("doc_id", "at").alias("first"), "n", "map", spot("key_a", "at"), "runs")
    return rows.mapInArrow(pick, StructType([*rows.schema[:4], *StructType.fromDDL("at int, code int")]))


def _full_sets(docs: DataFrame, ranks: np.ndarray, met: DataFrame) -> DataFrame:
    """The word codes of the lines in ``met``, as ``line, codes``."""
    bits = _bit_map(met)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _line_sets(batch, ranks):
                wanted = _marked(bits.value, sets.lines())
                if wanted.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(sets.lines()), sets.all_codes()], ["line", "codes"]).filter(pa.array(wanted))

    found = docs.select("text").mapInArrow(find, "line long, codes array<long>")
    return found.join(met, "line", "left_semi").dropDuplicates(["line"])


def _least_overlap(x: Column, y: Column, min_similarity: int) -> Column:
    """Words that sets of ``x`` and ``y`` words must share to be similar enough."""
    return F.ceil((x + y) * min_similarity / (100 + min_similarity))


def _similar(lines: DataFrame, others: DataFrame, min_similarity: int, which: str = "x.line != y.line") -> DataFrame:
    """Pairs (a, b) of line sets that may be similar enough, from their shared runs;
    ``which`` is the condition for x and y to be compared at all."""
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    need = _least_overlap(x("n"), y("n"), min_similarity)
    ahead = F.least(x("n") - x("at"), y("n") - y("at"))  # words from this one on
    # Words of p whose bit q lacks cannot be shared.
    missing = lambda p, q: reduce(add, [F.bit_count(p(f"map.{c}").bitwiseAND(F.bitwise_not(q(f"map.{c}")))) for c in _MAP])
    return (lines.alias("x").join(others.alias("y"), "code")
            .filter(F.expr(which) & (F.least(x("n"), y("n")) >= need)
                    & (F.least(x("at"), y("at")) + ahead >= need)
                    & (x("n") - missing(x, y) >= need) & (y("n") - missing(y, x) >= need))
            .select(x("line").alias("a"), y("line").alias("b")).distinct())


def _later(pairs: DataFrame, firsts: DataFrame, docs: DataFrame, ranks: np.ndarray, min_similarity: int) -> DataFrame:
    """The later line of every pair whose full sets are similar enough."""
    pairs = stored(pairs, "line-pairs")
    met = stored(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "met-lines")
    first = firsts.select("line", F.struct("first.doc_id", "first.at").alias("first"))
    sets = stored(_full_sets(docs, ranks, met).join(first, "line"), "met-line-sets")
    side = lambda name: sets.select(F.col("line").alias(name), F.struct("first", "codes").alias(f"set_{name}"))
    shared = F.size(F.array_intersect("set_a.codes", "set_b.codes"))
    both = F.size("set_a.codes") + F.size("set_b.codes")
    later = F.when(F.col("set_a.first") > F.col("set_b.first"), F.col("a")).when(
        F.col("set_a.first") < F.col("set_b.first"), F.col("b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(100 * shared >= min_similarity * (both - shared)).select(later.alias("line")).dropna().distinct())


def repeated_lines(docs: DataFrame, min_similarity: int = MIN_SIMILARITY) -> DataFrame:
    """Positions of the lines that repeat an earlier line.

    ``docs`` needs ``doc_id`` and ``text``. Lines are ordered by ``doc_id``
    and position; lines of different rows with the same id and position do not
    remove each other. Returns ``key_a, key_b`` (``content_keys`` of id and
    text) and ``repeats``, the positions from 0. Lines without words are never
    repeats, and words are separated by spaces. Null texts have no lines.
    """
    ranks = rarity_ranks(docs)
    places = stored(_places(docs, ranks, min_similarity), "line-places")
    firsts = stored(places.groupBy("line").agg(F.min(F.struct("doc_id", "at", "key_a")).alias("first"),
                                               F.count(F.lit(1)).alias("copies")), "line-sets")

    words = stored(_shared_runs(places, firsts), "shared-runs")
    hubs = words.groupBy("code").agg(F.min(F.struct("first", "line", "n", "map", "at")).alias("hub"),
                                     F.count(F.lit(1)).alias("lines"))
    hubs = stored(hubs.filter("lines > 1").select("code", "hub.*", "lines"), "first-lines")

    # Most repeats match the first line with one of their runs.
    gone = stored(_later(_similar(words, hubs, min_similarity), firsts, docs, ranks, min_similarity), "repeats")
    # The others are compared with every earlier line they share a run with. Both
    # sides of that join are the same rows, so they are shuffled once.
    rest = words.join(hubs.filter("lines > 2").select("code", F.col("line").alias("hub")), "code").join(
        gone.withColumn("gone", F.lit(True)), "line", "left")
    one_stays = "x.gone is null and y.first < x.first and y.line != y.hub and x.line != y.line"
    more = _later(_similar(rest, rest, min_similarity, one_stays), firsts, docs, ranks, min_similarity)

    gone = gone.union(more).distinct().withColumn("gone", F.lit(True))
    again = firsts.join(gone, "line", "left").filter("gone or copies > 1").select(
        "line", "gone", F.col("first.doc_id").alias("first_id"), F.col("first.at").alias("first_at"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("at") == F.col("first_at"))
    return places.select("line", "doc_id", "key_a", "key_b", "at").join(again, "line").filter(F.col("gone") | ~is_first).groupBy(
        "key_a", "key_b").agg(F.array_sort(F.collect_set("at")).alias("repeats"))


def drop_repeated_lines(docs: DataFrame, min_similarity: int = MIN_SIMILARITY) -> DataFrame:
    """``docs`` without repeated lines: ``row`` (the input row), ``lines`` (how
    many it had), ``removed`` (positions that went) and ``kept`` (the text that
    stays, null for null). Every row stays, if need be with an empty text."""
    rows = docs.select(whole_row(docs), *content_keys("doc_id", "text"))
    rows = rows.join(stored(repeated_lines(docs, min_similarity), "repeated-lines"), ["key_a", "key_b"], "left")
    text = F.col("row.text")
    lines = F.split(text, "\n")
    kept = F.when(F.col("repeats").isNull(), text).otherwise(F.array_join(
        F.filter(lines, lambda line, i: ~F.array_contains("repeats", i)), "\n"))
    return rows.select("row", F.when(text.isNull(), 0).otherwise(F.size(lines)).alias("lines"), kept.alias("kept"),
                       F.coalesce("repeats", F.array().cast("array<int>")).alias("removed"))
