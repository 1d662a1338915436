"""Ranked search by words with the Best Position Algorithm.

Documents are searched in blocks. In a block, every word of the queries has an
impact list: its documents, those to whose score it adds most first. A query
reads its words' lists from the top. Each document that it meets is looked up
directly in all its other lists, which marks places there as seen. The places
seen without a gap from the top bound the score of every document not yet met.
The query stops when that bound is below its k-th best score, from which later
blocks start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from campusflow.llm.storage import stored
from campusflow.llm.text_blocks import Block, blocks, lower_ascii, rolling, span_hash, word_bounds

QUERIES_AT_ONCE = 1000  # on average; more queries take further passes over the documents
FIRST_READ = 16  # places read from each list before the first look at the bound
_MERGE_PARTS = 64

_GAP = np.ones(256, dtype=bool)
_GAP[48:58] = _GAP[65:91] = _GAP[97:123] = _GAP[128:] = False


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each term (runs of letters, digits and non-ASCII characters, A-Z
    lower-cased) and the index of each text's first term, plus the total."""
    starts, ends, first = word_bounds(block, _GAP[block.data])
    return span_hash(rolling(lower_ascii(block.data)), starts, ends), first


def _counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n`` (terms in the text), ``terms`` (those in the sorted
    ``vocabulary``, by place) and ``times`` (how often each occurs)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes, first = _terms(block)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                n_docs = len(first) - 1
                doc = np.repeat(np.arange(n_docs), np.diff(first))[known]
                found, times = np.unique(doc * len(vocabulary) + place[known], return_counts=True)
                doc, term = np.divmod(found, len(vocabulary))
                offsets = np.searchsorted(doc, np.arange(n_docs + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, n_docs), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(offsets, term.astype(np.int32)), pa.ListArray.from_arrays(offsets, times)],
                    ["doc_id", "n", "terms", "times"])

    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType),
                         *StructType.fromDDL("n long, terms array<int>, times array<long>")])
    return docs.select("doc_id", "text").mapInArrow(count, schema)


class Lists(NamedTuple):
    """The postings of a block of documents, in two orders. ``starts[d]`` is the
    first posting of document d in ``terms`` and ``impacts``, and ``place`` says
    where each posting stands in its term's impact list. The list of term t is
    ``docs[heads[t]:heads[t + 1]]`` with the impacts ``falling``."""

    starts: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    place: np.ndarray
    heads: np.ndarray
    docs: np.ndarray
    falling: np.ndarray


def impact_lists(starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> Lists:
    order = np.lexsort((-impacts, terms))
    heads = np.searchsorted(terms[order], np.arange(n_terms + 1))
    place = np.empty(len(terms), dtype=np.int64)
    place[order] = np.arange(len(terms)) - heads[terms[order]]
    docs = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return Lists(starts, terms, impacts, place, heads, docs[order], impacts[order])


def _look_up(lists: Lists, docs: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The postings of ``docs`` in the query's lists: which document, list and posting."""
    n = lists.starts[docs + 1] - lists.starts[docs]
    posting = np.arange(n.sum()) + np.repeat(lists.starts[docs] - (np.cumsum(n) - n), n)
    which = np.repeat(np.arange(len(docs)), n)
    mine = own[lists.terms[posting]]
    return which[mine >= 0], mine[mine >= 0], posting[mine >= 0]


def best_positions(lists: Lists, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of the block and their scores, with every document that can be
    among the ``k`` best and scores ``floor`` or more. ``query`` holds terms."""
    own = np.full(len(lists.heads) - 1, -1)
    own[query] = np.arange(len(query))
    head, size = lists.heads[query], lists.heads[query + 1] - lists.heads[query]
    unseen = np.ones(size.sum() + len(size), dtype=bool)  # one more place ends each list
    base = np.cumsum(size + 1) - size - 1
    best = np.zeros(len(query), dtype=np.int64)  # places seen without a gap, per list
    met = np.zeros(len(lists.starts) - 1, dtype=bool)
    docs, scores = [], []
    read, step = 0, FIRST_READ
    while (best < size).any():
        bound = lists.falling[np.minimum(head + best, len(lists.falling) - 1)][best < size].sum()
        if bound < floor:
            break
        rows = [lists.docs[a + read: a + min(read + step, n)] for a, n in zip(head, size) if n > read]
        new = np.unique(np.concatenate(rows))
        new = new[~met[new]]
        met[new] = True
        which, mine, posting = _look_up(lists, new, own)
        docs.append(new)
        scores.append(np.bincount(which, lists.impacts[posting], len(new)).astype(np.int64))
        unseen[base[mine] + lists.place[posting]] = False
        for i in np.flatnonzero(best < size):
            best[i] += unseen[base[i] + best[i]: base[i] + size[i] + 1].argmax()
        read, step = read + step, 2 * step
        got = np.concatenate(scores)
        if len(got) >= k:
            floor = max(floor, int(np.partition(got, -k)[-k]))
    return (np.concatenate(docs), np.concatenate(scores)) if docs else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _search(counted: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_words: int, k: int) -> DataFrame:
    """The ``k`` best documents that each task finds for every query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [[] for _ in queries]
        id_type = None
        for batch in batches:
            ids, id_type = batch.column("doc_id").to_pylist(), batch.schema.field("doc_id").type
            if not ids:
                continue
            starts = np.concatenate(([0], np.cumsum(batch.column("terms").value_lengths().to_numpy())))
            terms, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
            if not len(terms):
                continue
            length = 50 + 50 * batch.column("n").to_numpy() * n_docs // n_words
            impact = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(length, np.diff(starts))))
            lists = impact_lists(starts, terms, impact, len(weights))
            for q, query in enumerate(queries):
                floor = -top[q][-1][0] if len(top[q]) == k else 1
                docs, scores = best_positions(lists, query, k, floor)
                good = scores >= floor
                if good.sum() > k:
                    good &= scores >= np.partition(scores, -k)[-k]
                found = [(-int(s), ids[d]) for d, s in zip(docs[good], scores[good])]
                top[q] = sorted(top[q] + found, key=lambda hit: (hit[0], hit[1] is None, hit[1]))[:k]
        hits = [(q, doc_id, -score) for q, found in enumerate(top) for score, doc_id in found]
        if hits:
            q, doc_ids, scores = zip(*hits)
            yield pa.RecordBatch.from_arrays([pa.array(q, pa.int32()), pa.array(doc_ids, id_type), pa.array(scores, pa.int64())],
                                             ["query", "doc_id", "score"])

    schema = StructType([StructField("query", IntegerType()), counted.schema["doc_id"],
                         StructField("score", LongType())])
    return counted.mapInArrow(search, schema)


def _best(hits: DataFrame, k: int, *parts) -> DataFrame:
    order = W.Window.partitionBy("query", *parts).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    rows = queries.collect()
    texts = pa.array([r["text"] for r in rows], pa.string())
    asked = [np.unique(hashes[a:b]) for block in blocks(texts) for hashes, first in [_terms(block)]
             for a, b in zip(first[:-1], first[1:])]
    vocabulary = np.unique(np.concatenate([*asked, np.zeros(1, dtype=np.uint64)]))
    counted = stored(_counts(docs, vocabulary), "term-counts")
    n_docs, n_words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    hits = _search(counted, [np.searchsorted(vocabulary, a) for a in asked], weights, n_docs, n_words, k)
    # Every task adds k hits a query. They are thinned out in parts before one task ranks a query.
    hits = _best(hits.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(_MERGE_PARTS))), k, "part").drop("rank", "part")
    items = docs.sparkSession.createDataFrame([(q, r["item_id"]) for q, r in enumerate(rows)],
                                              StructType([hits.schema["query"], queries.schema["item_id"]]))
    return _best(hits, k).join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for every query.

    ``docs`` needs ``doc_id, text``, ``queries`` needs ``item_id, text``.
    Returns ``item_id, rank`` (from 1), ``doc_id, score``; equal scores go by
    ascending ``doc_id``, and documents that score 0 are left out. Scores are
    whole numbers: rare terms, frequent terms in a document and short documents
    count for more. Null texts have no terms. Repeated documents each have a
    rank; repeated queries are answered once, and different texts under one id
    each get their own ranks. Terms are told apart by 64-bit hashes.
    """
    queries = queries.select("item_id", "text").distinct()
    n_blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    found = None
    for i in range(n_blocks):
        part = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i)
        hits = _search_block(docs, part, k)
        found = hits if found is None else found.union(hits)
    return found
