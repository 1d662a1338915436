"""Language identification by multilingual mixtures.

A document is a mixture of languages: each word is written in one of them.
Byte trigrams learned from labelled texts give each word a likelihood in each
language, expectation-maximisation finds the proportions that explain the
words best, and a penalty per language decides how many languages to admit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.text_blocks import BLOCK_BYTES, Block, blocks, lower_ascii, rolling, span_hash, word_bounds

BUCKETS = 1 << 16
# Trigrams are counted in about this many labelled texts of each language, chosen by hash.
TRAINING_ROWS = 20_000
ROUNDS = 8
WORDS_AT_ONCE = 1 << 14
NO_LANGUAGE = "und"
_GAP = np.ones(256, dtype=bool)
_GAP[97:123] = _GAP[128:] = False


class Model(NamedTuple):
    """``log_likelihood[trigram bucket, language]``."""

    languages: list[str]
    log_likelihood: np.ndarray


def _trigrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes, everything but letters made alike, and for each byte
    the bucket of the trigram that it ends."""
    low = lower_ascii(block.data)
    low = np.where(_GAP[low], np.uint8(32), low)
    padded = np.concatenate((np.full(2, 32, dtype=np.uint8), low)).astype(np.uint32)
    code = (padded[:-2] * np.uint32(0x9E3779B1)) ^ (padded[1:-1] * np.uint32(0x85EBCA77)) ^ (padded[2:] * np.uint32(0xC2B2AE3D))
    return low, (code * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def learn(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Trigram likelihoods of every language in ``labelled`` (``text, lang``).

    Rows without text or language are ignored. Of each language about
    ``training_rows`` different texts are used, the same in every run, and all
    if it has fewer. Without any labelled text the model knows no language.
    """
    labelled = labelled.select("text", "lang").dropna()
    # One row a language. Copies are chosen together, so different texts count.
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n_texts"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    chosen = labelled.join(F.broadcast(sizes), "lang").filter(
        draw < F.lit(float(training_rows << 40)) / F.col("n_texts")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for block in blocks(batch.column("text")):
                low, grams = _trigrams(block)
                for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
                    own = counts.setdefault(languages[block.first + i], np.zeros(BUCKETS, dtype=np.int64))
                    own += np.bincount(grams[a:b][low[a:b] != 32], minlength=BUCKETS)
        for language, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(own[at])],
                names=["lang", "bucket", "n"])

    # At most BUCKETS rows a language.
    sums = chosen.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[sums["bucket"], np.searchsorted(languages, sums["lang"])] += sums["n"]
    return Model(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _distinct_words(block: Block, low: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each text's different words with the two bytes before them, on which their
    trigrams depend: text, start, end and how often the text has the word."""
    starts, ends, first = word_bounds(block, low == 32)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    codes = span_hash(rolling(low), np.maximum(starts - 2, 0), ends)
    order = np.lexsort((codes, text))
    fresh = np.flatnonzero((np.diff(text[order], prepend=-1) != 0) | (codes[order] != np.roll(codes[order], 1)))
    chosen = order[fresh]
    return text[chosen], starts[chosen], ends[chosen], np.diff(fresh, append=len(order))


def _word_odds(grams: np.ndarray, starts: np.ndarray, ends: np.ndarray, model: Model) -> np.ndarray:
    """How well each word fits each language, against the language it fits best."""
    odds = np.empty((len(starts), len(model.languages)), dtype=np.float32)
    for i in range(0, len(starts), WORDS_AT_ONCE):
        start, size = starts[i: i + WORDS_AT_ONCE], (ends - starts)[i: i + WORDS_AT_ONCE]
        before = np.cumsum(size) - size
        at = np.repeat(start - before, size) + np.arange(size.sum())
        fit = np.add.reduceat(model.log_likelihood[grams[at]], before, axis=0)
        odds[i: i + WORDS_AT_ONCE] = np.exp(fit - fit.max(axis=1, keepdims=True)) + np.float32(1e-9)
    return odds


def _mixture(odds: np.ndarray, count: np.ndarray, rows: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of each text after some rounds from
    ``start``. ``odds`` has a row for each different word, which its text has
    ``count`` times; ``rows`` tells how many of them each text has."""
    first = np.cumsum(rows) - rows
    n = np.add.reduceat(count, first)
    share = start
    for _ in range(ROUNDS):
        parts = np.repeat(share, rows, axis=0) * odds
        total = parts.sum(axis=1)
        share = np.add.reduceat(parts * (count / total)[:, None], first, axis=0) / n[:, None]
    return share, np.add.reduceat(count * np.log(total), first)


def proportions(block: Block, model: Model) -> np.ndarray:
    """Language proportions of each text; all zero without letters. Memory grows
    with the texts' different words times the languages."""
    out = np.zeros((len(block.offsets) - 1, len(model.languages)))
    low, grams = _trigrams(block)
    text, starts, ends, count = _distinct_words(block, low)
    if not len(starts) or not model.languages:
        return out
    odds = _word_odds(grams, starts, ends, model)
    some, rows = np.unique(text, return_counts=True)
    n = np.add.reduceat(count, np.cumsum(rows) - rows)
    best, _ = _mixture(odds, count, rows, np.full((len(some), odds.shape[1]), 1 / odds.shape[1]))
    rank = np.argsort(np.argsort(-best, axis=1), axis=1)
    best, value = np.zeros_like(best), np.full(len(some), -np.inf)
    for size in range(1, odds.shape[1] + 1):  # sets of the most frequent languages
        penalty = 0.5 * (size - 1) * np.log(n + 1) * 4
        # No word's odds exceed 1 by more than rounding, so a text whose
        # penalty alone outweighs its best fit gains from no larger set.
        left = np.flatnonzero(value < 1e-6 * n - penalty)
        if not len(left):
            break
        words = np.repeat(value < 1e-6 * n - penalty, rows)
        share, fit = _mixture(odds[words], count[words], rows[left], (rank[left] < size) / size)
        fit = fit - penalty[left]
        better = fit > value[left]
        best[left[better]], value[left[better]] = share[better], fit[better]
    out[some] = best
    return out


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Main language of every text and its proportion.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id, lang_pred,
    score, languages``; the last maps each admitted language to its
    proportion. Null texts and texts without letters get ``und`` and score 0.
    """

    block_bytes = 4 * BLOCK_BYTES // max(4, len(model.languages))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worded = batch.column("worded").to_pylist()
            names, scores, mixes = [], [], []
            for block in blocks(batch.column("text"), block_bytes):
                for i, share in enumerate(proportions(block, model), block.first):
                    known = worded[i] and share.any()
                    names.append(model.languages[share.argmax()] if known else NO_LANGUAGE)
                    scores.append(min(1.0, float(share.max())) if known else 0.0)
                    mixes.append([(model.languages[j], float(share[j])) for j in np.flatnonzero(share > 1e-3)] if known else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(mixes, pa.map_(pa.string(), pa.float64()))], names=["doc_id", "lang_pred", "score", "languages"])

    rows = docs.select("doc_id", "text", F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False)).alias("worded"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, languages map<string,double>")
