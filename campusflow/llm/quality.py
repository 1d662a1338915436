"""Quality classifier: a factorisation machine over words and structure.

Each text becomes hashed words and a few structure statistics. Beside a weight
per feature, the machine has a short vector per feature whose products weigh
every pair of features; the sum-of-squares identity scores all pairs in time
linear in the number of features present. It is fitted on a bounded sample and
scores texts where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.text_blocks import Block, blocks, space_words

WORD_BUCKETS = 1 << 12
# The machine is fitted on about this many labelled documents, chosen by hash.
TRAINING_ROWS = 10_000
KEEP_SCORE = 0.3
FACTORS = 4
STEPS = 800
BATCH = 128
STEP = 0.02
SHRINK = 1e-4  # of the weights, in every step

_STATISTICS = 6
_LETTER, _CAPITAL, _SYMBOL = (np.zeros(256, dtype=bool) for _ in range(3))
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = _CAPITAL[65:91] = True
_SYMBOL[33:127] = True
_SYMBOL[48:58] = _SYMBOL[65:91] = _SYMBOL[97:123] = _SYMBOL[[44, 46]] = False


class Features(NamedTuple):
    """Texts as features: text i has the word buckets
    ``words[first[i]:first[i + 1]]``, each once, and a row of ``statistics``."""

    words: np.ndarray
    first: np.ndarray
    statistics: np.ndarray


class Model(NamedTuple):
    """``weights`` has a row for each word bucket, then one for each statistic:
    the feature's own weight and its vector. Statistics are first brought to
    mean 0 and deviation 1."""

    bias: float
    weights: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray


def features(block: Block) -> Features:
    """Shares of letters, capitals and symbols, length, word length and variety
    of words, all from bytes, and the words' buckets."""
    hashes, first = space_words(block)
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    found = np.unique(text * WORD_BUCKETS + (hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64))
    starts = np.searchsorted(found, np.arange(len(n_words) + 1) * WORD_BUCKETS)
    size = np.diff(block.offsets)
    share = lambda kind: np.diff(np.concatenate(([0], np.cumsum(kind[block.data])))[block.offsets]) / np.maximum(size, 1)
    some = np.maximum(n_words, 1)
    return Features(found % WORD_BUCKETS, starts, np.column_stack([
        np.log1p(size), share(_LETTER), share(_CAPITAL), share(_SYMBOL), np.diff(starts) / some, np.log1p(size / some)]))


def _sums(x: Features, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's log odds, the sum of its features' vectors, and the value of
    each of its words (all words together have length 1)."""
    value = 1 / np.sqrt(np.maximum(np.diff(x.first), 1))
    table = np.column_stack([model.weights[:WORD_BUCKETS], model.weights[:WORD_BUCKETS, 1:] ** 2])
    total = np.diff(np.vstack([np.zeros(table.shape[1]), np.cumsum(table[x.words], axis=0)])[x.first], axis=0)
    known = (x.statistics - model.mean) / model.deviation
    rest = model.weights[WORD_BUCKETS:]
    k = model.weights.shape[1]
    vectors = total[:, 1:k] * value[:, None] + known @ rest[:, 1:]
    squares = total[:, k:] * value[:, None] ** 2 + known ** 2 @ rest[:, 1:] ** 2
    own = total[:, 0] * value + known @ rest[:, 0]
    return model.bias + own + (vectors ** 2 - squares).sum(axis=1) / 2, vectors, value


def probability(x: Features, model: Model) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_sums(x, model)[0], -30, 30)))


def _take(x: Features, rows: np.ndarray) -> Features:
    n = np.diff(x.first)[rows]
    first = np.concatenate(([0], np.cumsum(n)))
    return Features(x.words[np.arange(first[-1]) + np.repeat(x.first[rows] - first[:-1], n)], first, x.statistics[rows])


def _slopes(x: Features, label: np.ndarray, model: Model) -> tuple[float, np.ndarray]:
    """How the mean loss changes with the bias and with every weight."""
    odds, vectors, value = _sums(x, model)
    miss = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label) / len(label)
    n = np.diff(x.first)
    each = np.repeat(miss * value, n)
    add = lambda weights: np.bincount(x.words, weights, WORD_BUCKETS)
    squared = add(np.repeat(miss * value ** 2, n))
    words = np.column_stack([add(each), *(add(each * np.repeat(v, n)) for v in vectors.T)])
    words[:, 1:] -= squared[:, None] * model.weights[:WORD_BUCKETS, 1:]
    known = (x.statistics - model.mean) / model.deviation
    rest = np.column_stack([known.T @ miss, (known * miss[:, None]).T @ vectors])
    rest[:, 1:] -= (known ** 2).T @ miss[:, None] * model.weights[WORD_BUCKETS:, 1:]
    return miss.sum(), np.vstack([words, rest])


def fit(x: Features, label: np.ndarray, seed: int = 7) -> Model:
    """Fit the machine by Adam on small batches."""
    rng = np.random.default_rng(seed)
    rate = (label.sum() + 1) / (len(label) + 2)
    weights = np.zeros((WORD_BUCKETS + _STATISTICS, 1 + FACTORS))
    model = Model(np.log(rate / (1 - rate)), weights, np.zeros(_STATISTICS), np.ones(_STATISTICS))
    if len(np.unique(label)) < 2:
        return model
    weights[:, 1:] = rng.normal(0, 0.01, (len(weights), FACTORS))
    model = model._replace(mean=x.statistics.mean(axis=0), deviation=x.statistics.std(axis=0) + 1e-6)
    speed, size, bias_speed, bias_size = np.zeros_like(weights), np.zeros_like(weights), 0.0, 0.0
    for t in range(1, STEPS + 1):
        rows = rng.choice(len(label), min(BATCH, len(label)), replace=False)
        bias, slope = _slopes(_take(x, rows), label[rows], model)
        slope += SHRINK * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.999 * size + 0.001 * slope ** 2
        bias_speed, bias_size = 0.9 * bias_speed + 0.1 * bias, 0.999 * bias_size + 0.001 * bias ** 2
        step = STEP * np.sqrt(1 - 0.999 ** t) / (1 - 0.9 ** t)
        weights -= step * speed / (np.sqrt(size) + 1e-8)
        model = model._replace(bias=model.bias - step * bias_speed / (np.sqrt(bias_size) + 1e-8))
    return model


def train(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Fit the classifier on ``text`` and ``label`` (0 or 1; others are ignored).

    At most about ``training_rows`` rows are used, chosen by a hash of the
    text, so the choice is the same in every run; their features are fitted on
    the driver. Without rows of both labels, every text gets the same score.
    """
    labelled = labelled.filter("label in (0, 1)").select("text", F.col("label").cast("int").alias("label"))
    share = min(1.0, training_rows / max(1, labelled.count()))
    draw = F.xxhash64("text")
    chosen = labelled.withColumn("draw", draw).filter(F.pmod("draw", F.lit(1_000_000)) < int(share * 1_000_000))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                x = features(block)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(block.first, len(x.statistics)) for c in ("draw", "label")),
                     pa.ListArray.from_arrays(x.first.astype(np.int32), x.words.astype(np.int32)), pa.array(list(x.statistics))],
                    ["draw", "label", "words", "statistics"])

    rows = chosen.mapInArrow(prepare, "draw long, label int, words array<int>, statistics array<double>").toPandas()
    rows = rows.sort_values(["draw", "label"])
    first = np.concatenate(([0], np.cumsum(rows["words"].map(len).to_numpy(dtype=np.int64))))
    words = np.concatenate([np.zeros(0, dtype=np.int64), *rows["words"]]).astype(np.int64)
    statistics = np.array(list(rows["statistics"]), dtype=float).reshape(len(rows), _STATISTICS)
    return fit(Features(words, first, statistics), rows["label"].to_numpy(dtype=float))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability of label 1, to every row of ``docs``;
    a ``score`` column in the input is replaced. Needs ``text``; null reads as
    an empty text, which has a score too."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        found = [probability(features(block), model) for block in blocks(texts)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return docs.withColumn("score", of(F.col("text")))


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept back from training, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Training rows ``text, label``: documents with a quality label that are
    not held out."""
    marks = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return docs.select("doc_id", "text").join(marks, "doc_id").select("text", "label")


def drop_poor(docs: DataFrame, model: Model, keep_score: float = KEEP_SCORE) -> DataFrame:
    """``docs`` without the rows that score below ``keep_score``; columns unchanged."""
    scored = score(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text"), model)
    return scored.filter(F.col("score") >= keep_score).select("row.*")
