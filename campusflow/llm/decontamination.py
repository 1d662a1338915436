"""Benchmark decontamination by winnowing.

A training text leaks a benchmark item when it repeats ``WINDOW_WORDS``
consecutive words of it (or the whole of a shorter item). Comparing every
window of every text would move the whole corpus. Winnowing keeps only the
smallest hash among the ``GRAM_WORDS``-word sequences of each window: equal
windows keep equal hashes, so every shared window shows up as a shared
fingerprint. Texts with a shared fingerprint are then compared word by word
around it.

Everything runs on DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.storage import content_keys, stored

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Once A-Z is lower-cased, letters, digits and everything beyond ASCII form words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split(lowered: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS, -1), "")


def words(text: Column) -> Column:
    """Words of a text, A-Z lower-cased; none for null."""
    return _split(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def rough_words(text: Column) -> Column:
    """As ``words`` with all letters lower-cased, accented ones too: as many
    words, found faster, of which a few more are equal. The capital sigma goes
    first, as its lower case depends on the characters around the word."""
    return _split(F.lower(F.replace(text, F.lit("Σ"), F.lit("σ"))))


def _starts(n_words: Column, length: int) -> Column:
    """Positions at which ``length`` words start."""
    return F.when(n_words >= length, F.sequence(F.lit(0), n_words - length)).otherwise(F.array().cast("array<int>"))


def _grams(codes: Column, length: int) -> Column:
    """Hash of every sequence of ``length`` words, from the words' hashes."""
    return F.transform(_starts(F.size(codes), length),
                       lambda i: F.xxhash64(*(F.get(codes, i + j) for j in range(length))))


def _minima(grams: Column) -> Column:
    """Smallest hash in every window's worth of consecutive grams."""
    width = WINDOW_WORDS - GRAM_WORDS + 1
    return F.transform(_starts(F.size(grams), width), lambda i: F.least(*(F.get(grams, i + j) for j in range(width))))


def _with_codes(df: DataFrame) -> DataFrame:
    return df.withColumn("codes", F.transform(rough_words(F.col("text")), lambda w: F.xxhash64(w)))


def _fingerprints(df: DataFrame, short: list[int]) -> DataFrame:
    """Explode each text into its distinct fingerprints.

    ``short`` lists the lengths of items that are shorter than a window; all
    word sequences of these lengths are kept, as no window surrounds them.
    """
    df = _with_codes(df).withColumn("grams", _grams(F.col("codes"), GRAM_WORDS))
    kept = [_minima(F.col("grams")), *(_grams(F.col("codes"), n) for n in short)]
    return df.withColumn("print", F.explode(F.array_distinct(F.concat(*kept)))).drop("codes", "grams", "text")


def _window_text(start: Column) -> Column:
    """The ``length`` words of ``tokens`` from ``start`` on, joined; fewer where
    the window reaches beyond the text."""
    return F.array_join(F.transform(F.sequence(F.lit(0), F.col("length") - 1), lambda j: F.get("tokens", start + j)), " ")


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Windows of the benchmark items: ``item, length, window``."""
    tokens = words(F.col("text"))
    rows = (items.select(F.col("item_id").cast("string").alias("item"), tokens.alias("tokens"))
            .filter(F.size("tokens") > 0)
            .withColumn("length", F.least(F.size("tokens"), F.lit(WINDOW_WORDS))))
    starts = F.sequence(F.lit(0), F.size("tokens") - F.col("length"))
    return rows.select("item", "length", F.explode(F.transform(starts, _window_text)).alias("window")).distinct()


def _places(length: int) -> Column:
    """Every sequence of words that may be a fingerprint, with the first and last
    start of the windows of ``length`` words around it."""
    gram = GRAM_WORDS if length == WINDOW_WORDS else length
    return F.transform(_starts(F.size("codes"), gram), lambda i: F.struct(
        F.xxhash64(*(F.get("codes", i + j) for j in range(gram))).alias("print"),
        (i - (length - gram)).alias("first"), i.alias("last"), F.lit(length).alias("length")))


def leaked_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Texts of ``docs`` that repeat benchmark windows.

    ``docs`` needs ``text``; ``items`` needs ``item_id`` and ``text``. Returns
    ``key_a, key_b, n_hit, items`` for each distinct text with a hit: ``n_hit``
    words lie in repeated windows, ``items`` are the ids of the items, as text
    and sorted. Null and wordless texts and items match nothing. An item
    without id still marks words but is not listed.
    """
    windows = stored(benchmark_windows(items), "benchmark-windows")
    # At most WINDOW_WORDS - 1 numbers.
    short = sorted(r[0] for r in windows.filter(F.col("length") < WINDOW_WORDS).select("length").distinct().collect())
    prints = stored(_fingerprints(windows.select("window", F.col("window").alias("text")), short)
                    .select("print").distinct(), "benchmark-prints")
    corpus = docs.select("text", *content_keys("text"))
    keys = ["key_a", "key_b"]
    suspects = stored(_fingerprints(corpus, short).join(prints, "print", "left_semi").select(*keys).distinct(), "suspects")
    texts = stored(corpus.join(suspects, keys).dropDuplicates(keys), "suspect-texts")

    # Extend each shared fingerprint to the windows around it. Windows are cut
    # out before they become rows, so no row carries a whole text along.
    places = [_places(length) for length in [WINDOW_WORDS, *short]]
    around = (_with_codes(texts).select(*keys, F.explode(F.concat(*places)).alias("place")).select(*keys, "place.*")
              .join(prints, "print", "left_semi").groupBy(*keys, "length")
              .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias("starts")))
    # A window that reaches beyond its text has too few words to match.
    spans = F.transform("starts", lambda s: F.struct(s.alias("start"), _window_text(s).alias("window")))
    hits = stored(
        texts.join(around, keys).withColumn("tokens", words(F.col("text")))
        .select(*keys, "length", F.explode(spans).alias("span")).select(*keys, "length", "span.*")
        .join(windows.select("length", "window").distinct(), ["length", "window"]), "hits")
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", "length"))),
        F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc.upto, s.start + s.length).alias("upto"),
            (acc.n + F.greatest(F.lit(0), s.start + s.length - F.greatest(acc.upto, s.start))).alias("n")),
        lambda acc: acc.n.cast("long"))
    found = (hits.select("key_a", "key_b", "length", "window").distinct().join(windows, ["length", "window"])
             .groupBy("key_a", "key_b").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return hits.groupBy("key_a", "key_b").agg(covered.alias("n_hit")).join(found, ["key_a", "key_b"])


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every row of ``docs`` with what it repeats of the benchmark:
    ``doc_id, n_words, n_hit, items``. Clean texts have 0 hits and no items;
    repeated rows get one row each."""
    rows = docs.select("doc_id", F.size(rough_words(F.col("text"))).cast("long").alias("n_words"), *content_keys("text"))
    return rows.join(leaked_texts(docs, items), ["key_a", "key_b"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the texts that repeat benchmark windows; columns unchanged."""
    leaks = leaked_texts(docs, items).select("key_a", "key_b").alias("leak")
    a, b = content_keys("text")
    return docs.join(leaks, (a == F.col("leak.key_a")) & (b == F.col("leak.key_b")), "left_anti")
