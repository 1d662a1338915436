"""Jobs over the corpus tables of a folder. Each takes the session and the
folder, runs one operator over a whole table and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import (curriculum, decontamination, language_mixture, lexical_search, line_dedup, near_duplicates,
                            quality, repeated_passages, sharding, vector_clusters, vector_search, web_archive)
from campusflow.sources.tables import read_table


def run_document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 40) -> DataFrame:
    """Shard and slot of every document, and its shard after adding one more."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(16)).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    tree = sharding.even_tree(n_shards)
    return sharding.shard_documents(docs, tree, sharding.with_new_region(tree))


def run_benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark text, and of how many items."""
    report = decontamination.contamination_report(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def run_curriculum_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document by the training mixture, in order of first use."""
    plan = curriculum.plan_mixture(read_table(spark, tables_dir, "documents"), carry=["doc_id"])
    rows = plan.select("row.doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("moments")).alias("taken"), "moments")
    first = [F.get("moments", F.lit(0)), F.col("doc_id")]
    return rows.repartitionByRange(*first).sortWithinPartitions(*first)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document and whether it stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train(quality.labelled_texts(docs, read_table(spark, tables_dir, "labels")))
    return quality.score(docs.select("doc_id", "text"), model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"))


def run_page_archives(spark: SparkSession, tables_dir: str, first_capture: str = "2025-01-01 00:00:00") -> DataFrame:
    """Archive all pages, merge the capture index and read every record back.

    Pages are numbered in the order of the crawl; one capture a second from
    ``first_capture`` on stands for the times that the table lacks.
    """
    pages = read_table(spark, tables_dir, "pages")
    captured = F.timestamp_seconds(F.unix_timestamp(F.lit(first_capture)) + F.col("page_id"))
    index = web_archive.capture_history(web_archive.write_archives(pages.withColumn("captured", captured)))
    return web_archive.read_archives(index).drop("html")


def run_nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The five best matches of every 50th vector among all others."""
    return vector_search.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % every == 0)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes that occur twice."""
    return repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents"))


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = quality.held_out(F.col("doc_id"), folds=4, fold=2)
    found = language_mixture.identify(docs, language_mixture.learn(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that every document loses because an earlier line is nearly the same."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", F.col("lines").cast("long").alias("n_lines"), F.size("removed").cast("long").alias("n_removed"),
        "removed", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


def run_lexical_search(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The documents that match each benchmark item best, by their words."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k)


def run_vector_clusters(spark: SparkSession, tables_dir: str, k: int = 16) -> DataFrame:
    """Cluster of every embedding and how tight the clusters are."""
    return vector_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"), k)
