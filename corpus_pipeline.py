"""The corpus pipeline: from raw documents to shards of training data.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept, and the folder with the other tables, and returns the
documents that go on. ``run`` applies them all, writing each stage's result to
the shared folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.llm import curriculum, decontamination, near_duplicates, quality, sharding
from campusflow.llm.storage import stored
from campusflow.sources.tables import read_table

N_SHARDS = 40


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, tables_dir, "labels")
    return quality.drop_poor(docs, quality.train(quality.labelled_texts(docs, labels)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' weights, in training order."""
    return curriculum.training_order(curriculum.plan_mixture(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard and slot of every document; slots keep the training order,
    in which the mixture was stored."""
    return sharding.shard_documents(docs, sharding.even_tree(N_SHARDS), order=sharding.stored_order())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixture", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
