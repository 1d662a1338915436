"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.sources.tables import shared_dir


def new_folder(df: DataFrame, label: str) -> str:
    """A fresh path under the shared folder; nothing is created yet."""
    return f"{shared_dir(df.sparkSession)}/corpus/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: a lost executor costs only its running tasks. The
    files also give Spark true sizes, so it broadcasts a table only when it
    is below the session's threshold.
    """
    path = new_folder(df, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def content_keys(*columns: str) -> list[Column]:
    """Two 64-bit hashes that together identify the content of some columns.
    They are never null, so they also join rows whose ids are null or repeat."""
    return [F.xxhash64(*columns).alias("key_a"), F.xxhash64(F.lit(1), *columns).alias("key_b")]


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct ``row``, safe from clashes with added names."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row")
