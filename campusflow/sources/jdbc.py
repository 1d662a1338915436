"""Parallel extraction of an operational table over JDBC.

The table is read in ``partitions`` slices of its numeric key: Spark issues
one query per slice (``key >= lo AND key < hi``, the first slice also taking
keys below the lower bound and nulls, the last taking keys above the upper
bound), so every row is read exactly once even when the bounds are stale.
The bounds come from one ``min``/``max`` query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest key, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["LO"] if "LO" in row else row["lo"]), int(row["HI"] if "HI" in row else row["hi"])


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                    properties: dict[str, str] | None = None, bounds: tuple[int, int] | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in parallel key-range slices."""
    props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **(properties or {})}
    lo, hi = bounds or key_bounds(spark, url, table, key, props)
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=partitions, properties=props)
