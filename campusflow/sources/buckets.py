"""Rows stored step by step, in folders ``step=<k>``, in buckets of a key.

Spark joins such rows on the key without shuffling them, so a step that looks up
a few keys does not move all that earlier steps stored. Only catalog tables can
be bucketed: one is registered while it is in use, and the files outlast it.
``buckets`` must stay the same for a stored folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def _registered(spark: SparkSession, columns: str, layout: str, folder: str) -> Iterator[str]:
    name = f"default.campusflow_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {layout} LOCATION '{folder}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def write_buckets(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``rows`` to ``path``, in place of what an unfinished run left there."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    with _registered(rows.sparkSession, columns, f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS", path) as name:
        rows.write.insertInto(name, overwrite=True)


@contextmanager
def stored_buckets(spark: SparkSession, folder: str, columns: str, key: str, buckets: int) -> Iterator[DataFrame]:
    """All rows of ``folder``, with their ``step``, while the context lasts."""
    layout = f"PARTITIONED BY (step) CLUSTERED BY ({key}) INTO {buckets} BUCKETS"
    with _registered(spark, f"{columns}, step int", layout, folder) as name:
        spark.sql(f"MSCK REPAIR TABLE {name}")
        yield spark.table(name)
