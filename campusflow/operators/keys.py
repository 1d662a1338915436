"""Dense surrogate keys and load defaults.

``assign_dense_keys`` numbers rows 1..N in a total order without moving
the table through one task: rows are range-partitioned and sorted by the
order, each row gets its position inside its partition, and the row counts
of the preceding partitions (one small row per partition, broadcast) are
added. The numbered rows are checkpointed first, so the counts and the
positions come from the same materialized partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.sources.tables import cut_lineage

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition in the upper 31 bits


def assign_dense_keys(df: DataFrame, order_by: list[str], key: str = "chave", start: int = 1,
                      partitions: int | None = None) -> DataFrame:
    """Add ``key`` = start, start+1, ... following ``order_by`` (which must be
    a total order, e.g. ending with a unique id)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    numbered = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    joined = numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.withColumn(key, F.col("_offset") + local + start).drop("_mid", "_part", "_offset")


def apply_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add each default column that ``df`` omits; a column present with
    nulls keeps its nulls (defaults apply to omitted columns only)."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing)


def course_defaults(load_time: dt.datetime) -> dict[str, object]:
    """Declared defaults of the course table: active, created at load time."""
    return {"ativo": True, "data_criacao": F.lit(load_time).cast("timestamp_ntz")}


def unit_defaults() -> dict[str, object]:
    return {"ativo": True}


def enrollment_defaults(load_time: dt.datetime) -> dict[str, object]:
    return {"data_criacao": F.lit(load_time).cast("timestamp_ntz")}
