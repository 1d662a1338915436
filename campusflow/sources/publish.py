"""Publishing sets of tables that readers can always read.

The tables of a folder share two storage slots. A refresh writes every table
into the slot that readers are not using (Spark's overwrite replaces that slot's
old files) and then marks the slot as live, all tables at once. The marks lie
beside the data, so a session with an empty catalog finds the live slot too.
A failed refresh therefore leaves all previous tables readable, a rerun
replaces rows instead of adding them, and storage stays at two versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from campusflow.sources.files import child_names, make_folder

SLOTS = ("a", "b")


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _columns(df: DataFrame) -> list[tuple]:
    return [(f.name, f.dataType) for f in df.schema.fields]


def _point(spark: SparkSession, table: str, path: str) -> None:
    """Make the catalog table ``table`` read the Parquet files at ``path``."""
    data = spark.read.parquet(path)
    if spark.catalog.tableExists(table):
        if _columns(spark.table(table)) == _columns(data):
            spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {_quote(table)}")
    columns = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in _columns(data))
    spark.sql(f"CREATE TABLE {_quote(table)} ({columns}) USING parquet LOCATION '{path}'")


def live_refresh(spark: SparkSession, folder: str) -> int:
    """Number of the last complete refresh of ``folder``; 0 before the first."""
    return max((int(n) for n in child_names(spark, f"{folder}/live") if n.isdigit()), default=0)


def show_live_tables(spark: SparkSession, folder: str, database: str) -> None:
    """Point the catalog at the tables of the last complete refresh."""
    refresh = live_refresh(spark, folder)
    if refresh:
        slot = f"{folder}/{SLOTS[refresh % 2]}"
        for name in child_names(spark, f"{folder}/live/{refresh}"):
            _point(spark, f"{database}.{name}", f"{slot}/{name}")


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str, database: str) -> dict[str, int]:
    """Replace the published tables of ``folder`` by ``tables`` and register
    them in ``database``. Returns their row counts, gathered during the write."""
    folder = folder.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    show_live_tables(spark, folder, database)
    refresh = live_refresh(spark, folder) + 1
    counts = {}
    for name, df in tables.items():
        rows = Observation(f"rows_{name}_{uuid.uuid4().hex}")
        df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            f"{folder}/{SLOTS[refresh % 2]}/{name}")
        counts[name] = int(rows.get["n"])
    # The list of tables is complete before its folder gets the name that counts.
    make_folder(spark, f"{folder}/live/{refresh}", children=list(tables))
    show_live_tables(spark, folder, database)
    return counts
