"""Parquet table access and the shared work folder.

Tables live as ``<tables_dir>/<name>.parquet``. Reading is lazy: filters and
column selections of the jobs reach the Parquet scan.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ENROLLMENT_TABLES = ("cursos", "unidades", "feriados", "matriculas", "matriculas_raw", "faturas")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data set."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


@dataclass
class Tables:
    """Lazy handles on the enrollment tables of one folder."""

    spark: SparkSession
    tables_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in ENROLLMENT_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``, which a cluster must set.
    A local session without it uses a folder under the SQL warehouse, which
    becomes the checkpoint directory if none is set, so
    ``DataFrame.checkpoint`` works too.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    path = warehouse.rstrip("/") + "/_campusflow"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
    return path


def job_dir(spark: SparkSession, job: str, tables_dir: str | None = None) -> str:
    """Stable output folder of a job under the shared folder; one per input
    folder, so reruns on the same input replace their own earlier output."""
    suffix = ""
    if tables_dir is not None:
        suffix = "/" + uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(tables_dir)).hex[:12]
    return f"{shared_dir(spark)}/jobs/{job}{suffix}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder (survives lost
    executors) and return a DataFrame reading it back."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
