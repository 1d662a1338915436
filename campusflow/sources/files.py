"""Small file system steps on any storage that Spark can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.exists(place)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    files, place = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []


def make_folder(spark: SparkSession, path: str, children: list[str]) -> None:
    """Create ``path`` with empty folders named ``children`` in a single step:
    it appears complete or not at all."""
    draft = f"{path}.{uuid.uuid4().hex}"
    for name in children:
        files, place = _file_system(spark, f"{draft}/{name}")
        files.mkdirs(place)
    files, place = _file_system(spark, draft)
    if not files.rename(place, _file_system(spark, path)[1]):
        raise OSError(f"could not create {path}")
