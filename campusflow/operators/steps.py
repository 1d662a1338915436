"""Numbered steps in which stored tables take in extract files.

A step writes its data to folders ``<part>/step=<k>`` and, last of all, the list
of its extract files to ``files/step=<k>``. It counts once that list is complete:
a run that stops earlier leaves the table as it was, and the next run writes the
same step again. No file is lost or taken in twice.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.sources.files import child_names, exists

_FILES = "arquivo string, data_extracao timestamp_ntz, places map<int, int>, step int"


class Steps:
    """The complete steps of the table stored at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, part: str, step: int) -> str:
        return f"{self.root}/{part}/step={step}"

    def last(self) -> int:
        """Number of the last complete step; 0 before the first."""
        steps = (int(name.removeprefix("step=")) for name in child_names(self.spark, f"{self.root}/files") if name.startswith("step="))
        return next((k for k in sorted(steps, reverse=True) if exists(self.spark, f"{self.path('files', k)}/_SUCCESS")), 0)

    def read(self, part: str, schema: str) -> DataFrame:
        """What all complete steps wrote to ``part``, with the step of each row."""
        last = self.last()
        if not last:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{part}").where(F.col("step") <= last)

    def files(self) -> DataFrame:
        """The extract files taken in so far: ``arquivo, data_extracao, step``."""
        return self.read("files", _FILES)

    def pending(self, raw: DataFrame) -> DataFrame:
        """Rows of ``raw`` whose extract file has not been taken in."""
        done = self.files().select(F.col("arquivo").alias("_done"))
        return raw.join(done, raw["arquivo"] == done["_done"], "left_anti")

    def pending_in_order(self, raw: DataFrame) -> DataFrame:
        """Like ``pending``, for tables that must take files in by extraction
        time. Files older than one already taken in are left out, with a warning;
        ``late_files`` lists them."""
        newest = self._newest()
        if newest is None:
            return raw
        late = self._late(raw, newest).count()
        if late:
            warnings.warn(f"{late} extract files are older than the last one in {self.root} and are left out", stacklevel=3)
        time, file = newest
        return raw.where((F.col("data_extracao") > time) | ((F.col("data_extracao") == time) & (F.col("arquivo") > file)))

    def late_files(self, raw: DataFrame) -> DataFrame:
        """Files of ``raw`` that were never taken in although later ones were."""
        newest = self._newest()
        return self._late(raw if newest else raw.limit(0), newest or (F.lit(None), F.lit(None)))

    def _late(self, raw: DataFrame, newest: tuple[Column, Column]) -> DataFrame:
        time, file = newest
        before = (F.col("data_extracao") < time) | ((F.col("data_extracao") == time) & (F.col("arquivo") < file))
        return self.pending(raw.where(before)).groupBy("arquivo").agg(F.min("data_extracao").alias("data_extracao"))

    def _newest(self) -> tuple[Column, Column] | None:
        """Extraction time and name of the last file taken in."""
        last = self.files().agg(F.max(F.struct("data_extracao", "arquivo"))).first()[0]
        return last and (F.lit(last[0].isoformat()).cast("timestamp_ntz"), F.lit(last[1]))

    def places(self) -> dict[int, int]:
        """The step that wrote each part of the data last, as last recorded."""
        return dict(self.files().where(F.col("step") == self.last()).select("places").first()[0]) if self.last() else {}

    def complete(self, step: int, rows: DataFrame, places: dict[int, int] | None = None) -> None:
        """Record the extract files of ``rows`` and with that complete ``step``."""
        place = F.create_map(*[F.lit(n) for pair in sorted((places or {}).items()) for n in pair]).cast("map<int, int>")
        files = rows.groupBy("arquivo").agg(F.max("data_extracao").alias("data_extracao"))
        files.withColumn("places", place).write.mode("overwrite").parquet(self.path("files", step))


def monthly_increments(raw: DataFrame, start: dt.date) -> Iterator[DataFrame]:
    """The rows extracted before ``start``, then those of each calendar month."""
    extracted = F.col("data_extracao")
    yield raw.where(extracted < F.lit(start))
    months = raw.where(extracted >= F.lit(start)).select(F.trunc("data_extracao", "month")).distinct().collect()
    for month in sorted(m for m, in months):
        after = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        yield raw.where((extracted >= F.lit(max(month, start))) & (extracted < F.lit(after)))
