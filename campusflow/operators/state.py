"""Current-state enrollment table kept from the extract files, and tables
derived from its changes.

The state holds the latest cleaned row of every enrollment, in hash buckets. A
step (see ``steps``) takes in some extract files and writes only the buckets
that hold their enrollments; the record of the step says when each bucket was
last written. The latest row wins, so the order of files does not matter. Rows
without an enrollment id go to ``quarantine``.

A step can also write what it changes: the change feed is such an output. It
becomes visible together with the state. The dashboard totals keep a table of
their own, with the attributes that they group by.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions.status import ACTIVE, CANCELLED, GRADUATED, SUSPENDED, status_flag
from campusflow.operators.extract import LATEST_ORDER, clean_rows, keep_latest
from campusflow.operators.steps import Steps
from campusflow.sources.buckets import stored_buckets, write_buckets
from campusflow.sources.files import exists

STATE_COLUMNS = [
    "matricula_id", "aluno_id", "curso_id", "unidade_id", "nome_curso", "modalidade", "area_conhecimento",
    "nome_unidade", "cidade", "uf", "data_matricula", "data_previsao_conclusao", "data_conclusao",
    "status_matricula", "tipo_contrato", "valor_mensalidade", "motivo_cancelamento",
    "arquivo", "linha", "data_extracao",
]
_TYPES = {"valor_mensalidade": "double", "data_extracao": "timestamp_ntz", "linha": "bigint"} | {
    c: "bigint" for c in STATE_COLUMNS if c.endswith("_id")} | {
    c: "date" for c in ("data_matricula", "data_previsao_conclusao", "data_conclusao")}
STATE_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in STATE_COLUMNS)
BUCKETS = 32


class Change(NamedTuple):
    """What a step changes: the new cleaned rows that have an id, the state rows of
    the buckets concerned, ``before`` and ``after``."""

    rows: DataFrame
    before: DataFrame
    after: DataFrame


class StateTable:
    """A restartable current-state table keyed by matricula_id.

    ``outputs`` maps the name of a further table to the function that computes
    its rows of a step. ``buckets`` must stay the same for a stored table.
    """

    def __init__(self, spark: SparkSession, root: str,
                 outputs: dict[str, Callable[[Change], DataFrame]] | None = None, buckets: int = BUCKETS):
        self.spark = spark
        self.steps = Steps(spark, root)
        self.outputs = outputs or {}
        self.buckets = buckets

    def committed_version(self) -> tuple[int, list[str]]:
        """Last complete step and the extract files that the table holds."""
        return self.steps.last(), sorted(r.arquivo for r in self.steps.files().select("arquivo").collect())

    def _read(self, places: dict[int, int]) -> DataFrame:
        paths = [f"{self.steps.path('state', step)}/bucket={bucket}" for bucket, step in places.items()]
        return self.spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], STATE_SCHEMA)

    def current(self) -> DataFrame | None:
        """The state after the last complete step; None before the first."""
        return self._read(self.steps.places()) if self.steps.last() else None

    def merge(self, raw: DataFrame, files: list[str] | None = None) -> int:
        """Take in the extract files of ``raw`` that the table lacks (of
        ``files``, if given) in one step. Returns the last complete step."""
        if files is not None:
            raw = raw.where(F.col("arquivo").isin(files))
        return self._take(self.steps.pending(raw))

    def merge_in_order(self, raw: DataFrame) -> int:
        """Like ``merge``, for outputs that need files by extraction time."""
        return self._take(self.steps.pending_in_order(raw))

    def _take(self, new: DataFrame) -> int:
        last = self.steps.last()
        bucket = F.pmod(F.hash("matricula_id"), F.lit(self.buckets))
        has_id = F.col("matricula_id").isNotNull()
        changed = {b for b, in new.select(F.when(has_id, bucket)).distinct().collect()}  # at most one row a bucket
        if not changed:
            return last
        step = last + 1
        if None in changed:
            changed.remove(None)
            new.where(~has_id).write.mode("overwrite").parquet(self.steps.path("quarantine", step))
        rows, places = clean_rows(new.where(has_id)).select(*STATE_COLUMNS), self.steps.places()
        if self.outputs:  # they read the rows again, and cleaning takes longest
            rows = rows.persist(StorageLevel.DISK_ONLY)
        before = self._read({b: places[b] for b in changed if b in places})
        after = keep_latest(before.unionByName(rows), ["matricula_id"], LATEST_ORDER)
        if changed:
            after.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(self.steps.path("state", step))
        change = Change(rows, before, self._read(dict.fromkeys(changed, step)))
        for name, rows_of in self.outputs.items():
            rows_of(change).write.mode("overwrite").parquet(self.steps.path(name, step))
        rows.unpersist()
        self.steps.complete(step, new, places | dict.fromkeys(changed, step))
        return step


def upsert_files(spark: SparkSession, raw: DataFrame, root: str, files_per_merge: int | None = None) -> DataFrame:
    """Take every extract file of ``raw`` into the state table at ``root`` and
    return the current state. Files go in by name, ``files_per_merge`` at a time;
    by default all that wait go in at once, which gives the same state."""
    table = StateTable(spark, root)
    while files_per_merge:
        waiting = table.steps.pending(raw).select("arquivo").distinct().orderBy("arquivo").limit(files_per_merge)
        names = [r.arquivo for r in waiting.collect()]
        if not names:
            break
        table.merge(raw, names)
    table.merge(raw)
    return table.current()


# --- change feed ---------------------------------------------------------------

FEED_SCHEMA = STATE_SCHEMA + ", operacao string, colunas_alteradas string"
COMPARED = [c for c in STATE_COLUMNS if c not in ("matricula_id", *LATEST_ORDER)]
NEW, CHANGED = "novo", "alterado"


def row_changes(change: Change) -> DataFrame:
    """New enrollments, and rows that differ, once cleaned, from the enrollment's
    row before. A copy of a line follows it and differs in nothing."""
    known = change.before.join(change.rows.select("matricula_id").distinct(), "matricula_id", "left_semi")
    rows = change.rows.select(*STATE_COLUMNS, F.lit(True).alias("_new")).unionByName(
        known.select(*STATE_COLUMNS, F.lit(False).alias("_new")))
    history = Window.partitionBy("matricula_id").orderBy(*LATEST_ORDER)
    rows = rows.withColumn("_last", F.lag(F.struct(*COMPARED)).over(history))
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_last.{c}")), F.lit(c)) for c in COMPARED]))
    is_first = F.col("_last").isNull()
    return rows.where(F.col("_new")).withColumn("_columns", differs).where(is_first | (F.size("_columns") > 0)).select(
        *STATE_COLUMNS, F.when(is_first, NEW).otherwise(CHANGED).alias("operacao"),
        F.when(~is_first, F.array_join("_columns", ",")).alias("colunas_alteradas"))


def change_feed(spark: SparkSession, root: str) -> StateTable:
    """The change feed stored at ``root``; extend it with ``merge_in_order``."""
    return StateTable(spark, root, {"feed": row_changes})


def read_feed(feed: StateTable) -> DataFrame:
    """All changes of complete steps, each written once."""
    return feed.steps.read("feed", FEED_SCHEMA + ", step int").drop("step")


# --- dashboard totals ------------------------------------------------------------

# Dashboards and the attributes that they group enrollments by.
PANELS = {
    "status": ["status_matricula"], "modalidade": ["modalidade"], "curso": ["nome_curso"],
    "unidade": ["nome_unidade", "cidade", "uf"], "mes": ["mes"], "regiao": ["uf", "cidade"],
}
PANEL_KEYS = ["painel", "chave1", "chave2", "chave3"]
PANEL_COUNTS = ["matriculas", "ativos", "cancelados", "trancados", "formados"]
_GROUPED = sorted({c for columns in PANELS.values() for c in columns})
_GROUPS = f"struct<{', '.join(f'{c}: string' for c in _GROUPED)}>"
_KNOWN = f"matricula_id bigint, ordem struct<{', '.join(f'{c}: {_TYPES.get(c, 'string')}' for c in LATEST_ORDER)}>, agora {_GROUPS}"
MOVE_BUCKETS = 64


def panel_totals(moves: DataFrame, written: DataFrame | None = None) -> DataFrame:
    """The totals ``written`` before, after ``moves``: each enrollment leaves the
    groups that it was in (``antes``, null if new) and joins those of ``agora``."""
    moved = moves.select(F.lit(1).alias("_n"), "agora.*").unionByName(
        moves.where(F.col("antes").isNotNull()).select(F.lit(-1).alias("_n"), "antes.*"))
    signed = [F.col("_n"), *(F.col("_n") * status_flag(s) for s in (ACTIVE, CANCELLED, SUSPENDED, GRADUATED))]
    groups = F.array(*[F.struct(*[F.lit(v).cast("string").alias(k) if i == 0 or v is None else F.col(v).alias(k)
                                  for i, (k, v) in enumerate(zip(PANEL_KEYS, [name, *columns, None, None]))])
                       for name, columns in PANELS.items()])
    totals = moved.select(F.explode(groups).alias("_group"), *[n.alias(c) for n, c in zip(signed, PANEL_COUNTS)]).select(
        "_group.*", *PANEL_COUNTS)
    if written is not None:
        totals = totals.unionByName(written)
    return totals.groupBy(*PANEL_KEYS).agg(*[F.sum(c).alias(c) for c in PANEL_COUNTS]).where(F.col("matriculas") > 0)


class TotalsTable:
    """Restartable dashboard totals, adjusted for the enrollments of each step.

    A step stores only the enrollments that it changes (``moves``): their latest
    row, the groups that they join and those that they leave. Moves are bucketed by
    enrollment, so a step finds what is known of its enrollments without shuffling
    or writing any other. Rows without an enrollment id go to ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.steps = Steps(spark, root)

    def merge(self, raw: DataFrame) -> int:
        """Take in the extract files of ``raw`` that the table lacks in one step.
        Returns the last complete step."""
        last, new = self.steps.last(), self.steps.pending(raw)
        has_id = F.col("matricula_id").isNotNull()
        rows, without_id = new.agg(F.count(F.lit(1)), F.count_if(~has_id)).first()
        if not rows:
            return last
        if last and not exists(self.spark, self.steps.path("moves", last)):
            raise ValueError(f"{self.steps.root} holds totals without the moves behind them; start in a new folder")
        step = last + 1
        if without_id:
            new.where(~has_id).write.mode("overwrite").parquet(self.steps.path("quarantine", step))
        latest = keep_latest(new.where(has_id).repartition(MOVE_BUCKETS, "matricula_id"), ["matricula_id"], LATEST_ORDER)
        latest = clean_rows(latest).withColumn("mes", F.date_format("data_matricula", "yyyy-MM")).select(
            "matricula_id", F.struct(*LATEST_ORDER).alias("ordem"), F.struct(*_GROUPED).alias("agora"))
        moves, totals = self.steps.path("moves", step), self.steps.path("totals", step)
        if last:
            with stored_buckets(self.spark, f"{self.steps.root}/moves", _KNOWN, "matricula_id", MOVE_BUCKETS) as stored:
                known = stored.where(F.col("step") <= last).select("matricula_id", F.struct("ordem", "agora").alias("_known"))
                # The new rows are the side held in memory; what is stored streams past them.
                found = keep_latest(latest.hint("shuffle_hash").join(known, "matricula_id", "left"), ["matricula_id"], ["_known.ordem"])
                newer = F.col("_known").isNull() | (F.col("ordem") > F.col("_known.ordem"))
                found = found.where(newer).select("matricula_id", "ordem", "agora", F.col("_known.agora").alias("antes"))
                write_buckets(found, moves, "matricula_id", MOVE_BUCKETS)
            written = self.spark.read.parquet(self.steps.path("totals", last))
        else:
            write_buckets(latest.withColumn("antes", F.lit(None).cast(_GROUPS)), moves, "matricula_id", MOVE_BUCKETS)
            written = None
        panel_totals(self.spark.read.schema(f"{_KNOWN}, antes {_GROUPS}").parquet(moves), written).write.mode("overwrite").parquet(totals)
        self.steps.complete(step, new)
        return step


def dashboard_totals(spark: SparkSession, root: str) -> TotalsTable:
    """Dashboard totals stored at ``root``; extend them with ``merge``."""
    return TotalsTable(spark, root)


def read_totals(table: TotalsTable) -> DataFrame:
    """The totals after the last complete step."""
    return table.spark.read.parquet(table.steps.path("totals", table.steps.last()))
