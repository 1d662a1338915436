"""Enrollment history rebuilt from the monthly extract files.

An enrollment appears in several files over time. Ordered by
(data_extracao, arquivo, linha), its rows give its status over time:
transitions, validity intervals, the latest state and month-end snapshots.
Windows are partitioned by enrollment id, so each enrollment's history is
processed in one place after a single shuffle; copied lines (same file and
line) are removed first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions.status import stripped_status_key
from campusflow.functions.text import capitalize_first, strip
from campusflow.operators.extract import LATEST_ORDER, clean_rows, keep_latest
from campusflow.operators.steps import Steps

_INTERVAL = "matricula_id bigint, status_matricula string, valido_de timestamp_ntz, valido_ate timestamp_ntz"


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Rows with an enrollment id, one per (file, line): copies count once.

    Copies share their enrollment id, so the rows are clustered by id once;
    removing copies and the per-enrollment windows that follow both reuse
    that clustering, and the history costs a single shuffle."""
    rows = raw.where(F.col("matricula_id").isNotNull()).repartition("matricula_id")
    return rows.dropDuplicates(["matricula_id", "arquivo", "linha"])


def _history_window() -> Window:
    return Window.partitionBy("matricula_id").orderBy(*LATEST_ORDER)


def status_transition_counts(raw: DataFrame) -> DataFrame:
    """Changes of the (stripped, lower-cased) status between consecutive
    appearances of an enrollment, counted per (from, to); null is a status."""
    rows = distinct_lines(raw).select("matricula_id", *LATEST_ORDER,
                                      stripped_status_key().alias("status"))
    w = _history_window()
    with_prev = rows.select(F.lag("status").over(w).alias("status_de"), F.col("status").alias("status_para"),
                            F.row_number().over(w).alias("_pos"))
    changes = with_prev.where((F.col("_pos") > 1) & ~F.col("status_de").eqNullSafe(F.col("status_para")))
    return changes.groupBy("status_de", "status_para").agg(F.count(F.lit(1)).alias("transicoes"))


def status_runs(rows: DataFrame) -> DataFrame:
    """Merge consecutive rows of equal status into runs: (matricula_id,
    status_matricula, valido_de, valido_ate), valido_ate null for the open run.
    ``rows`` holds matricula_id, the LATEST_ORDER columns and status_matricula."""
    w = _history_window()
    flagged = rows.withColumn("_prev", F.lag("status_matricula").over(w))
    starts = flagged.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("status_matricula")))
    w2 = Window.partitionBy("matricula_id").orderBy(*LATEST_ORDER)
    return starts.select(
        "matricula_id", "status_matricula",
        F.col("data_extracao").alias("valido_de"),
        F.lead("data_extracao").over(w2).alias("valido_ate"),
    )


def status_history_rows(raw: DataFrame) -> DataFrame:
    """Extract rows that enter the history: id and status present, copies
    removed, status keyed as 'Ativo' (stripped, first letter upper)."""
    rows = distinct_lines(raw).where(F.col("status_matricula").isNotNull())
    return rows.select("matricula_id", *LATEST_ORDER,
                       capitalize_first(strip("status_matricula")).alias("status_matricula"))


def enrollment_status_history(raw: DataFrame) -> DataFrame:
    """One validity interval per run of equal statuses per enrollment."""
    return status_runs(status_history_rows(raw))


def extend_status_history(history: DataFrame, new_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extend a history with later extract rows without touching its closed
    intervals. Returns (newly closed intervals, replacement open intervals):
    only the open run of each enrollment is combined with the new rows."""
    open_runs = history.where(F.col("valido_ate").isNull()).select(
        "matricula_id", F.col("valido_de").alias("data_extracao"),
        F.lit("").alias("arquivo"), F.lit(-1).cast("long").alias("linha"), "status_matricula")
    rows = open_runs.unionByName(status_history_rows(new_raw))
    runs = status_runs(rows)
    return runs.where(F.col("valido_ate").isNotNull()), runs.where(F.col("valido_ate").isNull())


def latest_state(raw: DataFrame) -> DataFrame:
    """Current state per non-null enrollment id: its latest row (greatest
    data_extracao, then arquivo, then linha), cleaned."""
    rows = raw.where(F.col("matricula_id").isNotNull())
    return clean_rows(keep_latest(rows, ["matricula_id"], LATEST_ORDER))


def active_at_month_end(raw: DataFrame, first_month: dt.date = dt.date(2016, 1, 1),
                        last_month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Enrollments active at each month end, as known then.

    A month's snapshot is the end of the first day of the next month. Each
    state row holds from its extraction until the enrollment's next one, so
    it counts for the months from trunc(t - 1 day) up to, not including,
    trunc(t_next - 1 day). Those bounds become +1/-1 deltas per month, and a
    running sum over the (few) months gives the counts: no row is expanded
    per month."""
    rows = raw.where(F.col("matricula_id").isNotNull())
    # Among rows of one enrollment extracted at the same instant, the last in
    # (arquivo, linha) order is the state from that instant on; the row after
    # it in the history starts the next state.
    w = Window.partitionBy("matricula_id").orderBy(*LATEST_ORDER)
    with_next = rows.select("data_extracao", (stripped_status_key() == "ativo").alias("_active"),
                            F.lead("data_extracao").over(w).alias("_next"))
    spans = with_next.where((F.col("_next").isNull() | (F.col("_next") != F.col("data_extracao")))
                            & F.coalesce(F.col("_active"), F.lit(False)))

    def first_month_seen(ts):
        return F.trunc(F.date_sub(F.to_date(ts), 1), "month")

    deltas = spans.select(first_month_seen("data_extracao").alias("mes"), F.lit(1).alias("d")).unionByName(
        spans.where(F.col("_next").isNotNull()).select(first_month_seen("_next").alias("mes"),
                                                       F.lit(-1).alias("d")))
    spark = raw.sparkSession
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month")))
        .alias("mes"), F.lit(0).alias("d"))
    per_month = deltas.groupBy("mes").agg(F.sum("d").alias("d")).unionByName(months)
    per_month = per_month.groupBy("mes").agg(F.sum("d").alias("d"))
    running = Window.orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = per_month.withColumn("ativos", F.sum("d").over(running).cast("long"))
    return counted.where(F.col("mes").between(F.lit(first_month), F.lit(last_month))).select("mes", "ativos")


class StatusHistoryTable:
    """The status history stored as Parquet, extended by later extract files
    without rewriting closed intervals.

    A step (see ``steps``) appends the intervals that it closes to ``closed`` and
    writes the open ones, one per enrollment, anew to ``open``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.steps = Steps(spark, root)

    def read(self) -> DataFrame:
        """The whole history: closed intervals of complete steps plus the
        current open intervals."""
        k = self.steps.last()
        if k == 0:
            raise FileNotFoundError(f"no status history at {self.steps.root}")
        closed = self.steps.read("closed", f"{_INTERVAL}, step int").drop("step")
        return closed.unionByName(self.spark.read.parquet(self.steps.path("open", k)))

    def extend(self, raw: DataFrame) -> int:
        """Take in the extract files of ``raw`` that follow the last one taken
        in, by extraction time and name; older ones give a warning. Returns the
        number of the last complete step."""
        k = self.steps.last()
        raw = self.steps.pending_in_order(raw)
        if raw.isEmpty():
            return k
        if k == 0:
            runs = enrollment_status_history(raw)
            closed, opened = runs.where(F.col("valido_ate").isNotNull()), runs.where(F.col("valido_ate").isNull())
        else:
            closed, opened = extend_status_history(self.spark.read.parquet(self.steps.path("open", k)), raw)
        closed.write.mode("overwrite").parquet(self.steps.path("closed", k + 1))
        opened.write.mode("overwrite").parquet(self.steps.path("open", k + 1))
        self.steps.complete(k + 1, raw)
        return k + 1
