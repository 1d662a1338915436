"""Enrollment analytics over the operational tables: cohorts, revenue,
time to degree, cancellations, intake series, rankings and roll-ups.

Every function is one lazy plan: column pruning and date filters reach the
Parquet scan, catalogs are broadcast after a size check, aggregations are
partial before their shuffle, and windows run only over aggregated rows,
partitioned by a grouping key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow import REPORT_DATE
from campusflow.functions import dates
from campusflow.functions.numbers import fee_band, percent_half_up, sum_money
from campusflow.functions.status import (
    ACTIVE, CANCELLED, GRADUATED, is_status, status_count_aggs,
)
from campusflow.functions.text import NOT_INFORMED, strip
from campusflow.operators.joins import join_course, join_unit
from campusflow.plans.billing import overdue_band


def cohort_outcomes(m: DataFrame, cursos: DataFrame) -> DataFrame:
    """Current outcome of each enrollment-year cohort per delivery mode
    (stripped, case kept): status counts, others, and the two rates."""
    rows = join_course(m.select("curso_id", "data_matricula", "status_matricula"), cursos, "modalidade")
    rows = rows.select(F.year("data_matricula").alias("ano"), strip("modalidade").alias("modalidade"),
                       "status_matricula")
    agg = rows.groupBy("ano", "modalidade").agg(F.count(F.lit(1)).alias("total"),
                                                *status_count_aggs(stripped=True))
    return agg.select(
        "ano", "modalidade", "total", "ativos", "cancelados", "trancados", "formados",
        (F.col("total") - F.col("ativos") - F.col("cancelados") - F.col("trancados") - F.col("formados"))
        .alias("outros"),
        percent_half_up("formados", "total").alias("perc_conclusao"),
        percent_half_up("cancelados", "total").alias("perc_cancelamento"),
    )


def revenue_by_area_and_band(m: DataFrame, cursos: DataFrame) -> DataFrame:
    """Fee revenue of active enrollments per knowledge area and fee band."""
    rows = join_course(m.where(is_status(ACTIVE)).select("curso_id", "valor_mensalidade"),
                       cursos, "area_conhecimento")
    return (rows.groupBy("area_conhecimento", fee_band("valor_mensalidade").alias("faixa_mensalidade"))
            .agg(F.count(F.lit(1)).alias("matriculas"), sum_money("valor_mensalidade").alias("receita")))


def graduates(m: DataFrame) -> DataFrame:
    """Graduated enrollments with a completion date not before enrollment,
    and their average months to degree (unrounded)."""
    rows = m.where(is_status(GRADUATED) & F.col("data_conclusao").isNotNull()
                   & (F.col("data_conclusao") >= F.col("data_matricula")))
    return rows.select("matricula_id", "curso_id",
                       dates.months_between_days("data_matricula", "data_conclusao").alias("meses"))


def time_to_degree_by_course(m: DataFrame, cursos: DataFrame) -> DataFrame:
    """Average months from enrollment to graduation per course."""
    rows = join_course(graduates(m), cursos, "nome_curso", "modalidade")
    return rows.groupBy("curso_id", "nome_curso", "modalidade").agg(
        F.count(F.lit(1)).alias("formados"), F.avg("meses").alias("media_meses"))


def cancellation_reasons_ranking(m: DataFrame) -> DataFrame:
    """Stated cancellation reasons (stripped; null or blank is 'Nao informado')
    ranked by frequency, with their share of all cancellations."""
    reason = strip("motivo_cancelamento")
    key = F.when(reason.isNull() | (reason == ""), F.lit(NOT_INFORMED)).otherwise(reason)
    counts = (m.where(is_status(CANCELLED)).select(key.alias("motivo"))
              .groupBy("motivo").agg(F.count(F.lit(1)).alias("cancelamentos")))
    # Reasons grow with the data, distinct frequencies hardly: rank those.
    more_frequent = Window.orderBy(F.col("cancelamentos").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.groupBy("cancelamentos").agg(F.count(F.lit(1)).alias("_n")).select(
        "cancelamentos", (F.coalesce(F.sum("_n").over(more_frequent), F.lit(0)) + 1).cast("int").alias("posicao"))
    total = counts.agg(F.sum("cancelamentos")).scalar()
    return counts.join(ranks, "cancelamentos").select(
        "motivo", "cancelamentos", percent_half_up("cancelamentos", total).alias("percentual"), "posicao")


def overdue_active_enrollments(m: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per campus id, active enrollments whose expected completion is before
    ``as_of``, and their mean delay in calendar-month boundaries."""
    rows = m.where(is_status(ACTIVE) & (F.col("data_previsao_conclusao") < F.lit(as_of)))
    return rows.groupBy("unidade_id").agg(
        F.count(F.lit(1)).alias("atrasadas"),
        F.avg(dates.months_since("data_previsao_conclusao", as_of)).alias("meses_atraso_medio"),
    )


def students_with_multiple_enrollments(m: DataFrame, unknown_student: int = 0) -> DataFrame:
    """Known students with two or more enrollments: course count, first and
    last enrollment dates and graduations. Student 0 (unknown) is left out
    before the shuffle, so its huge group never forms."""
    rows = m.where(F.col("aluno_id") != unknown_student)
    agg = rows.groupBy("aluno_id").agg(
        F.count(F.lit(1)).alias("matriculas"),
        F.count_distinct("curso_id").alias("cursos_distintos"),
        F.min("data_matricula").alias("primeira_matricula"),
        F.max("data_matricula").alias("ultima_matricula"),
        F.count_if(is_status(GRADUATED)).alias("formados"),
    )
    return agg.where(F.col("matriculas") >= 2)


def business_day_intake(m: DataFrame, calendar: DataFrame) -> DataFrame:
    """Enrollments per calendar year and business-day flag."""
    days = calendar.select(F.col("data").alias("data_matricula"), "ano", "dia_util")
    rows = m.select("data_matricula").join(days, "data_matricula")
    return rows.groupBy("ano", "dia_util").agg(F.count(F.lit(1)).alias("matriculas"))


def yearly_growth_by_modality(m: DataFrame, cursos: DataFrame) -> DataFrame:
    """New enrollments per (mode, year) with the previous year's count and
    the growth percentage (null when the previous year has none)."""
    rows = join_course(m.select("curso_id", "data_matricula"), cursos, "modalidade")
    counts = (rows.select(strip("modalidade").alias("modalidade"), F.year("data_matricula").alias("ano"))
              .groupBy("modalidade", "ano").agg(F.count(F.lit(1)).alias("matriculas")))
    previous = counts.select("modalidade", (F.col("ano") + 1).alias("ano"),
                             F.col("matriculas").alias("ano_anterior"))
    out = counts.join(previous, ["modalidade", "ano"], "left")
    return out.select(
        "modalidade", "ano", "matriculas", "ano_anterior",
        percent_half_up(F.col("matriculas") - F.col("ano_anterior"), "ano_anterior").alias("crescimento_pct"),
    )


def top_courses_per_area(m: DataFrame, cursos: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most enrolled courses per knowledge area, ties included.
    Enrollments are counted per course id before the catalog join."""
    counts = m.groupBy("curso_id").agg(F.count(F.lit(1)).alias("matriculas"))
    rows = join_course(counts, cursos, "area_conhecimento", "nome_curso")
    by_area = Window.partitionBy("area_conhecimento").orderBy(F.col("matriculas").desc())
    ranked = rows.withColumn("posicao", F.rank().over(by_area))
    return ranked.where(F.col("posicao") <= top).select(
        "area_conhecimento", "curso_id", "nome_curso", "matriculas", "posicao")


def unit_cancellation_rank_by_state(m: DataFrame, unidades: DataFrame) -> DataFrame:
    """Campuses ranked within their state by cancellation rate. Counts are
    taken per campus id before the catalog join."""
    counts = m.groupBy("unidade_id").agg(F.count(F.lit(1)).alias("matriculas"),
                                         F.count_if(is_status(CANCELLED)).alias("cancelados"))
    rows = join_unit(counts, unidades.select("unidade_id", "nome_unidade", F.upper(strip("uf")).alias("uf")),
                     "nome_unidade", "uf")
    rows = rows.withColumn("perc_cancelamento", percent_half_up("cancelados", "matriculas"))
    by_state = Window.partitionBy("uf").orderBy(F.col("perc_cancelamento").desc())
    return rows.select("uf", "unidade_id", "nome_unidade", "matriculas", "cancelados", "perc_cancelamento",
                       F.rank().over(by_state).alias("posicao"))


def running_intake_by_unit(m: DataFrame) -> DataFrame:
    """Monthly new enrollments per campus id with the running total."""
    counts = (m.groupBy("unidade_id", dates.month_start("data_matricula").alias("mes"))
              .agg(F.count(F.lit(1)).alias("novas")))
    running = (Window.partitionBy("unidade_id").orderBy("mes")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("acumulado", F.sum("novas").over(running))


def area_modality_matrix(m: DataFrame, cursos: DataFrame) -> DataFrame:
    """Enrollments per knowledge area, one column per delivery mode."""
    counts = m.groupBy("curso_id").agg(F.count(F.lit(1)).alias("n"))
    rows = join_course(counts, cursos, "area_conhecimento", "modalidade")
    mode = F.lower(strip("modalidade"))

    def total_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    known = mode.isin("presencial", "ead", "hibrido")
    return rows.groupBy("area_conhecimento").agg(
        total_where(mode == "presencial").alias("presencial"),
        total_where(mode == "ead").alias("ead"),
        total_where(mode == "hibrido").alias("hibrido"),
        total_where(~F.coalesce(known, F.lit(False))).alias("outras"),
        F.sum("n").cast("long").alias("total"),
    )


def region_rollup(m: DataFrame, unidades: DataFrame) -> DataFrame:
    """Enrollments and active enrollments by state, city and campus name with
    subtotals per city and state and a grand total (``nivel`` names the level).
    Counts are taken per campus id first, so the roll-up runs on few rows."""
    counts = m.groupBy("unidade_id").agg(F.count(F.lit(1)).alias("n"),
                                         F.count_if(is_status(ACTIVE)).alias("a"))
    units = unidades.select("unidade_id", F.upper(strip("uf")).alias("uf"), strip("cidade").alias("cidade"),
                            "nome_unidade")
    rows = join_unit(counts, units, "uf", "cidade", "nome_unidade")
    rolled = rows.rollup("uf", "cidade", "nome_unidade").agg(
        F.sum("n").cast("long").alias("matriculas"), F.sum("a").cast("long").alias("ativos"),
        F.grouping_id("uf", "cidade", "nome_unidade").alias("_gid"))
    nivel = (F.when(F.col("_gid") == 0, "unidade").when(F.col("_gid") == 1, "cidade")
             .when(F.col("_gid") == 3, "uf").otherwise("total"))
    return rolled.select(nivel.alias("nivel"), "uf", "cidade", "nome_unidade", "matriculas", "ativos")


def _inactive():
    return F.coalesce(F.col("ativo") == F.lit(False), F.lit(False))


def inactive_dimension_enrollments(m: DataFrame, cursos: DataFrame, unidades: DataFrame) -> DataFrame:
    """Active enrollments attached to an inactive course or campus."""
    rows = m.where(is_status(ACTIVE)).select("matricula_id", "curso_id", "unidade_id")
    rows = rows.join(cursos.select("curso_id", _inactive().alias("curso_inativo")), "curso_id")
    rows = rows.join(unidades.select("unidade_id", _inactive().alias("unidade_inativa")),
                        "unidade_id")
    return rows.where(F.col("curso_inativo") | F.col("unidade_inativa")).select(
        "matricula_id", "curso_id", "unidade_id", "curso_inativo", "unidade_inativa")



def cancellation_survival(m: DataFrame, as_of: dt.date = REPORT_DATE, horizon: int = 120) -> DataFrame:
    """Kaplan-Meier retention per enrollment-year cohort: the share of a
    cohort not yet cancelled after k calendar months, k = 0..horizon.

    A cancelled enrollment with a cancellation date is an event at the
    month boundaries from enrollment to cancellation; every other enrollment
    is censored at its completion date, or ``as_of`` when it has none.
    Cancellations without a date have no known time and are left out. Counts
    are aggregated per (cohort, month) before the running sums, so the
    windows see at most horizon + 1 rows per cohort."""
    cancelled = is_status(CANCELLED) & F.col("data_cancelamento").isNotNull()
    undated = is_status(CANCELLED) & F.col("data_cancelamento").isNull()
    rows = m.where(~undated & F.col("data_matricula").isNotNull()).select(
        F.year("data_matricula").alias("ano_coorte"),
        F.when(cancelled, dates.month_boundaries("data_matricula", "data_cancelamento"))
        .otherwise(dates.months_since("data_matricula", as_of, end="data_conclusao")).alias("_t"),
        cancelled.cast("int").alias("_evento"))
    # Whoever leaves after the horizon is still enrolled at the horizon.
    rows = rows.withColumn("_evento", F.when(F.col("_t") <= horizon, F.col("_evento")).otherwise(F.lit(0)))
    rows = rows.withColumn("_t", F.least(F.greatest(F.col("_t"), F.lit(0)), F.lit(horizon)))
    per_month = rows.groupBy("ano_coorte", F.col("_t").alias("mes")).agg(
        F.sum("_evento").cast("long").alias("cancelamentos"), F.count(F.lit(1)).alias("_saidas"))
    grid = per_month.select("ano_coorte").distinct().select(
        "ano_coorte", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("mes"))
    full = grid.join(per_month, ["ano_coorte", "mes"], "left").fillna(0, ["cancelamentos", "_saidas"])
    later = Window.partitionBy("ano_coorte").orderBy(F.col("mes").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_risk = full.withColumn("em_risco", F.sum("_saidas").over(later))
    hazard = F.when(F.col("em_risco") > 0, F.col("cancelamentos") / F.col("em_risco")).otherwise(F.lit(0.0))
    upto = Window.partitionBy("ano_coorte").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # product of (1 - hazard) as a running sum of logs; a month where every
    # member at risk cancels ends the curve at 0
    log_stay = F.when(F.col("_h") < 1.0, F.log1p(-F.col("_h")))
    ended = F.max((F.col("_h") >= 1.0).cast("int")).over(upto) == 1
    return with_risk.withColumn("_h", hazard).select(
        "ano_coorte", "mes", "em_risco", "cancelamentos",
        F.when(ended, F.lit(0.0)).otherwise(F.exp(F.sum(log_stay).over(upto))).alias("retencao"))


def returning_student_flows(m: DataFrame, cursos: DataFrame, unknown_student: int = 0) -> DataFrame:
    """Where students go after cancelling, by knowledge area.

    A departure is a dated cancellation of a known student; its return is the
    student's next other enrollment from that day on. Both kinds of event are
    sorted together per student, so each departure finds its return in the events
    after it; departures and enrollments are never paired up. Moves are counted per
    pair of courses before the catalog adds the areas."""
    known = m.where(F.col("aluno_id") != unknown_student)
    course = F.struct(F.col("matricula_id").alias("id"), F.col("data_matricula").alias("day"), F.col("curso_id").alias("course"))
    enrolled = known.select("aluno_id", F.col("data_matricula").alias("_day"), F.lit(1).alias("_kind"), "matricula_id", "curso_id", course.alias("_enrolled"))
    left = known.where(is_status(CANCELLED) & F.col("data_cancelamento").isNotNull()).select(
        "aluno_id", F.col("data_cancelamento").alias("_day"), F.lit(0).alias("_kind"), "matricula_id", "curso_id", F.lit(None).alias("_enrolled"))
    # Latest first: the nearest later enrollment is the last one before this row.
    later = Window.partitionBy("aluno_id").orderBy(*[F.col(c).desc() for c in ("_day", "_kind", "matricula_id")]).rowsBetween(
        Window.unboundedPreceding, -1)
    events = enrolled.unionByName(left).withColumn("_next", F.last("_enrolled", ignorenulls=True).over(later))
    # A cancellation on the enrollment's first day meets its own enrollment first.
    after = F.last(F.when(F.col("_kind") == 1, F.struct("_next")), ignorenulls=True).over(later)
    back = F.when(F.col("_next.id") == F.col("matricula_id"), F.col("_after._next")).otherwise(F.col("_next"))
    moves = events.withColumn("_after", after).where(F.col("_kind") == 0).select("_day", "curso_id", back.alias("_back"))
    counts = moves.groupBy("curso_id", F.col("_back.course").alias("_to"), F.col("_back").isNotNull().alias("retornou")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(dates.month_boundaries("_day", "_back.day")).alias("_months"))
    area = lambda key, name: cursos.select(F.col("curso_id").alias(key), F.col("area_conhecimento").alias(name))
    named = counts.join(area("curso_id", "area_origem"), "curso_id", "left").join(area("_to", "area_destino"), "_to", "left")
    return named.groupBy("retornou", "area_origem", "area_destino").agg(
        F.sum("_n").alias("saidas"), F.when(F.col("retornou"), F.sum("_months") / F.sum("_n")).alias("meses_ate_retorno"))


def receivables_aging(invoices: DataFrame, m: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Overdue invoices and their open balance per campus and days overdue.

    Payments dated ``as_of`` or later are only scheduled, so their invoices are
    still open. An enrollment listed more than once counts for its lowest campus
    id; invoices without an enrollment have no campus."""
    due, paid = F.col("data_vencimento"), F.col("data_pagamento")
    days = F.date_diff(F.lit(as_of), due)
    overdue = invoices.where((due < F.lit(as_of)) & (paid.isNull() | (paid >= F.lit(as_of)))).select(
        "matricula_id", "valor", overdue_band(days).alias("faixa_atraso"))
    campus = m.groupBy("matricula_id").agg(F.min("unidade_id").alias("unidade_id"))
    return overdue.join(campus, "matricula_id", "left").groupBy("unidade_id", "faixa_atraso").agg(
        F.count(F.lit(1)).alias("faturas"), sum_money("valor").alias("saldo"))
