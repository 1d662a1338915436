"""Datasets behind the enrollment dashboard.

Most take the consolidated panel (enrollments whose course and campus
exist). Each is one partial-plus-final aggregation; percentage shares and
ranks are computed afterwards on the few aggregated rows, where an
unpartitioned window is cheap.

Instead of single enrollments, all of them also take the far fewer rows of
``enrollment_summary``, whose column ``linhas`` says how many enrollments a row
stands for; pass its name as ``weight``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import dates
from campusflow.functions.numbers import percent_half_up, sum_money
from campusflow.functions.status import ACTIVE, CANCELLED, GRADUATED, is_status
from campusflow.functions.text import capitalize_first, strip


def _rows(weight: str | None) -> Column:
    """Number of enrollments in a group."""
    return F.sum(weight) if weight else F.count(F.lit(1))


def _rows_with(condition: Column, weight: str | None) -> Column:
    """Number of enrollments in a group for which ``condition`` is true."""
    return F.sum(F.when(condition, F.col(weight)).otherwise(0)) if weight else F.count_if(condition)


def _kept(weight: str | None) -> list[str]:
    return [weight] if weight else []


def enrollment_summary(m: DataFrame) -> DataFrame:
    """Enrollments (``linhas``) and fees per month, course, campus and status:
    one scan that serves every dashboard."""
    month = dates.month_start("data_matricula").alias("data_matricula")
    return m.groupBy(month, "curso_id", "unidade_id", "status_matricula").agg(
        F.count(F.lit(1)).alias("linhas"), sum_money("valor_mensalidade").alias("valor_mensalidade"))


def share_of_total(counts: DataFrame, key: str, count_col: str = "total") -> DataFrame:
    """Add ``percentual`` = 100 * count / sum of counts, half up. The window
    runs over the aggregated rows only (one per key)."""
    grand = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn("percentual", percent_half_up(count_col, grand)).select(key, count_col, "percentual")


def status_distribution(panel: DataFrame, weight: str | None = None) -> DataFrame:
    """Enrollments and share per status key (stripped, 'Ativo' casing)."""
    counts = (panel.select(capitalize_first(strip("status_matricula")).alias("status_matricula"), *_kept(weight))
              .groupBy("status_matricula").agg(_rows(weight).alias("total")))
    return share_of_total(counts, "status_matricula")


def active_by_month_unit(panel: DataFrame, grain: str = "month", weight: str | None = None) -> DataFrame:
    """Currently active enrollments per enrollment period (first day of the
    month, quarter or year, named ``mes`` for the monthly grain) and campus."""
    rows = panel.where(is_status(ACTIVE, stripped=True))
    period = F.trunc("data_matricula", grain).alias("mes" if grain == "month" else "periodo")
    return (rows.groupBy(period, "nome_unidade", "cidade", "uf")
            .agg(_rows(weight).alias("ativos")))


def unit_completion_rates(panel: DataFrame, weight: str | None = None) -> DataFrame:
    """Completion and cancellation rates per campus over all years."""
    agg = panel.groupBy("nome_unidade", "cidade", "uf").agg(
        _rows(weight).alias("total_matriculas"),
        _rows_with(is_status(GRADUATED, stripped=True), weight).alias("formados"),
        _rows_with(is_status(CANCELLED, stripped=True), weight).alias("cancelados"),
    )
    return agg.select("nome_unidade", "cidade", "uf", "total_matriculas", "formados", "cancelados",
                      percent_half_up("formados", "total_matriculas").alias("perc_conclusao"),
                      percent_half_up("cancelados", "total_matriculas").alias("perc_cancelamento"))


def enrollment_trend(panel: DataFrame, grain: str = "month", weight: str | None = None) -> DataFrame:
    """New enrollments per calendar month (``mes``, first day) or year (``ano``)."""
    if grain == "month":
        key = dates.month_start("data_matricula").alias("mes")
    elif grain == "year":
        key = F.year("data_matricula").alias("ano")
    else:
        raise ValueError(f"grain must be 'month' or 'year', not {grain!r}")
    return panel.groupBy(key).agg(_rows(weight).alias("novas_matriculas"))


def modality_distribution(panel: DataFrame, weight: str | None = None) -> DataFrame:
    """Enrollments and share per delivery mode ('EAD ' joins 'EAD')."""
    counts = (panel.select(strip("modalidade").alias("modalidade"), *_kept(weight))
              .groupBy("modalidade").agg(_rows(weight).alias("total")))
    return share_of_total(counts, "modalidade")


def course_ranking(panel: DataFrame, top: int | None = None, weight: str | None = None) -> DataFrame:
    """Course names ranked by volume and, separately, by completion rate;
    ties share a rank and the next rank skips. ``top`` keeps the courses
    ranked that high by volume (ties included)."""
    agg = (panel.select(strip("nome_curso").alias("nome_curso"), "status_matricula", *_kept(weight))
           .groupBy("nome_curso").agg(
               _rows(weight).alias("total_matriculas"),
               _rows_with(is_status(GRADUATED, stripped=True), weight).alias("formados")))
    agg = agg.withColumn("taxa_conclusao", percent_half_up("formados", "total_matriculas"))
    everything = Window.partitionBy()
    ranked = agg.select(
        "nome_curso", "total_matriculas", "formados", "taxa_conclusao",
        F.rank().over(everything.orderBy(F.col("total_matriculas").desc())).alias("posicao_volume"),
        F.rank().over(everything.orderBy(F.col("taxa_conclusao").desc())).alias("posicao_conclusao"),
    )
    return ranked if top is None else ranked.where(F.col("posicao_volume") <= top)


def region_heatmap_counts(panel: DataFrame, weight: str | None = None) -> DataFrame:
    """Enrollments per (state, city) for the regional heat map."""
    return (panel.select(F.upper(strip("uf")).alias("uf"), strip("cidade").alias("cidade"), *_kept(weight))
            .groupBy("uf", "cidade").agg(_rows(weight).alias("matriculas")))


def delinquency_rate(df: DataFrame, flag: str, segment: str | list[str]) -> DataFrame:
    """Percentage of contracts with ``flag`` true per segment. The enrollment
    tables carry no payment data, so the caller supplies the flag."""
    segs = [segment] if isinstance(segment, str) else list(segment)
    agg = df.groupBy(*segs).agg(
        F.count(F.lit(1)).alias("contratos"),
        F.count_if(F.coalesce(F.col(flag), F.lit(False))).alias("inadimplentes"),
    )
    return agg.withColumn("perc_inadimplencia", percent_half_up("inadimplentes", "contratos"))


def star_summary(fact: DataFrame, course_dim: DataFrame, unit_dim: DataFrame, calendar: DataFrame,
                 by: tuple[str, ...] = ("ano", "semestre", "modalidade", "uf"), weight: str | None = None) -> DataFrame:
    """Counts, status totals and revenue over the star schema by any
    attributes of the calendar, course and campus dimensions."""
    joined = fact.join(course_dim.select("curso_id", "modalidade", "area_conhecimento", "status_curso"),
                          "curso_id")
    joined = joined.join(unit_dim.select("unidade_id", "nome_unidade", "cidade", "uf", "status_unidade"),
                          "unidade_id")
    joined = joined.join(calendar, "data_id")
    return joined.groupBy(*by).agg(
        _rows(weight).alias("matriculas"),
        _rows_with(F.col("flag_ativo") == 1, weight).alias("ativos"),
        _rows_with(F.col("flag_cancelado") == 1, weight).alias("cancelados"),
        _rows_with(F.col("flag_formado") == 1, weight).alias("formados"),
        sum_money("valor_mensalidade").alias("receita"),
    )
