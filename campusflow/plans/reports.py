"""Parameterized reports over the operational enrollment tables.

* ``active_enrollments``: active enrollments that began in a period.
* ``unit_indicators``: per-campus totals, status counts, rates and revenue
  for one enrollment year; ``unit_indicators_by_year`` for all years at once.
* ``monthly_evolution``: new enrollments and revenue per month and mode.

Year filters are expressed as date ranges so that Parquet row groups are
pruned; catalogs are broadcast after a size check; aggregations are partial
(map side) before their single shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow import REPORT_DATE
from campusflow.functions import dates
from campusflow.functions.status import ACTIVE, indicator_aggs, is_status, rate_columns
from campusflow.functions.numbers import sum_money
from campusflow.operators.joins import join_course, join_star, join_unit

UNIT_KEYS = ["nome_unidade", "cidade", "uf"]


def filter_period(m: DataFrame, start: dt.date, end: dt.date, col: str = "data_matricula") -> DataFrame:
    """Keep dates in [start, end]; null or reversed bounds keep nothing."""
    if start is None or end is None:
        return m.where(F.lit(False))
    return m.where(F.col(col).between(F.lit(start), F.lit(end)))


def filter_status(m: DataFrame, status: str, col: str = "status_matricula") -> DataFrame:
    """Keep one status, compared case-insensitively without trailing spaces."""
    return m.where(is_status(status.lower(), col))


def filter_year(m: DataFrame, year: int | None = None, as_of: dt.date = REPORT_DATE,
                col: str = "data_matricula") -> DataFrame:
    """Keep one enrollment year; no year means the year of ``as_of``."""
    y = as_of.year if year is None else year
    return filter_years(m, y, y, col)


def filter_years(m: DataFrame, first: int, last: int, col: str = "data_matricula") -> DataFrame:
    """Keep an inclusive range of years, as a prunable date range."""
    start, end = dates.year_range(first, last)
    return filter_period(m, start, end, col)


def active_enrollments(m: DataFrame, cursos: DataFrame, unidades: DataFrame,
                       start: dt.date, end: dt.date, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Active enrollments begun in [start, end] with course and campus
    attributes; ``meses_ativo`` counts month boundaries up to ``as_of``
    whatever the completion date. Newest first, ties by id."""
    rows = filter_status(filter_period(m, start, end), ACTIVE)
    joined = join_star(rows, cursos, unidades)
    return joined.select(
        "matricula_id", "aluno_id", "nome_curso", "modalidade", "area_conhecimento",
        "nome_unidade", "cidade", "uf", "data_matricula", "data_previsao_conclusao",
        "status_matricula", "tipo_contrato", "valor_mensalidade",
        F.year("data_matricula").alias("ano_matricula"),
        F.month("data_matricula").alias("mes_matricula"),
        dates.months_since("data_matricula", as_of).alias("meses_ativo"),
    ).orderBy(F.col("data_matricula").desc(), F.col("matricula_id").asc())


def _unit_indicator_columns(keys: list[str]) -> list:
    return [*keys, "total_matriculas", "ativos", "cancelados", "trancados", "formados",
            *rate_columns(), "receita_mensal"]


def unit_indicators(m: DataFrame, unidades: DataFrame, year: int) -> DataFrame:
    """Indicators per (campus name, city, state) for one enrollment year.
    Campus ids sharing all three merge; campuses without rows are absent."""
    rows = join_unit(filter_years(m, year, year).select("unidade_id", "status_matricula", "valor_mensalidade"),
                     unidades, *UNIT_KEYS)
    out = rows.groupBy(*UNIT_KEYS).agg(*indicator_aggs()).select(*_unit_indicator_columns(UNIT_KEYS))
    return out.orderBy(F.col("total_matriculas").desc(), *UNIT_KEYS)


def unit_indicators_by_year(m: DataFrame, unidades: DataFrame) -> DataFrame:
    """``unit_indicators`` for every enrollment year in one pass."""
    rows = join_unit(m.select("unidade_id", "data_matricula", "status_matricula", "valor_mensalidade"),
                     unidades, *UNIT_KEYS).withColumn("ano", F.year("data_matricula"))
    keys = ["ano", *UNIT_KEYS]
    return rows.groupBy(*keys).agg(*indicator_aggs()).select(*_unit_indicator_columns(keys))


def monthly_evolution(m: DataFrame, cursos: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """New enrollments and fee revenue per (year, month, delivery mode as
    stored) over a range of enrollment years; empty months are absent."""
    rows = join_course(filter_years(m, first_year, last_year).select("curso_id", "data_matricula", "valor_mensalidade"),
                       cursos, "modalidade")
    rows = rows.withColumns({"ano": F.year("data_matricula"), "mes": F.month("data_matricula")})
    out = rows.groupBy("ano", "mes", "modalidade").agg(
        F.count(F.lit(1)).alias("total_matriculas"),
        sum_money("valor_mensalidade").alias("receita_total"),
    )
    return out.select(
        "ano", "mes", dates.month_name(F.make_date("ano", "mes", F.lit(1))).alias("nome_mes"), "modalidade",
        "total_matriculas", "receita_total",
    ).orderBy("ano", "mes", "modalidade")
