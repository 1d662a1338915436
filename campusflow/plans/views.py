"""The star schema: fact, course and campus dimensions, and the consolidated
panel, plus their registration as named views for SQL users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow import REPORT_DATE
from campusflow.functions import dates
from campusflow.functions.status import ACTIVE, CANCELLED, GRADUATED, status_flag
from campusflow.operators.joins import join_star

STATUS_FLAGS = {"flag_ativo": ACTIVE, "flag_cancelado": CANCELLED, "flag_formado": GRADUATED}


def fact_enrollments(m: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """One row per enrollment with its yyyymmdd date key, calendar months to
    completion (or ``as_of``) and three 0/1 status flags. No join, no filter."""
    return m.select(
        "matricula_id", "aluno_id", "curso_id", "unidade_id",
        dates.date_key("data_matricula").alias("data_id"),
        "status_matricula", "tipo_contrato", "valor_mensalidade",
        dates.months_since("data_matricula", as_of, end="data_conclusao").alias("duracao_meses"),
        *(status_flag(status).alias(flag) for flag, status in STATUS_FLAGS.items()),
    )


def active_label(flag: str, yes: str, no: str):
    """``yes`` when the flag is true, ``no`` when false or null."""
    return F.when(F.col(flag), yes).otherwise(no)


def dim_course(cursos: DataFrame) -> DataFrame:
    """Courses with an 'Ativo' / 'Inativo' label; inactive courses stay."""
    return cursos.select("curso_id", "nome_curso", "modalidade", "area_conhecimento", "carga_horaria",
                         active_label("ativo", "Ativo", "Inativo").alias("status_curso"))


def dim_unit(unidades: DataFrame) -> DataFrame:
    """Campuses with an 'Ativa' / 'Inativa' label; inactive campuses stay."""
    return unidades.select("unidade_id", "nome_unidade", "cidade", "uf",
                           active_label("ativo", "Ativa", "Inativa").alias("status_unidade"))


PANEL_COLUMNS = [
    "matricula_id", "aluno_id", "nome_curso", "modalidade", "area_conhecimento", "nome_unidade",
    "cidade", "uf", "data_matricula", "ano_matricula", "mes_matricula", "nome_mes_matricula",
    "data_previsao_conclusao", "data_conclusao", "status_matricula", "tipo_contrato",
    "valor_mensalidade", "motivo_cancelamento", "duracao_meses",
]


def consolidated_panel(m: DataFrame, cursos: DataFrame, unidades: DataFrame,
                       as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Denormalized enrollments whose course and campus exist, with date
    parts and calendar months to completion (or ``as_of``)."""
    joined = join_star(m, cursos, unidades)
    return joined.select(
        "matricula_id", "aluno_id", "nome_curso", "modalidade", "area_conhecimento",
        "nome_unidade", "cidade", "uf", "data_matricula",
        F.year("data_matricula").alias("ano_matricula"),
        F.month("data_matricula").alias("mes_matricula"),
        dates.month_name("data_matricula").alias("nome_mes_matricula"),
        "data_previsao_conclusao", "data_conclusao", "status_matricula", "tipo_contrato",
        "valor_mensalidade", "motivo_cancelamento",
        dates.months_since("data_matricula", as_of, end="data_conclusao").alias("duracao_meses"),
    )


def register_views(m: DataFrame, cursos: DataFrame, unidades: DataFrame,
                   as_of: dt.date = REPORT_DATE) -> list[str]:
    """Publish the fact, both dimensions and the panel as replaceable temp
    views (``vw_fato_matriculas``, ``vw_dim_curso``, ``vw_dim_unidade``,
    ``vw_painel_consolidado``) for ``spark.sql`` consumers."""
    views = {
        "vw_fato_matriculas": fact_enrollments(m, as_of),
        "vw_dim_curso": dim_course(cursos),
        "vw_dim_unidade": dim_unit(unidades),
        "vw_painel_consolidado": consolidated_panel(m, cursos, unidades, as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
