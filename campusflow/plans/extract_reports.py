"""Reports over the processed extract, and the reconciliation of the file
lane's current state with the operational table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.dates import date_key
from campusflow.functions.text import strip
from campusflow.operators.calendar import CALENDAR_END, CALENDAR_START, build_calendar
from campusflow.operators.keys import assign_dense_keys
from campusflow.sources.tables import cut_lineage


def tenure_band_by_status(processed: DataFrame) -> DataFrame:
    """Processed enrollments per cleaned status and tenure band."""
    return processed.groupBy("status_matricula", "faixa_permanencia").agg(F.count(F.lit(1)).alias("matriculas"))


def fee_band_by_modality(processed: DataFrame) -> DataFrame:
    """Processed enrollments and mean parsed fee per cleaned mode and fee band."""
    return processed.groupBy("modalidade", "faixa_mensalidade").agg(
        F.count(F.lit(1)).alias("matriculas"), F.avg("valor_mensalidade").alias("media_mensalidade"))


def semester_intake_by_unit(processed: DataFrame) -> DataFrame:
    """Processed enrollments per year, semester and cleaned campus name."""
    return processed.groupBy("ano_matricula", "semestre", "nome_unidade").agg(
        F.count(F.lit(1)).alias("matriculas"))


def lane_status_reconciliation(file_state: DataFrame, m: DataFrame) -> DataFrame:
    """Enrollments missing from one lane or whose statuses differ (compared
    stripped and case-insensitively; two nulls agree)."""
    files = file_state.select("matricula_id", F.col("status_matricula").alias("status_arquivo"))
    table = m.select("matricula_id", F.col("status_matricula").alias("status_tabela"), F.lit(True).alias("_t"))
    files = files.withColumn("_f", F.lit(True))
    joined = files.join(table, "matricula_id", "full_outer")
    key_f = F.lower(strip("status_arquivo"))
    key_t = F.lower(strip("status_tabela"))
    situacao = (F.when(F.col("_t").isNull(), "somente_arquivo")
                .when(F.col("_f").isNull(), "somente_tabela")
                .when(~key_f.eqNullSafe(key_t), "divergente"))
    return joined.select("matricula_id", "status_arquivo", "status_tabela", situacao.alias("situacao")) \
        .where(F.col("situacao").isNotNull())


COURSE = ["curso_id", "nome_curso", "modalidade", "area_conhecimento"]
CAMPUS = ["unidade_id", "nome_unidade", "cidade", "uf"]


def extract_star_schema(processed: DataFrame) -> dict[str, DataFrame]:
    """A star schema from the processed extract alone: ``fato_extrato``,
    ``dim_curso_extrato``, ``dim_unidade_extrato`` and ``dim_tempo_extrato``.

    The extract's ids do not determine their descriptions, so each distinct
    combination of id and descriptions is a dimension row with a key of its own
    (nulls equal each other). The calendar spans the enrollment dates found."""
    processed = cut_lineage(processed.select(
        "matricula_id", "aluno_id", *COURSE, *CAMPUS, "data_matricula", "status_matricula", "tipo_contrato", "valor_mensalidade",
        "duracao_meses", "flag_ativo", "flag_cancelado", "flag_formado"))
    fact, dimensions = processed, {}
    for key, columns in (("chave_curso", COURSE), ("chave_unidade", CAMPUS)):
        dimension = assign_dense_keys(processed.select(*columns).distinct(), columns, key)
        named = dimension.select(key, *[F.col(c).alias(f"_{c}") for c in columns])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
        fact = fact.join(named, same).drop(*named.columns[1:])
        dimensions[key] = dimension
    first, last = processed.agg(F.min("data_matricula"), F.max("data_matricula")).first()
    calendar = build_calendar(processed.sparkSession, first or CALENDAR_START, last or CALENDAR_END)
    fact = fact.select("matricula_id", "aluno_id", "chave_curso", "chave_unidade", date_key("data_matricula").alias("data_id"),
                       "status_matricula", "tipo_contrato", "valor_mensalidade", "duracao_meses", "flag_ativo",
                       "flag_cancelado", "flag_formado")
    return {"fato_extrato": fact, "dim_curso_extrato": dimensions["chave_curso"],
            "dim_unidade_extrato": dimensions["chave_unidade"], "dim_tempo_extrato": calendar}
