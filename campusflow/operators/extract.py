"""File-lane operators over raw extract rows: keep-first deduplication,
text cleaning, fee and date parsing, enrichment and quality counts.

All are built-in expressions (no Python UDF), so they fuse into one
whole-stage-generated projection. Deduplication is the only shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow import REPORT_DATE
from campusflow.functions import dates
from campusflow.functions.numbers import fee_band, is_number_text, parse_fee, tenure_band
from campusflow.functions.status import ACTIVE, CANCELLED, GRADUATED, SUSPENDED
from campusflow.functions.text import NOT_INFORMED, null_if_token, strip, title_case
from campusflow.sources.csv import RAW_FILE_COLUMNS

# Descriptive text columns that are stripped and title-cased.
TEXT_COLUMNS = ["nome_curso", "modalidade", "area_conhecimento", "nome_unidade", "cidade", "uf",
                "status_matricula", "tipo_contrato"]
DATE_COLUMNS = ["data_matricula", "data_previsao_conclusao", "data_conclusao"]
# Order of a line within the extract history: file name, then line number.
FILE_ORDER = ["arquivo", "linha"]
# Order in which a later extract row supersedes an earlier one.
LATEST_ORDER = ["data_extracao", "arquivo", "linha"]


def keep_first(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep the first row per key under ``order_by`` (null keys form one
    group). ``row_number() == 1`` lets Spark insert a partial group limit
    before the shuffle, so even a hot key ships one row per map partition."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order_by])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_latest(df: DataFrame, keys: list[str], order_by: list[str] = LATEST_ORDER) -> DataFrame:
    """Keep the last row per key under ``order_by``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedupe_keep_first(raw: DataFrame) -> DataFrame:
    """One raw row per matricula_id: the first in file order (smallest file
    name as binary text, then line). Rows sharing both are identical."""
    return keep_first(raw, ["matricula_id"], FILE_ORDER)


def _title_field(name: str) -> Column:
    return title_case(strip(null_if_token(F.col(name))))


def normalize_text(df: DataFrame) -> DataFrame:
    """Null tokens to null; strip and title-case the descriptive columns;
    upper-case ``uf``; fill missing contract type and cancellation reason."""
    present = set(df.columns)
    cleaned = {c: _title_field(c) for c in TEXT_COLUMNS if c in present}
    if "uf" in cleaned:
        cleaned["uf"] = F.upper(cleaned["uf"])
    if "tipo_contrato" in cleaned:
        cleaned["tipo_contrato"] = F.coalesce(cleaned["tipo_contrato"], F.lit(NOT_INFORMED))
    if "motivo_cancelamento" in present:
        cleaned["motivo_cancelamento"] = F.coalesce(null_if_token("motivo_cancelamento"), F.lit(NOT_INFORMED))
    return df.withColumns(cleaned)


def parse_fees(df: DataFrame, col: str = "valor_mensalidade") -> DataFrame:
    """Fee text to double; unreadable becomes 0.0."""
    return df.withColumn(col, parse_fee(col))


def parse_dates(df: DataFrame, cols: list[str] = DATE_COLUMNS) -> DataFrame:
    """The three date texts to dates; malformed or impossible dates are null."""
    return df.withColumns({c: dates.parse_iso_date(c) for c in cols})


def clean(raw: DataFrame, order_by: list[str] = FILE_ORDER) -> DataFrame:
    """Deduplicate (first row per id under ``order_by``), then clean text,
    fee and dates."""
    first = keep_first(raw, ["matricula_id"], order_by)
    return parse_dates(parse_fees(normalize_text(first)))


def clean_rows(raw: DataFrame) -> DataFrame:
    """Clean text, fee and dates of every row (no deduplication)."""
    return parse_dates(parse_fees(normalize_text(raw)))


ENRICHED_COLUMNS = ["ano_matricula", "mes_matricula", "nome_mes", "semestre", "duracao_meses",
                    "flag_ativo", "flag_cancelado", "flag_formado", "flag_trancado",
                    "faixa_mensalidade", "faixa_permanencia"]


def enrich(df: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Append date parts, semester, elapsed months, four 0/1 status flags and
    the fee and tenure bands to cleaned rows."""
    status = F.lower(F.col("status_matricula"))

    def flag(s: str) -> Column:
        return F.coalesce(status == s, F.lit(False)).cast("int")

    months = dates.elapsed_months("data_matricula", "data_conclusao", as_of)
    return df.withColumns({
        "ano_matricula": F.year("data_matricula"),
        "mes_matricula": F.month("data_matricula"),
        "nome_mes": dates.month_name("data_matricula"),
        "semestre": dates.semester("data_matricula"),
        "duracao_meses": months,
    }).withColumns({
        "flag_ativo": flag(ACTIVE),
        "flag_cancelado": flag(CANCELLED),
        "flag_formado": flag(GRADUATED),
        "flag_trancado": flag(SUSPENDED),
        "faixa_mensalidade": fee_band("valor_mensalidade"),
        "faixa_permanencia": tenure_band("duracao_meses"),
    })


REQUIRED_COLUMNS = ["matricula_id", "data_matricula", "status_matricula", "nome_curso", "nome_unidade"]


def quality_counts(processed: DataFrame) -> list[Column]:
    """The seven quality counts as aggregate expressions (for ``agg`` or
    ``observe``): required-field nulls, inverted dates, negative fees."""
    return [
        *[F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in REQUIRED_COLUMNS],
        F.count_if(F.col("data_conclusao") < F.col("data_matricula")).alias("inverted_dates:data_conclusao"),
        F.count_if(F.col("valor_mensalidade") < 0).alias("negative_fee:valor_mensalidade"),
    ]


def quality_report(processed: DataFrame) -> DataFrame:
    """Seven rows (rule, column_name, violations), zero counts included."""
    counts = processed.agg(*quality_counts(processed))
    pairs = [(name.split(":")[0], name.split(":")[1]) for name in counts.columns]
    stacked = F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                 F.col(f"`{rule}:{column}`").alias("violations"))
        for rule, column in pairs
    ]))
    return counts.select(stacked)


def row_count_audit(raw: DataFrame) -> DataFrame:
    """Rows loaded, duplicates removed and rows exported by the file job
    (distinct ids, plus one when any id is null)."""
    agg = raw.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_distinct("matricula_id").alias("_ids"),
        F.max(F.col("matricula_id").isNull().cast("int")).alias("_has_null"),
    )
    exported = F.col("_ids") + F.coalesce(F.col("_has_null"), F.lit(0))
    return agg.select("rows_loaded", (F.col("rows_loaded") - exported).alias("duplicates_removed"),
                      exported.cast("long").alias("rows_exported"))


def file_summary(raw: DataFrame) -> DataFrame:
    """Ingestion audit per extract file: lines, repeated lines, distinct
    enrollments, null ids, unreadable dates and unreadable fees."""
    bad_date = F.col("data_matricula").isNotNull() & dates.parse_iso_date("data_matricula").isNull()
    bad_fee = F.col("valor_mensalidade").isNotNull() & ~is_number_text("valor_mensalidade")
    agg = raw.groupBy("arquivo").agg(
        F.min("data_extracao").alias("data_extracao"),
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("linha").alias("_linhas_distintas"),
        F.count_distinct("matricula_id").alias("matriculas_distintas"),
        F.count_if(F.col("matricula_id").isNull()).alias("ids_nulos"),
        F.count_if(bad_date).alias("datas_invalidas"),
        F.count_if(bad_fee).alias("valores_invalidos"),
    )
    return agg.select("arquivo", "data_extracao", "linhas",
                      (F.col("linhas") - F.col("_linhas_distintas")).alias("linhas_repetidas"),
                      "matriculas_distintas", "ids_nulos", "datas_invalidas", "valores_invalidos")


def conflicting_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Enrollments on two or more distinct lines of one file, with how many
    distinct versions (17 file columns, nulls equal) those lines hold.

    The rows are clustered once by (file, id); the de-duplication of copied
    lines and the per-(file, id) counts both reuse that clustering, so the
    job shuffles once."""
    version = F.struct(*[c for c, _ in RAW_FILE_COLUMNS])
    lines = (raw.where(F.col("matricula_id").isNotNull())
             .select("arquivo", "matricula_id", "linha", version.alias("versao"))
             .repartition("arquivo", "matricula_id")
             .dropDuplicates(["arquivo", "matricula_id", "linha"]))
    agg = lines.groupBy("arquivo", "matricula_id").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("versao").alias("versoes"),
        F.min("linha").alias("primeira_linha"),
    )
    return agg.where(F.col("linhas") >= 2)
