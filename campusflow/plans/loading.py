"""Loading and publishing jobs: typed operational tables, the star schema
and the dashboard refresh. Tables are published together through the two-slot
swap of ``campusflow.sources.publish``, so reruns replace them and a failed
run leaves all previous versions readable.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import checks
from campusflow.operators.keys import apply_defaults, course_defaults, enrollment_defaults, unit_defaults
from campusflow.sources import publish

log = logging.getLogger(__name__)

# Declared column types of the operational tables.
OPERATIONAL_TYPES = {
    "cursos": {"curso_id": "bigint", "nome_curso": "string", "modalidade": "string",
               "area_conhecimento": "string", "carga_horaria": "int", "ativo": "boolean",
               "data_criacao": "timestamp_ntz"},
    "unidades": {"unidade_id": "bigint", "nome_unidade": "string", "cidade": "string", "uf": "string",
                 "ativo": "boolean"},
    "matriculas": {"matricula_id": "bigint", "curso_id": "bigint", "unidade_id": "bigint", "aluno_id": "bigint",
                   "data_matricula": "date", "data_previsao_conclusao": "date", "data_conclusao": "date",
                   "status_matricula": "string", "tipo_contrato": "string",
                   "valor_mensalidade": "decimal(10,2)", "data_cancelamento": "date",
                   "motivo_cancelamento": "string", "data_criacao": "timestamp_ntz"},
}


def typed(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in order, cast to their types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in OPERATIONAL_TYPES[table].items()])


def load_operational_tables(cursos: DataFrame, unidades: DataFrame, matriculas: DataFrame,
                            folder: str, database: str = "campusflow",
                            load_time: dt.datetime | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Create or replace the three typed tables and check them.

    Omitted default columns are filled; no row is dropped or altered. Key,
    reference and column-rule violations are returned (and logged), never
    raised. Returns (tabela, linhas) rows and the violation DataFrames."""
    spark = cursos.sparkSession
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    sources = {
        "cursos": apply_defaults(cursos, course_defaults(load_time)),
        "unidades": apply_defaults(unidades, unit_defaults()),
        "matriculas": apply_defaults(matriculas, enrollment_defaults(load_time)),
    }
    counts = publish.publish_tables(spark, {name: typed(df, name) for name, df in sources.items()}, folder, database)
    loaded = {name: spark.table(f"{database}.{name}") for name in sources}
    violations = {
        "primary_key": checks.all_primary_key_violations({
            "cursos": (loaded["cursos"], "curso_id"), "unidades": (loaded["unidades"], "unidade_id"),
            "matriculas": (loaded["matriculas"], "matricula_id")}),
        "foreign_key": checks.foreign_key_violations(loaded["matriculas"], loaded["cursos"], loaded["unidades"]),
        "columns": checks.all_column_constraint_violations(loaded),
    }
    for kind, df in violations.items():
        n = df.where(F.col("violacoes") > 0).count() if kind == "columns" else df.count()
        if n:
            log.warning("load check %s: %d violation rows", kind, n)
    result = spark.createDataFrame(list(counts.items()), "tabela string, linhas bigint")
    return result, violations


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
                   database: str = "campusflow", views: bool = True) -> DataFrame:
    """Publish all DataFrames together as tables of ``database`` and, with
    ``views``, as temp views of the same names for SQL users. Returns
    (tabela, linhas) rows."""
    counts = publish.publish_tables(spark, tables, folder, database)
    if views:
        for name in tables:
            spark.table(f"{database}.{name}").createOrReplaceTempView(name)
    return spark.createDataFrame(list(counts.items()), "tabela string, linhas bigint")
