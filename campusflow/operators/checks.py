"""Declared-rule checks of loaded tables: repeated or null keys, dangling
references and column rules (not null, text length, decimal range).

Parquet tables accept but do not enforce such rules, so each check returns
its violations and the caller decides whether to fail a load.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.operators.extract import normalize_text

# Declared column rules per table: (column, rule, limit). Length limits are
# in characters; the decimal rule bounds decimal(10,2) values below 10^8.
COLUMN_RULES = {
    "cursos": [
        ("nome_curso", "not_null", None), ("modalidade", "not_null", None),
        ("area_conhecimento", "not_null", None), ("ativo", "not_null", None),
        ("data_criacao", "not_null", None),
        ("nome_curso", "max_length", 150), ("modalidade", "max_length", 50),
        ("area_conhecimento", "max_length", 100),
    ],
    "unidades": [
        ("nome_unidade", "not_null", None), ("cidade", "not_null", None), ("uf", "not_null", None),
        ("ativo", "not_null", None),
        ("nome_unidade", "max_length", 150), ("cidade", "max_length", 100), ("uf", "max_length", 2),
    ],
    "matriculas": [
        ("curso_id", "not_null", None), ("unidade_id", "not_null", None), ("aluno_id", "not_null", None),
        ("data_matricula", "not_null", None), ("status_matricula", "not_null", None),
        ("data_criacao", "not_null", None),
        ("status_matricula", "max_length", 50), ("tipo_contrato", "max_length", 50),
        ("motivo_cancelamento", "max_length", 200),
        ("valor_mensalidade", "decimal_range", None),
    ],
}

DECIMAL_LIMIT = 10 ** 8


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """(tabela, valor_chave, ocorrencias) for key values on more than one
    row, and one row for all null keys. Counting is partial per map task,
    so a hot key costs one row per task in the shuffle."""
    counts = df.groupBy(F.col(key).alias("valor_chave")).agg(F.count(F.lit(1)).alias("ocorrencias"))
    bad = counts.where((F.col("ocorrencias") > 1) | F.col("valor_chave").isNull())
    return bad.select(F.lit(table).alias("tabela"), F.col("valor_chave").cast("long"), "ocorrencias")


def all_primary_key_violations(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key violations of several tables: ``{name: (df, key)}``."""
    parts = [primary_key_violations(df, name, key) for name, (df, key) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(m: DataFrame, cursos: DataFrame, unidades: DataFrame) -> DataFrame:
    """(matricula_id, coluna, valor) for non-null course or campus ids that
    have no catalog row; inactive catalog rows count as matches."""
    def dangling(col: str, catalog: DataFrame) -> DataFrame:
        keys = catalog.select(col).distinct()
        rows = m.where(F.col(col).isNotNull()).select("matricula_id", F.col(col).alias("valor"))
        missing = rows.join(keys.withColumnRenamed(col, "valor"), "valor", "left_anti")
        return missing.select("matricula_id", F.lit(col).alias("coluna"), F.col("valor").cast("long"))

    return dangling("curso_id", cursos).unionByName(dangling("unidade_id", unidades))


def _rule_count(rule: str, col: str, limit: int | None) -> Column:
    c = F.col(col)
    if rule == "not_null":
        cond = c.isNull()
    elif rule == "max_length":
        cond = F.char_length(c) > limit
    elif rule == "decimal_range":
        cond = F.abs(c) >= DECIMAL_LIMIT
    else:
        raise ValueError(rule)
    return F.count_if(cond)


def column_constraint_violations(table: str, df: DataFrame, rules=None) -> DataFrame:
    """One row per declared rule of ``table`` with its violation count
    (zero included), computed in a single aggregation pass."""
    rules = rules or COLUMN_RULES[table]
    counts = df.agg(*[_rule_count(r, c, lim).alias(f"r{i}") for i, (c, r, lim) in enumerate(rules)])
    rows = F.inline(F.array(*[
        F.struct(F.lit(table).alias("tabela"), F.lit(c).alias("coluna"), F.lit(r).alias("regra"),
                 F.lit(lim).cast("int").alias("limite"), F.col(f"r{i}").alias("violacoes"))
        for i, (c, r, lim) in enumerate(rules)
    ]))
    return counts.select(rows)


def all_column_constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [column_constraint_violations(name, df) for name, df in tables.items()])


# What must follow from what in the extract: determining columns and determined column.
DEPENDENCIES = [
    (["curso_id"], "nome_curso"), (["curso_id"], "modalidade"), (["curso_id"], "area_conhecimento"),
    (["unidade_id"], "nome_unidade"), (["unidade_id"], "cidade"), (["unidade_id"], "uf"),
    (["nome_curso", "modalidade"], "curso_id"), (["nome_unidade", "cidade", "uf"], "unidade_id"),
]


def attribute_conflicts(raw: DataFrame, dependencies: list[tuple[list[str], str]] = DEPENDENCIES) -> DataFrame:
    """Course and campus ids and descriptions that disagree across extract lines.

    Lists every value found where one determining value has several, with the
    number of lines that hold it; text is cleaned first, copies of a line count
    once, and lines with a null in a check's columns are left out of it. Lines are
    counted per combination of attributes before the checks, which then see few rows."""
    columns = sorted({c for keys, value in dependencies for c in [*keys, value]})
    lines = normalize_text(raw.select("arquivo", "linha", *columns).dropDuplicates(["arquivo", "linha"]))
    counted = lines.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    text = lambda name: F.col(name).cast("string") if name else F.lit(None).cast("string")
    checks = []
    for keys, value in dependencies:
        names = dict(zip(["chave1", "chave2", "chave3", "valor"], [*(keys + [None, None])[:3], value]))
        complete = reduce(and_, [F.col(c).isNotNull() for c in [*keys, value]])
        checks.append(F.when(complete, F.struct(
            F.lit(f"{','.join(keys)}->{value}").alias("dependencia"), *[text(c).alias(n) for n, c in names.items()])))
    found = counted.select(F.explode(F.array_compact(F.array(*checks))).alias("_c"), "_n").groupBy("_c").agg(F.sum("_n").alias("linhas"))
    found = found.select("_c.*", "linhas")
    variants = F.count(F.lit(1)).over(Window.partitionBy("dependencia", "chave1", "chave2", "chave3"))
    return found.withColumn("_variants", variants).where(F.col("_variants") > 1).drop("_variants")
