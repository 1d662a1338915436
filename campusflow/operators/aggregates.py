"""Grouped counts, status counts, completion and cancellation rates and
revenue over any grouping keys (columns or expressions). Each is a single
aggregation: partial per task, one shuffle on the keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.numbers import sum_money
from campusflow.functions.status import rate_columns, status_count_aggs

Keys = list[str | Column]


def count_by(df: DataFrame, keys: Keys, name: str = "total") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def status_counts(df: DataFrame, keys: Keys) -> DataFrame:
    """Total and the four status counts per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_matriculas"), *status_count_aggs())


def status_rates(df: DataFrame, keys: Keys) -> DataFrame:
    """Status counts plus completion and cancellation percentages (half up,
    two decimals, null for an empty group)."""
    counts = status_counts(df, keys)
    return counts.select("*", *rate_columns())


def revenue_by(df: DataFrame, keys: Keys, fee: str = "valor_mensalidade", name: str = "receita") -> DataFrame:
    """Exact decimal fee sum per group over all statuses; null when every
    fee of the group is null."""
    return df.groupBy(*keys).agg(sum_money(fee).alias(name))
