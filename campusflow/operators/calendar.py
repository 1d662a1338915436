"""Day calendar dimension.

One row per day between two dates, generated by ``sequence`` + ``explode``
(a few thousand rows per decade), with English month and weekday names,
Sunday-first weekday numbers, Sunday-start week numbers where week 1 holds
1 January, and a business-day flag that honors national holidays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions import dates

CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def national_holidays(feriados: DataFrame) -> DataFrame:
    """Distinct dates of nation-wide holidays (null state, type 'nacional');
    repeated listings count once. State holidays and optional days off do
    not make a day a non-business day."""
    return (feriados.where(F.col("uf").isNull() & (F.col("tipo") == "nacional"))
            .select("data").distinct().withColumn("_feriado", F.lit(True)))


def build_calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                   feriados: DataFrame | None = None, month_names: list[str] | None = None,
                   day_names: list[str] | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; month and weekday
    names are English unless lists of names are given."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("data"))
    weekday = F.dayofweek("data")
    cal = days.select(
        dates.date_key("data").alias("data_id"),
        "data",
        F.year("data").alias("ano"),
        dates.semester("data").alias("semestre"),
        F.quarter("data").alias("trimestre"),
        F.month("data").alias("mes"),
        dates.month_name("data", month_names).alias("nome_mes"),
        dates.week_of_year("data").alias("semana"),
        weekday.alias("dia_semana"),
        dates.day_name("data", day_names).alias("nome_dia_semana"),
    )
    weekend = F.col("dia_semana").isin(1, 7)
    if feriados is None:
        return cal.withColumn("dia_util", ~weekend)
    with_holidays = cal.join(national_holidays(feriados), "data", "left")
    return with_holidays.select(*cal.columns, (~weekend & F.col("_feriado").isNull()).alias("dia_util"))
