"""Column builders against Python's own string and number semantics, and
the edge cases of the cleaning rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from campusflow.functions import dates, numbers, text

# Invented course and city names with accents, punctuation and odd spacing.
SAMPLES = [
    "pós-graduação d'água", "EAD", "  hibrido ", "\tpresencial", "ENGENHARIA  CIVIL", "o'neil mc-donald",
    "2º ano", "ciência de dados/ia", "", "   ", "x", "são joão del-rei", " Ead ", "ǆungla ßtraße",
    "a\u0001 b", "\u0001", "abc def", "vila d'oeste-norte",
]


def _random_strings(n: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    alphabet = list("abcdefghijklmnopqrstuvwxyzáéíóúâêôãõçàüABCDEFGHIJKLMNOPQRSTUVWXYZÁÉÍÓÚÂÊÔÃÕÇ -'./()0123456789\tºª")
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_title_case_and_strip_match_python(spark):
    values = SAMPLES + _random_strings(3000)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", text.title_case("s").alias("t"), text.strip("s").alias("st")).collect()
    for r in rows:
        assert r.t == r.s.title(), r.s
        assert r.st == r.s.strip(), r.s


def test_null_tokens(spark):
    values = text.NULL_TOKENS + ["", " NA", "na", "n/d", "valor"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text.null_if_token("s")).collect()]
    assert got[: len(text.NULL_TOKENS) + 1] == [None] * (len(text.NULL_TOKENS) + 1)
    assert got[len(text.NULL_TOKENS) + 1:] == [" NA", "na", "n/d", "valor"]


@pytest.mark.parametrize("raw,expected", [
    ("abc", 0.0), ("1200,50", 0.0), ("12d", 0.0), ("NaN", 0.0), (None, 0.0), ("inf", 0.0), ("n/d", 0.0),
    ("1.000,00", 0.0), ("", 0.0), ("1e3", 1000.0), ("-50", -50.0), ("  12.5  ", 12.5), (".5", 0.5),
    ("1290.50", 1290.5), ("+7", 7.0), ("3.", 3.0), ("1E-2", 0.01),
])
def test_parse_fee(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(numbers.parse_fee("s")).first()[0]
    assert got == expected


@pytest.mark.parametrize("raw,expected", [
    ("2022-02-28", dt.date(2022, 2, 28)), ("2024-02-29", dt.date(2024, 2, 29)), ("2021-02-30", None),
    ("01/02/2022", None), ("2022", None), (" 2022-01-01", None), ("2022-1-01", None), (None, None), ("", None),
])
def test_parse_iso_date(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(dates.parse_iso_date("s")).first()[0]
    assert got == expected


@pytest.mark.parametrize("fee,label", [
    (-1.0, None), (0.0, None), (500.0, "Ate R$500"), (500.004, "R$501-1000"), (5000.0, "R$2001-5000"),
    (5000.01, "Acima R$5000"), (None, None),
])
def test_fee_band(spark, fee, label):
    assert spark.createDataFrame([(fee,)], "v double").select(numbers.fee_band("v")).first()[0] == label


@pytest.mark.parametrize("days,months,label", [
    (-10, 0.0, None), (0, 0.0, None), (1, 0.0, None), (2, 0.1, "0-6 meses"), (184, 6.0, "0-6 meses"),
    (185, 6.1, "7-12 meses"), (366, 12.0, "7-12 meses"), (367, 12.1, "13-24 meses"), (732, 24.0, "13-24 meses"),
    (733, 24.1, "25-48 meses"), (1462, 48.0, "25-48 meses"), (1463, 48.1, "Mais de 48 meses"),
])
def test_elapsed_months_and_tenure_band(spark, days, months, label):
    start = dt.date(2020, 1, 1)
    end = start + dt.timedelta(days=days)
    row = spark.createDataFrame([(start, end)], "s date, e date").select(
        dates.elapsed_months("s", "e", dt.date(2026, 1, 1)).alias("m")).select(
        "m", numbers.tenure_band("m").alias("b")).first()
    assert (row.m, row.b) == (months, label)


def test_elapsed_months_null_start_and_open_end(spark):
    df = spark.createDataFrame([(None, None), (dt.date(2025, 12, 1), None)], "s date, e date")
    got = [r[0] for r in df.select(dates.elapsed_months("s", "e", dt.date(2026, 1, 1))).collect()]
    assert got == [None, round(31 / 30.436875, 1)]


@pytest.mark.parametrize("s,e,n", [
    (dt.date(2024, 1, 31), dt.date(2024, 2, 1), 1), (dt.date(2024, 1, 1), dt.date(2024, 1, 31), 0),
    (dt.date(2024, 2, 1), dt.date(2024, 1, 31), -1),
])
def test_month_boundaries(spark, s, e, n):
    assert spark.createDataFrame([(s, e)], "s date, e date").select(dates.month_boundaries("s", "e")).first()[0] == n


def test_semester_date_key_and_names(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 30),), (dt.date(2024, 7, 1),), (None,), (dt.date(2024, 2, 29),)],
                               "d date")
    rows = df.select(dates.semester("d"), dates.date_key("d"), dates.month_name("d")).collect()
    assert [tuple(r) for r in rows] == [(1, 20240630, "June"), (2, 20240701, "July"), (2, None, None),
                                        (1, 20240229, "February")]


@pytest.mark.parametrize("d,week,weekday", [
    (dt.date(2022, 1, 1), 1, 7), (dt.date(2022, 1, 2), 2, 1), (dt.date(2000, 12, 31), 54, 1),
    (dt.date(2016, 12, 31), 53, 7),
])
def test_week_of_year(spark, d, week, weekday):
    row = spark.createDataFrame([(d,)], "d date").select(dates.week_of_year("d"), F.dayofweek("d")).first()
    assert tuple(row) == (week, weekday)


@pytest.mark.parametrize("part,whole,expected", [
    (1, 32, 3.13), (2, 3, 66.67), (1, 3, 33.33), (0, 5, 0.0), (5, 5, 100.0), (1, 0, None), (-1, 8, -12.5),
    (-1, 32, -3.13), (1, 8, 12.5), (1, 200, 0.5), (1, 400, 0.25), (1, 800, 0.13),
])
def test_percent_half_up(spark, part, whole, expected):
    got = spark.createDataFrame([(part, whole)], "p long, w long").select(
        numbers.percent_half_up("p", "w")).first()[0]
    assert got == expected


def test_month_and_day_names_in_another_language(spark):
    # Portuguese names supplied by the caller
    meses = ["janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho", "agosto", "setembro",
             "outubro", "novembro", "dezembro"]
    dias = ["domingo", "segunda-feira", "terça-feira", "quarta-feira", "quinta-feira", "sexta-feira", "sábado"]
    df = spark.createDataFrame([(dt.date(2024, 3, 3),), (None,)], "d date")
    rows = df.select(dates.month_name("d", meses), dates.day_name("d", dias), dates.day_name("d")).collect()
    assert tuple(rows[0]) == ("março", "domingo", "Sunday")
    assert tuple(rows[1]) == (None, None, None)
