"""Invoices against enrollments: reconciliation, moves between overdue bands and
the fee revenue to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow import REPORT_DATE
from campusflow.functions import dates
from campusflow.functions.numbers import percent_half_up
from campusflow.functions.status import ACTIVE, is_status
from campusflow.functions.text import strip
from campusflow.operators.joins import join_course
from campusflow.plans.models import monthly_intake_by_mode, seasonal_forecast

MONEY = "decimal(20,2)"
ON_TIME = "em_dia"


def overdue_band(days: Column) -> Column:
    return F.when(days <= 30, "1-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("91+")


def billing_reconciliation(invoices: DataFrame, m: DataFrame, first: dt.date = dt.date(2025, 7, 1),
                           last: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Months from ``first`` to ``last`` in which an enrollment's invoices are not
    as they should be: exactly one, at its fee, in every month after the one it
    began in, while it is active and has a fee.

    ``situacao`` is ``sem_fatura``, ``repetida``, ``valor_divergente`` or
    ``sem_matricula`` (invoices for an enrollment that does not exist). Invoices
    of other enrollments are not judged. Both tables are reduced to one row per
    enrollment and month before they meet. An enrollment listed several times
    counts once, at its highest fee."""
    begins = F.greatest(F.add_months(dates.month_start("data_matricula"), 1), F.lit(first))
    months = F.when(begins <= F.lit(last), F.sequence(begins, F.lit(last), F.expr("interval 1 month")))
    owed = (m.where(is_status(ACTIVE) & (F.col("valor_mensalidade") > 0))
            .select("matricula_id", F.explode(months).alias("mes"), "valor_mensalidade")
            .groupBy("matricula_id", "mes").agg(F.max("valor_mensalidade").alias("valor_esperado")))
    month = dates.month_start("data_vencimento")
    billed = (invoices.where(month.between(F.lit(first), F.lit(last))).groupBy("matricula_id", month.alias("mes"))
              .agg(F.count(F.lit(1)).alias("faturas"), F.sum("valor").cast(MONEY).alias("valor_faturado")))
    known = m.select("matricula_id").distinct().withColumn("_known", F.lit(True))
    billed = billed.join(known, "matricula_id", "left")
    expected = F.col("valor_esperado").isNotNull()
    kind = (F.when(F.col("faturas").isNull(), "sem_fatura")
            .when(~expected, F.when(F.col("_known").isNull(), "sem_matricula"))
            .when(F.col("faturas") > 1, "repetida")
            .when(F.col("valor_faturado") != F.col("valor_esperado"), "valor_divergente"))
    return owed.join(billed, ["matricula_id", "mes"], "full").select(
        "matricula_id", "mes", kind.alias("situacao"), F.coalesce("faturas", F.lit(0)).cast("long").alias("faturas"),
        F.coalesce("valor_faturado", F.lit(0)).cast(MONEY).alias("valor_faturado"),
        F.col("valor_esperado").cast("decimal(10,2)").alias("valor_esperado")).where(F.col("situacao").isNotNull())


def delinquency_roll_rates(invoices: DataFrame, first: dt.date = dt.date(2025, 8, 1), months: int = 6) -> DataFrame:
    """How contracts move between overdue bands from one month's first day to the next.

    A contract's band is that of its longest overdue invoice on the day; payments
    dated on or after the day do not count yet. One pass over the invoices finds
    each contract's oldest open invoice on all days."""
    days = [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(months)]
    due, paid = F.col("data_vencimento"), F.col("data_pagamento")
    is_open = lambda day: (due < F.lit(day)) & (paid.isNull() | (paid >= F.lit(day)))
    contracts = invoices.groupBy("matricula_id").agg(
        F.min("data_vencimento").alias("_first"), *[F.min(F.when(is_open(d), due)).alias(f"_{i}") for i, d in enumerate(days)])
    band = lambda i: F.when(F.col(f"_{i}").isNull(), ON_TIME).otherwise(overdue_band(F.date_diff(F.lit(days[i]), F.col(f"_{i}"))))
    moves = F.array(*[F.when(F.col("_first") < F.lit(days[i]), F.struct(
        F.lit(days[i + 1]).alias("data"), band(i).alias("faixa_de"), band(i + 1).alias("faixa_para"))) for i in range(months - 1)])
    counts = (contracts.select(F.explode(F.array_compact(moves)).alias("_move")).groupBy("_move.data", "_move.faixa_de", "_move.faixa_para")
              .agg(F.count(F.lit(1)).alias("contratos")))
    leaving = F.sum("contratos").over(Window.partitionBy("data", "faixa_de"))
    return counts.withColumn("percentual", percent_half_up("contratos", leaving))


def fee_revenue_projection(m: DataFrame, cursos: DataFrame, as_of: dt.date = REPORT_DATE, months: int = 12) -> DataFrame:
    """Fee revenue per delivery mode in each of the ``months`` (at most 12) from ``as_of``, the first of a month.

    Active enrollments pay until the month of their expected completion; overdue
    ones and those without a date keep paying. New enrollments follow the demand
    forecast and pay, from the month they begin in, the mean fee of the last twelve
    months' enrollments of their mode (a missing fee counts as 0)."""
    rows = join_course(m, cursos, "modalidade").withColumn("modalidade", strip("modalidade"))
    calendar = F.explode(F.sequence(F.lit(as_of), F.add_months(F.lit(as_of), months - 1), F.expr("interval 1 month")))
    ends = F.col("data_previsao_conclusao")
    last = F.when(ends >= F.lit(as_of), F.least(dates.month_start(ends), F.add_months(F.lit(as_of), months - 1)))
    # One row per mode and last month, then one per mode and projected month.
    running = rows.where(is_status(ACTIVE)).groupBy("modalidade", last.alias("_last")).agg(F.sum("valor_mensalidade").alias("_fees"))
    running = running.withColumn("mes", calendar).where(F.col("_last").isNull() | (F.col("_last") >= F.col("mes"))).groupBy(
        "modalidade", "mes").agg(F.sum("_fees").alias("receita_ativos"))

    recent = rows.where((F.col("data_matricula") >= F.add_months(F.lit(as_of), -12)) & (F.col("data_matricula") < F.lit(as_of)))
    fee = recent.groupBy("modalidade").agg(
        (F.sum("valor_mensalidade").cast("double") / F.count(F.lit(1))).alias("_fee"))
    forecast = seasonal_forecast(monthly_intake_by_mode(m, cursos), as_of - dt.timedelta(days=1), months)
    so_far = Window.partitionBy("modalidade").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coming = forecast.withColumn("_n", F.sum("matriculas_previstas").over(so_far)).join(fee, "modalidade", "left").select(
        "modalidade", "mes", F.greatest(F.coalesce(F.col("_n") * F.col("_fee"), F.lit(0.0)), F.lit(0.0)).alias("receita_novas"))

    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY)
    modes = rows.select("modalidade").distinct().select("modalidade", calendar.alias("mes"))
    same = lambda a, b: a["modalidade"].eqNullSafe(b["modalidade"]) & (a["mes"] == b["mes"])
    out = modes.join(running, same(modes, running), "left").join(coming, same(modes, coming), "left")
    return out.select(modes["mes"], modes["modalidade"], money("receita_ativos").alias("receita_ativos"),
                      money("receita_novas").alias("receita_novas"),
                      (money("receita_ativos") + money("receita_novas")).cast(MONEY).alias("receita_total"))
