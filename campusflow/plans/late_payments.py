"""Which of the coming month's invoices will be paid late.

An invoice is late if it is unpaid ``LATE_AFTER`` days after its due date. A model
learns this from the months before and scores invoices before they fall due.
Every invoice, also in training, is judged by what was known on the first day of
its month, so scores rest on the same knowledge as the training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import dates
from campusflow.functions.text import strip

LATE_AFTER = 15
HISTORY = ["faturas", "atrasadas", "ultimas", "ultimas_atrasadas", "abertas", "dias"]
FEATURES = ["sem_historico", "taxa_atraso", "sem_ultima", "taxa_ultima", "taxa_aberta", "atraso_medio", "valor_log",
            "mensalidade_log", "sem_matricula", "meses_de_curso", "meses_restantes", "dia"]


def months_before(as_of: dt.date, count: int) -> list[dt.date]:
    """First days of the ``count`` months before ``as_of`` and of its own, in order."""
    month = as_of.year * 12 + as_of.month - 1
    return [dt.date(m // 12, m % 12 + 1, 1) for m in range(month - count, month + 1)]


def is_late(day: Column) -> Column:
    """Whether an invoice is late by what is known at the start of ``day``."""
    return F.coalesce(F.when(F.col("data_pagamento") < day, F.col("data_pagamento")), day) > F.date_add(
        "data_vencimento", LATE_AFTER)


def payment_history(invoices: DataFrame, days: list[dt.date]) -> DataFrame:
    """How each enrollment had paid at the start of each of ``days``: one row per
    enrollment, with a struct of counts per day in ``historico``. Invoices are
    read once and summed in every task before they are shuffled."""
    due, paid = F.col("data_vencimento"), F.col("data_pagamento")
    sums = []
    for i, d in enumerate(days):
        day = F.lit(d)
        before, recent = due < day, (due < day) & (due >= F.add_months(day, -1))
        is_open = paid.isNull() | (paid >= day)
        delay = F.greatest(F.date_diff(F.when(is_open, day).otherwise(paid), due), F.lit(0))
        found = [F.count_if(before), F.count_if(before & is_late(day)), F.count_if(recent), F.count_if(recent & is_late(day)),
                 F.count_if(before & is_open), F.coalesce(F.sum(F.when(before, delay)), F.lit(0))]
        sums += [column.alias(f"{name}_{i}") for name, column in zip(HISTORY, found)]
    # Invoices due later say nothing about any of the days.
    rows = invoices.where(due < F.lit(max(days))).groupBy("matricula_id").agg(*sums)
    return rows.select("matricula_id", F.array(*[
        F.struct(*[F.col(f"{name}_{i}").alias(name) for name in HISTORY]) for i in range(len(days))]).alias("historico"))


def invoice_features(invoices: DataFrame, m: DataFrame, as_of: dt.date, months: int = 4) -> DataFrame:
    """One row per invoice due in the month of ``as_of`` (its first day) or in the
    ``months`` before, with its features and ``mes``, the month it is due in.

    Enrollments give their contract, fee, start and expected end, never how they
    went on. Of an enrollment listed several times one row counts. Invoices
    without an enrollment or without earlier invoices are marked as such."""
    days = months_before(as_of, months)
    listed = Window.partitionBy("matricula_id").orderBy("data_matricula", "tipo_contrato", "valor_mensalidade", "data_previsao_conclusao")
    enrollments = (m.select("matricula_id", "data_matricula", "tipo_contrato", "valor_mensalidade", "data_previsao_conclusao",
                            F.row_number().over(listed).alias("_n")).where(F.col("_n") == 1).drop("_n"))
    end = F.add_months(F.lit(as_of), 1)
    rows = invoices.where((F.col("data_vencimento") >= F.lit(days[0])) & (F.col("data_vencimento") < end))
    rows = rows.join(payment_history(invoices, days), "matricula_id", "left").join(enrollments, "matricula_id", "left")
    due, month = F.col("data_vencimento"), dates.month_start("data_vencimento")
    h = F.get("historico", dates.month_boundaries(F.lit(days[0]), "data_vencimento").cast("int"))
    rate = lambda part, of: F.coalesce(h[part] / F.nullif(h[of], F.lit(0)), F.lit(0.0))
    number = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    return rows.select(
        "fatura_id", "matricula_id", "data_vencimento", "data_pagamento", month.alias("mes"),
        F.coalesce(F.lower(strip("tipo_contrato")), F.lit("?")).alias("contrato"),
        (F.coalesce(h["faturas"], F.lit(0)) == 0).cast("double").alias("sem_historico"),
        rate("atrasadas", "faturas").alias("taxa_atraso"),
        (F.coalesce(h["ultimas"], F.lit(0)) == 0).cast("double").alias("sem_ultima"),
        rate("ultimas_atrasadas", "ultimas").alias("taxa_ultima"), rate("abertas", "faturas").alias("taxa_aberta"),
        F.log1p(rate("dias", "faturas")).alias("atraso_medio"),
        F.log1p(F.greatest(number(F.col("valor")), F.lit(0.0))).alias("valor_log"),
        F.log1p(F.greatest(number(F.col("valor_mensalidade")), F.lit(0.0))).alias("mensalidade_log"),
        F.col("data_matricula").isNull().cast("double").alias("sem_matricula"),
        number(dates.month_boundaries("data_matricula", "data_vencimento")).alias("meses_de_curso"),
        number(dates.month_boundaries("data_vencimento", "data_previsao_conclusao")).alias("meses_restantes"),
        F.dayofmonth(due).cast("double").alias("dia"))


def training_invoices(features: DataFrame, as_of: dt.date) -> DataFrame:
    """Invoices whose lateness was known at the start of ``as_of``, as ``label``."""
    known = F.date_add("data_vencimento", LATE_AFTER) < F.lit(as_of)
    return features.where(known).withColumn("label", is_late(F.lit(as_of)).cast("double"))


def fit_late_payments(features: DataFrame, as_of: dt.date) -> PipelineModel:
    """Logistic regression on invoices whose lateness was known at ``as_of``."""
    return Pipeline(stages=[
        StringIndexer(inputCol="contrato", outputCol="contrato_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="contrato_idx", outputCol="contrato_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["contrato_vec", *FEATURES], outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=50),
    ]).fit(training_invoices(features, as_of))


def late_payment_risk(model: PipelineModel, features: DataFrame, as_of: dt.date) -> DataFrame:
    """``prob_atraso`` of every invoice due in the month of ``as_of``."""
    return model.transform(features.where(F.col("mes") == F.lit(as_of))).select(
        "fatura_id", "matricula_id", vector_to_array("probability")[1].alias("prob_atraso"))
