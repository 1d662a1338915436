"""Late payment risk: what is known on a day, worked out by hand, and held-out quality."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from campusflow import jobs
from campusflow.plans.late_payments import invoice_features, payment_history, training_invoices
from campusflow.sources.tables import Tables

D = dt.date
AS_OF = D(2025, 12, 1)
INVOICES = "fatura_id long, matricula_id long, data_vencimento date, data_pagamento date, valor decimal(10,2)"
ENROLLMENTS = ("matricula_id long, data_matricula date, data_previsao_conclusao date, tipo_contrato string, "
               "valor_mensalidade decimal(10,2)")


def test_history_counts_only_what_was_known(spark):
    rows = [(1, 1, D(2025, 10, 5), D(2025, 10, 20), None), (2, 1, D(2025, 10, 5), D(2025, 10, 21), None),
            (3, 1, D(2025, 11, 15), D(2025, 12, 1), None), (4, 1, D(2025, 12, 5), None, None)]
    got = payment_history(spark.createDataFrame(rows, INVOICES), [D(2025, 10, 10), D(2025, 11, 1), AS_OF]).collect()
    assert [tuple(h) for h in got[0].historico] == [
        (2, 0, 2, 0, 2, 10),  # both five days open, none late yet
        (2, 1, 2, 1, 0, 31),  # paid on day 15 and on day 16
        (3, 2, 1, 1, 1, 47)]  # a payment on the day itself is not known yet
    assert len(got) == 1


def test_features_keep_every_invoice(spark):
    invoices = spark.createDataFrame([
        (1, 1, D(2025, 12, 5), None, Decimal(10)), (1, 1, D(2025, 12, 5), None, Decimal(10)), (2, 9, D(2025, 12, 15), None, None),
        (3, None, D(2025, 12, 10), None, Decimal(-5)), (4, 1, D(2025, 11, 15), D(2025, 12, 20), Decimal(10)),
        (5, 1, D(2025, 11, 16), D(2025, 11, 17), Decimal(10)), (6, 1, D(2026, 1, 5), None, Decimal(10))], INVOICES)
    m = spark.createDataFrame([(1, D(2024, 1, 1), None, " INTEGRAL", None), (1, D(2024, 2, 1), None, None, None),
                               (None, None, None, None, None)], ENROLLMENTS)
    features = invoice_features(invoices, m, AS_OF)
    december = features.where(F.col("mes") == F.lit(AS_OF)).orderBy("fatura_id").collect()
    assert [(r.fatura_id, r.contrato, r.sem_historico, r.taxa_atraso) for r in december] == [
        (1, "integral", 0.0, 0.5), (1, "integral", 0.0, 0.5), (2, "?", 1.0, 0.0), (3, "?", 1.0, 0.0)]
    assert all(value is not None for r in december for name, value in r.asDict().items() if name not in ("matricula_id", "data_pagamento"))
    # Due on 16 November: lateness is not known until 2 December.
    assert [(r.fatura_id, r.label) for r in training_invoices(features, AS_OF).collect()] == [(4, 1.0)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scores_rank_late_invoices_first(spark, tmp_dir, request, folder):
    tables = request.getfixturevalue(folder)
    scores = jobs.run_late_payment_risk(spark, tables, model_path=f"{tmp_dir}/model")
    due = Tables(spark, tables).faturas.where(F.trunc("data_vencimento", "month") == F.lit(AS_OF))
    assert scores.count() == due.count()
    assert scores.where("prob_atraso is null or prob_atraso not between 0 and 1").count() == 0
    late = F.expr("double(data_pagamento is null or data_pagamento > date_add(data_vencimento, 15))")
    judged = scores.join(due.dropDuplicates(["fatura_id"]).select("fatura_id", late.alias("label")), "fatura_id")
    assert BinaryClassificationEvaluator(rawPredictionCol="prob_atraso").evaluate(judged) >= 0.65
    again = jobs.run_late_payment_risk(spark, tables, model_path=f"{tmp_dir}/model")  # reuses the saved model
    assert again.exceptAll(scores).count() == 0


def test_scores_ignore_later_payments(spark, sf001):
    t = Tables(spark, sf001)
    features = lambda invoices: invoice_features(invoices, t.matriculas, AS_OF).drop("data_pagamento")
    unpaid = t.faturas.withColumn("data_pagamento", F.expr("case when data_pagamento < '2025-12-01' then data_pagamento end"))
    assert features(t.faturas).exceptAll(features(unpaid)).count() == 0


def test_a_new_model_scores_after_rows_were_observed(spark, tmp_dir, sf0001):
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    assert jobs.run_late_payment_risk(spark, sf0001, model_path=f"{tmp_dir}/model").collect()
