"""Sketch-based and learned jobs checked against exact answers or held-out
accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from campusflow import jobs
from campusflow.plans import models
from campusflow.sources.tables import Tables


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_students_within_five_percent(spark, tables):
    m = spark.read.parquet(f"{tables}/matriculas.parquet").where(F.col("aluno_id") != 0)
    exact = {r[0]: (r[1], r[2]) for r in m.groupBy("unidade_id").agg(
        F.count_distinct("aluno_id"), F.count(F.lit(1))).collect()}
    got = {r[0]: r[1] for r in jobs.run_distinct_students_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, est in got.items():
        distinct, rows = exact[k]
        assert abs(est - distinct) <= 0.05 * distinct
        assert est <= rows * 1.05


def _position_ok(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(positions) and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_fee_percentiles_positions(spark, tables):
    t = Tables(spark, tables)
    m = t.matriculas.where(F.lower(F.rtrim("status_matricula")) == "ativo").where(
        F.col("valor_mensalidade").isNotNull())
    rows = m.join(t.cursos.select("curso_id", F.trim("modalidade").alias("modalidade")), "curso_id").select(
        "modalidade", F.col("valor_mensalidade").cast("double").alias("v")).collect()
    groups: dict[str, list[float]] = {}
    for r in rows:
        groups.setdefault(r.modalidade, []).append(r.v)
    got = jobs.run_fee_percentiles_approx(spark, tables).collect()
    assert {r.modalidade for r in got} == set(groups)
    for r in got:
        assert r.p25 <= r.p50 <= r.p75 <= r.p90
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert _position_ok(groups[r.modalidade], v, q)


def test_duration_median_positions(spark, tables):
    exact = jobs.run_time_to_degree_by_course(spark, tables).select("curso_id", "formados").collect()
    got = {r.curso_id: r for r in jobs.run_duration_median_approx(spark, tables).collect()}
    assert {r.curso_id: r.formados for r in exact} == {k: r.formados for k, r in got.items()}
    t = Tables(spark, tables)
    g = t.matriculas.where((F.lower(F.rtrim("status_matricula")) == "formado")
                           & (F.col("data_conclusao") >= F.col("data_matricula")))
    vals: dict[int, list[float]] = {}
    for r in g.select("curso_id", (F.datediff("data_conclusao", "data_matricula") / 30.436875).alias("m")).collect():
        vals.setdefault(r.curso_id, []).append(r.m)
    for k, r in got.items():
        assert _position_ok(vals[k], r.mediana_meses, 0.5)


def test_cancellation_model_quality(spark, tmp_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, tables)
    scores = jobs.run_cancellation_risk_model(spark, tables, model_path=f"{tmp_dir}/model")
    features = models.risk_features(t.matriculas, t.cursos, t.unidades)
    expected = features.where(F.col("status_key").isin("ativo", "cancelado", "formado")).count()
    assert scores.count() == expected
    assert scores.where(F.col("prob_cancelamento").isNull() | (F.col("prob_cancelamento") < 0)
                        | (F.col("prob_cancelamento") > 1)).count() == 0
    groups = jobs.run_active_risk_by_campus(spark, tables, model_path=f"{tmp_dir}/model").collect()
    assert sum(r.ativos for r in groups) == features.where("status_key = 'ativo'").count()
    assert all(0.5 * r.alto_risco <= r.ativos * r.risco_medio + 1e-9 <= 0.5 * (r.ativos + r.alto_risco) + 1e-6 for r in groups)
    model = models.fit_or_load_risk_model(features, f"{tmp_dir}/model")  # reuses the saved model
    assert models.holdout_auc(model, features) >= 0.70


def test_cancellation_model_rows_do_not_widen_with_the_catalogs(spark, tmp_dir):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    features = models.risk_features(t.matriculas, t.cursos, t.unidades)
    model = models.fit_or_load_risk_model(features, f"{tmp_dir}/model")
    assert model.stages[-1].numFeatures == len(models.CATEGORICAL) + len(models.NUMERIC)


def test_campus_risk_fits_and_saves_the_same_narrow_model(spark, tmp_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    jobs.run_active_risk_by_campus(spark, tables, model_path=f"{tmp_dir}/model")
    saved = PipelineModel.load(f"{tmp_dir}/model")
    assert saved.stages[-1].numFeatures == len(models.CATEGORICAL) + len(models.NUMERIC)


def test_training_rows_are_dealt_to_tasks_by_their_number(spark):
    rows = spark.range(10_000).coalesce(1).withColumnRenamed("id", "matricula_id")
    dealt = models.deal_rows(rows, rows_per_task=250).rdd.glom().map(len).collect()
    assert len(dealt) == 40 and sum(dealt) == 10_000 and max(dealt) < 500


def test_forecast_backtest(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    import datetime as dt
    t = Tables(spark, tables)
    history = models.monthly_intake_by_mode(t.matriculas, t.cursos)
    train = history.where(F.col("mes") < F.lit(dt.date(2025, 1, 1)))
    fc = models.seasonal_forecast(train, dt.date(2024, 12, 1))
    actual = history.where(F.year("mes") == 2025)
    joined = fc.join(actual, ["modalidade", "mes"]).collect()
    assert len(joined) >= 12
    total_fc = sum(r.matriculas_previstas for r in joined)
    total_actual = sum(r.matriculas for r in joined)
    assert abs(total_fc - total_actual) / total_actual < 0.25


def test_markov_projection_keeps_population(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    proj = jobs.run_status_markov_projection(spark, tables)
    per_month = proj.groupBy("mes").agg(F.sum("matriculas_projetadas").alias("n")).collect()
    assert len(per_month) == 12
    totals = [r.n for r in per_month]
    assert max(totals) - min(totals) < 1e-6 * max(totals)


def test_course_clusters(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = jobs.run_course_profile_clusters(spark, tables)
    courses = spark.read.parquet(f"{tables}/matriculas.parquet").join(
        spark.read.parquet(f"{tables}/cursos.parquet"), "curso_id").select("curso_id").distinct().count()
    assert out.count() == courses
    assert 1 < out.select("grupo").distinct().count() <= 4


def test_cancellation_survival_matches_kaplan_meier(spark, tables):
    import datetime as dt

    as_of = dt.date(2026, 1, 1)

    def months(s, e):
        return (e.year - s.year) * 12 + e.month - s.month

    rows = spark.read.parquet(f"{tables}/matriculas.parquet").collect()
    per_cohort: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        status = (r.status_matricula or "").rstrip(" ").lower()
        if r.data_matricula is None or (status == "cancelado" and r.data_cancelamento is None):
            continue
        if status == "cancelado":
            t, event = months(r.data_matricula, r.data_cancelamento), 1
        else:
            t, event = months(r.data_matricula, r.data_conclusao or as_of), 0
        per_cohort.setdefault(r.data_matricula.year, []).append((min(max(t, 0), 120), event if t <= 120 else 0))
    got = {(r.ano_coorte, r.mes): r for r in jobs.run_cancellation_survival(spark, tables).collect()}
    for cohort, obs in per_cohort.items():
        surv = 1.0
        for k in range(121):
            at_risk = sum(1 for t, _ in obs if t >= k)
            events = sum(1 for t, e in obs if t == k and e)
            if at_risk:
                surv *= 1 - events / at_risk
            row = got[(cohort, k)]
            assert row.em_risco == at_risk and row.cancelamentos == events
            assert abs(row.retencao - surv) < 1e-9


def test_status_projection_by_hand(spark):
    # Made up: ten months active, then cancelled; another enrollment stays active for ten months.
    day = dt.timedelta(days=1)
    end = dt.datetime(2026, 1, 1)
    month = 30.436875 * day
    rows = [(1, "a", 1, end - 10 * month, "Ativo"), (1, "b", 1, end, " CANCELADO"), (2, "a", 2, end - 10 * month, "ativo"),
            (2, "a", 2, end - 10 * month, "ativo"), (3, "a", 3, end, None), (None, "a", 4, end, "Ativo")]
    raw = spark.createDataFrame(
        rows, "matricula_id long, arquivo string, linha long, data_extracao timestamp_ntz, status_matricula string")
    got = {(r.mes, r.status): r.matriculas_projetadas for r in models.project_status_counts(raw, months=2).collect()}
    assert got[dt.date(2026, 1, 1), "ativo"] == pytest.approx(0.95, abs=1e-6)
    assert got[dt.date(2026, 2, 1), "cancelado"] == pytest.approx(2 - 0.95 ** 2, abs=1e-6)
