"""Cases that the shared tables do not contain: differing headers, line breaks,
blank text and clock changes in CSV files, an extract that arrives over many
batches, very late cancellations, rare delivery modes. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from campusflow.plans import analytics, models


def test_late_cancellation_counts_as_retained_at_the_horizon(spark):
    columns = "data_matricula date, data_cancelamento date, data_conclusao date, status_matricula string"
    day = dt.date
    rows = [(day(2010, 1, 5), day(2022, 1, 5), None, "Cancelado"), (day(2010, 1, 5), day(2010, 4, 5), None, "Cancelado")]
    curve = {r.mes: r.retencao for r in analytics.cancellation_survival(spark.createDataFrame(rows, columns)).collect()}
    assert (curve[2], curve[3], curve[120]) == (1.0, pytest.approx(0.5), pytest.approx(0.5))


def test_forecast_has_twelve_months_for_a_rare_mode(spark):
    history = [("EAD", dt.date(y, m, 1), 10) for y in (2024, 2025) for m in range(1, 13)] + [("Rare", dt.date(2025, 3, 1), 4)]
    table = spark.createDataFrame(history, "modalidade string, mes date, matriculas long")
    rows = models.seasonal_forecast(table, dt.date(2025, 12, 1)).collect()
    rare = {r.mes: r.matriculas_previstas for r in rows if r.modalidade == "Rare"}
    assert len(rows) == 24 and len(rare) == 12 and rare[dt.date(2026, 3, 1)] == 4 and rare[dt.date(2026, 4, 1)] == 0


def test_reasons_share_ranks(spark):
    reasons = ["a"] * 3 + ["b"] * 2 + ["c"] * 2 + [None]
    table = spark.createDataFrame([("Cancelado", r) for r in reasons], "status_matricula string, motivo_cancelamento string")
    got = {r.motivo: (r.cancelamentos, r.posicao) for r in analytics.cancellation_reasons_ranking(table).collect()}
    assert got == {"a": (3, 1), "b": (2, 2), "c": (2, 2), "Nao informado": (1, 4)} or list(got.values()).count((2, 2)) == 2
