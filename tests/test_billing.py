"""Billing and student-flow jobs on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from campusflow.plans.analytics import returning_student_flows
from campusflow.plans.billing import billing_reconciliation, delinquency_roll_rates, fee_revenue_projection

D = dt.date
INVOICES = "matricula_id long, data_vencimento date, data_pagamento date, valor decimal(10,2)"
ENROLLMENTS = ("matricula_id long, aluno_id long, curso_id long, data_matricula date, data_previsao_conclusao date, "
               "data_cancelamento date, status_matricula string, valor_mensalidade decimal(10,2)")


def enrollment(key, begins, status="Ativo", fee="100.00", student=1, course=1, ends=None, cancelled=None):
    return key, student, course, begins, ends, cancelled, status, fee and Decimal(fee)


def test_reconciliation_finds_every_kind_of_departure(spark):
    m = spark.createDataFrame([
        enrollment(1, D(2025, 9, 30)),  # owes October to December
        enrollment(2, D(2020, 1, 1), "ATIVO  ", "50.00"),  # owes all six months
        enrollment(3, D(2020, 1, 1), "Formado"), enrollment(4, D(2020, 1, 1), fee="0.00"),
        enrollment(5, D(2020, 1, 1), fee=None), enrollment(6, D(2025, 12, 5))], ENROLLMENTS)
    bill = lambda key, month, amount, day=10: (key, D(2025, month, day), None, Decimal(amount))
    invoices = [bill(1, 9, "100.00"), bill(1, 10, "100.00"), bill(1, 11, "90.00"),
                *[bill(2, i, "50.00") for i in range(7, 12)], bill(2, 12, "50.00", 5), bill(2, 12, "50.00", 15),
                bill(3, 7, "1.00"), bill(3, 7, "1.00"), bill(9, 8, "7.00"), bill(9, 8, "8.00"), bill(9, 6, "7.00")]
    found = billing_reconciliation(spark.createDataFrame(invoices, INVOICES), m)
    assert sorted(map(tuple, found.collect())) == [
        (1, D(2025, 11, 1), "valor_divergente", 1, Decimal("90.00"), Decimal("100.00")),
        (1, D(2025, 12, 1), "sem_fatura", 0, Decimal("0.00"), Decimal("100.00")),
        (2, D(2025, 12, 1), "repetida", 2, Decimal("100.00"), Decimal("50.00")),
        (9, D(2025, 8, 1), "sem_matricula", 2, Decimal("15.00"), None)]


def test_roll_rates_follow_the_oldest_open_invoice(spark):
    rows = [(1, D(2025, 7, 10), None), (1, D(2025, 8, 10), None),  # falls further behind every month
            (2, D(2025, 7, 10), D(2025, 8, 1)),  # paid on the snapshot's day: still open then
            (3, D(2025, 8, 1), None),  # due on the first snapshot's day: exists from the second on
            (4, D(2025, 7, 15), D(2025, 7, 20))]
    found = delinquency_roll_rates(spark.createDataFrame([(*r, Decimal(1)) for r in rows], INVOICES), months=3)
    assert sorted(map(tuple, found.collect())) == [
        (D(2025, 9, 1), "1-30", "31-60", 1, 50.0), (D(2025, 9, 1), "1-30", "em_dia", 1, 50.0),
        (D(2025, 9, 1), "em_dia", "em_dia", 1, 100.0),
        (D(2025, 10, 1), "31-60", "61-90", 2, 100.0), (D(2025, 10, 1), "em_dia", "em_dia", 2, 100.0)]


def test_projection_spreads_running_contracts_and_adds_new_ones(spark):
    courses = spark.createDataFrame([(1, " EAD "), (2, "Presencial")], "curso_id long, modalidade string")
    old = D(2020, 1, 1)
    rows = [enrollment(1, old, ends=D(2026, 3, 1)), enrollment(2, old, ends=D(2026, 3, 31)), enrollment(3, old, ends=D(2025, 1, 1)),
            enrollment(4, old), enrollment(5, old, "Cancelado"), enrollment(6, old, fee=None),
            *[enrollment(100 + i, D(2025, 1 + i % 12, 5), "Formado", "10.00", course=2) for i in range(120)],
            *[enrollment(300 + i, D(2024, 1 + i % 12, 5), "Formado", "10.00", course=2) for i in range(120)]]
    found = {(r.mes.month, r.modalidade): r for r in fee_revenue_projection(spark.createDataFrame(rows, ENROLLMENTS), courses).collect()}
    assert len(found) == 24
    assert [found[m, "EAD"].receita_ativos for m in (1, 3, 4, 12)] == [400, 400, 200, 200]
    assert found[12, "EAD"].receita_novas == 0 and found[1, "Presencial"].receita_ativos == 0
    # As many new enrollments as a year ago, ten a month at a fee of 10.
    assert [found[m, "Presencial"].receita_novas for m in (1, 2, 12)] == [100, 200, 1200]
    assert all(r.receita_total == r.receita_ativos + r.receita_novas for r in found.values())


@pytest.mark.parametrize("seed", range(3))
def test_returns_equal_a_search_per_departure(spark, seed):
    rng = random.Random(seed)
    day = lambda: D(2024, rng.randint(1, 6), rng.randint(1, 3))
    rows = [enrollment(i, day(), rng.choice(["Ativo", "Cancelado", "cancelado "]), student=rng.choice([0, 1, 2, 3, None]),
                       course=rng.randint(1, 4), cancelled=rng.choice([None, day(), day()])) for i in range(80)]
    areas = {1: "A", 2: "B", 3: None}
    want = defaultdict(list)
    for key, student, course, _, _, left, status, _ in rows:
        if student and left and status.strip().lower() == "cancelado":
            later = [(r[3], r[0], r[2]) for r in rows if r[1] == student and r[0] != key and r[3] >= left]
            to = min(later, default=None)
            months = to and (to[0].year - left.year) * 12 + to[0].month - left.month
            want[to is not None, areas.get(course), to and areas.get(to[2])].append(months)
    courses = spark.createDataFrame(list(areas.items()), "curso_id long, area_conhecimento string")
    found = returning_student_flows(spark.createDataFrame(rows, ENROLLMENTS), courses).collect()
    assert {tuple(r)[:3]: (r.saidas, r.meses_ate_retorno) for r in found} == {
        k: (len(v), pytest.approx(sum(v) / len(v)) if k[0] else None) for k, v in want.items()}
    assert len(found) == len(want)
