"""Stored tables that take in extract files step by step: nothing is lost or
repeated when a run stops, and results equal those over all files at once."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest

from campusflow import jobs
from campusflow.operators import state
from campusflow.operators.checks import attribute_conflicts
from campusflow.operators.history import StatusHistoryTable, enrollment_status_history
from campusflow.sources.buckets import stored_buckets, write_buckets


def line(file, number, key, **more):
    return {"arquivo": f"f{file}", "linha": number, "matricula_id": key} | more


ROWS = [
    line(1, 2, 1), line(1, 2, 1), line(1, 3, 2), line(1, 4, None),
    line(2, 2, 1, nome_curso=" ARTES "),  # the same once cleaned
    line(2, 3, 2, status_matricula="cancelado", motivo_cancelamento="mudou"), line(2, 4, 3), line(2, 5, 3, valor_mensalidade="11"),
    line(3, 2, 2, status_matricula="cancelado", motivo_cancelamento="mudou"), line(3, 3, 1, uf=None), line(3, 4, 4),
]
CHANGES = [
    ("f1", 2, 1, "novo", None), ("f1", 3, 2, "novo", None), ("f2", 3, 2, "alterado", "status_matricula,motivo_cancelamento"),
    ("f2", 4, 3, "novo", None), ("f2", 5, 3, "alterado", "valor_mensalidade"), ("f3", 3, 1, "alterado", "uf"), ("f3", 4, 4, "novo", None)]


def changes(feed):
    return sorted(map(tuple, state.read_feed(feed).select("arquivo", "linha", "matricula_id", "operacao", "colunas_alteradas").collect()))


def test_feed_ends_in_the_current_state(spark, odd, tmp_dir):
    feed = jobs.run_extract_change_feed(spark, odd, folder=f"{tmp_dir}/feed").collect()
    last = {}
    for r in sorted(feed, key=lambda r: (r.matricula_id, r.data_extracao, r.arquivo, r.linha)):
        last[r.matricula_id] = tuple(r)[:17]
    assert last == {r.matricula_id: tuple(r)[:17] for r in jobs.run_enrollment_state_upsert(spark, odd, folder=f"{tmp_dir}/s").collect()}


def test_monthly_totals_equal_a_recount(spark, odd, tmp_dir):
    run = lambda: jobs.run_dashboard_incremental_refresh(spark, odd, folder=f"{tmp_dir}/totals", start=dt.date(2025, 10, 1)).collect()
    found = sorted(map(repr, run()))
    want = Counter()
    for r in jobs.run_enrollment_state_upsert(spark, odd, folder=f"{tmp_dir}/state").collect():
        month = r.data_matricula and r.data_matricula.strftime("%Y-%m")
        groups = [("status", r.status_matricula), ("modalidade", r.modalidade), ("curso", r.nome_curso), ("mes", month),
                  ("unidade", r.nome_unidade, r.cidade, r.uf), ("regiao", r.uf, r.cidade)]
        for g in groups:
            g += (None,) * (4 - len(g))
            want[g, "matriculas"] += 1
            want[g, r.status_matricula] += 1
    names = {"Ativo": "ativos", "Cancelado": "cancelados", "Trancado": "trancados", "Formado": "formados"}
    for r in run():  # applied again: nothing changes
        assert r.matriculas == want[tuple(r)[:4], "matriculas"]
        assert all(r[name] == want[tuple(r)[:4], status] for status, name in names.items())
    assert found == sorted(map(repr, run())) and len(found) == sum(k[1] == "matriculas" for k in want)


def test_stored_buckets_are_joined_without_a_shuffle(spark, tmp_dir):
    for step in (1, 2):
        write_buckets(spark.range(100).selectExpr("id", f"id * {step} as n"), f"{tmp_dir}/b/step={step}", "id", 4)
    with stored_buckets(spark, f"{tmp_dir}/b", "id bigint, n bigint", "id", 4) as stored:
        found = spark.range(7, 9).repartition(4, "id").hint("shuffle_hash").join(stored.where("step <= 2"), "id", "left")
        assert sorted(map(tuple, found.collect())) == [(7, 7, 1), (7, 14, 2), (8, 8, 1), (8, 16, 2)]
        assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1


def test_history_extended_month_by_month(spark, odd, tmp_dir):
    raw = spark.read.parquet(f"{odd}/matriculas_raw.parquet")
    run = lambda: jobs.run_enrollment_status_history_extend(spark, odd, folder=f"{tmp_dir}/h", start=dt.date(2025, 10, 1))
    first, again = (Counter(map(tuple, run().collect())) for _ in range(2))
    assert first == again == Counter(map(tuple, enrollment_status_history(raw).collect()))
    assert StatusHistoryTable(spark, f"{tmp_dir}/h").steps.last() == 5


def test_extract_star_gives_back_every_row(spark, odd, tmp_dir):
    fact = jobs.run_extract_star_schema(spark, odd, folder=f"{tmp_dir}/star")
    course, campus = spark.table("campusflow.dim_curso_extrato"), spark.table("campusflow.dim_unidade_extrato")
    columns = ["matricula_id", *course.columns[:4], *campus.columns[:4]]
    joined = fact.join(course, "chave_curso").join(campus, "chave_unidade").select(*columns)
    processed = jobs.run_processed_extract_build(spark, odd, output_path=f"{tmp_dir}/p").select(*columns)
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, processed.collect()))
    assert course.count() == course.select(*course.columns[:4]).distinct().count()
    days = {r.data_id for r in spark.table("campusflow.dim_tempo_extrato").collect()}
    assert {r.data_id for r in fact.select("data_id").distinct().collect()} <= days | {None}
