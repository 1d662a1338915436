"""File-lane jobs against the row-by-row Python rules of ``brute``, on the
smallest tables and on the tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import brute
from campusflow import jobs
from helpers import assert_same_rows

AS_OF = dt.date(2026, 1, 1)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def raw_rows(spark, tables):
    return [r.asDict() for r in spark.read.parquet(f"{tables}/matriculas_raw.parquet").collect()]


def test_processed_extract_is_repeatable(spark, tables, tmp_dir):
    a = jobs.run_processed_extract_build(spark, tables, output_path=f"{tmp_dir}/out")
    rows_a = sorted(map(repr, a.collect()))
    b = jobs.run_processed_extract_build(spark, tables, output_path=f"{tmp_dir}/out")
    assert sorted(map(repr, b.collect())) == rows_a


def test_processed_files_start_with_bom(spark, tables, tmp_dir):
    jobs.run_processed_extract_build(spark, tables, output_path=f"{tmp_dir}/out")
    parts = [f for f in os.listdir(f"{tmp_dir}/out") if f.endswith(".csv")]
    assert parts
    for f in parts:
        with open(f"{tmp_dir}/out/{f}", "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"


def test_text_normalization(spark, tables):
    cols = ["arquivo", "linha", *brute.TEXT, "motivo_cancelamento"]
    want = [brute.clean_text(r) for r in raw_rows(spark, tables)]
    assert_same_rows(jobs.run_text_normalization(spark, tables), cols,
                     [tuple(r[c] for c in cols) for r in want])


def test_cleaned_values_never_padded(spark, tables):
    df = jobs.run_text_normalization(spark, tables)
    for r in df.collect():
        for c in brute.TEXT:
            v = r[c]
            assert v is None or v == v.strip()


def test_processed_reports(spark, tables):
    rows = brute.process(raw_rows(spark, tables), AS_OF)

    def count_by(*keys):
        out = {}
        for r in rows:
            k = tuple(r[c] for c in keys)
            out[k] = out.get(k, 0) + 1
        return [(*k, n) for k, n in out.items()]

    assert_same_rows(jobs.run_tenure_band_by_status(spark, tables),
                     ["status_matricula", "faixa_permanencia", "matriculas"],
                     count_by("status_matricula", "faixa_permanencia"))
    assert_same_rows(jobs.run_semester_intake_by_unit(spark, tables),
                     ["ano_matricula", "semestre", "nome_unidade", "matriculas"],
                     count_by("ano_matricula", "semestre", "nome_unidade"))
    sums = {}
    for r in rows:
        k = (r["modalidade"], r["faixa_mensalidade"])
        n, s = sums.get(k, (0, 0.0))
        sums[k] = (n + 1, s + r["valor_mensalidade"])
    assert_same_rows(jobs.run_fee_band_by_modality(spark, tables),
                     ["modalidade", "faixa_mensalidade", "matriculas", "media_mensalidade"],
                     [(*k, n, s / n) for k, (n, s) in sums.items()])


def test_enrollment_state_upsert(spark, tables, tmp_dir):
    from campusflow.operators.state import STATE_COLUMNS

    want = brute.latest(raw_rows(spark, tables))
    got = jobs.run_enrollment_state_upsert(spark, tables, folder=f"{tmp_dir}/state")
    assert_same_rows(got, STATE_COLUMNS, [tuple(r[c] for c in STATE_COLUMNS) for r in want])


def test_state_upsert_file_by_file_and_restart(spark, tables, tmp_dir):
    from campusflow.operators.state import STATE_COLUMNS, StateTable, upsert_files

    raw = spark.read.parquet(f"{tables}/matriculas_raw.parquet")
    root = f"{tmp_dir}/state"
    files = [r[0] for r in raw.select("arquivo").distinct().orderBy("arquivo").collect()]
    table = StateTable(spark, root)
    table.merge(raw, files[: len(files) // 2])
    version, done = table.committed_version()
    assert done == files[: len(files) // 2]
    # a stop after writing data but before the commit leaves a dangling folder
    raw.limit(3).write.mode("overwrite").parquet(f"{root}/state/v={version + 1}")
    again = upsert_files(spark, raw, root, files_per_merge=25)
    table.merge(raw, files)  # everything applied already: no new version
    assert table.committed_version()[0] == StateTable(spark, root).committed_version()[0]
    want = brute.latest(raw_rows(spark, tables))
    assert_same_rows(again.select(*STATE_COLUMNS), STATE_COLUMNS,
                     [tuple(r[c] for c in STATE_COLUMNS) for r in want])


def test_lane_status_reconciliation(spark, tables):
    file_side = {r["matricula_id"]: r["status_matricula"] for r in brute.latest(raw_rows(spark, tables))}
    table_side = {r["matricula_id"]: r["status_matricula"]
                  for r in spark.read.parquet(f"{tables}/matriculas.parquet").collect()}

    def key(v):
        return None if v is None else v.strip().lower()

    want = []
    for i in set(file_side) | set(table_side):
        if i not in table_side:
            want.append((i, file_side[i], None, "somente_arquivo"))
        elif i not in file_side:
            want.append((i, None, table_side[i], "somente_tabela"))
        elif key(file_side[i]) != key(table_side[i]):
            want.append((i, file_side[i], table_side[i], "divergente"))
    assert_same_rows(jobs.run_lane_status_reconciliation(spark, tables),
                     ["matricula_id", "status_arquivo", "status_tabela", "situacao"], want)


def test_status_history_extension_equals_full_build(spark, tables, tmp_dir):
    from pyspark.sql import functions as F

    from campusflow.operators.history import StatusHistoryTable, enrollment_status_history

    raw = spark.read.parquet(f"{tables}/matriculas_raw.parquet")
    files = [r[0] for r in raw.select("arquivo").distinct().orderBy("arquivo").collect()]
    table = StatusHistoryTable(spark, f"{tmp_dir}/history")
    cut = len(files) // 2
    table.extend(raw.where(F.col("arquivo").isin(files[:cut])))
    closed_before = table.read().where(F.col("valido_ate").isNotNull()).collect()
    table.extend(raw.where(F.col("arquivo").isin(files[cut:])))
    full = enrollment_status_history(raw)
    cols = ["matricula_id", "status_matricula", "valido_de", "valido_ate"]
    assert_same_rows(table.read().select(*cols), cols, [tuple(r) for r in full.select(*cols).collect()])
    after = {tuple(r) for r in table.read().where(F.col("valido_ate").isNotNull()).select(*cols).collect()}
    assert {tuple(r[c] for c in cols) for r in closed_before} <= after
    assert table.extend(raw) == 2  # nothing new, nothing written


def test_keep_first_ignores_partitioning_and_order(spark, tables):
    from pyspark.sql import functions as F

    from campusflow.operators.extract import dedupe_keep_first

    raw = spark.read.parquet(f"{tables}/matriculas_raw.parquet")
    base = sorted(map(repr, dedupe_keep_first(raw).collect()))
    shuffled = raw.repartition(7, F.rand(3)).orderBy(F.col("linha").desc())
    assert sorted(map(repr, dedupe_keep_first(shuffled).collect())) == base
    ids = raw.select("matricula_id").distinct().count()
    assert len(base) == ids


def test_flags_sum_to_at_most_one(spark, tables):
    from pyspark.sql import functions as F

    from campusflow import jobs as j

    fact = j.run_fact_enrollments(spark, tables)
    assert fact.where(F.col("flag_ativo") + F.col("flag_cancelado") + F.col("flag_formado") > 1).count() == 0
    assert fact.count() == spark.read.parquet(f"{tables}/matriculas.parquet").count()
    enriched = j.run_extract_enrichment(spark, tables)
    total = F.col("flag_ativo") + F.col("flag_cancelado") + F.col("flag_formado") + F.col("flag_trancado")
    assert enriched.where(total > 1).count() == 0
