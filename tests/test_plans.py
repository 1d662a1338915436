"""Physical plan properties that matter at scale: no Python in batch jobs,
date filters and column pruning at the scan, catalogs broadcast, one
shuffle where one is enough."""

from __future__ import annotations

import os

import pytest

from campusflow import jobs
from campusflow.operators import history
from campusflow.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


BATCH_JOBS = [n[4:] for n in dir(jobs) if n.startswith("run_") and n[4:] not in {
    "processed_extract_build", "raw_csv_roundtrip", "raw_extract_export", "operational_tables_load",
    "star_schema_publish", "dashboard_refresh", "enrollment_state_upsert", "cancellation_risk_model",
    "course_profile_clusters", "status_markov_projection", "surrogate_key_assignment"}]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_plans(spark, tables, name):
    text = plan(getattr(jobs, "run_" + name)(spark, tables))
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_year_filter_reaches_the_scan(spark, tables):
    out = _formatted(jobs.run_unit_indicators(spark, tables))
    assert "GreaterThanOrEqual(data_matricula,2024-01-01)" in out
    assert "LessThanOrEqual(data_matricula,2024-12-31)" in out
    assert ("ReadSchema: struct<unidade_id:bigint,data_matricula:date,status_matricula:string,"
            "valor_mensalidade:decimal(10,2)>") in out
    assert "BroadcastHashJoin" in out


def _formatted(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def nodes(out: str, name: str) -> int:
    """Number of operators called ``name`` in a formatted plan."""
    import re
    return len(re.findall(rf"^\(\d+\) {name}\b", out, flags=re.M))


def test_catalog_joins_broadcast(spark, tables):
    for name in ("consolidated_panel", "active_enrollments_extract", "monthly_enrollment_evolution",
                 "star_summary", "cohort_outcomes"):
        out = _formatted(getattr(jobs, "run_" + name)(spark, tables))
        assert "BroadcastHashJoin" in out, name
        assert "SortMergeJoin" not in out, name


def test_dedup_limits_groups_before_the_shuffle(spark, tables):
    out = _formatted(jobs.run_keep_first_dedup(spark, tables))
    assert nodes(out, "WindowGroupLimit") == 2
    assert nodes(out, "Exchange") == 1


def test_conflicting_lines_shuffle_once(spark, tables):
    out = _formatted(jobs.run_conflicting_duplicate_lines(spark, tables))
    assert nodes(out, "Exchange") == 1


def test_status_history_shuffles_once(spark, tables):
    out = _formatted(history.enrollment_status_history(Tables(spark, tables).matriculas_raw))
    # rows clustered by enrollment once: copies removed and both windows reuse it
    assert nodes(out, "Exchange") == 1


def test_transitions_shuffle_once(spark, tables):
    out = _formatted(jobs.run_status_transition_counts(spark, tables))
    # one shuffle by enrollment, one for the final (from, to) counts
    assert nodes(out, "Exchange") == 2
