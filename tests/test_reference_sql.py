"""Every job that has reference SQL beside its code must return the same
rows as that SQL run in DuckDB over the same tables, on the regular tables
and on the small table set with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import glob
import os

import pytest

import campusflow
from campusflow import jobs
from helpers import assert_same_rows, run_sql

PKG = os.path.dirname(campusflow.__file__)
SQL_FILES = sorted(glob.glob(os.path.join(PKG, "**", "*.sql"), recursive=True))
CASES = [(os.path.splitext(os.path.basename(p))[0], p) for p in SQL_FILES
         if hasattr(jobs, "run_" + os.path.splitext(os.path.basename(p))[0])]
ORDERED = {"unit_indicators", "active_enrollments_extract", "monthly_enrollment_evolution"}


@pytest.mark.parametrize("name,path", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, path):
    tables_dir = request.getfixturevalue(which)
    sql = open(path, encoding="utf-8").read()
    names, rows = run_sql(tables_dir, sql)
    df = getattr(jobs, "run_" + name)(spark, tables_dir)
    assert_same_rows(df, names, rows, ordered=name in ORDERED)
