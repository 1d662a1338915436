"""Keys, CSV hand-offs and table publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from campusflow import jobs
from campusflow.operators.keys import assign_dense_keys
from campusflow.sources.publish import publish_tables
from campusflow.sources.tables import Tables
from campusflow.functions.text import NULL_TOKENS


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_dense_keys_independent_of_partitioning(spark, tables):
    m = spark.read.parquet(f"{tables}/matriculas.parquet").select("matricula_id", "data_criacao")
    a = {r["matricula_id"]: r["chave"] for r in assign_dense_keys(m, ["data_criacao", "matricula_id"], partitions=3).collect()}
    b = {r["matricula_id"]: r["chave"] for r in assign_dense_keys(m.repartition(7), ["data_criacao", "matricula_id"],
                                               partitions=11).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))
    ordered = [r[0] for r in m.orderBy("data_criacao", "matricula_id").collect()]
    assert [a[i] for i in ordered] == list(range(1, len(a) + 1))


def test_raw_csv_roundtrip(spark, tables, tmp_dir):
    out = f"{tmp_dir}/raw"
    got = jobs.run_raw_csv_roundtrip(spark, tables, output_path=out)
    src = spark.read.parquet(f"{tables}/matriculas_raw.parquet")
    tokens = set(NULL_TOKENS) | {""}

    def mapped(r):
        return tuple(None if isinstance(v, str) and v in tokens else v for v in r)

    want = sorted((mapped(tuple(r)) for r in src.collect()), key=repr)
    have = sorted((tuple(r) for r in got.collect()), key=repr)
    assert have == want
    files = {}
    for folder in os.listdir(out):
        if folder.startswith("arquivo_origem="):
            parts = [f for f in os.listdir(f"{out}/{folder}") if f.endswith(".csv")]
            files[folder] = parts
            for f in parts:
                with open(f"{out}/{folder}/{f}", "rb") as fh:
                    assert fh.read(3) == b"\xef\xbb\xbf"
    assert len(files) == src.select("arquivo").distinct().count()
    assert all(len(p) == 1 for p in files.values())


def test_star_schema_publish_rerun(spark, tables, tmp_dir):
    first = {r[0]: r[1] for r in jobs.run_star_schema_publish(spark, tables, folder=f"{tmp_dir}/star").collect()}
    second = {r[0]: r[1] for r in jobs.run_star_schema_publish(spark, tables, folder=f"{tmp_dir}/star").collect()}
    assert first == second
    assert first["dim_tempo"] == 4018
    t = Tables(spark, tables)
    assert first["fato_matriculas"] == t.matriculas.count()
    assert spark.table("campusflow.fato_matriculas").count() == first["fato_matriculas"]
    assert spark.sql("SELECT count(*) FROM dim_tempo").first()[0] == 4018
    orphan = spark.table("campusflow.fato_matriculas").join(spark.table("campusflow.dim_tempo"), "data_id",
                                                            "left_anti")
    assert orphan.count() == 0


def test_dashboard_refresh_and_failed_run(spark, tables, tmp_dir):
    folder = f"{tmp_dir}/dash"
    first = {r[0]: r[1] for r in jobs.run_dashboard_refresh(spark, tables, folder=folder).collect()}
    assert len(first) == 9
    assert first["status_distribution"] == jobs.run_status_distribution(spark, tables).count()
    second = {r[0]: r[1] for r in jobs.run_dashboard_refresh(spark, tables, folder=folder).collect()}
    assert first == second
    # A refresh that fails half-way, in a session whose catalog knows no table.
    before = {name: sorted(map(repr, spark.table(f"campusflow.{name}").collect())) for name in first}
    for name in first:
        spark.sql(f"DROP TABLE campusflow.{name}")
    tables = {name: spark.range(3) for name in first}
    tables["star_summary"] = spark.range(3).select(F.raise_error(F.lit("simulated failure")).cast("long").alias("id"))
    with pytest.raises(Exception, match="simulated failure"):
        publish_tables(spark, tables, folder, "campusflow")
    assert before == {name: sorted(map(repr, spark.table(f"campusflow.{name}").collect())) for name in first}


def test_dashboard_tables_equal_their_reports(spark, tables, tmp_dir):
    names = [r.tabela for r in jobs.run_dashboard_refresh(spark, tables, folder=f"{tmp_dir}/dash").collect()]
    for name in names:
        report, table = getattr(jobs, f"run_{name}")(spark, tables), spark.table(f"campusflow.{name}")
        assert table.dtypes == report.dtypes, name
        assert sorted(map(repr, table.collect())) == sorted(map(repr, report.collect())), name


def test_operational_tables_load(spark, tables, tmp_dir):
    a = {r[0]: r[1] for r in jobs.run_operational_tables_load(spark, tables, folder=f"{tmp_dir}/ops").collect()}
    b = {r[0]: r[1] for r in jobs.run_operational_tables_load(spark, tables, folder=f"{tmp_dir}/ops").collect()}
    t = Tables(spark, tables)
    assert a == b == {"cursos": t.cursos.count(), "unidades": t.unidades.count(),
                      "matriculas": t.matriculas.count()}
    assert dict(spark.table("campusflow.matriculas").dtypes)["valor_mensalidade"] == "decimal(10,2)"


def test_register_views(spark, tables):
    from campusflow.plans.views import register_views

    t = Tables(spark, tables)
    names = register_views(t.matriculas, t.cursos, t.unidades)
    assert spark.sql("SELECT count(*) FROM vw_fato_matriculas").first()[0] == t.matriculas.count()
    assert set(names) == {"vw_fato_matriculas", "vw_dim_curso", "vw_dim_unidade", "vw_painel_consolidado"}


def test_generic_aggregates_agree_with_report(spark, tables):
    from pyspark.sql import functions as F

    from campusflow.operators.aggregates import revenue_by, status_rates
    from campusflow.plans.reports import filter_year

    t = Tables(spark, tables)
    rows = filter_year(t.matriculas, 2024).join(t.unidades, "unidade_id")
    keys = ["nome_unidade", "cidade", "uf"]
    combined = status_rates(rows, keys).join(revenue_by(rows, keys, name="receita_mensal"), keys)
    want = jobs.run_unit_indicators(spark, tables)
    cols = want.columns
    assert sorted(map(tuple, combined.select(*cols).collect())) == sorted(map(tuple, want.collect()))



def test_command_line_lists_jobs(capsys):
    from campusflow.__main__ import main

    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert "unit_indicators" in out and "processed_extract_build" in out


def test_publish_replaces_a_table_whose_columns_changed(spark, tmp_dir):
    publish = lambda df: publish_tables(spark, {"troca": df}, f"{tmp_dir}/troca", "campusflow")
    a = spark.createDataFrame([(1, "x")], "id long, nome string")
    b = spark.createDataFrame([(1, 2.5), (2, 3.5)], "id long, valor double")
    assert publish(a) == {"troca": 1}
    assert publish(b) == {"troca": 2}
    assert spark.table("campusflow.troca").columns == ["id", "valor"]
    assert sorted(r.valor for r in spark.table("campusflow.troca").collect()) == [2.5, 3.5]
    assert publish(a) == {"troca": 1}
    assert spark.table("campusflow.troca").collect()[0].nome == "x"
