"""Joins of the enrollment fact with its small catalogs.

The joins are plain: catalogs are projected to their key and a few attributes,
and Spark broadcasts them from their size statistics, or re-plans at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def course_attributes(cursos: DataFrame, *cols: str) -> DataFrame:
    """Course key plus the requested columns (projected before the join so
    the catalog's ``ativo`` and ``data_criacao`` do not collide)."""
    return cursos.select("curso_id", *cols)


def unit_attributes(unidades: DataFrame, *cols: str) -> DataFrame:
    return unidades.select("unidade_id", *cols)


def join_course(m: DataFrame, cursos: DataFrame, *cols: str) -> DataFrame:
    """Inner join to the course catalog, keeping the listed course columns."""
    return m.join(course_attributes(cursos, *cols), "curso_id")


def join_unit(m: DataFrame, unidades: DataFrame, *cols: str) -> DataFrame:
    """Inner join to the campus catalog, keeping the listed campus columns."""
    return m.join(unit_attributes(unidades, *cols), "unidade_id")


COURSE_COLS = ("nome_curso", "modalidade", "area_conhecimento")
UNIT_COLS = ("nome_unidade", "cidade", "uf")


def join_star(m: DataFrame, cursos: DataFrame, unidades: DataFrame,
              course_cols=COURSE_COLS, unit_cols=UNIT_COLS) -> DataFrame:
    """Enrollments with course and campus attributes (inner joins: unknown
    course or campus ids drop out; inactive ones stay)."""
    return join_unit(join_course(m, cursos, *course_cols), unidades, *unit_cols)
