"""Approximate and robust statistics: distinct students, fee quantiles,
median time to degree, and fee outliers by median absolute deviation.

Sketches (HyperLogLog++ and Greenwald-Khanna quantile summaries) merge
partial results from every task, so a campus or course holding a third of
all rows still costs one sketch per task. The exact medians of the outlier
check count rows per distinct (course, value) first, so their windows run
over distinct values, never over a course's raw rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.status import ACTIVE, is_status
from campusflow.functions.text import strip
from campusflow.operators.joins import join_course
from campusflow.plans.analytics import graduates

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_students(m: DataFrame, unknown_student: int = 0) -> DataFrame:
    """Estimated distinct students per campus id (student 0 left out)."""
    rows = m.where(F.col("aluno_id") != unknown_student)
    return rows.groupBy("unidade_id").agg(
        F.approx_count_distinct("aluno_id", DISTINCT_RSD).cast("double").alias("alunos_estimados"))


def fee_percentiles(m: DataFrame, cursos: DataFrame) -> DataFrame:
    """Approximate quartiles and 90th percentile of active enrollments' fees
    per delivery mode (stripped, case kept)."""
    rows = m.where(is_status(ACTIVE) & F.col("valor_mensalidade").isNotNull()).select(
        "curso_id", F.col("valor_mensalidade").cast("double").alias("fee"))
    rows = join_course(rows, cursos, "modalidade").withColumn("modalidade", strip("modalidade"))
    q = F.percentile_approx("fee", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("modalidade").agg(q.alias("q")).select(
        "modalidade", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def duration_median(m: DataFrame, cursos: DataFrame) -> DataFrame:
    """Graduates per course and their approximate median months to degree."""
    rows = graduates(m).join(cursos.select("curso_id"), "curso_id")
    return rows.groupBy("curso_id").agg(
        F.count(F.lit(1)).alias("formados"),
        F.percentile_approx("meses", 0.5, QUANTILE_ACCURACY).alias("mediana_meses"))


def exact_median(counts: DataFrame, key: str, value: str, weight: str = "n") -> DataFrame:
    """Exact median of ``value`` per ``key`` from rows (key, value, weight)
    holding the number of occurrences of each distinct value: the mean of the
    two middle values when the count is even."""
    w = Window.partitionBy(key).orderBy(value)
    running = counts.select(key, value, F.sum(weight).over(w).alias("_cum"),
                            F.sum(weight).over(Window.partitionBy(key)).alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    mids = running.groupBy(key).agg(
        F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias("_hi"))
    return mids.select(key, ((F.col("_lo") + F.col("_hi")) / 2).alias("mediana"))


def fee_outliers(m: DataFrame, threshold: float = 5.0, min_spread: float = 1.0) -> DataFrame:
    """Enrollments whose fee lies more than ``threshold`` times the course's
    median absolute deviation (at least ``min_spread``) from the course's
    median fee. Only fees above 0 count. Decimal arithmetic keeps medians
    and deviations exact."""
    fees = m.where(F.col("valor_mensalidade") > 0).select("matricula_id", "curso_id", "valor_mensalidade")
    per_value = fees.groupBy("curso_id", "valor_mensalidade").agg(F.count(F.lit(1)).alias("n"))
    medians = exact_median(per_value, "curso_id", "valor_mensalidade")
    devs = (per_value.join(medians, "curso_id")
            .select("curso_id", F.abs(F.col("valor_mensalidade") - F.col("mediana")).alias("dev"), "n")
            .groupBy("curso_id", "dev").agg(F.sum("n").alias("n")))
    mads = exact_median(devs, "curso_id", "dev").withColumnRenamed("mediana", "mad")
    stats = medians.join(mads, "curso_id").select(
        "curso_id", "mediana", F.greatest(F.col("mad"), F.lit(Decimal(str(min_spread)))).alias("escala"))
    scored = fees.join(stats, "curso_id").withColumn(
        "_dev", F.abs(F.col("valor_mensalidade") - F.col("mediana")))
    out = scored.where(F.col("_dev") > F.col("escala") * F.lit(Decimal(str(threshold))))
    return out.select("matricula_id", "curso_id", "valor_mensalidade",
                      F.col("mediana").cast("double").alias("mediana_curso"),
                      (F.col("_dev") / F.col("escala")).cast("double").alias("desvio"))
