"""Learned and projected views of enrollments: cancellation risk, demand
forecast, status projection and course profile clusters.

Models are Spark ML pipelines trained on executors; forecasts and
projections are aggregations and small joins over aggregated rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd

from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow import REPORT_DATE
from campusflow.functions import dates
from campusflow.functions.numbers import percent_half_up
from campusflow.functions.status import ACTIVE, CANCELLED, GRADUATED, is_status, stripped_status_key
from campusflow.functions.text import strip
from campusflow.operators.extract import LATEST_ORDER
from campusflow.operators.history import distinct_lines
from campusflow.operators.joins import join_course
from campusflow.sources.tables import shared_dir

log = logging.getLogger(__name__)

# The projection step runs in a Python worker; pickling this module's
# functions by value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# --- cancellation risk ---------------------------------------------------------

CATEGORICAL = ["modalidade_key", "area_key", "contrato_key", "unidade_key", "curso_key"]
NUMERIC = ["ano", "mes", "fee", "fee_missing", "prazo_meses", "carga", "carga_missing",
           "curso_ativo", "unidade_ativa"]


def risk_features(m: DataFrame, cursos: DataFrame, unidades: DataFrame) -> DataFrame:
    """Features known at enrollment time only: course and campus attributes,
    contract, fee, enrollment date and expected completion. Status,
    completion and cancellation columns and data_criacao are never used."""
    rows = m.select("matricula_id", "curso_id", "unidade_id", "tipo_contrato", "valor_mensalidade",
                    "data_matricula", "data_previsao_conclusao",
                    F.lower(F.rtrim("status_matricula")).alias("status_key"))
    course = cursos.select("curso_id", F.lower(strip("modalidade")).alias("modalidade_key"),
                           F.coalesce(F.col("area_conhecimento"), F.lit("?")).alias("area_key"),
                           F.col("carga_horaria").cast("double").alias("carga"),
                           F.col("ativo").cast("double").alias("curso_ativo"))
    unit = unidades.select("unidade_id", F.col("ativo").cast("double").alias("unidade_ativa"))
    rows = rows.join(course, "curso_id", "left")
    rows = rows.join(unit, "unidade_id", "left")
    return rows.select(
        "matricula_id", "status_key",
        F.coalesce("modalidade_key", F.lit("?")).alias("modalidade_key"),
        F.coalesce("area_key", F.lit("?")).alias("area_key"),
        F.coalesce(F.lower(strip("tipo_contrato")), F.lit("?")).alias("contrato_key"),
        F.col("unidade_id").cast("string").alias("unidade_key"),
        F.col("curso_id").cast("string").alias("curso_key"),
        F.coalesce(F.year("data_matricula").cast("double"), F.lit(-1.0)).alias("ano"),
        F.coalesce(F.month("data_matricula").cast("double"), F.lit(-1.0)).alias("mes"),
        F.coalesce(F.col("valor_mensalidade").cast("double"), F.lit(-1.0)).alias("fee"),
        F.col("valor_mensalidade").isNull().cast("double").alias("fee_missing"),
        F.coalesce(dates.month_boundaries("data_matricula", "data_previsao_conclusao").cast("double"),
                   F.lit(-1.0)).alias("prazo_meses"),
        F.coalesce("carga", F.lit(-1.0)).alias("carga"),
        F.col("carga").isNull().cast("double").alias("carga_missing"),
        F.coalesce("curso_ativo", F.lit(0.0)).alias("curso_ativo"),
        F.coalesce("unidade_ativa", F.lit(0.0)).alias("unidade_ativa"),
    )


# Training rows of one task. Every pass over them reads them all.
ROWS_PER_TASK = 200_000


def deal_rows(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` in as many partitions as their number asks for, wherever they were stored."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))
    return rows.repartition(tasks, "matricula_id")


def fit_risk_model(rows: DataFrame, seed: int = 7) -> PipelineModel:
    """Boosted trees over ``rows``. A tree splits courses and campuses as groups
    of values, so a row takes one number for each feature, however long the
    catalogs are."""
    rows = deal_rows(rows)
    indexed = [c + "_idx" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep").fit(rows)
    values = max(len(labels) for labels in indexer.labelsArray) + 1  # and one for values not seen here
    assembler = VectorAssembler(inputCols=indexed + NUMERIC, outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=5, maxBins=max(32, values), seed=seed)
    return Pipeline(stages=[indexer, assembler, gbt]).fit(rows)


def training_rows(features: DataFrame) -> DataFrame:
    """Finished enrollments (cancelled = 1, graduated = 0) used for training:
    those whose id is not divisible by 5; the rest are held out."""
    labeled = features.where(F.col("status_key").isin(CANCELLED, GRADUATED))
    labeled = labeled.withColumn("label", (F.col("status_key") == CANCELLED).cast("double"))
    return labeled.where(F.col("matricula_id") % 5 != 0)


def fit_or_load(spark: SparkSession, model_path: str, fit: Callable[[], PipelineModel], refit: bool = False) -> PipelineModel:
    """Reuse the model saved at ``model_path``. If there is none, or with
    ``refit``, fit one and save it. A model just fitted is read back too: it
    refers to its training data and session, which tasks cannot take along."""
    path = spark._jvm.org.apache.hadoop.fs.Path(model_path)
    if refit or not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        log.info("fitting the model for %s", model_path)
        fit().write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def fit_or_load_risk_model(features: DataFrame, model_path: str, refit: bool = False) -> PipelineModel:
    """The cancellation model saved at ``model_path``, or a new one."""
    return fit_or_load(features.sparkSession, model_path, lambda: fit_risk_model(training_rows(features)), refit)


def score_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """prob_cancelamento for every active, cancelled or graduated enrollment."""
    rows = features.where(F.col("status_key").isin(ACTIVE, CANCELLED, GRADUATED))
    scored = model.transform(rows)
    return scored.select("matricula_id", vector_to_array("probability")[1].alias("prob_cancelamento"))


def active_risk_by_campus(model: PipelineModel, features: DataFrame, high: float = 0.5) -> DataFrame:
    """Active enrollments per campus and course, their mean risk of cancelling,
    and how many have a risk of at least ``high``."""
    risk = vector_to_array("probability")[1]
    scored = model.transform(features.where(F.col("status_key") == ACTIVE)).select(
        F.col("unidade_key").cast("long").alias("unidade_id"), F.col("curso_key").cast("long").alias("curso_id"),
        risk.alias("risco"))
    return scored.groupBy("unidade_id", "curso_id").agg(
        F.count(F.lit(1)).alias("ativos"), F.avg("risco").alias("risco_medio"),
        F.count_if(F.col("risco") >= high).alias("alto_risco"))


def holdout_auc(model: PipelineModel, features: DataFrame) -> float:
    """Area under the ROC curve on labeled enrollments with id divisible by 5."""
    labeled = features.where(F.col("status_key").isin(CANCELLED, GRADUATED)).withColumn(
        "label", (F.col("status_key") == CANCELLED).cast("double"))
    held = model.transform(labeled.where(F.col("matricula_id") % 5 == 0))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(held)


# --- demand forecast -----------------------------------------------------------

def monthly_intake_by_mode(m: DataFrame, cursos: DataFrame) -> DataFrame:
    """New enrollments per (stripped delivery mode, month)."""
    rows = join_course(m.select("curso_id", "data_matricula"), cursos, "modalidade")
    return (rows.select(strip("modalidade").alias("modalidade"), dates.month_start("data_matricula").alias("mes"))
            .groupBy("modalidade", "mes").agg(F.count(F.lit(1)).alias("matriculas")))


def seasonal_forecast(history: DataFrame, last_month: dt.date, horizon: int = 12,
                      growth_years: int = 3, max_growth: float = 1.5) -> DataFrame:
    """Forecast up to 12 months after ``last_month`` per delivery mode:
    the same calendar month one year earlier, scaled by the mode's mean
    year-over-year growth over the last ``growth_years`` full years
    (seasonal naive with drift), which is kept within ``max_growth`` either way so
    that a mode's first small years do not multiply it. ``history`` holds (modalidade, mes,
    matriculas) and is small (one row per mode and month)."""
    if horizon > 12:
        raise ValueError("the seasonal base covers at most 12 months ahead")
    last_year = last_month.year
    full_year = last_year if last_month.month == 12 else last_year - 1
    yearly = (history.where(F.year("mes").between(full_year - growth_years, full_year))
              .groupBy("modalidade", F.year("mes").alias("ano")).agg(F.sum("matriculas").alias("n")))
    prev = yearly.select("modalidade", (F.col("ano") + 1).alias("ano"), F.col("n").alias("n_prev"))
    growth = (yearly.join(prev, ["modalidade", "ano"]).where(F.col("n_prev") > 0)
              .groupBy("modalidade").agg(F.avg(F.col("n") / F.col("n_prev")).alias("crescimento")))
    first = dt.date(last_year + 1, 1, 1) if last_month.month == 12 else dt.date(last_year, last_month.month + 1, 1)
    months = F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)), lambda i: F.add_months(F.lit(first), i))
    targets = history.select("modalidade").distinct().select("modalidade", F.explode(months).alias("mes"))
    base = history.select("modalidade", F.add_months("mes", 12).alias("mes"), F.col("matriculas").alias("base"))
    # A month without enrollments a year earlier is forecast as 0.
    out = targets.join(base, ["modalidade", "mes"], "left").join(growth, "modalidade", "left")
    factor = F.least(F.greatest(F.coalesce("crescimento", F.lit(1.0)), F.lit(1 / max_growth)), F.lit(max_growth))
    return out.select("modalidade", "mes", (F.coalesce("base", F.lit(0)) * factor).alias("matriculas_previstas"))


# --- status projection ---------------------------------------------------------

def status_moves(raw: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """How often, and after how many months in total, enrollments went from one
    status to the next one listed (``de``, ``para``, ``n``, ``meses``).

    Copies are removed, statuses stripped and lower-cased, null statuses
    skipped. ``para`` is null for the latest row of an enrollment, whose months
    run until ``as_of``."""
    rows = (distinct_lines(raw.where(F.col("status_matricula").isNotNull()))
            .select("matricula_id", *LATEST_ORDER, stripped_status_key().alias("status")))
    w = Window.partitionBy("matricula_id").orderBy(*LATEST_ORDER)
    until = F.coalesce(F.lead("data_extracao").over(w), F.lit(as_of).cast("timestamp_ntz"))
    seconds = (F.unix_seconds(until.cast("timestamp")) - F.unix_seconds(F.col("data_extracao").cast("timestamp")))
    spans = rows.select(F.col("status").alias("de"), F.lead("status").over(w).alias("para"),
                        (seconds.cast("double") / (30.436875 * 86400)).alias("meses"))
    return spans.groupBy("de", "para").agg(F.count(F.lit(1)).alias("n"), F.sum("meses").alias("meses"))


def _project(months: int):
    def project(moves: pd.DataFrame) -> pd.DataFrame:
        states = sorted(moves["de"].unique())  # every status is the latest, or left, at least once
        index = {s: i for i, s in enumerate(states)}
        exposure = moves.groupby("de")["meses"].sum()
        matrix, vector = np.zeros((len(states), len(states))), np.zeros(len(states))
        for r in moves.itertuples():
            if pd.isna(r.para):
                vector[index[r.de]] = r.n
            elif r.para != r.de and exposure[r.de] > 0:
                matrix[index[r.de], index[r.para]] = r.n / exposure[r.de]
        matrix += np.diag(1 - matrix.sum(axis=1))
        rows = []
        for step in range(1, months + 1):
            vector = vector @ matrix
            rows.extend((step, s, float(vector[index[s]])) for s in states)
        return pd.DataFrame(rows, columns=["passo", "status", "n"])
    return project


def project_status_counts(raw: DataFrame, months: int = 12, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Counts per status projected ``months`` months after ``as_of``.

    The monthly rate from one status to another is the number of such changes by
    months spent in the first. Rates are applied again and again to the current
    counts. Spark reduces the history to a few dozen rows (statuses squared);
    the vector-matrix product runs on those in one task."""
    projected = status_moves(raw, as_of).groupBy(F.lit(0).alias("_all")).applyInPandas(
        _project(months), "passo int, status string, n double")
    return projected.select(F.add_months(F.lit(as_of), F.col("passo") - 1).alias("mes"), "status",
                            F.col("n").alias("matriculas_projetadas"))


# --- course clusters -----------------------------------------------------------

def course_profiles(m: DataFrame, cursos: DataFrame) -> DataFrame:
    """Per course: enrollments, mean fee, completion and cancellation rates,
    delivery mode (stripped, lower-cased)."""
    agg = m.groupBy("curso_id").agg(
        F.count(F.lit(1)).alias("matriculas"),
        F.avg(F.col("valor_mensalidade").cast("double")).alias("mensalidade_media"),
        F.count_if(is_status(GRADUATED)).alias("formados"),
        F.count_if(is_status(CANCELLED)).alias("cancelados"))
    rows = join_course(agg, cursos, "nome_curso", "modalidade")
    return rows.select(
        "curso_id", "nome_curso", F.lower(strip("modalidade")).alias("modalidade"), "matriculas",
        F.coalesce("mensalidade_media", F.lit(0.0)).alias("mensalidade_media"),
        percent_half_up("formados", "matriculas").alias("perc_conclusao"),
        percent_half_up("cancelados", "matriculas").alias("perc_cancelamento"))


def cluster_courses(profiles: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means groups of courses on standardized profile features."""
    mode = StringIndexer(inputCol="modalidade", outputCol="_mode_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["_mode_idx"], outputCols=["_mode_vec"])
    prepared = profiles.withColumn("_log_n", F.log1p("matriculas"))
    assembler = VectorAssembler(inputCols=["_log_n", "mensalidade_media", "perc_conclusao", "perc_cancelamento",
                                           "_mode_vec"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_features", predictionCol="grupo", k=k, seed=seed)
    # The profiles are one row per course: materialize them once (reliable
    # checkpoint) so the fitting passes do not re-aggregate the fact table.
    shared_dir(profiles.sparkSession)
    prepared = prepared.checkpoint()
    model = Pipeline(stages=[mode, onehot, assembler, scaler, kmeans]).fit(prepared)
    return model.transform(prepared).select(*profiles.columns, "grupo")

