"""Job entry points: each takes a Spark session and the folder holding the
enrollment tables (``<folder>/<table>.parquet``) and returns the job's
result as a lazy DataFrame. Parameters default to the data set's reporting
conventions: reference date 2026-01-01, report year 2024, period 2025.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow import REPORT_DATE
from campusflow.functions import dates
from campusflow.functions.status import status_flag
from campusflow.operators import calendar as cal
from campusflow.operators import checks, history, keys, state
from campusflow.operators import extract as ex
from campusflow.operators.joins import join_star
from campusflow.operators.steps import monthly_increments
from campusflow.plans import (
    analytics, approximate, billing, dashboards, extract_reports, file_job, late_payments, loading, models, reports, views,
)
from campusflow.sources import csv as csv_io
from campusflow.sources.tables import Tables, cut_lineage, job_dir


# --- parameterized reports ---------------------------------------------------

def run_active_enrollments_extract(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 1, 1),
                           end: dt.date = dt.date(2025, 12, 31), as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.active_enrollments(t.matriculas, t.cursos, t.unidades, start, end, as_of)


def run_unit_indicators(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.unit_indicators(t.matriculas, t.unidades, year)


def run_unit_indicators_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.unit_indicators_by_year(t.matriculas, t.unidades)


def run_monthly_enrollment_evolution(spark: SparkSession, tables_dir: str, first_year: int = 2016,
                          last_year: int = 2025) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.monthly_evolution(t.matriculas, t.cursos, first_year, last_year)


# --- star schema ---------------------------------------------------------------

def run_fact_enrollments(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return views.fact_enrollments(Tables(spark, tables_dir).matriculas, as_of)


def run_course_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.dim_course(Tables(spark, tables_dir).cursos)


def run_unit_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.dim_unit(Tables(spark, tables_dir).unidades)


def run_consolidated_panel(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.consolidated_panel(t.matriculas, t.cursos, t.unidades, as_of)


def run_calendar_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.build_calendar(spark, feriados=Tables(spark, tables_dir).feriados)


# --- dashboard datasets --------------------------------------------------------

def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_consolidated_panel(spark, tables_dir)


def run_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.status_distribution(_panel(spark, tables_dir))


def run_active_by_month_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.active_by_month_unit(_panel(spark, tables_dir))


def run_unit_completion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.unit_completion_rates(_panel(spark, tables_dir))


def run_enrollment_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.enrollment_trend(_panel(spark, tables_dir), "month")


def run_enrollment_trend_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.enrollment_trend(_panel(spark, tables_dir), "year")


def run_modality_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.modality_distribution(_panel(spark, tables_dir))


def run_course_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.course_ranking(_panel(spark, tables_dir))


def run_region_heatmap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.region_heatmap_counts(_panel(spark, tables_dir))


def run_star_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dashboards.star_summary(views.fact_enrollments(t.matriculas, as_of), views.dim_course(t.cursos),
                                   views.dim_unit(t.unidades), cal.build_calendar(spark, feriados=t.feriados))


# --- analytics -----------------------------------------------------------------

def run_cohort_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.cohort_outcomes(t.matriculas, t.cursos)


def run_revenue_by_area_and_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.revenue_by_area_and_band(t.matriculas, t.cursos)


def run_time_to_degree_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.time_to_degree_by_course(t.matriculas, t.cursos)


def run_cancellation_reasons_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cancellation_reasons_ranking(Tables(spark, tables_dir).matriculas)


def run_overdue_active_enrollments(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return analytics.overdue_active_enrollments(Tables(spark, tables_dir).matriculas, as_of)


def run_students_with_multiple_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.students_with_multiple_enrollments(Tables(spark, tables_dir).matriculas)


def run_business_day_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.business_day_intake(t.matriculas, cal.build_calendar(spark, feriados=t.feriados))


def run_yearly_growth_by_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.yearly_growth_by_modality(t.matriculas, t.cursos)


def run_top_courses_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.top_courses_per_area(t.matriculas, t.cursos)


def run_unit_cancellation_rank_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.unit_cancellation_rank_by_state(t.matriculas, t.unidades)


def run_running_intake_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.running_intake_by_unit(Tables(spark, tables_dir).matriculas)


def run_area_modality_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.area_modality_matrix(t.matriculas, t.cursos)


def run_region_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.region_rollup(t.matriculas, t.unidades)


def run_cancellation_survival(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return analytics.cancellation_survival(Tables(spark, tables_dir).matriculas, as_of)


def run_inactive_dimension_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.inactive_dimension_enrollments(t.matriculas, t.cursos, t.unidades)


# --- file lane -----------------------------------------------------------------

def run_keep_first_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.dedupe_keep_first(Tables(spark, tables_dir).matriculas_raw)


def run_text_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = ex.normalize_text(Tables(spark, tables_dir).matriculas_raw)
    return cleaned.select("arquivo", "linha", *ex.TEXT_COLUMNS, "motivo_cancelamento")


def run_fee_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.parse_fees(Tables(spark, tables_dir).matriculas_raw).select("arquivo", "linha", "valor_mensalidade")


def run_raw_date_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.parse_dates(Tables(spark, tables_dir).matriculas_raw).select("arquivo", "linha", *ex.DATE_COLUMNS)


def run_extract_enrichment(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    cleaned = ex.clean(Tables(spark, tables_dir).matriculas_raw)
    return ex.enrich(cleaned, as_of).select("matricula_id", *ex.ENRICHED_COLUMNS)


def run_extract_quality_report(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return ex.quality_report(ex.enrich(ex.clean(Tables(spark, tables_dir).matriculas_raw), as_of))


def run_extract_row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.row_count_audit(Tables(spark, tables_dir).matriculas_raw)


def run_extract_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.file_summary(Tables(spark, tables_dir).matriculas_raw)


def run_conflicting_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.conflicting_duplicate_lines(Tables(spark, tables_dir).matriculas_raw)


def run_processed_extract_build(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                                as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The file job over the raw extract table: writes the processed CSV
    folder (reporting quality and row counts) and returns it read back."""
    out = output_path or job_dir(spark, "processed_extract", tables_dir)
    raw = Tables(spark, tables_dir).matriculas_raw.select(*[F.col(c).cast(t) for c, t in csv_io.RAW_COLUMNS])
    file_job.run_file_job_on(raw, out, as_of)
    return file_job.read_processed(spark, out)


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_job.process(Tables(spark, tables_dir).matriculas_raw)


def run_tenure_band_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_reports.tenure_band_by_status(_processed(spark, tables_dir))


def run_fee_band_by_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_reports.fee_band_by_modality(_processed(spark, tables_dir))


def run_semester_intake_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_reports.semester_intake_by_unit(_processed(spark, tables_dir))


def run_raw_csv_roundtrip(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the raw extract as one CSV file per source file and read it back."""
    out = output_path or job_dir(spark, "raw_csv", tables_dir)
    file_job.write_raw_files(Tables(spark, tables_dir).matriculas_raw, out)
    return file_job.read_raw_files(spark, out)


def run_raw_extract_export(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the operational tables in the raw layout; return the rows written."""
    t = Tables(spark, tables_dir)
    out = output_path or job_dir(spark, "raw_extract_export", tables_dir)
    file_job.export_raw_layout(t.matriculas, t.cursos, t.unidades, out)
    return file_job.raw_layout(t.matriculas, t.cursos, t.unidades)


# --- table lane ----------------------------------------------------------------

def run_primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.all_primary_key_violations({
        "cursos": (t.cursos, "curso_id"), "unidades": (t.unidades, "unidade_id"),
        "matriculas": (t.matriculas, "matricula_id"), "matriculas_raw": (t.matriculas_raw, "matricula_id")})


def run_foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.foreign_key_violations(t.matriculas, t.cursos, t.unidades)


def run_column_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.all_column_constraint_violations({"cursos": t.cursos, "unidades": t.unidades,
                                                    "matriculas": t.matriculas})


def run_extract_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.attribute_conflicts(Tables(spark, tables_dir).matriculas_raw)


def run_surrogate_key_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = Tables(spark, tables_dir).matriculas.select("matricula_id", "data_criacao")
    return keys.assign_dense_keys(m, ["data_criacao", "matricula_id"]).select("matricula_id", "chave")


def run_operational_tables_load(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                load_time: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = folder or job_dir(spark, "operational_tables", tables_dir)
    result, _ = loading.load_operational_tables(t.cursos, t.unidades, t.matriculas, out, load_time=load_time)
    return result


def run_star_schema_publish(spark: SparkSession, tables_dir: str, folder: str | None = None,
                            as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = folder or job_dir(spark, "star_schema", tables_dir)
    return loading.publish_tables(spark, {
        "fato_matriculas": views.fact_enrollments(t.matriculas, as_of),
        "dim_curso": views.dim_course(t.cursos),
        "dim_unidade": views.dim_unit(t.unidades),
        "dim_tempo": cal.build_calendar(spark, feriados=t.feriados),
    }, out)


def run_extract_star_schema(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish a star schema built from the extract files alone; returns its fact."""
    tables = extract_reports.extract_star_schema(_processed(spark, tables_dir))
    loading.publish_tables(spark, tables, folder or job_dir(spark, "extract_star_schema", tables_dir))
    return spark.table("campusflow.fato_extrato")


def run_dashboard_refresh(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Rebuild the nine dashboard tables from a single scan of the enrollments."""
    t = Tables(spark, tables_dir)
    summary = cut_lineage(dashboards.enrollment_summary(t.matriculas))
    panel = join_star(summary, t.cursos, t.unidades)
    flags = [status_flag(s).alias(f) for f, s in views.STATUS_FLAGS.items()]
    fact = summary.select("*", dates.date_key("data_matricula").alias("data_id"), *flags)
    n = "linhas"
    return loading.publish_tables(spark, {
        "status_distribution": dashboards.status_distribution(panel, n),
        "active_by_month_unit": dashboards.active_by_month_unit(panel, weight=n),
        "unit_completion_rates": dashboards.unit_completion_rates(panel, n),
        "enrollment_trend_monthly": dashboards.enrollment_trend(panel, "month", n),
        "enrollment_trend_yearly": dashboards.enrollment_trend(panel, "year", n),
        "modality_distribution": dashboards.modality_distribution(panel, n),
        "course_ranking": dashboards.course_ranking(panel, weight=n),
        "region_heatmap_counts": dashboards.region_heatmap_counts(panel, n),
        "star_summary": dashboards.star_summary(fact, views.dim_course(t.cursos), views.dim_unit(t.unidades),
                                                cal.build_calendar(spark, feriados=t.feriados), weight=n),
    }, folder or job_dir(spark, "dashboards", tables_dir), views=False)


def run_receivables_aging(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.receivables_aging(t.faturas, t.matriculas, as_of)


def run_billing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return billing.billing_reconciliation(t.faturas, t.matriculas)


def run_delinquency_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.delinquency_roll_rates(Tables(spark, tables_dir).faturas)


def run_fee_revenue_projection(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return billing.fee_revenue_projection(t.matriculas, t.cursos, as_of)


def run_returning_student_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.returning_student_flows(t.matriculas, t.cursos)


# --- extract history -----------------------------------------------------------

def run_status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.status_transition_counts(Tables(spark, tables_dir).matriculas_raw)


def run_enrollment_status_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Extend the stored status history by the extracts that it lacks and read it."""
    table = history.StatusHistoryTable(spark, folder or job_dir(spark, "status_history", tables_dir))
    table.extend(Tables(spark, tables_dir).matriculas_raw)
    return table.read()


def run_enrollment_status_history_extend(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                         start: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Store the history of the extracts before ``start`` and extend it month by month."""
    table = history.StatusHistoryTable(spark, folder or job_dir(spark, "status_history_monthly", tables_dir))
    for part in monthly_increments(Tables(spark, tables_dir).matriculas_raw, start):
        table.extend(part)
    return table.read()


def run_active_at_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.active_at_month_end(Tables(spark, tables_dir).matriculas_raw)


def run_enrollment_state_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or job_dir(spark, "enrollment_state", tables_dir)
    return state.upsert_files(spark, Tables(spark, tables_dir).matriculas_raw, root).select(*state.STATE_COLUMNS)


def run_extract_change_feed(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Append what the extracts changed to the stored change feed and read it."""
    feed = state.change_feed(spark, folder or job_dir(spark, "change_feed", tables_dir))
    feed.merge_in_order(Tables(spark, tables_dir).matriculas_raw)
    return state.read_feed(feed)


def run_dashboard_incremental_refresh(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                      start: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Count the extracts before ``start`` and adjust the totals month by month."""
    table = state.dashboard_totals(spark, folder or job_dir(spark, "dashboard_totals", tables_dir))
    for part in monthly_increments(Tables(spark, tables_dir).matriculas_raw, start):
        table.merge(part)
    return state.read_totals(table)


def run_lane_status_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return extract_reports.lane_status_reconciliation(history.latest_state(t.matriculas_raw), t.matriculas)


# --- approximations and models -------------------------------------------------

def run_distinct_students_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.distinct_students(Tables(spark, tables_dir).matriculas)


def run_fee_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approximate.fee_percentiles(t.matriculas, t.cursos)


def run_duration_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approximate.duration_median(t.matriculas, t.cursos)


def run_fee_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.fee_outliers(Tables(spark, tables_dir).matriculas)


def run_cancellation_risk_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    features = models.risk_features(t.matriculas, t.cursos, t.unidades)
    model = models.fit_or_load_risk_model(features, model_path or job_dir(spark, "cancellation_model", tables_dir))
    return models.score_risk(model, features)


def run_active_risk_by_campus(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Uses the model that the cancellation risk job saved; fits it if there is none."""
    t = Tables(spark, tables_dir)
    features = models.risk_features(t.matriculas, t.cursos, t.unidades)
    model = models.fit_or_load_risk_model(features, model_path or job_dir(spark, "cancellation_model", tables_dir))
    return models.active_risk_by_campus(model, features)


def run_late_payment_risk(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 12, 1),
                          model_path: str | None = None) -> DataFrame:
    """Chance that each invoice due in the month beginning on ``as_of`` is paid late."""
    t = Tables(spark, tables_dir)
    features = late_payments.invoice_features(t.faturas, t.matriculas, as_of)
    model = models.fit_or_load(spark, model_path or f"{job_dir(spark, 'late_payment_model', tables_dir)}-{as_of:%Y-%m}",
                               lambda: late_payments.fit_late_payments(features, as_of))
    return late_payments.late_payment_risk(model, features, as_of)


def run_enrollment_demand_forecast(spark: SparkSession, tables_dir: str,
                                   last_month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.seasonal_forecast(models.monthly_intake_by_mode(t.matriculas, t.cursos), last_month)


def run_status_markov_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.project_status_counts(Tables(spark, tables_dir).matriculas_raw)


def run_course_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.cluster_courses(models.course_profiles(t.matriculas, t.cursos))
