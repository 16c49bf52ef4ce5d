"""Entry points: one function per report, taking ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables (``encounters.parquet`` and,
for intake and request jobs, ``intake_lines.parquet`` and
``report_requests.parquet``). Each function reads what it needs lazily and
returns the report's ``DataFrame``; keyword arguments override the period and
the business parameters.
"""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import (
    analysis,
    capacity,
    display,
    estimates,
    finance,
    learning,
    models,
    operations,
    patients,
    quality,
    release,
    requests,
    satisfaction,
    sections,
    serving,
    volume,
)
from wardlens.schema import DEFAULT_BED_CAPACITY, DEFAULT_PERIOD, DEFAULT_TARGET_PCT, DEFAULT_TOP_N, Period
from wardlens.session import output_dir
from wardlens.sources import intake
from wardlens.sources.monthly_mart import refresh_monthly_mart as bring_mart_up_to_date
from wardlens.sources.runs import new_run_folder
from wardlens.sources.tables import read_encounters, read_intake_lines, read_report_requests, read_table, table_path
from wardlens.streaming import encounters as stream_enc
from wardlens.streaming import intake as stream_intake


def _enc(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_encounters(spark, data_dir)


# Patient volume.


def patient_kpis(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return volume.patient_kpis(_enc(spark, data_dir), period)


def patients_per_month(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return volume.patients_per_month(_enc(spark, data_dir), period)


def patients_year_month_matrix(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return volume.patients_year_month_matrix(_enc(spark, data_dir), period)


def patients_per_department(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return volume.patients_per_department(_enc(spark, data_dir), period)


def admission_type_trend(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return volume.admission_type_trend(_enc(spark, data_dir), period)


def payer_mix(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return volume.payer_mix(_enc(spark, data_dir), period)


def department_month_volume(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return volume.department_month_volume(_enc(spark, data_dir), period)


def department_month_totals(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return volume.department_month_totals(_enc(spark, data_dir), period)


# Operations.


def operating_kpis(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return operations.operating_kpis(_enc(spark, data_dir), period)


def bed_occupancy(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, bed_capacity: int = DEFAULT_BED_CAPACITY
) -> DataFrame:
    return operations.bed_occupancy(_enc(spark, data_dir), period, bed_capacity)


def inpatient_by_department(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return operations.inpatient_by_department(_enc(spark, data_dir), period)


def avg_stay_per_month(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return operations.avg_stay_per_month(_enc(spark, data_dir), period)


def inpatient_days_by_payer(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return operations.inpatient_days_by_payer(_enc(spark, data_dir), period)


def avg_cost_by_age_group(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return operations.avg_cost_by_age_group(_enc(spark, data_dir), period)


def top_departments_by_revenue(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, k: int = DEFAULT_TOP_N
) -> DataFrame:
    return operations.top_departments_by_revenue(_enc(spark, data_dir), period, k)


# Satisfaction.


def satisfaction_kpis(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return satisfaction.satisfaction_kpis(_enc(spark, data_dir), period)


def top_satisfaction_department(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return satisfaction.top_satisfaction_department(_enc(spark, data_dir), period)


def satisfaction_split_by_year(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, target: float = DEFAULT_TARGET_PCT
) -> DataFrame:
    return satisfaction.satisfaction_split_by_year(_enc(spark, data_dir), period, target)


def satisfaction_rate_by_year(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, target: float = DEFAULT_TARGET_PCT
) -> DataFrame:
    return satisfaction.satisfaction_rate_by_year(_enc(spark, data_dir), period, target)


def likert_distribution(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return satisfaction.likert_distribution(_enc(spark, data_dir), period)


def satisfaction_counts(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return satisfaction.satisfaction_counts(_enc(spark, data_dir), period)


def satisfaction_by_department(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, target: float = DEFAULT_TARGET_PCT
) -> DataFrame:
    return satisfaction.satisfaction_by_department(_enc(spark, data_dir), period, target)


# Finance.


def financial_kpis(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return finance.financial_kpis(_enc(spark, data_dir), period)


def department_revenue(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    return finance.department_revenue(_enc(spark, data_dir), period, top_n)


def revenue_by_admission_type(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return finance.revenue_by_admission_type(_enc(spark, data_dir), period)


def revenue_by_month(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return finance.revenue_by_month(_enc(spark, data_dir), period)


def revenue_by_payer(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return finance.revenue_by_payer(_enc(spark, data_dir), period)


def revenue_by_age_group(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return finance.revenue_by_age_group(_enc(spark, data_dir), period)


# Data quality.


def clean_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned encounter table and return it as stored."""
    return quality.write_clean_encounters(spark, _enc(spark, data_dir), output_dir(spark, "clean_encounters", data_dir))


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cleaning_rejects(_enc(spark, data_dir))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_quality_profile(_enc(spark, data_dir))


def duplicate_encounter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_encounter_rows(_enc(spark, data_dir))


# Period analyses.


def monthly_operations_summary(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analysis.monthly_operations_summary(_enc(spark, data_dir), period)


def department_scorecard(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analysis.department_scorecard(_enc(spark, data_dir), period)


def payer_department_revenue_matrix(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analysis.payer_department_revenue_matrix(_enc(spark, data_dir), period)


def year_over_year_monthly_revenue(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analysis.year_over_year_monthly_revenue(_enc(spark, data_dir), period)


def daily_inpatient_census(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, bed_capacity: int = DEFAULT_BED_CAPACITY
) -> DataFrame:
    return analysis.daily_inpatient_census(_enc(spark, data_dir), period, bed_capacity)


def distinct_patients_per_month(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analysis.distinct_patients_per_month(_enc(spark, data_dir), period)


def waiting_time_outliers(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analysis.waiting_time_outliers(_enc(spark, data_dir), period)


def department_revenue_per_inpatient_day(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    return analysis.department_revenue_per_inpatient_day(_enc(spark, data_dir), period)


def length_of_stay_distribution(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analysis.length_of_stay_distribution(_enc(spark, data_dir), period)


# Patient histories.


def patient_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.patient_visit_summary(_enc(spark, data_dir))


def repeat_admission_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.repeat_admission_within_30_days(_enc(spark, data_dir))


def episode_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.episode_grouping(_enc(spark, data_dir))


# Estimates and fits.


def approx_distinct_patients_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_patients_by_department(_enc(spark, data_dir))


def approx_length_of_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_length_of_stay_quantiles(_enc(spark, data_dir))


def approx_charge_quantiles_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_charge_quantiles_by_payer(_enc(spark, data_dir))


def approx_waiting_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_waiting_time_quantiles(_enc(spark, data_dir))


def charges_stay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.charges_stay_regression(_enc(spark, data_dir))


def satisfaction_wait_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.satisfaction_wait_model(_enc(spark, data_dir))


# Periods, requests and display.


def validate_period(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return requests.validate_period(_enc(spark, data_dir), period)


def kpi_tiles_text(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return display.kpi_tiles_text(_enc(spark, data_dir), period)


def validate_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_report_requests(read_report_requests(spark, data_dir), _enc(spark, data_dir))


def request_patient_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_patient_kpis(read_report_requests(spark, data_dir), _enc(spark, data_dir))


def request_bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_bed_occupancy(read_report_requests(spark, data_dir), _enc(spark, data_dir))


def request_top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_top_departments(read_report_requests(spark, data_dir), _enc(spark, data_dir))


def request_satisfaction_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_satisfaction_by_department(read_report_requests(spark, data_dir), _enc(spark, data_dir))


# Intake of landed CSV lines.


def _intake_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    run = new_run_folder(output_dir(spark, "intake", data_dir))
    return f"{run}/encounters", f"{run}/quarantine"


def ingest_encounter_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed file into the typed table (and the quarantine); return the typed table."""
    table, quarantine = _intake_paths(spark, data_dir)
    intake.write_intake(intake.parse_intake_lines(read_intake_lines(spark, data_dir)), table, quarantine)
    return spark.read.parquet(table)


def quarantined_intake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed file (and the quarantine); return the quarantined lines."""
    table, quarantine = _intake_paths(spark, data_dir)
    intake.write_intake(intake.parse_intake_lines(read_intake_lines(spark, data_dir)), table, quarantine)
    return spark.read.parquet(quarantine)


def intake_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.intake_file_summary(read_intake_lines(spark, data_dir))


# Dashboard sections.


def _section(spark: SparkSession, data_dir: str, section: str, period: Period, **params) -> DataFrame:
    out = output_dir(spark, "sections/" + section.lower().replace(" ", "_"), data_dir)
    run = new_run_folder(f"{out}/{period.start}_{period.end}")
    return sections.run_section(_enc(spark, data_dir), section, run, period, **params)


def patients_trend_section(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return _section(spark, data_dir, "Patients Trend", period)


def operating_performance_section(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, bed_capacity: int = DEFAULT_BED_CAPACITY
) -> DataFrame:
    return _section(spark, data_dir, "Operating Performance", period, bed_capacity=bed_capacity)


def patient_satisfaction_section(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, target: float = DEFAULT_TARGET_PCT
) -> DataFrame:
    return _section(spark, data_dir, "Patient Satisfaction", period, target=target)


def financial_performance_section(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    return _section(spark, data_dir, "Financial Performance", period, top_n=top_n)


# Continuous jobs: each call processes what has landed since the last call.


def stream_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    state = output_dir(spark, "streams/monthly_volume", data_dir)
    return stream_enc.run_to_completion(spark, table_path(data_dir, "encounters"), state, stream_enc.monthly_volume)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    state = output_dir(spark, "streams/daily_revenue", data_dir)
    return stream_enc.run_to_completion(spark, table_path(data_dir, "encounters"), state, stream_enc.daily_revenue)


def stream_department_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    state = output_dir(spark, "streams/department_satisfaction", data_dir)
    return stream_enc.run_to_completion(
        spark, table_path(data_dir, "encounters"), state, stream_enc.department_satisfaction
    )


def _intake_stream(spark: SparkSession, data_dir: str) -> stream_intake.IntakeState:
    return stream_intake.run_intake(
        spark, table_path(data_dir, "intake_lines"), output_dir(spark, "streams/intake", data_dir)
    )


def ingest_encounter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _intake_stream(spark, data_dir).encounters()


def stream_intake_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _intake_stream(spark, data_dir).file_status()


def stream_late_intake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.late_lines_by_delivery_day(_intake_stream(spark, data_dir).parsed())


def serve_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every valid request of the folder's request table; resumable."""
    out = output_dir(spark, "served_requests", data_dir)
    return serving.serve_report_requests(read_report_requests(spark, data_dir), _enc(spark, data_dir), out)


# Learned models.


def readmission_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.readmission_risk_scores(_enc(spark, data_dir))


def length_of_stay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.length_of_stay_prediction(_enc(spark, data_dir))


def department_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.department_profile_clusters(_enc(spark, data_dir))


def admissions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.admissions_forecast(_enc(spark, data_dir))


def headline_figures(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return display.headline_figures(_enc(spark, data_dir), period)


def department_daily_census(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return analysis.department_daily_census(_enc(spark, data_dir), period)


def payer_mix_by_year(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return volume.payer_mix_by_year(_enc(spark, data_dir), period)


# Patients, beds and releases.


def patient_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.patient_pathways(_enc(spark, data_dir))


def department_bed_shortages(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return capacity.department_bed_shortages(_enc(spark, data_dir), read_table(spark, data_dir, "wards"), period)


def deidentified_encounter_release(spark: SparkSession, data_dir: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Write an extract for sharing and the counts of withheld rows; return the extract.

    The secret comes from the argument or from ``WARDLENS_RELEASE_SECRET``.
    Without either a new one is drawn, so pseudonyms then differ from those of
    every other release.
    """
    secret = secret or os.environ.get("WARDLENS_RELEASE_SECRET")
    if not secret:
        logging.getLogger(__name__).warning("no release secret is set: pseudonyms will not match other releases")
        secret = secrets.token_hex(32)
    folder = new_run_folder(output_dir(spark, "release", data_dir))
    release.write_release(release.deidentified_encounters(_enc(spark, data_dir), secret, k), folder)
    return spark.read.parquet(f"{folder}/encounters")


def refresh_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every day of landed files that the stored monthly table doesn't have yet; return the table."""
    return bring_mart_up_to_date(spark, read_intake_lines(spark, data_dir), output_dir(spark, "monthly_mart", data_dir))


def served_request_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headline figures of every valid request beside its exports; return them."""
    path = new_run_folder(f"{output_dir(spark, 'served_requests', data_dir)}/headline_figures")
    figures = serving.served_request_figures(read_report_requests(spark, data_dir), _enc(spark, data_dir), path)
    return serving.stored(figures, f"{path}/figures")
