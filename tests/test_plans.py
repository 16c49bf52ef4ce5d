"""Plan checks: the period filter reaches the scan, only used columns are read,
no row leaves the JVM for Python, and each dashboard report scans the table once."""

from __future__ import annotations

import re

import pytest

from wardlens.plans import finance, operations, satisfaction, volume
from wardlens.sources.tables import read_encounters

DASHBOARD = [
    volume.patient_kpis,
    volume.patients_per_month,
    volume.patients_year_month_matrix,
    volume.patients_per_department,
    volume.admission_type_trend,
    volume.payer_mix,
    volume.department_month_volume,
    volume.department_month_totals,
    operations.operating_kpis,
    operations.bed_occupancy,
    operations.inpatient_by_department,
    operations.avg_stay_per_month,
    operations.inpatient_days_by_payer,
    operations.avg_cost_by_age_group,
    operations.top_departments_by_revenue,
    satisfaction.satisfaction_kpis,
    satisfaction.top_satisfaction_department,
    satisfaction.satisfaction_split_by_year,
    satisfaction.satisfaction_rate_by_year,
    satisfaction.likert_distribution,
    satisfaction.satisfaction_counts,
    satisfaction.satisfaction_by_department,
    finance.financial_kpis,
    finance.department_revenue,
    finance.revenue_by_admission_type,
    finance.revenue_by_month,
    finance.revenue_by_payer,
    finance.revenue_by_age_group,
]


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("report", DASHBOARD, ids=[r.__name__ for r in DASHBOARD])
def test_dashboard_plan(spark, small_dir, report):
    plan = _plan(report(read_encounters(spark, small_dir)))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert "GreaterThanOrEqual(admission_ts,2017-01-01T00:00)" in pushed
    assert "LessThanOrEqual(admission_ts,2020-12-31T00:00)" in pushed
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    schemas = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    assert len(schemas) == 1
    read = {f.split(":")[0] for f in schemas.pop().split(",")}
    assert len(read) <= 8, read
    assert "discharge_ts" not in read


def test_kpi_reads_only_what_it_needs(spark, small_dir):
    plan = _plan(volume.patient_kpis(read_encounters(spark, small_dir)))
    assert "ReadSchema: struct<admission_ts:timestamp_ntz,age:double>" in plan


# Jobs that write tables or run actions while building their result.
WRITING_JOBS = {
    "clean_encounters",
    "ingest_encounter_csv",
    "quarantined_intake_lines",
    "patients_trend_section",
    "operating_performance_section",
    "patient_satisfaction_section",
    "financial_performance_section",
    "serve_report_requests",
    "satisfaction_wait_model",
    "ingest_encounter_stream",
    "stream_monthly_volume",
    "stream_daily_revenue",
    "stream_department_satisfaction",
    "stream_intake_file_status",
    "stream_late_intake_lines",
}


def _read_only_jobs():
    from wardlens.__main__ import available_jobs

    return sorted((name, fn) for name, fn in available_jobs().items() if name not in WRITING_JOBS)


@pytest.mark.parametrize("name,job", _read_only_jobs(), ids=[n for n, _ in _read_only_jobs()])
def test_no_python_rows_and_no_pairing_joins(spark, small_dir, name, job):
    plan = _plan(job(spark, small_dir))
    for node in (
        "BatchEvalPython",
        "ArrowEvalPython",
        "FlatMapGroupsInPandas",
        "MapInPandas",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    ):
        assert node not in plan, node
