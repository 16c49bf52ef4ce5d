"""The four dashboard sections as export jobs.

A section reads the encounters of its period once and stores their sums. From
those it checks the period, computes its headline figures and writes its five
reports as headed CSV exports under one folder. It returns one row per export
with the number of data rows written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.calendar import period_bound
from wardlens.plans import finance, operations, satisfaction, volume
from wardlens.plans.common import period_rows
from wardlens.plans.period_reports import REQUEST_EXPORTS, REQUEST_FIGURES, section_sums
from wardlens.schema import DEFAULT_BED_CAPACITY, DEFAULT_PERIOD, DEFAULT_TARGET_PCT, DEFAULT_TOP_N, Period
from wardlens.sources.csv_files import write_report_csv

Report = Callable[..., DataFrame]


@dataclass(frozen=True)
class Export:
    """One CSV export of a section: its file name, the report it holds, its row order.

    ``order`` lists (column, descending) pairs. ``parameter`` names the
    section parameter the report takes after the period, if any.
    """

    name: str
    report: Report
    order: tuple[tuple[str, bool], ...]
    parameter: str | None = None

    def build(self, encounters: DataFrame, period: Period, params: dict) -> DataFrame:
        """The export's report on its own, straight from the encounters."""
        if self.parameter is None:
            return self.report(encounters, period)
        return self.report(encounters, period, params[self.parameter])

    def sort_columns(self) -> list[Column]:
        return [F.desc(c) if descending else F.asc(c) for c, descending in self.order]


def _by(*cols: str) -> tuple[tuple[str, bool], ...]:
    return tuple((c, False) for c in cols)


SECTION_EXPORTS: dict[str, list[Export]] = {
    "Patients Trend": [
        Export("patients_data.csv", volume.patients_per_month, _by("year", "month")),
        Export(
            "patients_per_department_display.csv",
            volume.patients_per_department,
            (("patients", True), ("department", False)),
        ),
        Export("patients_per_month.csv", volume.admission_type_trend, _by("year", "month")),
        Export("payer_mix.csv", volume.payer_mix, _by("payer")),
        Export("patient_volume_with_month_names.csv", volume.department_month_volume, _by("department")),
    ],
    "Operating Performance": [
        Export("inpatient_admissions_by_department.csv", operations.inpatient_by_department, _by("department")),
        Export("average_length_of_stay_per_month.csv", operations.avg_stay_per_month, _by("year", "month")),
        Export("inpatient_stays_by_payer.csv", operations.inpatient_days_by_payer, _by("payer")),
        Export("average_treatment_costs_by_age_group.csv", operations.avg_cost_by_age_group, _by("age_group")),
        Export(
            "top_10_departments_generating_top_income.csv",
            operations.top_departments_by_revenue,
            (("revenue", True), ("department", False)),
            "top_n",
        ),
    ],
    "Patient Satisfaction": [
        Export("satisfaction_unsatisfaction_rates.csv", satisfaction.satisfaction_split_by_year, _by("year"), "target"),
        Export("satisfaction_rates.csv", satisfaction.satisfaction_rate_by_year, _by("year"), "target"),
        Export("likert_scale_distribution.csv", satisfaction.likert_distribution, _by("position")),
        Export("satisfaction_unsatisfaction_counts.csv", satisfaction.satisfaction_counts, _by("category")),
        Export(
            "satisfaction_rate_per_department.csv", satisfaction.satisfaction_by_department, _by("department"), "target"
        ),
    ],
    "Financial Performance": [
        Export("departmental_revenue.csv", finance.department_revenue, _by("revenue_rank"), "top_n"),
        Export("admission_type_revenue.csv", finance.revenue_by_admission_type, _by("admission_type")),
        Export("revenue_trends.csv", finance.revenue_by_month, _by("year_month")),
        Export("revenue_payer.csv", finance.revenue_by_payer, _by("payer")),
        Export("revenue_by_age_group.csv", finance.revenue_by_age_group, _by("position")),
    ],
}

# Exports whose percentages are written as two-decimal text.
TEXT_PERCENT_EXPORTS = {
    "satisfaction_unsatisfaction_rates.csv",
    "satisfaction_rates.csv",
    "likert_scale_distribution.csv",
}

# Headline figures each section shows, as (file name, report of the period and parameters).
SECTION_FIGURES: dict[str, list[tuple[str, Callable[[DataFrame, Period, dict], DataFrame]]]] = {
    "Patients Trend": [("patient_kpis", lambda e, p, _: volume.patient_kpis(e, p))],
    "Operating Performance": [
        ("operating_kpis", lambda e, p, _: operations.operating_kpis(e, p)),
        ("bed_occupancy", lambda e, p, params: operations.bed_occupancy(e, p, params["bed_capacity"])),
    ],
    "Patient Satisfaction": [
        ("satisfaction_kpis", lambda e, p, _: satisfaction.satisfaction_kpis(e, p)),
        ("top_satisfaction_department", lambda e, p, _: satisfaction.top_satisfaction_department(e, p)),
    ],
    "Financial Performance": [("financial_kpis", lambda e, p, _: finance.financial_kpis(e, p))],
}


def percent_text(df: DataFrame) -> DataFrame:
    """Percent columns (``*_pct``) as two-decimal text, rounded as Python prints them."""
    return df.withColumns(
        {c: F.regexp_replace(F.format_number(F.col(c), 2), ",", "") for c in df.columns if c.endswith("_pct")}
    )


def monthly_sums(encounters: DataFrame, section: str, period: Period) -> DataFrame:
    """The section's sums over the period per month, with the admissions at exactly its two bounds."""
    ts = F.col("admission_ts")
    month = F.unix_date(F.trunc(ts, "month")).cast("bigint") * 2
    bounds = {
        "at_start": (ts == period_bound(period.start)).cast("bigint"),
        "at_end": (ts == period_bound(period.end)).cast("bigint"),
    }
    return section_sums(period_rows(encounters, period), [section], month, bounds)


def bounds_found(sums: DataFrame) -> DataFrame:
    """``validate_period`` for an ordered period, answered from its monthly sums."""
    found = sums.agg(
        F.coalesce(F.sum("at_start") > 0, F.lit(False)).alias("start_found"),
        F.coalesce(F.sum("at_end") > 0, F.lit(False)).alias("end_found"),
    )
    return found.select(
        F.lit(True).alias("ordered"), "start_found", "end_found", (F.col("start_found") & F.col("end_found")).alias("is_valid")
    )


def run_section(
    encounters: DataFrame,
    section: str,
    out_dir: str,
    period: Period = DEFAULT_PERIOD,
    bed_capacity: int = DEFAULT_BED_CAPACITY,
    target: float = DEFAULT_TARGET_PCT,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Check the period, compute the section's figures, write its five exports.

    A period whose start is after its end is refused with ``ValueError``
    before anything runs. The encounters are read once: their sums per month
    and group go to ``<out_dir>/sums``, and all else is made from that small
    table. The check of both bounds against the admissions goes to
    ``<out_dir>/period_check``; as on the dashboard, bounds that do not occur do
    not stop the section. The figures go to ``<out_dir>/figures/<report>`` and
    each export to ``<out_dir>/<export name>``.
    """
    if section not in SECTION_EXPORTS:
        raise ValueError(f"unknown section {section!r}")
    period.require_ordered()
    spark = encounters.sparkSession
    monthly_sums(encounters, section, period).write.mode("errorifexists").parquet(f"{out_dir}/sums")
    sums = spark.read.parquet(f"{out_dir}/sums")
    write_report_csv(bounds_found(sums), f"{out_dir}/period_check")
    params = spark.range(1).select(
        F.col("id").alias("request_id"),
        F.lit(period.start).alias("start_date"),
        F.lit(period.end).alias("end_date"),
        F.lit(bed_capacity).alias("bed_capacity"),
        F.lit(float(target)).alias("target_pct"),
        F.lit(top_n).alias("top_n"),
    )

    def write(export: Export) -> tuple[str, int]:
        df = REQUEST_EXPORTS[export.name](sums, None, params).drop("request_id")
        if export.name in TEXT_PERCENT_EXPORTS:
            df = percent_text(df)
        df = df.persist()
        try:
            n = df.count()
            write_report_csv(df, f"{out_dir}/{export.name}", order_by=export.sort_columns())
        finally:
            df.unpersist()
        return export.name, n

    def write_figure(name: str) -> None:
        write_report_csv(REQUEST_FIGURES[name](sums, None, params).drop("request_id"), f"{out_dir}/figures/{name}")

    # Figures and exports are independent jobs; submitted together, they share
    # the cluster instead of queueing behind each other.
    exports = SECTION_EXPORTS[section]
    figures = [name for name, _ in SECTION_FIGURES[section]]
    with ThreadPoolExecutor(max_workers=len(exports) + len(figures)) as pool:
        done_figures = [pool.submit(write_figure, name) for name in figures]
        counts = list(pool.map(write, exports))
        for f in done_figures:
            f.result()
    return spark.createDataFrame(counts, "export_name string, row_count bigint")


def _section_sql(section: str) -> str:
    """DuckDB SQL for a section's (export_name, row_count) at the default period."""
    sql_of = {
        volume.patients_per_month: volume.PATIENTS_PER_MONTH_SQL,
        volume.patients_per_department: volume.PATIENTS_PER_DEPARTMENT_SQL,
        volume.admission_type_trend: volume.ADMISSION_TYPE_TREND_SQL,
        volume.payer_mix: volume.PAYER_MIX_SQL,
        volume.department_month_volume: volume.DEPARTMENT_MONTH_VOLUME_SQL,
        operations.inpatient_by_department: operations.INPATIENT_BY_DEPARTMENT_SQL,
        operations.avg_stay_per_month: operations.AVG_STAY_PER_MONTH_SQL,
        operations.inpatient_days_by_payer: operations.INPATIENT_DAYS_BY_PAYER_SQL,
        operations.avg_cost_by_age_group: operations.AVG_COST_BY_AGE_GROUP_SQL,
        operations.top_departments_by_revenue: operations.TOP_DEPARTMENTS_BY_REVENUE_SQL,
        satisfaction.satisfaction_split_by_year: satisfaction.SATISFACTION_SPLIT_BY_YEAR_SQL,
        satisfaction.satisfaction_rate_by_year: satisfaction.SATISFACTION_RATE_BY_YEAR_SQL,
        satisfaction.likert_distribution: satisfaction.LIKERT_DISTRIBUTION_SQL,
        satisfaction.satisfaction_counts: satisfaction.SATISFACTION_COUNTS_SQL,
        satisfaction.satisfaction_by_department: satisfaction.SATISFACTION_BY_DEPARTMENT_SQL,
        finance.department_revenue: finance.DEPARTMENT_REVENUE_SQL,
        finance.revenue_by_admission_type: finance.REVENUE_BY_ADMISSION_TYPE_SQL,
        finance.revenue_by_month: finance.REVENUE_BY_MONTH_SQL,
        finance.revenue_by_payer: finance.REVENUE_BY_PAYER_SQL,
        finance.revenue_by_age_group: finance.REVENUE_BY_AGE_GROUP_SQL,
    }
    parts = [
        f"SELECT '{e.name}' AS export_name, (SELECT COUNT(*) FROM ({sql_of[e.report]})) AS row_count"
        for e in SECTION_EXPORTS[section]
    ]
    return "\nUNION ALL\n".join(parts)


# Export row counts of each section at the default period.
PATIENTS_TREND_SECTION_SQL = _section_sql("Patients Trend")
OPERATING_PERFORMANCE_SECTION_SQL = _section_sql("Operating Performance")
PATIENT_SATISFACTION_SECTION_SQL = _section_sql("Patient Satisfaction")
FINANCIAL_PERFORMANCE_SECTION_SQL = _section_sql("Financial Performance")
