"""Patient volume: encounter counts by month, department, type and payer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.calendar import month_start
from wardlens.operators.aggregate import count_by, pivot_counts, summarize
from wardlens.operators.ranking import share_of_total, sort_by
from wardlens.plans.common import is_inpatient, is_outpatient, month, period_rows, year
from wardlens.plans.sql_terms import DEFAULT_DAYS, PERIOD_ROWS
from wardlens.schema import DEFAULT_PERIOD, MONTH_COLUMNS, Period


def patient_kpis(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Rows in the period (not distinct patients), rows per calendar day, mean age."""
    rows = period_rows(encounters, period)
    kpis = summarize(rows, F.count(F.lit(1)).alias("total_patients"), F.avg("age").alias("avg_age"))
    return kpis.select(
        "total_patients",
        (F.col("total_patients") / F.lit(float(period.days))).alias("avg_patients_per_day"),
        "avg_age",
    )


PATIENT_KPIS_SQL = f"""
SELECT COUNT(*) AS total_patients,
       COUNT(*) / {DEFAULT_DAYS}.0 AS avg_patients_per_day,
       AVG(age) AS avg_age
FROM ({PERIOD_ROWS})
"""


def patients_per_month(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Rows per observed year and month of admission."""
    rows = period_rows(encounters, period).select(year().alias("year"), month().alias("month"))
    return count_by(rows, ["year", "month"], "patients")


PATIENTS_PER_MONTH_SQL = f"""
SELECT y AS year, m AS month, COUNT(*) AS patients
FROM ({PERIOD_ROWS}) GROUP BY y, m
"""


def patients_year_month_matrix(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Year-by-month counts; a month with no rows is null."""
    rows = period_rows(encounters, period).select(year().alias("year"), month().alias("month"))
    return pivot_counts(rows, ["year"], F.col("month"), range(1, 13), MONTH_COLUMNS, fill_zero=False)


PATIENTS_YEAR_MONTH_MATRIX_SQL = (
    "SELECT y AS year, "
    + ", ".join(f"NULLIF(COUNT(*) FILTER (WHERE m = {i + 1}), 0) AS {name}" for i, name in enumerate(MONTH_COLUMNS))
    + f" FROM ({PERIOD_ROWS}) GROUP BY y"
)


def patients_per_department(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Rows per department, largest first, then by department."""
    rows = period_rows(encounters, period).select("department")
    return sort_by(count_by(rows, ["department"], "patients"), "patients", "department")


PATIENTS_PER_DEPARTMENT_SQL = f"""
SELECT department, COUNT(*) AS patients
FROM ({PERIOD_ROWS}) WHERE department IS NOT NULL GROUP BY department
ORDER BY patients DESC, department
"""


def admission_type_trend(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Inpatient and outpatient rows per observed month, zero-filled.

    A month appears when it has a row with any non-null admission type.
    """
    rows = period_rows(encounters, period).where(F.col("admission_type").isNotNull())
    rows = rows.select(
        year().alias("year"),
        month().alias("month"),
        is_inpatient().alias("inp"),
        is_outpatient().alias("outp"),
    )
    agg = rows.groupBy("year", "month").agg(
        F.count_if("inp").alias("inpatient"), F.count_if("outp").alias("outpatient")
    )
    return agg.withColumn("month_start", month_start(F.col("year"), F.col("month")))


ADMISSION_TYPE_TREND_SQL = f"""
SELECT y AS year, m AS month,
       COUNT(*) FILTER (WHERE admission_type = 'INPATIENT') AS inpatient,
       COUNT(*) FILTER (WHERE admission_type = 'OUTPATIENT') AS outpatient,
       make_date(y, m, 1) AS month_start
FROM ({PERIOD_ROWS}) WHERE admission_type IS NOT NULL GROUP BY y, m
"""


def payer_mix(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Rows per payer with each payer's share of the listed rows."""
    rows = period_rows(encounters, period).select("payer")
    return share_of_total(count_by(rows, ["payer"], "patients"), "patients")


PAYER_MIX_SQL = f"""
SELECT payer, COUNT(*) AS patients,
       COUNT(*) / SUM(COUNT(*)) OVER () * 100 AS share_pct
FROM ({PERIOD_ROWS}) WHERE payer IS NOT NULL GROUP BY payer
"""


def payer_mix_by_year(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Rows per admission year and payer, with each payer's share of that year's listed rows.

    Shows how the payer mix shifts from year to year. The share window runs
    per year over one row per payer.
    """
    rows = period_rows(encounters, period).select(year().alias("year"), "payer")
    counts = count_by(rows, ["year", "payer"], "patients")
    return share_of_total(counts, "patients", partition_by=["year"])


PAYER_MIX_BY_YEAR_SQL = f"""
SELECT y AS year, payer, COUNT(*) AS patients,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY y) * 100 AS share_pct
FROM ({PERIOD_ROWS}) WHERE payer IS NOT NULL GROUP BY y, payer
"""


def department_month_volume(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Department by month of year, all years pooled, zero-filled."""
    rows = period_rows(encounters, period).select("department", month().alias("month"))
    return pivot_counts(rows, ["department"], F.col("month"), range(1, 13), MONTH_COLUMNS, fill_zero=True)


DEPARTMENT_MONTH_VOLUME_SQL = (
    "SELECT department, "
    + ", ".join(f"COUNT(*) FILTER (WHERE m = {i + 1}) AS {name}" for i, name in enumerate(MONTH_COLUMNS))
    + f" FROM ({PERIOD_ROWS}) WHERE department IS NOT NULL GROUP BY department"
)


def department_month_totals(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Month-of-year totals over every department of the volume table.

    Equal to ``column_totals`` of ``department_month_volume``, but computed in
    one global aggregate straight from the rows, with no per-department shuffle.
    """
    rows = period_rows(encounters, period).where(F.col("department").isNotNull()).select(month().alias("month"))
    return pivot_counts(rows, [], F.col("month"), range(1, 13), MONTH_COLUMNS, fill_zero=True)


DEPARTMENT_MONTH_TOTALS_SQL = (
    "SELECT "
    + ", ".join(f"COUNT(*) FILTER (WHERE m = {i + 1}) AS {name}" for i, name in enumerate(MONTH_COLUMNS))
    + f" FROM ({PERIOD_ROWS}) WHERE department IS NOT NULL"
)
