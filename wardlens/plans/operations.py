"""Operations: length of stay, readmissions, occupancy, cost and revenue leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.bands import band_by_ranges
from wardlens.operators.aggregate import aggregate_by, money_mean, money_total, summarize
from wardlens.operators.ranking import share_of_total, top_k
from wardlens.plans.common import charge, flag, is_inpatient, month, period_rows, year
from wardlens.plans.sql_terms import DEFAULT_DAYS, PERIOD_ROWS
from wardlens.schema import (
    COST_AGE_RANGES,
    DEFAULT_BED_CAPACITY,
    DEFAULT_PERIOD,
    DEFAULT_TOP_N,
    OCCUPANCY_BANDS,
    Period,
)


def operating_kpis(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Over all admission types: mean stay, mean readmission flag x 100, mean charge.

    The readmission flag is a count, so the rate can exceed 100.
    """
    rows = period_rows(encounters, period).select(
        "length_of_stay", flag().alias("flag"), charge().alias("charge")
    )
    return summarize(
        rows,
        F.avg("length_of_stay").alias("avg_length_of_stay"),
        (F.avg("flag") * F.lit(100.0)).alias("readmission_rate_pct"),
        money_mean("charge").alias("avg_treatment_cost"),
    )


OPERATING_KPIS_SQL = f"""
SELECT AVG(length_of_stay) AS avg_length_of_stay,
       AVG(flag) * 100 AS readmission_rate_pct,
       CAST(SUM(charge) AS DOUBLE) / NULLIF(COUNT(charge), 0) AS avg_treatment_cost
FROM ({PERIOD_ROWS})
"""


def occupancy_band(pct) -> F.Column:
    low, medium = OCCUPANCY_BANDS
    return F.when(pct < F.lit(low), "low").when(pct < F.lit(medium), "medium").when(pct.isNotNull(), "high")


def bed_occupancy(encounters: DataFrame, period: Period = DEFAULT_PERIOD, bed_capacity: int = DEFAULT_BED_CAPACITY) -> DataFrame:
    """Inpatient stay days over bed capacity times period days, as a percentage.

    A whole stay counts on its admission date and the result is not capped;
    see ``daily_inpatient_census`` for a day-by-day count of beds in use.
    """
    rows = period_rows(encounters, period).where(is_inpatient()).select("length_of_stay")
    available = int(bed_capacity) * period.days
    out = summarize(rows, F.coalesce(F.sum("length_of_stay"), F.lit(0.0)).alias("inpatient_bed_days"))
    out = out.select(
        "inpatient_bed_days",
        F.lit(available).cast("bigint").alias("available_bed_days"),
        F.try_divide(F.col("inpatient_bed_days"), F.lit(float(available))) * F.lit(100.0),
    ).toDF("inpatient_bed_days", "available_bed_days", "occupancy_pct")
    return out.withColumn("occupancy_band", occupancy_band(F.col("occupancy_pct")))


BED_OCCUPANCY_SQL = f"""
SELECT bed_days AS inpatient_bed_days, {DEFAULT_BED_CAPACITY * DEFAULT_DAYS} AS available_bed_days,
       bed_days / {DEFAULT_BED_CAPACITY * DEFAULT_DAYS}.0 * 100 AS occupancy_pct,
       CASE WHEN bed_days / {DEFAULT_BED_CAPACITY * DEFAULT_DAYS}.0 * 100 < 33 THEN 'low'
            WHEN bed_days / {DEFAULT_BED_CAPACITY * DEFAULT_DAYS}.0 * 100 < 66 THEN 'medium'
            ELSE 'high' END AS occupancy_band
FROM (SELECT COALESCE(SUM(length_of_stay), 0.0) AS bed_days
      FROM ({PERIOD_ROWS}) WHERE admission_type = 'INPATIENT')
"""


def inpatient_by_department(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Inpatients per department: rows with a patient id, and mean stay."""
    rows = period_rows(encounters, period).where(is_inpatient()).select("department", "patient_id", "length_of_stay")
    return aggregate_by(
        rows,
        ["department"],
        F.count("patient_id").alias("total_admissions"),
        F.avg("length_of_stay").alias("avg_length_of_stay"),
    )


INPATIENT_BY_DEPARTMENT_SQL = f"""
SELECT department, COUNT(patient_id) AS total_admissions, AVG(length_of_stay) AS avg_length_of_stay
FROM ({PERIOD_ROWS}) WHERE admission_type = 'INPATIENT' AND department IS NOT NULL
GROUP BY department
"""


def avg_stay_per_month(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Mean stay per observed year and month, over all admission types."""
    rows = period_rows(encounters, period).select(year().alias("year"), month().alias("month"), "length_of_stay")
    return aggregate_by(rows, ["year", "month"], F.avg("length_of_stay").alias("avg_length_of_stay"))


AVG_STAY_PER_MONTH_SQL = f"""
SELECT y AS year, m AS month, AVG(length_of_stay) AS avg_length_of_stay
FROM ({PERIOD_ROWS}) GROUP BY y, m
"""


def inpatient_days_by_payer(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Summed inpatient stay days per payer, with shares."""
    rows = period_rows(encounters, period).where(is_inpatient()).select("payer", "length_of_stay")
    agg = aggregate_by(rows, ["payer"], F.coalesce(F.sum("length_of_stay"), F.lit(0.0)).alias("inpatient_days"))
    return share_of_total(agg, "inpatient_days")


INPATIENT_DAYS_BY_PAYER_SQL = f"""
SELECT payer, days AS inpatient_days, days / NULLIF(SUM(days) OVER (), 0) * 100 AS share_pct
FROM (SELECT payer, COALESCE(SUM(length_of_stay), 0.0) AS days
      FROM ({PERIOD_ROWS}) WHERE admission_type = 'INPATIENT' AND payer IS NOT NULL GROUP BY payer)
"""


def avg_cost_by_age_group(encounters: DataFrame, period: Period = DEFAULT_PERIOD, ranges=COST_AGE_RANGES) -> DataFrame:
    """Mean charge for closed age ranges; ages in no range are dropped."""
    rows = period_rows(encounters, period).select(
        band_by_ranges(F.col("age"), ranges).alias("age_group"), charge().alias("charge")
    )
    return aggregate_by(rows, ["age_group"], money_mean("charge").alias("avg_treatment_cost"))


AVG_COST_BY_AGE_GROUP_SQL = f"""
SELECT age_group, CAST(SUM(charge) AS DOUBLE) / NULLIF(COUNT(charge), 0) AS avg_treatment_cost
FROM (SELECT CASE WHEN age BETWEEN 1 AND 17 THEN '1-17'
                  WHEN age BETWEEN 18 AND 64 THEN '18-64'
                  WHEN age BETWEEN 65 AND 90 THEN '65-90' END AS age_group, charge
      FROM ({PERIOD_ROWS}))
WHERE age_group IS NOT NULL GROUP BY age_group
"""


def department_revenue_totals(encounters: DataFrame, period: Period) -> DataFrame:
    """Exact revenue per non-null department, as a double."""
    rows = period_rows(encounters, period).select("department", charge().alias("charge"))
    return aggregate_by(rows, ["department"], money_total("charge").alias("revenue"))


def top_departments_by_revenue(encounters: DataFrame, period: Period = DEFAULT_PERIOD, k: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``k`` departments with the largest total charges; ties to the smaller name."""
    return top_k(department_revenue_totals(encounters, period), "revenue", "department", k)


TOP_DEPARTMENTS_BY_REVENUE_SQL = f"""
SELECT department, CAST(COALESCE(SUM(charge), 0) AS DOUBLE) AS revenue
FROM ({PERIOD_ROWS}) WHERE department IS NOT NULL GROUP BY department
ORDER BY COALESCE(SUM(charge), 0) DESC, department LIMIT {DEFAULT_TOP_N}
"""

