"""Finance: revenue totals, ratios and breakdowns. Money is summed exactly in cents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.bands import band_position
from wardlens.functions.calendar import year_month
from wardlens.operators.aggregate import aggregate_by, money_total, ratio, summarize
from wardlens.operators.ranking import flag_top_n, share_of_total
from wardlens.plans.common import charge, is_inpatient, is_outpatient, month, period_rows, year
from wardlens.plans.operations import department_revenue_totals
from wardlens.plans.sql_terms import PERIOD_ROWS
from wardlens.schema import DEFAULT_PERIOD, DEFAULT_TOP_N, REVENUE_AGE_EDGES, REVENUE_AGE_LABELS, Period


def financial_kpis(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Total charges in billions, revenue per inpatient day and per outpatient visit.

    Revenue per outpatient visit counts visits without a charge in its divisor.
    All three figures come from one pass with conditional sums.
    """
    rows = period_rows(encounters, period).select(
        charge().alias("charge"), "length_of_stay", is_inpatient().alias("inp"), is_outpatient().alias("outp")
    )
    inp_charge = F.when(F.col("inp"), F.col("charge"))
    outp_charge = F.when(F.col("outp"), F.col("charge"))
    totals = summarize(
        rows,
        money_total("charge").alias("revenue"),
        money_total(inp_charge).alias("inpatient_revenue"),
        F.sum(F.when(F.col("inp"), F.col("length_of_stay"))).alias("inpatient_days"),
        money_total(outp_charge).alias("outpatient_revenue"),
        F.count_if("outp").alias("outpatient_visits"),
    )
    return totals.select(
        (F.col("revenue") / F.lit(1e9)).alias("total_revenue_billions"),
        ratio(F.col("inpatient_revenue"), F.col("inpatient_days")).alias("revenue_per_inpatient_day"),
        ratio(F.col("outpatient_revenue"), F.col("outpatient_visits")).alias("revenue_per_outpatient_visit"),
    )


FINANCIAL_KPIS_SQL = f"""
SELECT CAST(COALESCE(SUM(charge), 0) AS DOUBLE) / 1e9 AS total_revenue_billions,
       CAST(COALESCE(SUM(charge) FILTER (WHERE admission_type = 'INPATIENT'), 0) AS DOUBLE)
         / NULLIF(SUM(length_of_stay) FILTER (WHERE admission_type = 'INPATIENT'), 0) AS revenue_per_inpatient_day,
       CAST(COALESCE(SUM(charge) FILTER (WHERE admission_type = 'OUTPATIENT'), 0) AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE admission_type = 'OUTPATIENT'), 0) AS revenue_per_outpatient_visit
FROM ({PERIOD_ROWS})
"""


def department_revenue(encounters: DataFrame, period: Period = DEFAULT_PERIOD, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Revenue of every department, ranked, with the first ``top_n`` marked."""
    ranked = flag_top_n(department_revenue_totals(encounters, period), "revenue", "department", top_n, "revenue_rank")
    return ranked.select("department", "revenue", "revenue_rank", "is_top")


DEPARTMENT_REVENUE_SQL = f"""
SELECT department, CAST(rev AS DOUBLE) AS revenue,
       CAST(row_number() OVER (ORDER BY rev DESC, department) AS INTEGER) AS revenue_rank,
       row_number() OVER (ORDER BY rev DESC, department) <= 10 AS is_top
FROM (SELECT department, COALESCE(SUM(charge), 0) AS rev
      FROM ({PERIOD_ROWS}) WHERE department IS NOT NULL GROUP BY department)
"""


def _revenue_share_by(encounters: DataFrame, period: Period, key: str) -> DataFrame:
    rows = period_rows(encounters, period).select(key, charge().alias("charge"))
    return share_of_total(aggregate_by(rows, [key], money_total("charge").alias("revenue")), "revenue")


def revenue_by_admission_type(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Revenue per admission type value that occurs, with shares."""
    return _revenue_share_by(encounters, period, "admission_type")


def _share_sql(key: str) -> str:
    return f"""
SELECT {key}, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) / NULLIF(SUM(CAST(rev AS DOUBLE)) OVER (), 0) * 100 AS share_pct
FROM (SELECT {key}, COALESCE(SUM(charge), 0) AS rev
      FROM ({PERIOD_ROWS}) WHERE {key} IS NOT NULL GROUP BY {key})
"""


REVENUE_BY_ADMISSION_TYPE_SQL = _share_sql("admission_type")


def revenue_by_month(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Revenue per observed ``yyyy-MM`` of admission."""
    rows = period_rows(encounters, period).select(year().alias("year"), month().alias("month"), charge().alias("charge"))
    agg = aggregate_by(rows, ["year", "month"], money_total("charge").alias("revenue"))
    return agg.select(year_month(F.col("year"), F.col("month")).alias("year_month"), "revenue")


REVENUE_BY_MONTH_SQL = f"""
SELECT strftime(make_date(y, m, 1), '%Y-%m') AS year_month, CAST(COALESCE(SUM(charge), 0) AS DOUBLE) AS revenue
FROM ({PERIOD_ROWS}) GROUP BY y, m
"""


def revenue_by_payer(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Revenue per payer, with shares."""
    return _revenue_share_by(encounters, period, "payer")


REVENUE_BY_PAYER_SQL = _share_sql("payer")


def revenue_by_age_group(
    encounters: DataFrame, period: Period = DEFAULT_PERIOD, edges=REVENUE_AGE_EDGES, labels=REVENUE_AGE_LABELS
) -> DataFrame:
    """Revenue for right-closed age bands; every band is returned, 0 when empty.

    One global aggregate of per-band conditional sums, turned into one row per
    band, so empty bands need no join.
    """
    rows = period_rows(encounters, period).select(band_position(F.col("age"), edges).alias("band"), charge().alias("charge"))
    names = [f"band_{i}" for i in range(1, len(labels) + 1)]
    sums = summarize(
        rows, *[money_total(F.when(F.col("band") == F.lit(i), F.col("charge"))).alias(n) for i, n in enumerate(names, 1)]
    )
    return sums.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("position"), F.lit(label).alias("age_group"), F.col(n).alias("revenue"))
                    for i, (label, n) in enumerate(zip(labels, names), 1)
                ]
            )
        )
    )


REVENUE_BY_AGE_GROUP_SQL = f"""
WITH bands(position, age_group, lo, hi) AS (VALUES (1, '0-18', 0, 18), (2, '19-35', 18, 35), (3, '36-50', 35, 50),
                                                   (4, '51-65', 50, 65), (5, '66-80', 65, 80), (6, '81-100', 80, 100)),
rows AS ({PERIOD_ROWS})
SELECT b.position, b.age_group,
       CAST(COALESCE((SELECT SUM(charge) FROM rows r WHERE r.age > b.lo AND r.age <= b.hi), 0) AS DOUBLE) AS revenue
FROM bands b
"""
