"""Headline figures as the dashboard's display text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.formatting import format_fixed, format_money, format_percent_short
from wardlens.operators.aggregate import money_mean, money_total, rate, ratio
from wardlens.plans.common import charge, flag, is_inpatient, is_outpatient, period_rows
from wardlens.plans.satisfaction import top_satisfaction_department
from wardlens.plans.sql_terms import DEFAULT_DAYS, PERIOD_ROWS
from wardlens.schema import DEFAULT_PERIOD, Period


def headline_figures(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every whole-period figure of the four dashboard sections, from one scan.

    The same numbers as ``patient_kpis``, ``operating_kpis``,
    ``satisfaction_kpis`` and ``financial_kpis``, computed together so the
    table is read once.
    """
    rows = period_rows(encounters, period).select(
        "age",
        "length_of_stay",
        flag().alias("flag"),
        charge().alias("charge"),
        "satisfaction",
        "waiting_minutes",
        is_inpatient().alias("inp"),
        is_outpatient().alias("outp"),
    )
    figures = rows.agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.avg("age").alias("avg_age"),
        F.avg("length_of_stay").alias("avg_length_of_stay"),
        (F.avg("flag") * F.lit(100.0)).alias("readmission_rate_pct"),
        money_mean("charge").alias("avg_treatment_cost"),
        rate(F.col("satisfaction") == F.lit("Yes"), F.count("satisfaction")).alias("satisfaction_rate_pct"),
        F.avg("waiting_minutes").alias("avg_waiting_minutes"),
        money_total("charge").alias("revenue"),
        money_total(F.when(F.col("inp"), F.col("charge"))).alias("inpatient_revenue"),
        F.sum(F.when(F.col("inp"), F.col("length_of_stay"))).alias("inpatient_days"),
        money_total(F.when(F.col("outp"), F.col("charge"))).alias("outpatient_revenue"),
        F.count_if("outp").alias("outpatient_visits"),
    )
    return figures.select(
        "total_patients",
        (F.col("total_patients") / F.lit(float(period.days))).alias("avg_patients_per_day"),
        "avg_age",
        "avg_length_of_stay",
        "readmission_rate_pct",
        "avg_treatment_cost",
        "satisfaction_rate_pct",
        "avg_waiting_minutes",
        (F.col("revenue") / F.lit(1e9)).alias("total_revenue_billions"),
        ratio(F.col("inpatient_revenue"), F.col("inpatient_days")).alias("revenue_per_inpatient_day"),
        ratio(F.col("outpatient_revenue"), F.col("outpatient_visits")).alias("revenue_per_outpatient_visit"),
    )


HEADLINE_FIGURES_SQL = f"""
SELECT COUNT(*) AS total_patients, COUNT(*) / {DEFAULT_DAYS}.0 AS avg_patients_per_day, AVG(age) AS avg_age,
       AVG(length_of_stay) AS avg_length_of_stay, AVG(flag) * 100 AS readmission_rate_pct,
       CAST(SUM(charge) AS DOUBLE) / NULLIF(COUNT(charge), 0) AS avg_treatment_cost,
       CAST(COUNT(*) FILTER (WHERE satisfaction = 'Yes') AS DOUBLE) / NULLIF(COUNT(satisfaction), 0) * 100
         AS satisfaction_rate_pct,
       AVG(waiting_minutes) AS avg_waiting_minutes,
       CAST(COALESCE(SUM(charge), 0) AS DOUBLE) / 1e9 AS total_revenue_billions,
       CAST(COALESCE(SUM(charge) FILTER (WHERE admission_type = 'INPATIENT'), 0) AS DOUBLE)
         / NULLIF(SUM(length_of_stay) FILTER (WHERE admission_type = 'INPATIENT'), 0) AS revenue_per_inpatient_day,
       CAST(COALESCE(SUM(charge) FILTER (WHERE admission_type = 'OUTPATIENT'), 0) AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE admission_type = 'OUTPATIENT'), 0) AS revenue_per_outpatient_visit
FROM ({PERIOD_ROWS})
"""


def _percent(c: Column) -> Column:
    return F.concat(format_fixed(c, 2), F.lit("%"))


#: How each metric tile shows its figure. A missing figure gives a null text.
TILE_TEXT: dict[str, Callable[[Column], Column]] = {
    "total_patients": lambda c: F.format_number(c, 0),
    "avg_patients_per_day": lambda c: format_fixed(c, 1),
    "avg_age": lambda c: format_fixed(c, 1),
    "avg_length_of_stay": lambda c: F.concat(format_fixed(c, 1), F.lit(" days")),
    "readmission_rate": lambda c: F.concat(format_percent_short(c), F.lit("%")),
    "avg_treatment_cost": format_money,
    "bed_occupancy": lambda c: F.concat(format_percent_short(c), F.lit("%")),
    "satisfaction_rate": _percent,
    "avg_waiting_time": lambda c: F.concat(format_fixed(c, 1), F.lit(" min")),
    "total_revenue": lambda c: format_money(c, "B"),
    "revenue_per_inpatient_day": format_money,
    "revenue_per_outpatient_visit": format_money,
    "top_department": lambda c: c,
    "top_department_rate": _percent,
}


def _tiles(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    shown = [F.struct(F.lit(tile).alias("tile"), TILE_TEXT[tile](F.col(c)).alias("value_text")) for tile, c in columns.items()]
    return df.select(F.inline(F.array(*shown)))


def kpi_tiles_text(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The dashboard's 13 metric tiles as text, formatted as the dashboard shows them.

    Rounding works on the exact binary value of each double, ties to even, so
    2.675 shows as 2.67. A missing figure gives a null text.
    """
    figures = _tiles(
        headline_figures(encounters, period),
        {
            "total_patients": "total_patients",
            "avg_patients_per_day": "avg_patients_per_day",
            "avg_age": "avg_age",
            "avg_length_of_stay": "avg_length_of_stay",
            "readmission_rate": "readmission_rate_pct",
            "avg_treatment_cost": "avg_treatment_cost",
            "satisfaction_rate": "satisfaction_rate_pct",
            "avg_waiting_time": "avg_waiting_minutes",
            "total_revenue": "total_revenue_billions",
            "revenue_per_inpatient_day": "revenue_per_inpatient_day",
            "revenue_per_outpatient_visit": "revenue_per_outpatient_visit",
        },
    )
    # A global aggregate over the (zero- or one-row) winner always yields one row.
    best = top_satisfaction_department(encounters, period).agg(
        F.max("department").alias("department"), F.max("satisfaction_rate_pct").alias("rate")
    )
    return figures.unionByName(_tiles(best, {"top_department": "department", "top_department_rate": "rate"}))


def _money_sql(expr: str, suffix: str = "") -> str:
    return f"'$' || format('{{:,.2f}}', {expr}) || '{suffix}'"


def _short_pct_sql(expr: str) -> str:
    return f"regexp_replace(regexp_replace(printf('%.2f', {expr}), '0+$', ''), '\\.$', '.0') || '%'"


KPI_TILES_TEXT_SQL = f"""
WITH r AS ({PERIOD_ROWS}),
f AS (SELECT COUNT(*) AS n, COUNT(*) / {DEFAULT_DAYS}.0 AS per_day, AVG(age) AS age, AVG(length_of_stay) AS los,
             AVG(flag) * 100 AS readm, CAST(SUM(charge) AS DOUBLE) / NULLIF(COUNT(charge), 0) AS cost,
             CAST(COUNT(*) FILTER (WHERE satisfaction = 'Yes') AS DOUBLE) / NULLIF(COUNT(satisfaction), 0) * 100 AS sat,
             AVG(waiting_minutes) AS wait,
             CAST(COALESCE(SUM(charge), 0) AS DOUBLE) / 1e9 AS rev_b,
             CAST(COALESCE(SUM(charge) FILTER (WHERE admission_type = 'INPATIENT'), 0) AS DOUBLE)
               / NULLIF(SUM(length_of_stay) FILTER (WHERE admission_type = 'INPATIENT'), 0) AS rev_day,
             CAST(COALESCE(SUM(charge) FILTER (WHERE admission_type = 'OUTPATIENT'), 0) AS DOUBLE)
               / NULLIF(COUNT(*) FILTER (WHERE admission_type = 'OUTPATIENT'), 0) AS rev_visit
      FROM r),
d AS (SELECT department, CAST(COUNT(*) FILTER (WHERE satisfaction = 'Yes') AS DOUBLE)
                           / NULLIF(COUNT(satisfaction), 0) * 100 AS rate
      FROM r WHERE department IS NOT NULL GROUP BY department),
best AS (SELECT MAX(department) AS department, MAX(rate) AS rate
         FROM (SELECT * FROM d WHERE rate IS NOT NULL ORDER BY rate DESC, department LIMIT 1))
SELECT 'total_patients' AS tile, format('{{:,}}', n) AS value_text FROM f
UNION ALL SELECT 'avg_patients_per_day', printf('%.1f', per_day) FROM f
UNION ALL SELECT 'avg_age', printf('%.1f', age) FROM f
UNION ALL SELECT 'avg_length_of_stay', printf('%.1f', los) || ' days' FROM f
UNION ALL SELECT 'readmission_rate', {_short_pct_sql('readm')} FROM f
UNION ALL SELECT 'avg_treatment_cost', {_money_sql('cost')} FROM f
UNION ALL SELECT 'satisfaction_rate', printf('%.2f', sat) || '%' FROM f
UNION ALL SELECT 'avg_waiting_time', printf('%.1f', wait) || ' min' FROM f
UNION ALL SELECT 'total_revenue', {_money_sql('rev_b', 'B')} FROM f
UNION ALL SELECT 'revenue_per_inpatient_day', {_money_sql('rev_day')} FROM f
UNION ALL SELECT 'revenue_per_outpatient_visit', {_money_sql('rev_visit')} FROM f
UNION ALL SELECT 'top_department', department FROM best
UNION ALL SELECT 'top_department_rate', printf('%.2f', rate) || '%' FROM best
"""
