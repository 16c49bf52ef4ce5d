"""Beds against patients: when a department had more inpatients than beds in its open wards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.cleaning import strip_outer_space
from wardlens.plans.analysis import stay_deltas
from wardlens.schema import DEFAULT_PERIOD, Period


def by_department_name(df: DataFrame) -> DataFrame:
    """The rows with a department, its name without outer spaces and in capitals."""
    return df.withColumn("department", F.upper(strip_outer_space("department"))).where("department is not null")


def bed_deltas(wards: DataFrame, period: Period) -> DataFrame:
    """Beds gained and lost per department and day: +beds when a ward opens, -beds when it closes.

    Every department with a ward has a row on the first day of the period,
    also when none of its wards is open.
    """
    start, after = F.lit(period.start), F.lit(period.end + dt.timedelta(days=1))
    opened = F.greatest(F.coalesce("opened_on", start), start)
    closed = F.least(F.coalesce("closed_on", after), after)
    beds = F.when(opened < closed, F.coalesce("beds", F.lit(0))).otherwise(0)
    changes = F.array(
        F.struct(start.alias("day"), F.lit(0).alias("beds")),
        F.struct(F.least(opened, after).alias("day"), beds.alias("beds")),
        F.struct(F.greatest(closed, start).alias("day"), (-beds).alias("beds")),
    )
    return wards.select("department", F.inline(changes)).groupBy("department", "day").agg(F.sum("beds").alias("beds"))


def department_levels(encounters: DataFrame, wards: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Patients and beds of each department with a ward, as stretches of days on which neither changes.

    Returns ``department``, ``first_day``, ``days``, ``patients``, ``beds``.
    Both are running sums over the days on which something changes, so the
    window sees a few rows per department and never a stay or a calendar.
    """
    period.require_ordered()
    beds = bed_deltas(by_department_name(wards), period).withColumn("patients", F.lit(0).cast("bigint"))
    stays = stay_deltas(by_department_name(encounters), period, ["department"])
    stays = stays.join(beds.select("department").distinct(), "department", "left_semi")
    patients = stays.select("department", "day", F.lit(0).cast("bigint").alias("beds"), F.col("delta").alias("patients"))
    changes = beds.unionByName(patients).groupBy("department", "day").agg(F.sum("beds").alias("beds"), F.sum("patients").alias("patients"))
    order = Window.partitionBy("department").orderBy("day")
    after = F.lit(period.end + dt.timedelta(days=1))
    return (
        changes.select(
            "department",
            F.col("day").alias("first_day"),
            F.datediff(F.lead("day", 1).over(order), "day").alias("days"),
            F.sum("patients").over(order).alias("patients"),
            F.sum("beds").over(order).alias("beds"),
        )
        .withColumn("days", F.coalesce("days", F.datediff(after, "first_day")))
        .where("days > 0")
    )


def department_bed_shortages(encounters: DataFrame, wards: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every unbroken run of days on which a department has more inpatients than beds in its open wards.

    A ward counts from ``opened_on`` until the day before ``closed_on``;
    unknown dates mean always open and still open, unknown beds count as none.
    ``missing_bed_days`` adds up the patients without a bed over the run.
    """
    order = Window.partitionBy("department").orderBy("first_day")
    short = F.col("patients") > F.col("beds")
    levels = department_levels(encounters, wards, period).withColumn("short", short)
    runs = levels.withColumn("run", F.sum(F.when(F.col("short"), 0).otherwise(1)).over(order)).where("short")
    return (
        runs.groupBy("department", "run")
        .agg(
            F.min("first_day").alias("first_day"),
            F.sum("days").cast("int").alias("days"),
            F.max("patients").alias("peak_patients"),
            F.sum((F.col("patients") - F.col("beds")) * F.col("days")).alias("missing_bed_days"),
        )
        .select(
            "department", "first_day", F.date_add("first_day", F.col("days") - 1).alias("last_day"), "days", "peak_patients", "missing_bed_days"
        )
    )


DEPARTMENT_BED_SHORTAGES_SQL = """
WITH space AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS chars),
beds AS (SELECT upper(trim(department, chars)) AS department, COALESCE(beds, 0) AS beds,
                COALESCE(opened_on, DATE '1900-01-01') AS opened_on, COALESCE(closed_on, DATE '2999-01-01') AS closed_on
         FROM wards, space WHERE department IS NOT NULL),
stays AS (SELECT upper(trim(department, chars)) AS department, CAST(admission_ts AS DATE) AS a, length_of_stay AS los
          FROM encounters, space WHERE admission_type = 'INPATIENT' AND admission_ts IS NOT NULL AND length_of_stay > 0),
days AS (SELECT department, CAST(d AS DATE) AS day FROM (SELECT DISTINCT department FROM beds),
         range(TIMESTAMP '2017-01-01', TIMESTAMP '2021-01-01', INTERVAL 1 DAY) t(d)),
present AS (SELECT d.department, d.day, COUNT(s.a) AS patients
            FROM days d LEFT JOIN stays s ON s.department = d.department AND s.a <= d.day AND (d.day - s.a) < s.los GROUP BY ALL),
available AS (SELECT d.department, d.day, COALESCE(SUM(b.beds), 0) AS beds
              FROM days d LEFT JOIN beds b ON b.department = d.department AND b.opened_on <= d.day AND d.day < b.closed_on GROUP BY ALL),
short AS (SELECT department, day, patients, beds, day - CAST(ROW_NUMBER() OVER (PARTITION BY department ORDER BY day) AS INTEGER) AS run
          FROM present JOIN available USING (department, day) WHERE patients > beds)
SELECT department, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS days, MAX(patients) AS peak_patients,
       SUM(patients - beds) AS missing_bed_days
FROM short GROUP BY department, run
"""
