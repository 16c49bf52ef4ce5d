"""Dashboard requests: validating them, and answering many requests in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.filters import validate_period as check_period
from wardlens.operators.periods import block_sums, period_blocks, slot_sums, totals_per_period
from wardlens.plans.common import answer, charge, is_inpatient
from wardlens.plans.operations import occupancy_band
from wardlens.plans.sql_terms import ANSWER, CHARGE
from wardlens.schema import (
    DEFAULT_BED_CAPACITY,
    DEFAULT_PERIOD,
    DEFAULT_TARGET_PCT,
    DEFAULT_TOP_N,
    MONEY_TYPE,
    SECTIONS,
    Period,
)


def admission_midnights(encounters: DataFrame) -> DataFrame:
    """The distinct days on which some admission is recorded at exactly midnight."""
    ts = F.col("admission_ts")
    return encounters.where(ts == F.to_date(ts).cast("timestamp_ntz")).select(F.to_date(ts).alias("day")).distinct()


def validate_report_requests(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per request: known section, ordered dates, both bounds present as admissions.

    The encounter side is reduced to its distinct midnight admission days (one
    row per calendar day) before it meets the requests.
    """
    days = admission_midnights(encounters)
    starts = days.select(F.col("day").alias("start_date"), F.lit(True).alias("start_found"))
    ends = days.select(F.col("day").alias("end_date"), F.lit(True).alias("end_found"))
    checked = requests.join(starts, "start_date", "left").join(ends, "end_date", "left")
    ordered = F.coalesce(F.col("start_date") <= F.col("end_date"), F.lit(False))
    known = F.coalesce(F.col("section").isin(SECTIONS), F.lit(False))
    out = checked.select(
        "request_id",
        known.alias("section_known"),
        ordered.alias("ordered"),
        F.coalesce(F.col("start_found"), F.lit(False)).alias("start_found"),
        F.coalesce(F.col("end_found"), F.lit(False)).alias("end_found"),
    )
    return out.withColumn(
        "is_valid", F.col("section_known") & F.col("ordered") & F.col("start_found") & F.col("end_found")
    )


VALIDATE_REPORT_REQUESTS_SQL = """
WITH days AS (SELECT DISTINCT CAST(admission_ts AS DATE) AS day FROM encounters
              WHERE admission_ts = CAST(CAST(admission_ts AS DATE) AS TIMESTAMP))
SELECT request_id, section_known, ordered, start_found, end_found,
       section_known AND ordered AND start_found AND end_found AS is_valid
FROM (SELECT request_id,
             COALESCE(section IN ('Patients Trend', 'Operating Performance', 'Patient Satisfaction',
                                  'Financial Performance'), false) AS section_known,
             COALESCE(start_date <= end_date, false) AS ordered,
             start_date IN (SELECT day FROM days) IS TRUE AS start_found,
             end_date IN (SELECT day FROM days) IS TRUE AS end_found
      FROM report_requests)
"""


def _request_totals(requests: DataFrame, sums: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """The sums of each request's period, per request and keys."""
    return totals_per_period(block_sums(sums, keys, names), period_blocks(requests), ["request_id"], keys, names)


def _valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with both dates and the start not after the end."""
    return requests.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    )


def request_patient_kpis(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Headline volume figures for every request's own period."""
    sums = slot_sums(
        encounters.select("admission_ts", "age"),
        [],
        {"rows": F.lit(1).cast("bigint"), "age_sum": F.col("age"), "age_count": F.col("age").isNotNull().cast("bigint")},
    )
    totals = _request_totals(requests, sums, [], ["rows", "age_sum", "age_count"])
    valid = _valid_requests(requests).select("request_id", "start_date", "end_date")
    out = valid.join(totals, "request_id", "left")
    total = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    n_days = F.datediff(F.col("end_date"), F.col("start_date")) + 1
    return out.select(
        "request_id",
        total.alias("total_patients"),
        (total / n_days).alias("avg_patients_per_day"),
        F.try_divide(F.col("age_sum"), F.col("age_count")).alias("avg_age"),
    )


_VALID_REQUESTS = "SELECT * FROM report_requests WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date"
_REQUEST_ROWS = """(SELECT r.request_id, e.* FROM ({valid}) r JOIN encounters e
    ON e.admission_ts BETWEEN CAST(r.start_date AS TIMESTAMP) AND CAST(r.end_date AS TIMESTAMP))""".format(
    valid=_VALID_REQUESTS
)

REQUEST_PATIENT_KPIS_SQL = f"""
SELECT r.request_id, COALESCE(k.n, 0) AS total_patients,
       COALESCE(k.n, 0) / CAST(r.end_date - r.start_date + 1 AS DOUBLE) AS avg_patients_per_day,
       k.avg_age
FROM ({_VALID_REQUESTS}) r
LEFT JOIN (SELECT request_id, COUNT(*) AS n, AVG(age) AS avg_age FROM {_REQUEST_ROWS} GROUP BY request_id) k
  USING (request_id)
"""


def request_bed_occupancy(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Bed occupancy for every request's own period and bed capacity."""
    inpatient = encounters.where(is_inpatient()).select("admission_ts", "length_of_stay")
    sums = slot_sums(inpatient, [], {"bed_days": F.col("length_of_stay")})
    totals = _request_totals(requests, sums, [], ["bed_days"])
    valid = _valid_requests(requests).select("request_id", "start_date", "end_date", "bed_capacity")
    out = valid.join(totals, "request_id", "left")
    capacity = F.coalesce(F.col("bed_capacity"), F.lit(DEFAULT_BED_CAPACITY)).cast("int")
    available = (capacity.cast("bigint") * (F.datediff(F.col("end_date"), F.col("start_date")) + 1)).cast("bigint")
    bed_days = F.coalesce(F.col("bed_days"), F.lit(0.0))
    pct = F.try_divide(bed_days, available.cast("double")) * F.lit(100.0)
    return out.select(
        "request_id",
        capacity.alias("bed_capacity"),
        bed_days.alias("inpatient_bed_days"),
        available.alias("available_bed_days"),
        pct.alias("occupancy_pct"),
    ).withColumn("occupancy_band", occupancy_band(F.col("occupancy_pct")))


REQUEST_BED_OCCUPANCY_SQL = f"""
SELECT request_id, cap AS bed_capacity, bed_days AS inpatient_bed_days, avail AS available_bed_days,
       bed_days / avail * 100 AS occupancy_pct,
       CASE WHEN bed_days / avail * 100 < 33 THEN 'low' WHEN bed_days / avail * 100 < 66 THEN 'medium'
            ELSE 'high' END AS occupancy_band
FROM (SELECT r.request_id, CAST(COALESCE(r.bed_capacity, 150) AS INTEGER) AS cap,
             CAST(COALESCE(r.bed_capacity, 150) AS BIGINT) * (r.end_date - r.start_date + 1) AS avail,
             COALESCE(k.bed_days, 0.0) AS bed_days
      FROM ({_VALID_REQUESTS}) r
      LEFT JOIN (SELECT request_id, SUM(length_of_stay) AS bed_days FROM {_REQUEST_ROWS}
                 WHERE admission_type = 'INPATIENT' GROUP BY request_id) k USING (request_id))
"""


def request_department_revenue(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Exact revenue per request and department with rows in the request's period."""
    rows = encounters.where(F.col("department").isNotNull()).select(
        "admission_ts", "department", charge().alias("charge")
    )
    sums = slot_sums(rows, ["department"], {"rows": F.lit(1).cast("bigint"), "revenue": F.col("charge")})
    totals = _request_totals(requests, sums, ["department"], ["rows", "revenue"])
    return totals.where(F.col("rows") > 0).select(
        "request_id", "department", F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY_TYPE)).alias("revenue")
    )


def request_top_departments(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """The top departments by revenue for every request's own period and ``top_n``."""
    revenue = request_department_revenue(requests, encounters)
    limits = requests.select("request_id", F.coalesce(F.col("top_n"), F.lit(DEFAULT_TOP_N)).alias("n"))
    w = Window.partitionBy("request_id").orderBy(F.desc("revenue"), F.asc("department"))
    ranked = revenue.withColumn("revenue_rank", F.row_number().over(w)).join(limits, "request_id")
    return ranked.where(F.col("revenue_rank") <= F.col("n")).select(
        "request_id", "department", F.col("revenue").cast("double").alias("revenue"), "revenue_rank"
    )


REQUEST_TOP_DEPARTMENTS_SQL = f"""
SELECT request_id, department, CAST(rev AS DOUBLE) AS revenue, CAST(rk AS INTEGER) AS revenue_rank
FROM (SELECT request_id, department, rev, n,
             row_number() OVER (PARTITION BY request_id ORDER BY rev DESC, department) AS rk
      FROM (SELECT request_id, department, COALESCE(SUM({CHARGE}), 0) AS rev FROM {_REQUEST_ROWS}
            WHERE department IS NOT NULL GROUP BY ALL)
      JOIN (SELECT request_id, COALESCE(top_n, 10) AS n FROM report_requests) USING (request_id))
WHERE rk <= n
"""


def request_satisfaction_by_department(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Lenient satisfaction per department for every request's period and target."""
    rows = encounters.where(F.col("department").isNotNull()).select("admission_ts", "department", answer().alias("answer"))
    sums = slot_sums(
        rows,
        ["department"],
        {"rows": F.lit(1).cast("bigint"), "yes": (F.col("answer") == F.lit("yes")).cast("bigint")},
    )
    totals = _request_totals(requests, sums, ["department"], ["rows", "yes"])
    targets = requests.select(
        "request_id", F.coalesce(F.col("target_pct"), F.lit(DEFAULT_TARGET_PCT)).cast("double").alias("target_pct")
    )
    rate = F.try_divide(F.coalesce(F.col("yes"), F.lit(0)), F.col("rows")) * F.lit(100.0)
    out = totals.where(F.col("rows") > 0).join(targets, "request_id")
    return out.select(
        "request_id",
        "department",
        rate.alias("satisfaction_rate_pct"),
        "target_pct",
        (rate >= F.col("target_pct")).alias("meets_target"),
    )


REQUEST_SATISFACTION_BY_DEPARTMENT_SQL = f"""
SELECT request_id, department, rate AS satisfaction_rate_pct, t AS target_pct, rate >= t AS meets_target
FROM (SELECT request_id, department,
             CAST(COUNT(*) FILTER (WHERE {ANSWER} = 'yes') AS DOUBLE) / COUNT(*) * 100 AS rate
      FROM {_REQUEST_ROWS} WHERE department IS NOT NULL GROUP BY ALL)
JOIN (SELECT request_id, CAST(COALESCE(target_pct, 85) AS DOUBLE) AS t FROM report_requests) USING (request_id)
"""


def validate_period(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One row: is the period ordered, and do both bounds occur as midnight admissions?"""
    return check_period(encounters, period)


VALIDATE_PERIOD_SQL = """
SELECT DATE '2017-01-01' <= DATE '2020-12-31' AS ordered,
       COUNT(*) FILTER (WHERE admission_ts = TIMESTAMP '2017-01-01 00:00:00') > 0 AS start_found,
       COUNT(*) FILTER (WHERE admission_ts = TIMESTAMP '2020-12-31 00:00:00') > 0 AS end_found,
       DATE '2017-01-01' <= DATE '2020-12-31'
         AND COUNT(*) FILTER (WHERE admission_ts = TIMESTAMP '2017-01-01 00:00:00') > 0
         AND COUNT(*) FILTER (WHERE admission_ts = TIMESTAMP '2020-12-31 00:00:00') > 0 AS is_valid
FROM encounters
"""
