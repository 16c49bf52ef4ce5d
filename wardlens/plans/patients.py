"""Per-patient histories: lifetime summaries, 30-day readmissions and care episodes.

Patient ids are skewed: a single placeholder id for unregistered walk-ins can
hold a tenth of all rows. None of these plans puts a patient's raw rows into
one task. Grouped aggregates combine map-side; the sequence-based plans first
collapse each patient's rows to one row per admission day, so the per-patient
window sees at most one row per calendar day however many rows the id holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.cleaning import strip_outer_space
from wardlens.operators.aggregate import aggregate_by, money_total
from wardlens.plans.common import charge, dealt, is_inpatient
from wardlens.plans.sql_terms import CHARGE
from wardlens.schema import PLACEHOLDER_PATIENT

# Gap that separates care episodes and the readmission horizon: 30 days.
HORIZON_DAYS = 30
DAY_MICROS = 86_400_000_000


def patient_visit_summary(encounters: DataFrame) -> DataFrame:
    """Lifetime visits, first and last admission, inpatient days and charges per patient id."""
    rows = encounters.select(
        "patient_id", "admission_ts", is_inpatient().alias("inp"), "length_of_stay", charge().alias("charge")
    )
    return aggregate_by(
        rows,
        ["patient_id"],
        F.count(F.lit(1)).alias("visits"),
        F.min("admission_ts").alias("first_admission_ts"),
        F.max("admission_ts").alias("last_admission_ts"),
        F.coalesce(F.sum(F.when(F.col("inp"), F.col("length_of_stay"))), F.lit(0.0)).alias("inpatient_days"),
        money_total("charge").alias("total_charges"),
    )


PATIENT_VISIT_SUMMARY_SQL = f"""
SELECT patient_id, COUNT(*) AS visits, MIN(admission_ts) AS first_admission_ts, MAX(admission_ts) AS last_admission_ts,
       COALESCE(SUM(length_of_stay) FILTER (WHERE admission_type = 'INPATIENT'), 0.0) AS inpatient_days,
       CAST(COALESCE(SUM({CHARGE}), 0) AS DOUBLE) AS total_charges
FROM encounters WHERE patient_id IS NOT NULL GROUP BY patient_id
"""


def repeat_admission_within_30_days(encounters: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Share of inpatient stays followed by another inpatient admission within 30 days of discharge.

    The outcome of a stay depends only on (patient, discharge time), so equal
    stays are counted once with a multiplicity. The next admission after a
    discharge at time d is either a later admission on d's own day or the
    first admission on the next later day with one. Both are per-(patient,
    day) facts: the day's last admission, and - through a window over the
    patient's days - the first admission of the following admission day. The
    window sees one row per day on which the patient was admitted or
    discharged, never the patient's raw rows, and no stays are paired.
    """
    inpatient = encounters.where(is_inpatient() & F.col("patient_id").isNotNull())
    admission_days = (
        inpatient.where(F.col("admission_ts").isNotNull())
        .groupBy("patient_id", F.to_date("admission_ts").alias("day"))
        .agg(F.min("admission_ts").alias("first_ts"), F.max("admission_ts").alias("last_ts"))
    )
    index = (
        inpatient.where(
            F.col("admission_ts").isNotNull() & F.col("discharge_ts").isNotNull() & F.col("department").isNotNull()
        )
        .groupBy("department", "patient_id", "discharge_ts")
        .agg(F.count(F.lit(1)).alias("stays"))
    )
    discharges = index.select("patient_id", "discharge_ts").distinct().withColumn("day", F.to_date("discharge_ts"))
    discharge_days = discharges.select("patient_id", "day").distinct()
    days = admission_days.join(discharge_days, ["patient_id", "day"], "full")
    # From the last day backwards, so the minimum runs along instead of being found anew for each day.
    later = Window.partitionBy("patient_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("next_first_ts", F.min("first_ts").over(later))
    horizon_end = F.col("discharge_ts") + F.make_dt_interval(F.lit(horizon_days))
    followed = discharges.join(days, ["patient_id", "day"]).select(
        "patient_id",
        "discharge_ts",
        (
            F.coalesce(F.col("last_ts") > F.col("discharge_ts"), F.lit(False))
            | F.coalesce(F.col("next_first_ts") <= horizon_end, F.lit(False))
        ).alias("readmitted"),
    )
    scored = index.join(followed, ["patient_id", "discharge_ts"])
    agg = scored.groupBy("department").agg(
        F.sum("stays").alias("index_stays"),
        F.coalesce(F.sum(F.when(F.col("readmitted"), F.col("stays"))), F.lit(0)).alias("readmitted"),
    )
    return agg.withColumn(
        "readmission_30d_pct", F.try_divide(F.col("readmitted"), F.col("index_stays")) * F.lit(100.0)
    )


REPEAT_ADMISSION_WITHIN_30_DAYS_SQL = """
WITH inp AS (SELECT * FROM encounters WHERE admission_type = 'INPATIENT' AND patient_id IS NOT NULL),
idx AS (SELECT department, patient_id, discharge_ts FROM inp
        WHERE admission_ts IS NOT NULL AND discharge_ts IS NOT NULL AND department IS NOT NULL),
flagged AS (
  SELECT department,
         EXISTS (SELECT 1 FROM inp r WHERE r.patient_id = idx.patient_id
                 AND r.admission_ts > idx.discharge_ts
                 AND r.admission_ts <= idx.discharge_ts + INTERVAL 720 HOUR) AS readmitted
  FROM idx)
SELECT department, COUNT(*) AS index_stays, COUNT(*) FILTER (WHERE readmitted) AS readmitted,
       CAST(COUNT(*) FILTER (WHERE readmitted) AS DOUBLE) / COUNT(*) * 100 AS readmission_30d_pct
FROM flagged GROUP BY department
"""


def episode_grouping(encounters: DataFrame, gap_days: int = HORIZON_DAYS) -> DataFrame:
    """Care episodes per patient: a gap of more than 30 days opens a new episode.

    Two admissions on the same calendar day are less than a day apart, so a
    gap can only fall between days. Each patient's rows are first reduced to
    one row per admission day (first and last time, row count); the per-patient
    window then runs over days, not rows.
    """
    rows = encounters.count()
    admitted = encounters.where(F.col("patient_id").isNotNull() & F.col("admission_ts").isNotNull())
    admitted = admitted.select("patient_id", "admission_ts", F.to_date("admission_ts").alias("day"))
    days = (
        dealt(admitted, rows, "patient_id", "day")
        .groupBy("patient_id", "day")
        .agg(
            F.min("admission_ts").alias("first_ts"),
            F.max("admission_ts").alias("last_ts"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    w = Window.partitionBy("patient_id").orderBy("day")
    gap = F.col("first_ts") > F.lag("last_ts").over(w) + F.make_dt_interval(F.lit(gap_days))
    opened = dealt(days, rows, "patient_id").withColumn("opens", F.when(gap, 1).otherwise(0))
    numbered = opened.withColumn(
        "episode", F.sum("opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    episodes = numbered.groupBy("patient_id", "episode").agg(
        F.sum("rows").alias("rows"), F.min("first_ts").alias("first_ts")
    )
    return episodes.groupBy("patient_id").agg(
        F.sum("rows").cast("bigint").alias("visits"),
        F.count(F.lit(1)).alias("episodes"),
        F.max("rows").cast("bigint").alias("longest_episode_visits"),
        F.min("first_ts").alias("first_admission_ts"),
    )


EPISODE_GROUPING_SQL = """
WITH r AS (SELECT patient_id, admission_ts FROM encounters WHERE patient_id IS NOT NULL AND admission_ts IS NOT NULL),
d AS (SELECT patient_id, admission_ts, COUNT(*) AS n FROM r GROUP BY ALL),
g AS (SELECT *, CASE WHEN admission_ts > lag(admission_ts) OVER (PARTITION BY patient_id ORDER BY admission_ts)
                          + INTERVAL 720 HOUR THEN 1 ELSE 0 END AS opens FROM d),
e AS (SELECT *, SUM(opens) OVER (PARTITION BY patient_id ORDER BY admission_ts
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM g),
s AS (SELECT patient_id, episode, SUM(n) AS rows, MIN(admission_ts) AS first_ts FROM e GROUP BY ALL)
SELECT patient_id, CAST(SUM(rows) AS BIGINT) AS visits, COUNT(*) AS episodes,
       CAST(MAX(rows) AS BIGINT) AS longest_episode_visits, MIN(first_ts) AS first_admission_ts
FROM s GROUP BY patient_id
"""


def patient_pathways(encounters: DataFrame) -> DataFrame:
    """How often an encounter in one department is followed by one in another within 30 days.

    Patients and departments are compared without case and outer spaces, and
    rows that tell the same patient, time and department count once. The
    placeholder for unregistered walk-ins stands for many people and is left
    out, so no window holds more than one person's visits. Moves are counted
    per patient before they are counted per pair of departments.
    """
    visits = (
        encounters.select(
            F.upper(strip_outer_space("patient_id")).alias("patient"),
            F.upper(strip_outer_space("department")).alias("from_department"),
            "admission_ts",
        )
        .where((F.col("patient") != PLACEHOLDER_PATIENT) & F.col("from_department").isNotNull() & F.col("admission_ts").isNotNull())
        .distinct()
    )
    order = Window.partitionBy("patient").orderBy("admission_ts", "from_department")
    steps = visits.select(
        "patient",
        "from_department",
        F.lead("from_department").over(order).alias("to_department"),
        F.timestamp_diff("MICROSECOND", F.col("admission_ts"), F.lead("admission_ts").over(order)).alias("micros"),
    )
    moves = steps.where((F.col("from_department") != F.col("to_department")) & (F.col("micros") <= HORIZON_DAYS * DAY_MICROS))
    pairs = (
        moves.groupBy("from_department", "to_department", "patient")
        .agg(F.count("*").alias("moves"), F.sum("micros").alias("micros"))
        .groupBy("from_department", "to_department")
        .agg(F.sum("moves").alias("moves"), F.count("*").alias("patients"), F.sum("micros").alias("micros"))
    )
    leaving = F.sum("moves").over(Window.partitionBy("from_department"))
    return pairs.select(
        "from_department",
        "to_department",
        "moves",
        "patients",
        (F.col("micros") / F.col("moves") / F.lit(float(DAY_MICROS))).alias("avg_days"),
        (F.col("moves") / leaving * F.lit(100.0)).alias("share_pct"),
    )


PATIENT_PATHWAYS_SQL = """
WITH space AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS chars),
visits AS (SELECT DISTINCT upper(trim(patient_id, chars)) AS patient, upper(trim(department, chars)) AS d, admission_ts AS t
           FROM encounters, space WHERE patient_id IS NOT NULL AND department IS NOT NULL AND admission_ts IS NOT NULL),
steps AS (SELECT patient, d, t, LEAD(d) OVER w AS next_d, LEAD(t) OVER w AS next_t FROM visits
          WHERE patient <> 'P0000000000' WINDOW w AS (PARTITION BY patient ORDER BY t, d)),
pairs AS (SELECT d AS from_department, next_d AS to_department, COUNT(*) AS moves, COUNT(DISTINCT patient) AS patients,
                 AVG(epoch(next_t - t)) / 86400 AS avg_days
          FROM steps WHERE d <> next_d AND next_t - t <= INTERVAL 720 HOUR GROUP BY ALL)
SELECT *, moves * 100.0 / SUM(moves) OVER (PARTITION BY from_department) AS share_pct FROM pairs
"""
