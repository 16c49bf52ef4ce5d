"""Satisfaction: three deliberately different rates, the scale, and waiting time.

* strict  - answers exactly ``Yes`` over non-null answers;
* lenient - normalized ``yes`` (or ``no``) over all rows, nulls included;
* two-way - normalized yes and no over yes plus no.

They answer different questions and can rank departments differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators.aggregate import aggregate_by, rate, summarize
from wardlens.operators.present import compare_to_target
from wardlens.operators.ranking import arg_max
from wardlens.plans.common import answer, period_rows, year
from wardlens.plans.sql_terms import PERIOD_ROWS
from wardlens.schema import DEFAULT_PERIOD, DEFAULT_TARGET_PCT, LIKERT_LEVELS, Period


def strict_rate() -> Column:
    """Answers exactly ``Yes`` over non-null answers, in percent."""
    return rate(F.col("satisfaction") == F.lit("Yes"), F.count("satisfaction"))


def lenient_rate(word: str = "yes") -> Column:
    """Normalized answers equal to ``word`` over all rows, in percent."""
    return rate(F.col("answer") == F.lit(word), F.count(F.lit(1)))


def satisfaction_kpis(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Strict satisfaction rate and mean waiting time."""
    rows = period_rows(encounters, period).select("satisfaction", "waiting_minutes")
    return summarize(
        rows, strict_rate().alias("satisfaction_rate_pct"), F.avg("waiting_minutes").alias("avg_waiting_minutes")
    )


SATISFACTION_KPIS_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE satisfaction = 'Yes') AS DOUBLE) / NULLIF(COUNT(satisfaction), 0) * 100
         AS satisfaction_rate_pct,
       AVG(waiting_minutes) AS avg_waiting_minutes
FROM ({PERIOD_ROWS})
"""


def strict_rate_by_department(encounters: DataFrame, period: Period) -> DataFrame:
    rows = period_rows(encounters, period).select("department", "satisfaction")
    return aggregate_by(rows, ["department"], strict_rate().alias("satisfaction_rate_pct"))


def top_satisfaction_department(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The department with the highest strict rate; the smallest name wins a tie.

    No minimum sample: one satisfied answer can win.
    """
    return arg_max(strict_rate_by_department(encounters, period), "department", "satisfaction_rate_pct")


TOP_SATISFACTION_DEPARTMENT_SQL = f"""
SELECT department, rate AS satisfaction_rate_pct FROM (
  SELECT department,
         CAST(COUNT(*) FILTER (WHERE satisfaction = 'Yes') AS DOUBLE) / NULLIF(COUNT(satisfaction), 0) * 100 AS rate
  FROM ({PERIOD_ROWS}) WHERE department IS NOT NULL GROUP BY department)
WHERE rate IS NOT NULL ORDER BY rate DESC, department LIMIT 1
"""


def _with_answer(encounters: DataFrame, period: Period, *cols: Column | str) -> DataFrame:
    return period_rows(encounters, period).select(*cols, answer().alias("answer"))


def satisfaction_split_by_year(
    encounters: DataFrame, period: Period = DEFAULT_PERIOD, target: float = DEFAULT_TARGET_PCT
) -> DataFrame:
    """Lenient yes and no rates per admission year; they need not add to 100."""
    rows = _with_answer(encounters, period, year().alias("year"))
    agg = aggregate_by(
        rows,
        ["year"],
        lenient_rate("yes").alias("satisfaction_rate_pct"),
        lenient_rate("no").alias("dissatisfaction_rate_pct"),
    )
    return compare_to_target(agg, "satisfaction_rate_pct", target)


SATISFACTION_SPLIT_BY_YEAR_SQL = f"""
SELECT y AS year,
       CAST(COUNT(*) FILTER (WHERE answer = 'yes') AS DOUBLE) / COUNT(*) * 100 AS satisfaction_rate_pct,
       CAST(COUNT(*) FILTER (WHERE answer = 'no') AS DOUBLE) / COUNT(*) * 100 AS dissatisfaction_rate_pct,
       85.0 AS target_pct,
       CAST(COUNT(*) FILTER (WHERE answer = 'yes') AS DOUBLE) / COUNT(*) * 100 >= 85.0 AS meets_target
FROM ({PERIOD_ROWS}) GROUP BY y
"""


def satisfaction_rate_by_year(
    encounters: DataFrame, period: Period = DEFAULT_PERIOD, target: float = DEFAULT_TARGET_PCT
) -> DataFrame:
    """Lenient yes rate per admission year against a target."""
    return satisfaction_split_by_year(encounters, period, target).drop("dissatisfaction_rate_pct")


SATISFACTION_RATE_BY_YEAR_SQL = f"""
SELECT y AS year,
       CAST(COUNT(*) FILTER (WHERE answer = 'yes') AS DOUBLE) / COUNT(*) * 100 AS satisfaction_rate_pct,
       85.0 AS target_pct,
       CAST(COUNT(*) FILTER (WHERE answer = 'yes') AS DOUBLE) / COUNT(*) * 100 >= 85.0 AS meets_target
FROM ({PERIOD_ROWS}) GROUP BY y
"""


def likert_distribution(encounters: DataFrame, period: Period = DEFAULT_PERIOD, levels=LIKERT_LEVELS) -> DataFrame:
    """Count and share of each scale level, always one row per level, in order.

    Shares are out of every non-null answer, unknown labels included, so they
    may total less than 100. An absent level has null count and share. The
    counts come from one global aggregate and are then turned into rows, so
    no join and no shuffle of the fact rows is needed.
    """
    rows = period_rows(encounters, period).select("likert")
    names = [f"level_{i}" for i in range(len(levels))]
    counts = summarize(
        rows,
        F.count("likert").alias("answered"),
        *[F.nullif(F.count_if(F.col("likert") == F.lit(lv)), F.lit(0)).alias(n) for lv, n in zip(levels, names)],
    )
    stacked = counts.select(
        "answered",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("position"), F.lit(lv).alias("response"), F.col(n).alias("responses"))
                    for i, (lv, n) in enumerate(zip(levels, names))
                ]
            )
        ),
    )
    return stacked.select(
        "position",
        "response",
        "responses",
        (F.try_divide(F.col("responses"), F.col("answered")) * F.lit(100.0)).alias("share_pct"),
    )


LIKERT_DISTRIBUTION_SQL = f"""
WITH rows AS ({PERIOD_ROWS}),
levels(position, response) AS (VALUES (1, 'VERY UNSATISFIED'), (2, 'UNSATISFIED'), (3, 'AVERAGE'),
                                      (4, 'SATISFIED'), (5, 'HAPPY')),
counts AS (SELECT likert, COUNT(*) AS n FROM rows WHERE likert IS NOT NULL GROUP BY likert),
answered AS (SELECT COUNT(likert) AS total FROM rows)
SELECT l.position, l.response, c.n AS responses,
       CAST(c.n AS DOUBLE) / NULLIF(a.total, 0) * 100 AS share_pct
FROM levels l LEFT JOIN counts c ON c.likert = l.response, answered a
"""


def satisfaction_counts(encounters: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Normalized yes and no counts as two rows, with two-way shares."""
    rows = _with_answer(encounters, period)
    counts = summarize(
        rows,
        F.count_if(F.col("answer") == F.lit("yes")).alias("yes"),
        F.count_if(F.col("answer") == F.lit("no")).alias("no"),
    )
    total = F.col("yes") + F.col("no")
    return counts.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("Satisfied").alias("category"),
                    F.col("yes").alias("responses"),
                    (F.try_divide(F.col("yes"), total) * F.lit(100.0)).alias("share_pct"),
                ),
                F.struct(
                    F.lit("Unsatisfied").alias("category"),
                    F.col("no").alias("responses"),
                    (F.try_divide(F.col("no"), total) * F.lit(100.0)).alias("share_pct"),
                ),
            )
        )
    )


SATISFACTION_COUNTS_SQL = f"""
WITH c AS (SELECT COUNT(*) FILTER (WHERE answer = 'yes') AS yes, COUNT(*) FILTER (WHERE answer = 'no') AS no
           FROM ({PERIOD_ROWS}))
SELECT 'Satisfied' AS category, yes AS responses, CAST(yes AS DOUBLE) / NULLIF(yes + no, 0) * 100 AS share_pct FROM c
UNION ALL
SELECT 'Unsatisfied', no, CAST(no AS DOUBLE) / NULLIF(yes + no, 0) * 100 FROM c
"""


def satisfaction_by_department(
    encounters: DataFrame, period: Period = DEFAULT_PERIOD, target: float = DEFAULT_TARGET_PCT
) -> DataFrame:
    """Lenient yes rate per department against a target."""
    rows = _with_answer(encounters, period, "department")
    agg = aggregate_by(rows, ["department"], lenient_rate("yes").alias("satisfaction_rate_pct"))
    return compare_to_target(agg, "satisfaction_rate_pct", target)


SATISFACTION_BY_DEPARTMENT_SQL = f"""
SELECT department,
       CAST(COUNT(*) FILTER (WHERE answer = 'yes') AS DOUBLE) / COUNT(*) * 100 AS satisfaction_rate_pct,
       85.0 AS target_pct,
       CAST(COUNT(*) FILTER (WHERE answer = 'yes') AS DOUBLE) / COUNT(*) * 100 >= 85.0 AS meets_target
FROM ({PERIOD_ROWS}) WHERE department IS NOT NULL GROUP BY department
"""
