"""Helpers shared by the reports: period rows and cleaned measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.cleaning import charge_amount, normalized_answer, readmission_flag
from wardlens.operators.filters import filter_period
from wardlens.schema import INPATIENT, OUTPATIENT, Period

#: Rows that one task groups, at most, when no key is frequent.
TASK_ROWS = 1_500_000


def period_rows(encounters: DataFrame, period: Period) -> DataFrame:
    """In-period encounters, after refusing a period whose start is after its end."""
    return filter_period(encounters, period.require_ordered())


def charge() -> Column:
    """The cleaned charge of a row, exact cents."""
    return charge_amount("charges")


def flag() -> Column:
    """The cleaned readmission flag of a row."""
    return readmission_flag("readmission")


def answer() -> Column:
    """The normalized satisfaction answer of a row."""
    return normalized_answer("satisfaction")


def year() -> Column:
    return F.year("admission_ts")


def month() -> Column:
    return F.month("admission_ts")


def is_inpatient() -> Column:
    return F.col("admission_type") == F.lit(INPATIENT)


def is_outpatient() -> Column:
    return F.col("admission_type") == F.lit(OUTPATIENT)


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one task and as many tasks as ``rows`` rows need.

    Grouping by the keys then needs no further shuffle. The memory it takes in
    a task stays the same however large the table is.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)), *keys)
