"""Row filters and the period check."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.calendar import in_period, period_bound
from wardlens.schema import Period


def filter_period(df: DataFrame, period: Period, col: str = "admission_ts", month_col: str = "admission_month") -> DataFrame:
    """Rows whose timestamp lies in the inclusive period (midnight bounds).

    When the table carries a month partition column for the timestamp, the
    same bounds are also stated on it, so Spark prunes whole month folders
    before reading any file.
    """
    rows = df.where(in_period(col, period))
    if month_col in df.columns:
        first = period.start.replace(day=1)
        last = period.end.replace(day=1)
        rows = rows.where(F.col(month_col).between(F.lit(first), F.lit(last)))
    return rows


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(col) == F.lit(value))


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose column is one of ``values``."""
    return df.where(F.col(col).isin(list(values)))


def validate_period(df: DataFrame, period: Period, col: str = "admission_ts") -> DataFrame:
    """One row: is the period ordered, and do both bounds occur in the data?

    A bound is found when some row holds exactly that midnight. Only rows on
    one of the two bound days are read, so the scan skips most row groups.
    """
    start, end = period_bound(period.start), period_bound(period.end)
    ts = F.col(col)
    hits = df.select(col).where((ts == start) | (ts == end))
    found = hits.agg(
        (F.count_if(ts == start) > 0).alias("start_found"),
        (F.count_if(ts == end) > 0).alias("end_found"),
    )
    ordered = F.lit(period.ordered)
    return found.select(
        ordered.alias("ordered"),
        "start_found",
        "end_found",
        (ordered & F.col("start_found") & F.col("end_found")).alias("is_valid"),
    )
