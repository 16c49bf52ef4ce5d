"""Period predicate and calendar attributes of a timestamp column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.schema import Period


def period_bound(day: dt.date) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal."""
    return F.lit(day).cast("timestamp_ntz")


def in_period(c: str | Column, period: Period) -> Column:
    """True when the timestamp lies in ``[start 00:00, end 00:00]``.

    Null timestamps are never in the period. Written as a plain range on the
    column so that Parquet row groups are skipped by their statistics.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.between(period_bound(period.start), period_bound(period.end))


def month_start(year: Column, month: Column) -> Column:
    """The first day of a calendar month, as a date."""
    return F.make_date(year, month, F.lit(1))


def year_month(year: Column, month: Column) -> Column:
    """A month key such as ``2019-03``."""
    return F.format_string("%04d-%02d", year, month)
