"""Table-level preparation: parsing, cleaning and calendar columns.

Each operator returns the table with the named column replaced or added;
the column expressions live in ``wardlens.functions``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.bands import band_by_edges, band_by_ranges
from wardlens.functions.calendar import month_start, year_month
from wardlens.functions.cleaning import charge_amount, normalized_answer, readmission_flag
from wardlens.sources.csv_files import DATE_FORMATS, parse_timestamp


def parse_timestamps(df: DataFrame, cols: Sequence[str], formats: Sequence[str] = DATE_FORMATS, strict: bool = True) -> DataFrame:
    """Replace text columns by zone-less timestamps.

    Text that fits no format stops the job with an error that names it; with
    ``strict=False`` it becomes null. Null stays null.
    """

    def parsed(name: str) -> Column:
        value = parse_timestamp(F.col(name), formats)
        if not strict:
            return value
        unread = F.raise_error(F.concat(F.lit(f"Unreadable date in {name}: "), F.col(name)))
        return F.when(F.col(name).isNotNull() & value.isNull(), unread).otherwise(value)

    return df.withColumns({c: parsed(c) for c in cols})


def clean_flag(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Digits become their integer, yes 1, no 0, anything else null."""
    return df.withColumn(name or col, readmission_flag(col))


def clean_amount(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """A money column as exact cents; text that is not a plain number becomes null."""
    return df.withColumn(name or col, charge_amount(col))


def normalize_labels(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Strip outer white space (tabs and newlines too) and lower-case."""
    return df.withColumn(name or col, normalized_answer(col))


def label_by_ranges(df: DataFrame, col: str, ranges, name: str, other: str | None = None) -> DataFrame:
    """Add a label from closed ranges ``lo <= value <= hi``."""
    return df.withColumn(name, band_by_ranges(F.col(col), ranges, other))


def label_by_edges(df: DataFrame, col: str, edges, labels, name: str) -> DataFrame:
    """Add a label from right-closed bins; values outside every bin get null."""
    return df.withColumn(name, band_by_edges(F.col(col), edges, labels))


def with_calendar(df: DataFrame, col: str = "admission_ts", prefix: str = "") -> DataFrame:
    """Add year, month, first day of the month, month name, month label and month key."""
    ts = F.col(col)
    y, m = F.year(ts), F.month(ts)
    return df.withColumns(
        {
            f"{prefix}year": y,
            f"{prefix}month": m,
            f"{prefix}month_start": month_start(y, m),
            f"{prefix}month_name": F.date_format(ts, "MMM"),
            f"{prefix}month_label": F.date_format(ts, "MMM yyyy"),
            f"{prefix}year_month": year_month(y, m),
        }
    )
