"""Display text for dashboard figures.

``F.format_number`` rounds the exact binary value of a double, ties to even
on that value, as Python's formatting does: 2.675 gives ``2.67`` and 0.125
gives ``0.12``. ``F.round`` and ``format_string`` would give 2.68.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_fixed(c: Column, places: int, thousands: bool = False) -> Column:
    """Fixed-point text with ``places`` decimals, optionally with commas."""
    text = F.format_number(c, places)
    return text if thousands else F.regexp_replace(text, ",", "")


def format_money(c: Column, suffix: str = "") -> Column:
    """Dollar text with thousands separators and cents: ``$1,234.50``."""
    return F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_number(c, 2), F.lit(suffix)))


def format_percent_short(c: Column, places: int = 2) -> Column:
    """Round to ``places`` and print in shortest form with at least one decimal.

    ``12.5`` stays ``12.5``, ``12.0`` is ``12.0`` and ``33.333`` is ``33.33``:
    the text of the rounded double, as Python prints ``round(x, 2)``.
    """
    fixed = format_fixed(c, places)
    trimmed = F.regexp_replace(fixed, "0+\\z", "")
    return F.when(c.isNotNull(), F.regexp_replace(trimmed, "\\.\\z", ".0"))
