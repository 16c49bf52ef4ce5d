"""Column expressions: cleaning, calendar attributes, banding and display text.

Every function returns a native Spark ``Column``, so it runs inside
whole-stage code generation with no Python worker.
"""

from wardlens.functions.cleaning import (
    MISSING_TOKENS,
    charge_amount,
    is_blank,
    normalized_answer,
    null_if_missing_token,
    readmission_flag,
    strip_outer_space,
)
from wardlens.functions.calendar import in_period, month_start, period_bound, year_month
from wardlens.functions.bands import band_by_edges, band_by_ranges
from wardlens.functions.formatting import format_fixed, format_money, format_percent_short

__all__ = [
    "MISSING_TOKENS",
    "band_by_edges",
    "band_by_ranges",
    "charge_amount",
    "format_fixed",
    "format_money",
    "format_percent_short",
    "in_period",
    "is_blank",
    "month_start",
    "normalized_answer",
    "null_if_missing_token",
    "period_bound",
    "readmission_flag",
    "strip_outer_space",
    "year_month",
]
