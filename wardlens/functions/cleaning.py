"""Cleaning expressions for the raw text columns of an encounter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.schema import MONEY_TYPE

# White space stripped from the ends of a value: space, tab, newline,
# carriage return, form feed and vertical tab.
OUTER_SPACE_CHARS = " \t\n\r\f\x0b"

# A plain decimal number: optional sign, digits with an optional point (or a
# point and digits), optional exponent. Nothing else - no currency sign,
# thousands separator, underscore, nan or inf.
PLAIN_NUMBER = "\\A[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"

_ASCII_DIGITS = "\\A[0-9]+\\z"

# Text that the export writes for a missing value; each is read as null.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: str | Column) -> Column:
    """The value with leading and trailing white space removed.

    Unlike ``F.trim`` with no character set, this also removes tabs and
    newlines. A character-set trim, not a regular expression.
    """
    return F.btrim(_col(c), F.lit(OUTER_SPACE_CHARS))


def is_blank(c: str | Column) -> Column:
    """True for empty or all-white-space text, false otherwise, null for null."""
    return strip_outer_space(c) == F.lit("")


def charge_amount(c: str | Column) -> Column:
    """Dollars as exact cents, or null when the text is not a plain number.

    The value is stripped, checked against a plain decimal pattern and cast to
    ``decimal(18,2)``, which rounds half up to cents. ``$5``, ``1,200``,
    ``nan``, ``inf`` and words give null; ``1e3`` gives 1000.00.
    """
    text = strip_outer_space(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(MONEY_TYPE))


def readmission_flag(c: str | Column) -> Column:
    """Readmission as a number: digits give their integer, yes 1, no 0.

    The digit test runs on the raw text, so ``" 1"`` and ``"1.0"`` are null,
    while yes and no are matched after stripping and lower-casing. The flag is
    a count, not a boolean: ``"2"`` stays 2.
    """
    raw = _col(c)
    word = F.lower(strip_outer_space(raw))
    return (
        F.when(raw.rlike(_ASCII_DIGITS), raw.try_cast("bigint"))
        .when(word == F.lit("yes"), F.lit(1).cast("bigint"))
        .when(word == F.lit("no"), F.lit(0).cast("bigint"))
    )


def normalized_answer(c: str | Column) -> Column:
    """A yes/no answer stripped of outer white space and lower-cased."""
    return F.lower(strip_outer_space(c))


def null_if_missing_token(c: str | Column) -> Column:
    """Null when the text is one of the export's missing-value tokens."""
    col = _col(c)
    return F.when(~col.isin(MISSING_TOKENS), col)
