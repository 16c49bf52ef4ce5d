"""Cleaning rules on hand-picked raw values, including odd ones.

Every raw value below is made up for the test.
"""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from wardlens.functions import band_by_edges, band_by_ranges, charge_amount, normalized_answer, readmission_flag
from wardlens.functions.formatting import format_fixed, format_percent_short
from wardlens.schema import COST_AGE_RANGES, REVENUE_AGE_EDGES, REVENUE_AGE_LABELS


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_charge_amount(spark):
    raw = [" 12.5 ", "1e3", "0.125", "12e2", "-0.005", "+5", ".5", "$5", "1,200", "1d", "nan", "inf", "", "1_000", "TBD", None, "\t7\n"]
    want = ["12.50", "1000.00", "0.13", "1200.00", "-0.01", "5.00", "0.50", None, None, None, None, None, None, None, None, None, "7.00"]
    got = _one(spark, raw, charge_amount)
    assert [None if g is None else str(g) for g in got] == want
    assert all(g is None or isinstance(g, decimal.Decimal) for g in got)


def test_readmission_flag(spark):
    raw = ["1", "Yes", " yes ", "0", "NO", "2", " 1", "1\n", "1.0", "-1", "maybe", None, "\tno\t", "007"]
    want = [1, 1, 1, 0, 0, 2, None, None, None, None, None, None, 0, 7]
    assert _one(spark, raw, readmission_flag) == want


def test_normalized_answer(spark):
    raw = [" YES ", "\tYes\n", "No", None, "unsure"]
    assert _one(spark, raw, normalized_answer) == ["yes", "yes", "no", None, "unsure"]


def test_cost_age_ranges(spark):
    raw = [1.0, 17.0, 18.0, 64.0, 65.0, 90.0, 0.0, 17.5, 90.5, 91.0, -1.0, None]
    want = ["1-17", "1-17", "18-64", "18-64", "65-90", "65-90", None, None, None, None, None, None]
    assert _one(spark, raw, lambda c: band_by_ranges(c, COST_AGE_RANGES), "double") == want


def test_revenue_age_edges(spark):
    raw = [0.5, 18.0, 18.5, 35.0, 65.0, 100.0, 0.0, 101.0, None]
    want = ["0-18", "0-18", "19-35", "19-35", "51-65", "81-100", None, None, None]
    assert _one(spark, raw, lambda c: band_by_edges(c, REVENUE_AGE_EDGES, REVENUE_AGE_LABELS), "double") == want


@pytest.mark.parametrize(
    "value,text", [(0.125, "0.12"), (0.375, "0.38"), (2.675, "2.67"), (1.005, "1.00"), (1234.5, "1234.50")]
)
def test_two_place_text_rounds_the_binary_value(spark, value, text):
    assert _one(spark, [value], lambda c: format_fixed(c, 2), "double") == [text]
    assert f"{value:.2f}" == text


@pytest.mark.parametrize("value", [12.5, 12.0, 33.333333, 2.675, 100.0, 0.0, 7.125])
def test_short_percent_matches_python(spark, value):
    assert _one(spark, [value], format_percent_short, "double") == [str(round(value, 2))]
