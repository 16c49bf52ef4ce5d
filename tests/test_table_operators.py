"""Small table operators on a few made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from wardlens.operators.aggregate import column_totals, mean_by
from wardlens.operators.filters import filter_equals, filter_in
from wardlens.operators.prepare import parse_timestamps
from wardlens.operators.present import shape_report
from wardlens.operators.ranking import order_by_domain

ROWS = [("a", 1, 2.0), ("A", 2, None), ("a ", 3, 4.0), (None, 4, 6.0), ("b", None, None), ("a", 5, 3.0)]


@pytest.fixture
def df(spark):
    return spark.createDataFrame(ROWS, "k string, n int, v double")


def test_filters_compare_exactly(df):
    assert [r.n for r in filter_equals(df, "k", "a").collect()] == [1, 5]
    assert [r.n for r in filter_in(df, "k", ["a ", "b", "c"]).collect()] == [3, None]


def test_mean_by_skips_nulls(df):
    assert {r.k: r.v for r in mean_by(df, ["k"], "v").collect() if r.k} == {"a": 2.5, "A": None, "a ": 4.0, "b": None}


def test_column_totals_are_zero_without_rows(df):
    assert column_totals(df, ["n"]).first().n == 15
    assert column_totals(df.where("false"), ["n"]).first().n == 0


def test_shape_report_renames_and_casts(df):
    shaped = shape_report(df, {"n": "number", "k": "key"}, {"number": "string"})
    assert shaped.dtypes == [("number", "string"), ("key", "string")] and shaped.first() == ("1", "a")
    assert shape_report(df, ["v"]).columns == ["v"]


def test_order_by_domain(df):
    known = df.where("k in ('a', 'b', 'A') and n is not null or k = 'b'")
    assert [r.k for r in order_by_domain(known, "k", ["b", "A", "a"]).collect()] == ["b", "A", "a", "a"]


def test_unreadable_timestamps_are_errors_unless_allowed(spark):
    texts = spark.createDataFrame([("2020-01-02",), ("2020-01-02 03:04:05.5",), (None,)], "t string")
    assert [r.t for r in parse_timestamps(texts, ["t"]).collect()] == [dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 2, 3, 4, 5, 500_000), None]
    bad = spark.createDataFrame([("soon",)], "t string")
    with pytest.raises(Exception, match="Unreadable date in t: soon"):
        parse_timestamps(bad, ["t"]).collect()
    assert parse_timestamps(bad, ["t"], strict=False).first().t is None
