"""Generic operators on small made-up tables, with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardlens import operators as op
from wardlens.schema import Period


@pytest.fixture(scope="module")
def table(spark):
    # Made-up rows: repeated keys, a null key, a null measure and a tie.
    rows = [
        ("a", "x", 10.0, " Yes ", dt.datetime(2020, 1, 1)),
        ("a", "y", None, "no", dt.datetime(2020, 1, 31, 9)),
        ("b", "x", 5.0, "yes", dt.datetime(2020, 2, 29)),
        ("b", "x", 5.0, "yes", dt.datetime(2020, 2, 29)),
        (None, "y", 7.0, None, None),
        ("c", "y", 20.0, "maybe", dt.datetime(2020, 3, 1)),
    ]
    return spark.createDataFrame(rows, "k string, g string, v double, s string, ts timestamp_ntz")


def test_grouping_drops_null_keys_and_sums_empty_to_zero(table):
    counts = {r.k: r["count"] for r in op.count_by(table, ["k"]).collect()}
    assert counts == {"a": 2, "b": 2, "c": 1}
    sums = {r.k: r.v for r in op.sum_by(table.where("v IS NULL OR k <> 'a'"), ["k"], "v").collect()}
    assert sums["a"] == 0 and sums["b"] == 10.0


def test_value_counts_order_and_top_k_ties(table):
    vc = [(r.k, r["count"]) for r in op.value_counts(table, "k").collect()]
    assert vc == [("a", 2), ("b", 2), ("c", 1)]
    totals = op.sum_by(table, ["k"], "v")
    assert [r.k for r in op.top_k(totals, "v", "k", 2).collect()] == ["c", "a"]
    assert [r.k for r in op.arg_max(totals, "k", "v").collect()] == ["c"]


def test_share_rank_and_domain(spark, table):
    totals = op.sum_by(table, ["k"], "v")
    shares = {r.k: r.share_pct for r in op.share_of_total(totals, "v").collect()}
    assert shares == pytest.approx({"a": 100 * 10 / 40, "b": 100 * 10 / 40, "c": 100 * 20 / 40})
    flagged = {r.k: (r["rank"], r.is_top) for r in op.flag_top_n(totals, "v", "k", 2).collect()}
    assert flagged == {"c": (1, True), "a": (2, True), "b": (3, False)}
    dom = op.complete_domain(spark, totals, "k", ["c", "z", "a"]).collect()
    assert [(r.position, r.k, r.v) for r in dom] in ([(1, "c", 20.0), (2, "z", None), (3, "a", 10.0)],)


def test_period_validation_and_filter(table):
    p = Period.of("2020-01-01", "2020-02-29")
    assert op.filter_period(table, p, "ts").count() == 4
    check = op.validate_period(table, p, "ts").first()
    assert (check.ordered, check.start_found, check.end_found, check.is_valid) == (True, True, True, True)
    check = op.validate_period(table, Period.of("2020-01-31", "2020-03-01"), "ts").first()
    assert (check.start_found, check.end_found) == (False, True)


def test_cleaning_and_calendar_operators(table):
    out = op.with_calendar(op.normalize_labels(table, "s", "answer"), "ts").where("k = 'a'").orderBy("ts").collect()
    assert [r.answer for r in out] == ["yes", "no"]
    assert (out[0].month_name, out[0].month_label, out[0].year_month) == ("Jan", "Jan 2020", "2020-01")
    assert out[0].month_start == dt.date(2020, 1, 1)


def test_rates_ratios_and_where(table):
    r = op.rate_by(table, [], F.col("s") == "yes").first().rate_pct
    assert r == pytest.approx(2 / 6 * 100)
    ratio = op.ratio_of_totals(table, F.col("v"), F.lit(1.0), F.col("g") == "x").first().ratio
    assert ratio == pytest.approx(20 / 3)
    w = op.aggregate_where(table, ["g"], n=("count", F.col("v") > 6, None), total=("sum", F.col("v") > 6, "v"))
    assert {r.g: (r.n, r.total) for r in w.collect()} == {"x": (1, 10.0), "y": (2, 27.0)}
    per_day = op.per_period_rate(op.summarize(table, F.count(F.lit(1)).alias("rows")), "rows", 3, 2)
    assert per_day.first().rows_per_day == 1.0


def test_pivot_and_unpivot(table):
    m = op.pivot_counts(table.withColumn("m", F.month("ts")), ["k"], F.col("m"), [1, 2, 3], ["jan", "feb", "mar"], fill_zero=False)
    rows = {r.k: (r.jan, r.feb, r.mar) for r in m.collect()}
    assert rows == {"a": (2, None, None), "b": (None, 2, None), "c": (None, None, 1)}
    melted = op.measures_to_rows(op.summarize(table, F.count(F.lit(1)).alias("rows"), F.sum("v").alias("v")), ["rows", "v"])
    assert {r.category: r.value for r in melted.collect()} == {"rows": 6.0, "v": 47.0}
