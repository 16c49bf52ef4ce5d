"""Totals over many periods equal a plain sum over each period's rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from wardlens.operators.periods import block_sums, period_blocks, slot_sums, totals_per_period


def test_totals_equal_plain_sums_for_periods_of_all_lengths(spark):
    chance = random.Random(5)
    first = dt.datetime(1968, 11, 3)
    rows = []
    for n in range(3000):
        day = first + dt.timedelta(days=chance.choice([0, 500, 15_000]) + chance.randrange(900))
        rows.append((day + dt.timedelta(seconds=chance.choice([0, 0, 1, 86_399])), chance.choice("abc"), n))
    rows.append((None, "a", 10**6))
    periods = []
    for request in range(300):
        start = first + dt.timedelta(days=chance.randrange(-200, 17_000))
        periods.append((request, start.date(), (start + dt.timedelta(days=chance.choice([0, 1, 3, 8, 63, 400, 9000]))).date()))
    # No period, a reversed one, and all the days that dates can name.
    periods += [(300, None, first.date()), (301, dt.date(2020, 1, 2), dt.date(2020, 1, 1)), (302, dt.date(1, 1, 1), dt.date(9999, 12, 31))]

    table = spark.createDataFrame(rows, "admission_ts timestamp_ntz, ward string, n long")
    requests = spark.createDataFrame(periods, "request_id long, start_date date, end_date date")
    dated = table.withColumn("year", F.year("admission_ts"))
    sums = block_sums(slot_sums(dated, ["ward", "year"], {"rows": F.lit(1), "total": F.col("n")}), ["ward", "year"], ["rows", "total"])
    blocks = period_blocks(requests)
    found = totals_per_period(sums, blocks, ["request_id"], ["ward", "year"], ["rows", "total"]).collect()

    expected: dict[tuple, tuple] = {}
    for request, start, end in periods:
        if start is None or start > end:
            continue
        for ts, ward, n in rows:
            if ts is not None and start <= ts.date() and ts <= dt.datetime.combine(end, dt.time()):
                count, total = expected.get((request, ward, ts.year), (0, 0))
                expected[request, ward, ts.year] = (count + 1, total + n)
    assert {(r.request_id, r.ward, r.year): (r.rows, r.total) for r in found} == expected
    assert len(found) == len(expected)
    assert blocks.groupBy("request_id").count().agg(F.max("count")).first()[0] < 120


def test_a_bad_value_harms_only_the_periods_that_hold_it(spark):
    days = [dt.datetime(2020, 1, d) for d in range(1, 29)]
    table = spark.createDataFrame([(d, float("nan") if d.day == 3 else 0.5) for d in days], "admission_ts timestamp_ntz, stay double")
    requests = spark.createDataFrame(
        [(1, days[0].date(), days[1].date()), (2, days[3].date(), days[27].date())], "request_id long, start_date date, end_date date"
    )
    sums = block_sums(slot_sums(table, [], {"stay": F.col("stay")}), [], ["stay"])
    found = totals_per_period(sums, period_blocks(requests), ["request_id"], [], ["stay"])
    assert {r.request_id: r.stay for r in found.collect()} == {1: 1.0, 2: 12.5}
