"""The stored monthly table against one computation over all landed lines, with runs repeated and stopped."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from wardlens.sources import monthly_mart
from wardlens.sources.intake import parse_intake_lines
from wardlens.sources.monthly_mart import MonthlyMart, refresh_monthly_mart
from wardlens.sources.tables import read_intake_lines


def at_once(lines) -> list[tuple]:
    """The table from all accepted lines in plain Python."""
    table: dict[tuple, list] = {}
    for r in parse_intake_lines(lines).where("reason is null").collect():
        if r.admission_ts and r.department is not None:
            row = table.setdefault((r.admission_ts.year, r.admission_ts.month, r.department), [0, 0.0, 0, dt.date.min])
            row[0] += 1
            row[1] += (r.length_of_stay or 0.0) if r.admission_type == "INPATIENT" else 0.0
            row[2] += r.charges or 0
            row[3] = max(row[3], r.received_ts.date())
    return sorted((*key, n, days, float(money), changed) for key, (n, days, money, changed) in table.items())


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select("year", "month", "department", "encounters", "inpatient_days", "revenue", "last_changed").collect())


@pytest.fixture
def lines(spark, small_dir):
    """The landed lines of four days, and the first file again on the last day."""
    landed = read_intake_lines(spark, small_dir)
    first, last = landed.agg(F.min("file_name"), F.max("received_ts")).first()
    again = landed.where(F.col("file_name") == first).withColumn("received_ts", F.lit(last).cast("timestamp_ntz"))
    return landed.unionByName(again).persist()


def test_daily_runs_equal_one_computation(spark, lines):
    folder = tempfile.mkdtemp(prefix="mart-")
    want = at_once(lines)
    days = sorted(r[0] for r in lines.select(F.to_date("received_ts")).distinct().collect())
    for day in days:
        table = refresh_monthly_mart(spark, lines.where(F.to_date("received_ts") <= day), folder)
        assert rows(table) == at_once(lines.where(F.to_date("received_ts") <= day))
    assert rows(table) == want
    runs = MonthlyMart(spark, folder).runs()
    assert rows(refresh_monthly_mart(spark, lines, folder)) == want
    assert MonthlyMart(spark, folder).runs() == runs and len(runs) == len(days)


def test_only_touched_months_are_written_and_a_stopped_run_leaves_no_trace(spark, lines, monkeypatch):
    folder = tempfile.mkdtemp(prefix="mart-")
    days = sorted(r[0] for r in lines.select(F.to_date("received_ts")).distinct().collect())
    early = refresh_monthly_mart(spark, lines.where(F.to_date("received_ts") < days[-1]), folder)
    before, folders = rows(early), MonthlyMart(spark, folder).month_folders()

    def stopped(*_args, **_settings):
        raise RuntimeError("stopped before the files were listed")

    frame = type(lines)
    with monkeypatch.context() as patched:
        patched.setattr(frame, "coalesce", lambda df, n: stopped() if df.columns == ["file_name"] else frame.repartition(df, n))
        with pytest.raises(RuntimeError, match="stopped"):
            refresh_monthly_mart(spark, lines, folder)
    assert rows(MonthlyMart(spark, folder).read().withColumn("revenue", F.col("revenue").cast("double"))) == before
    assert rows(refresh_monthly_mart(spark, lines, folder)) == at_once(lines)
    after = MonthlyMart(spark, folder).month_folders()
    new = parse_intake_lines(lines).where((F.to_date("received_ts") == days[-1]) & F.col("admission_ts").isNotNull() & F.col("department").isNotNull())
    touched = {r[0] for r in new.select(F.date_format("admission_ts", "yyyy-MM")).distinct().collect()}
    assert {m for m in after if after[m] != folders.get(m)} == touched


def test_lists_of_files_are_joined(spark, lines, monkeypatch):
    monkeypatch.setattr(monthly_mart, "LISTS", 2)
    folder = tempfile.mkdtemp(prefix="mart-")
    for day in sorted(r[0] for r in lines.select(F.to_date("received_ts")).distinct().collect()):
        table = refresh_monthly_mart(spark, lines.where(F.to_date("received_ts") <= day), folder)
    assert any(name.endswith("_all") for name in MonthlyMart(spark, folder).runs())
    assert rows(table) == at_once(lines)


def test_no_lines(spark, lines):
    assert refresh_monthly_mart(spark, lines.where("false"), tempfile.mkdtemp(prefix="mart-")).count() == 0


def test_days_that_are_caught_up_together_are_stored_one_by_one_in_few_jobs(spark, lines):
    folder = tempfile.mkdtemp(prefix="mart-")
    days = sorted(r[0] for r in lines.select(F.to_date("received_ts")).distinct().collect())
    several = lines.unionByName(
        lines.where(F.to_date("received_ts") == days[0])
        .crossJoin(spark.range(1, 41))
        .withColumn("file_name", F.concat("file_name", F.lit("-made-up-"), F.col("id").cast("string")))
        .withColumn("received_ts", F.expr("received_ts - make_dt_interval(int(id))"))
        .drop("id")
    ).persist()
    context = spark.sparkContext
    context.setJobGroup("catching-up", "40 more days")
    table = refresh_monthly_mart(spark, several, folder)
    jobs = len(context.statusTracker().getJobIdsForGroup("catching-up"))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 40
    assert rows(table) == at_once(several)
    mart = MonthlyMart(spark, folder)
    assert len(mart.days_done()) == len(days) + 40
    middle = spark.read.parquet(*[f"{folder}/totals/{mart.runs()[0]}/of_day={days[0]}"]).drop("of_month")
    upto = at_once(several.where(F.to_date("received_ts") <= days[0]))
    months = {(r.year, r.month) for r in middle.select("year", "month").distinct().collect()}
    assert rows(middle.withColumn("revenue", F.col("revenue").cast("double"))) == [r for r in upto if r[:2] in months]
