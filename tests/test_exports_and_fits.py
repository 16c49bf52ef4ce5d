"""Exports keep keys as stored, dates don't depend on the session's zone, and fits repeat."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardlens.operators.present import scale_measures
from wardlens.plans.learning import admissions_forecast, department_profile_clusters
from wardlens.sources.csv_files import parse_timestamp, write_report_csv
from wardlens.sources.tables import read_encounters


def test_exports_keep_outer_spaces(spark, tmp_path):
    keys = ["HMO", " HMO", "HMO ", 'a "b", c', "  "]
    write_report_csv(spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "payer string, n int"), str(tmp_path / "out"))
    back = spark.read.csv(str(tmp_path / "out"), header=True, escape='"').collect()
    assert sorted(r.payer for r in back) == sorted(keys)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "America/Sao_Paulo"])
def test_dates_are_the_same_in_every_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2018-11-04", "2019-03-10 02:30:00", "3/9/2019", "2019-02-30", "31/12/2019", "soon", None]
        table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        found = [r.v for r in table.select("i", parse_timestamp(F.col("t")).alias("v")).orderBy("i").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == [dt.datetime(2018, 11, 4), dt.datetime(2019, 3, 10, 2, 30), dt.datetime(2019, 3, 9), None, None, None, None]


def test_forecasts_follow_the_whole_history(spark, small_dir):
    encounters = read_encounters(spark, small_dir)
    last = encounters.where(F.col("department").isNotNull()).agg(F.max("admission_ts")).first()[0]
    months = {(r.year, r.month) for r in admissions_forecast(encounters).select("year", "month").distinct().collect()}
    assert len(months) == 12 and min(months) > (last.year, last.month)


def test_clusters_do_not_depend_on_partitions(spark, small_dir):
    encounters = read_encounters(spark, small_dir)
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for count in ("3", "20"):
        spark.conf.set("spark.sql.shuffle.partitions", count)
        found.append({r.department: r.cluster for r in department_profile_clusters(encounters).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_scaled_measures_are_rounded(spark):
    row = scale_measures(spark.createDataFrame([(1_234_567_890.0,)], "revenue double"), {"revenue": 1e-9}, places=2).first()
    assert row.revenue == 1.23
