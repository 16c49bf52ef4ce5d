"""Encounter CSV files that differ in layout, and measures written as text. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardlens.functions.formatting import format_money
from wardlens.operators import format_measures
from wardlens.schema import EXPORT_HEADERS
from wardlens.sources.csv_files import read_encounters_csv

HEADERS = {name: header for header, name in EXPORT_HEADERS.items()}


def write(folder, name: str, columns: list[str], *rows: str) -> None:
    header = ",".join(f'"{HEADERS.get(c, c)}"' for c in columns)
    (folder / name).write_text("\n".join([header, *rows]) + "\n")


def test_files_bind_columns_by_their_own_headers(spark, tmp_path):
    folder = tmp_path / "two exports"
    folder.mkdir()
    write(folder, "a.csv", ["patient_id", "admission_ts"], "P1,2020-01-02", "P2,3/4/2020")
    write(folder, "b 1.csv", ["admission_ts", "extra", "patient_id"], "2020-05-06 07:08:09,x,P3")
    write(folder, "c.csv", ["patient_id"], "P4")
    found = {r.patient_id: r.admission_ts for r in read_encounters_csv(spark, str(folder)).collect()}
    assert found == {
        "P1": dt.datetime(2020, 1, 2), "P2": dt.datetime(2020, 3, 4), "P3": dt.datetime(2020, 5, 6, 7, 8, 9), "P4": None,
    }


def test_unreadable_dates_are_reported(spark, tmp_path):
    write(tmp_path, "a.csv", ["patient_id", "admission_ts"], "P1,2020-02-30", "P2,")
    with pytest.raises(Exception, match="Unreadable date in .*2020-02-30"):
        read_encounters_csv(spark, str(tmp_path)).collect()
    assert [r.admission_ts for r in read_encounters_csv(spark, str(tmp_path), strict_dates=False).collect()] == [None, None]


def test_line_breaks_inside_quotes(spark, tmp_path):
    write(tmp_path, "a.csv", ["patient_id", "department"], 'P1,"Ear\nNose"')
    assert [r.department for r in read_encounters_csv(spark, str(tmp_path), multi_line=True).collect()] == ["Ear\nNose"]


def test_measures_as_text(spark):
    row = format_measures(spark.createDataFrame([(1234.5, 12.345)], "revenue double, share double"), {"revenue": format_money, "share": 1}).first()
    assert (row.revenue, row.share) == ("$1,234.50", "12.3")


def test_large_files_are_split_unless_quotes_hold_line_breaks(spark, tmp_path):
    rows = [f'P{i},"Ear, ""Nose"" {i}"' for i in range(3000)]
    write(tmp_path, "a.csv", ["patient_id", "department"], *rows)
    write(tmp_path, "b.csv", ["patient_id", "department"], 'Q1,"Ear\nNose"', *rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        table = read_encounters_csv(spark, str(tmp_path))
        tasks = table.select(F.spark_partition_id().alias("task"), "patient_id", "department").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = Counter((r.patient_id, r.department) for r in tasks)
    assert found == Counter({("Q1", "Ear\nNose"): 1} | {(f"P{i}", f'Ear, "Nose" {i}'): 2 for i in range(3000)})
    assert sorted(Counter(r.task for r in tasks).values())[-1] == 3001
    assert len({r.task for r in tasks}) > 3
