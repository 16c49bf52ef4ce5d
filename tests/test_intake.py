"""Loading landed CSV lines: compared line by line with a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import plain_csv_reading
from conftest import data_root
from wardlens.sources import intake
from wardlens.sources.tables import read_intake_lines


def _raw(spark, data_dir):
    lines = read_intake_lines(spark, data_dir)
    return lines, [tuple(r) for r in lines.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_accepted_and_rejected_lines_match_a_plain_reading(spark, folder):
    lines, raw = _raw(spark, f"{data_root()}/{folder}")
    accepted, rejected = plain_csv_reading.load(raw)
    parsed = intake.parse_intake_lines(lines)
    got_rejected = {
        (r.file_name, r.line_no): (r.line, r.reason) for r in intake.quarantined_lines(parsed).collect()
    }
    assert got_rejected == rejected
    got = {}
    for r in intake.accepted_encounters(parsed).collect():
        got[(r.file_name, r.line_no)] = tuple(r)[2:]
    assert got.keys() == accepted.keys()
    for key, values in accepted.items():
        assert got[key] == values, key


def test_summary_adds_up(spark):
    lines = read_intake_lines(spark, f"{data_root()}/odd")
    summary = intake.intake_file_summary(lines)
    bad = summary.where(F.col("accepted") + F.col("rejected") != F.col("data_lines")).count()
    assert bad == 0
    assert summary.count() == lines.select("file_name").distinct().count()


def _line_rows(spark, rows):
    # Made-up landed lines for the test.
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_ts timestamp_ntz")


def test_redelivery_copies_quotes_and_odd_lines(spark):
    t0 = dt.datetime(2020, 1, 2, 8, 0)
    t1 = dt.datetime(2020, 1, 9, 8, 0)
    header = "﻿ADMISSION DATE,PATIENT ID,NOTES,HOSPITAL CHARGES\r"
    rows = [
        ("a.csv", 1, header, t0),
        ("a.csv", 2, '2020-01-01,P1,"said ""hi, there""",12.345\r', t0),
        ("a.csv", 2, '2020-01-01,P1,"said ""hi, there""",12.345\r', t0),
        ("a.csv", 3, "", t0),
        ("a.csv", 4, "1/5/2020,P2,x", t0),
        ("a.csv", 5, "2019-02-30,P3,x,1", t0),
        ("a.csv", 6, '2020-01-03,P4,"open quote,1', t0),
        ("a.csv", 7, "ADMISSION DATE,PATIENT ID,NOTES,HOSPITAL CHARGES", t0),
        ("a.csv", 8, "NA,None,,$5", t0),
        ("a.csv", 1, header, t1),
        ("a.csv", 2, "2021-01-01,P9,late copy,1", t1),
    ]
    parsed = intake.parse_intake_lines(_line_rows(spark, rows))
    accepted = {r.line_no: r for r in intake.accepted_encounters(parsed).collect()}
    reasons = {r.line_no: r.reason for r in intake.quarantined_lines(parsed).collect()}
    assert sorted(accepted) == [2, 8]
    assert accepted[2].patient_id == "P1"
    assert accepted[2].admission_ts == dt.datetime(2020, 1, 1)
    assert str(accepted[2].charges) == "12.35"
    assert accepted[8].admission_ts is None and accepted[8].patient_id is None and accepted[8].charges is None
    assert reasons == {4: "field_count", 5: "bad_date", 6: "field_count", 7: "bad_date"}
    summary = intake.intake_file_summary(_line_rows(spark, rows)).collect()
    assert [(r.deliveries, r.data_lines, r.accepted, r.rejected) for r in summary] == [(2, 6, 2, 4)]


def test_files_without_a_header_are_quarantined(spark):
    at = dt.datetime(2020, 1, 1)
    # Made-up files: the first one lacks its line 1.
    lines = [("a.csv", 2, "P1,2020-01-01", at), ("a.csv", 3, "", at), ("b.csv", 1, "PATIENT ID", at), ("b.csv", 2, "P2", at)]
    landed = spark.createDataFrame(lines, "file_name string, line_no long, line string, received_ts timestamp_ntz")
    found = {(r.file_name, r.line_no): r.reason for r in intake.parse_intake_lines(landed).collect()}
    assert found == {("a.csv", 2): "field_count", ("b.csv", 2): None}
