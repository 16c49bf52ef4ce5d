"""Serving many requests in one job gives each request the rows of its own section run."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from pathlib import Path

import pytest
from conftest import assert_same_rows, rows_of_spark
from wardlens.plans import display, operations, sections
from wardlens.plans.serving import read_manifest, serve_report_requests, served_request_figures
from wardlens.schema import Period
from wardlens.sources.tables import read_encounters

# Made-up dashboard requests: each section, parameters set and unset, a
# one-day period, a repeated request, a reversed period and an unknown section.
REQUESTS = [
    (1, "Patients Trend", "2017-01-01", "2020-12-31", None, None, None),
    (2, "Operating Performance", "2018-03-01", "2018-05-31", 120, None, 3),
    (3, "Patient Satisfaction", "2019-01-01", "2019-12-31", None, 90.0, None),
    (4, "Financial Performance", "2017-06-01", "2019-06-30", None, None, 5),
    (5, "Financial Performance", "2017-06-01", "2019-06-30", None, None, 5),
    (6, "Patients Trend", "2018-07-04", "2018-07-04", None, None, None),
    (7, "Operating Performance", "2019-02-01", "2019-01-01", None, None, None),
    (8, "Staffing", "2018-01-01", "2018-12-31", None, None, None),
]


def _requests(spark):
    rows = [
        (i, s, dt.date.fromisoformat(a), dt.date.fromisoformat(b), cap, tgt, top, dt.datetime(2021, 1, 1))
        for i, s, a, b, cap, tgt, top in REQUESTS
    ]
    schema = (
        "request_id bigint, section string, start_date date, end_date date, bed_capacity int, "
        "target_pct double, top_n int, requested_ts timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


def lines_of(folder: str) -> list[str]:
    """The lines of a folder's single part file, floats cut to ten digits."""
    (part,) = Path(folder).glob("part-*")
    return [re.sub(r"\d+\.\d+(E-?\d+)?", lambda m: f"{float(m[0]):.10g}", line) for line in part.read_text().splitlines()]


def test_each_request_gets_its_section_rows(spark, small_dir):
    enc = read_encounters(spark, small_dir)
    out = tempfile.mkdtemp(prefix="wardlens-serve-")
    served = serve_report_requests(_requests(spark), enc, out)
    counts = {(r.request_id, r.export_name): r.row_count for r in served.collect()}
    runs = {r.request_id: r.run for r in read_manifest(spark, out).collect()}
    assert {k[0] for k in counts} <= {1, 2, 3, 4, 5, 6}
    for rid, section, start, end, cap, target, top in REQUESTS:
        if rid not in {k[0] for k in counts}:
            continue
        period = Period.of(start, end)
        params = {"bed_capacity": cap or 150, "target": target or 85.0, "top_n": top or 10}
        single = tempfile.mkdtemp(prefix="wardlens-single-")
        sections.run_section(enc, section, single, period, **params)
        for name in (e.name for e in sections.SECTION_EXPORTS[section]):
            expected = spark.read.csv(f"{single}/{name}", header=True, inferSchema=True)
            got = spark.read.csv(f"{runs[rid]}/{name}", header=True, inferSchema=True).where(f"request_id = {rid}").drop("request_id")
            assert counts[(rid, name)] == expected.count(), (rid, name)
            assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))
            assert lines_of(f"{runs[rid]}/{name}/request_id={rid}") == lines_of(f"{single}/{name}"), (rid, name)
        for name, _ in sections.SECTION_FIGURES[section]:
            expected = spark.read.csv(f"{single}/figures/{name}", header=True, inferSchema=True)
            got = spark.read.csv(f"{runs[rid]}/figures/{name}/request_id={rid}", header=True, inferSchema=True)
            assert got.columns == expected.columns, (rid, name)
            assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_exports_without_rows_are_files_with_a_header(spark, small_dir):
    enc = read_encounters(spark, small_dir).where("admission_type = 'OUTPATIENT'")
    day = enc.where("admission_ts = date_trunc('day', admission_ts)").selectExpr("to_date(min(admission_ts))").first()[0]
    # A made-up request for a single day without inpatients.
    row = (31, "Operating Performance", day, day, None, None, None, dt.datetime(2021, 1, 1))
    out = tempfile.mkdtemp(prefix="wardlens-serve-")
    served = serve_report_requests(spark.createDataFrame([row], _requests(spark).schema), enc, out)
    assert {r.export_name: r.row_count for r in served.collect()}["inpatient_stays_by_payer.csv"] == 0
    run = read_manifest(spark, out).first().run
    assert lines_of(f"{run}/inpatient_stays_by_payer.csv/request_id=31") == ["payer,inpatient_days,share_pct"]


def test_invalid_requests_write_nothing_and_rerun_redoes_nothing(spark, small_dir):
    enc = read_encounters(spark, small_dir)
    out = tempfile.mkdtemp(prefix="wardlens-serve-")
    first = serve_report_requests(_requests(spark), enc, out)
    ids = {r.request_id for r in first.collect()}
    assert 7 not in ids and 8 not in ids
    second = serve_report_requests(_requests(spark), enc, out)
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, first.collect()))
    manifest = spark.read.parquet(f"{out}/_manifest")
    assert manifest.count() == manifest.dropDuplicates(["request_id", "export_name"]).count()


def test_a_run_never_removes_earlier_files(spark, small_dir):
    import os

    enc = read_encounters(spark, small_dir)
    out = tempfile.mkdtemp(prefix="wardlens-serve-")
    serve_report_requests(_requests(spark), enc, out)
    before = {os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs}
    serve_report_requests(_requests(spark), enc, out)
    after = {os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs}
    assert before <= after


def test_periods_outside_the_data_are_answered_without_rows(spark, small_dir):
    from wardlens.plans.requests import request_bed_occupancy, request_patient_kpis, request_top_departments

    enc = read_encounters(spark, small_dir)
    rows = [
        # Made-up requests: one long before the data, one reaching far past it.
        (21, "Patients Trend", dt.date(1990, 1, 1), dt.date(1990, 12, 31), None, None, None, dt.datetime(2021, 1, 1)),
        (22, "Patients Trend", dt.date(2020, 12, 1), dt.date(2090, 12, 31), 10, None, 2, dt.datetime(2021, 1, 1)),
    ]
    schema = (
        "request_id bigint, section string, start_date date, end_date date, bed_capacity int, "
        "target_pct double, top_n int, requested_ts timestamp_ntz"
    )
    req = spark.createDataFrame(rows, schema)
    kpis = {r.request_id: r for r in request_patient_kpis(req, enc).collect()}
    assert kpis[21].total_patients == 0 and kpis[21].avg_age is None
    tail = enc.where("admission_ts >= TIMESTAMP_NTZ '2020-12-01 00:00:00'").count()
    assert kpis[22].total_patients == tail
    beds = {r.request_id: r for r in request_bed_occupancy(req, enc).collect()}
    assert beds[21].inpatient_bed_days == 0.0 and beds[22].bed_capacity == 10
    top = request_top_departments(req, enc).collect()
    assert {r.request_id for r in top} == {22} and len(top) == 2


def test_each_request_gets_the_tiles_of_its_own_section(spark, small_dir):
    encounters = read_encounters(spark, small_dir)
    days = [r[0] for r in encounters.where("hour(admission_ts) + minute(admission_ts) = 0").select("admission_ts").distinct().orderBy("admission_ts").collect()]
    start, middle, end = (days[k].date().isoformat() for k in (5, len(days) // 2, -5))
    # Made-up requests: two of one section, a one-day period, and two that are not valid.
    asked = [
        (1, "Patients Trend", start, end, None),
        (2, "Operating Performance", start, middle, 40),
        (3, "Operating Performance", start, middle, None),
        (4, "Patient Satisfaction", middle, end, None),
        (5, "Financial Performance", start, end, None),
        (6, "Patient Satisfaction", middle, middle, None),
        (7, "Staffing", start, end, None),
        (8, "Patients Trend", end, start, None),
    ]
    schema = "request_id long, section string, start_date string, end_date string, bed_capacity int"
    requests = spark.createDataFrame(asked, schema).selectExpr(
        "request_id", "section", "date(start_date) start_date", "date(end_date) end_date", "bed_capacity", "double(null) target_pct", "int(null) top_n"
    )
    found: dict[int, dict[str, tuple]] = {}
    for r in served_request_figures(requests, encounters, tempfile.mkdtemp(prefix="wardlens-figures-")).collect():
        found.setdefault(r.request_id, {})[r.figure] = (r.value, r.value_text)
    assert {k: len(v) for k, v in found.items()} == {1: 3, 2: 4, 3: 4, 4: 4, 5: 3, 6: 4}
    for request, _, first, last, beds in asked[:6]:
        period = Period.of(first, last)
        tiles = {r.tile: r.value_text for r in display.kpi_tiles_text(encounters, period).collect()}
        for figure, (value, text) in found[request].items():
            if figure == "bed_occupancy":
                assert value == pytest.approx(operations.bed_occupancy(encounters, period, beds or 150).first().occupancy_pct)
                assert float(text.rstrip("%")) == pytest.approx(value, abs=0.00501)
            else:
                assert text == tiles[figure]
                assert (value is None) == (text is None or figure == "top_department")
