"""Section jobs write five headed exports holding the section's reports."""

from __future__ import annotations

import tempfile

import pytest

from conftest import assert_same_rows, rows_of_spark
from wardlens.plans import operations, sections
from wardlens.plans.serving import serve_report_requests
from wardlens.schema import Period
from wardlens.sources.tables import read_encounters


@pytest.mark.parametrize("section", list(sections.SECTION_EXPORTS))
def test_section_exports_hold_the_reports(spark, small_dir, section):
    enc = read_encounters(spark, small_dir)
    out = tempfile.mkdtemp(prefix="wardlens-section-")
    result = {r.export_name: r.row_count for r in sections.run_section(enc, section, out).collect()}
    assert list(result) == [e.name for e in sections.SECTION_EXPORTS[section]]
    for e in sections.SECTION_EXPORTS[section]:
        back = spark.read.csv(f"{out}/{e.name}", header=True)
        assert back.count() == result[e.name]
        assert back.columns == e.report(enc, Period.of("2017-01-01", "2020-12-31")).columns
    assert spark.read.csv(f"{out}/period_check", header=True).count() == 1
    for name, _ in sections.SECTION_FIGURES[section]:
        assert spark.read.csv(f"{out}/figures/{name}", header=True).count() <= 1


@pytest.mark.parametrize("start,end", [("2018-02-11", "2019-06-03"), ("2018-07-04", "2018-07-04"), ("1990-01-01", "2090-12-31")])
@pytest.mark.parametrize("section", list(sections.SECTION_EXPORTS))
def test_section_values_are_those_of_the_single_reports(spark, small_dir, section, start, end):
    enc, period = read_encounters(spark, small_dir), Period.of(start, end)
    params = {"bed_capacity": 70, "target": 60.0, "top_n": 4}
    out = tempfile.mkdtemp(prefix="wardlens-section-")
    sections.run_section(enc, section, out, period, **params)
    reports = {e.name: e.build(enc, period, params) for e in sections.SECTION_EXPORTS[section]}
    reports |= {f"figures/{name}": report(enc, period, params) for name, report in sections.SECTION_FIGURES[section]}
    for name, report in reports.items():
        expected = sections.percent_text(report) if name in sections.TEXT_PERCENT_EXPORTS else report
        got = spark.read.csv(f"{out}/{name}", header=True, schema=expected.schema)
        assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def counted(encounters, counter):
    """The same rows, each adding one to the counter whenever it is read."""

    def read(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return encounters.mapInArrow(read, encounters.schema)


def test_encounters_are_read_once_for_a_section_and_twice_for_all_requests(spark, small_dir):
    enc = read_encounters(spark, small_dir)
    n = enc.count()
    for section in sections.SECTION_EXPORTS:
        counter = spark.sparkContext.accumulator(0)
        sections.run_section(counted(enc, counter), section, tempfile.mkdtemp(prefix="wardlens-section-"))
        assert counter.value == n, section
    counter = spark.sparkContext.accumulator(0)
    asked = spark.read.parquet(f"{small_dir}/report_requests.parquet").where("request_id % 40 = 0")
    serve_report_requests(asked, counted(enc, counter), tempfile.mkdtemp(prefix="wardlens-serve-")).collect()
    assert counter.value == 2 * n


def test_percent_exports_are_two_decimal_text(spark, small_dir):
    enc = read_encounters(spark, small_dir)
    out = tempfile.mkdtemp(prefix="wardlens-section-")
    sections.run_section(enc, "Patient Satisfaction", out)
    back = spark.read.csv(f"{out}/satisfaction_rates.csv", header=True)
    for r in back.collect():
        whole, frac = r.satisfaction_rate_pct.split(".")
        assert whole.isdigit() and len(frac) == 2


def test_top_n_limits_the_income_export(spark, small_dir):
    enc = read_encounters(spark, small_dir)
    out = tempfile.mkdtemp(prefix="wardlens-section-")
    result = {r.export_name: r.row_count for r in sections.run_section(enc, "Operating Performance", out, top_n=3).collect()}
    assert result["top_10_departments_generating_top_income.csv"] == 3
    assert operations.top_departments_by_revenue(enc, k=3).count() == 3


def test_reversed_period_is_refused_before_writing(spark, small_dir):
    enc = read_encounters(spark, small_dir)
    with pytest.raises(ValueError):
        sections.run_section(enc, "Patients Trend", tempfile.mkdtemp(), Period.of("2020-01-02", "2020-01-01"))
