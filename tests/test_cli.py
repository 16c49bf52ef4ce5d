"""The command-line runner."""

from __future__ import annotations

import tempfile

import pytest

from wardlens.__main__ import available_jobs, main


def test_every_registered_report_is_runnable():
    jobs = available_jobs()
    assert {"patient_kpis", "serve_report_requests", "stream_monthly_volume", "ingest_encounter_csv"} <= set(jobs)
    assert len(jobs) >= 75


def test_runs_a_report_into_csv(spark, small_dir):
    out = tempfile.mkdtemp(prefix="wardlens-cli-") + "/top"
    assert main(["top_departments_by_revenue", small_dir, "--start", "2019-01-01", "--end", "2019-12-31", "--csv", out]) == 0
    back = spark.read.csv(out, header=True)
    assert back.columns == ["department", "revenue"] and back.count() == 10


def test_rejects_a_period_for_a_whole_table_report(small_dir):
    with pytest.raises(SystemExit):
        main(["patient_visit_summary", small_dir, "--start", "2019-01-01", "--end", "2019-12-31"])
