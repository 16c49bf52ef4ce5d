"""Encounters stored by admission month: same results, fewer files read."""

from __future__ import annotations

import os
import re
import tempfile

from conftest import assert_same_rows, rows_of_spark
from wardlens.plans import finance, volume
from wardlens.schema import Period
from wardlens.sources.tables import read_encounters, store_encounters


def test_month_layout_gives_the_same_reports_and_prunes(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="wardlens-store-")
    store_encounters(read_encounters(spark, small_dir), f"{folder}/encounters.parquet")
    stored = read_encounters(spark, folder)
    plain = read_encounters(spark, small_dir)
    assert stored.count() == plain.count()
    period = Period.of("2019-03-01", "2019-03-31")
    for report in (volume.patient_kpis, volume.patients_per_department, finance.revenue_by_payer):
        assert_same_rows(rows_of_spark(report(stored, period)), rows_of_spark(report(plain, period)))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = volume.patient_kpis(stored, period)._jdf.queryExecution().explainString(mode)
    assert re.search(r"PartitionFilters: \[.*admission_month", plan)
    months = [d for d in os.listdir(f"{folder}/encounters.parquet") if d.startswith("admission_month=")]
    assert len(months) > 40


def test_writers_never_replace_an_existing_folder(spark, small_dir):
    import pytest
    from pyspark.errors import AnalysisException

    from wardlens.sources.csv_files import write_report_csv

    folder = tempfile.mkdtemp(prefix="wardlens-store-")
    enc = read_encounters(spark, small_dir)
    store_encounters(enc, f"{folder}/encounters.parquet")
    with pytest.raises(AnalysisException):
        store_encounters(enc, f"{folder}/encounters.parquet")
    write_report_csv(volume.patient_kpis(enc), f"{folder}/kpis")
    with pytest.raises(AnalysisException):
        write_report_csv(volume.patient_kpis(enc), f"{folder}/kpis")
    assert read_encounters(spark, folder).count() == enc.count()
