"""Invariants across reports, and independence from row order and partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of_spark
from wardlens.plans import finance, operations, volume
from wardlens.schema import Period
from wardlens.sources.tables import read_encounters


@pytest.fixture(scope="module")
def enc(spark, small_dir):
    return read_encounters(spark, small_dir).cache()


def test_monthly_counts_add_up_to_the_total(enc):
    total = volume.patient_kpis(enc).first().total_patients
    assert sum(r.patients for r in volume.patients_per_month(enc).collect()) == total


def test_monthly_revenue_adds_up_to_the_total(enc):
    total = finance.financial_kpis(enc).first().total_revenue_billions * 1e9
    monthly = sum(r.revenue for r in finance.revenue_by_month(enc).collect())
    assert monthly == pytest.approx(total, rel=1e-12)


def test_top_departments_are_the_marked_rows(enc):
    top = [(r.department, r.revenue) for r in operations.top_departments_by_revenue(enc).collect()]
    marked = [
        (r.department, r.revenue)
        for r in finance.department_revenue(enc).where("is_top").orderBy("revenue_rank").collect()
    ]
    assert top == marked


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=9), seed=st.integers(min_value=0, max_value=1000))
def test_results_do_not_depend_on_partitioning(enc, parts, seed):
    shuffled = enc.orderBy(F.rand(seed)).repartition(parts)
    for report in (volume.payer_mix, finance.revenue_by_payer, operations.inpatient_by_department):
        assert_same_rows(rows_of_spark(report(shuffled)), rows_of_spark(report(enc)), rel=1e-12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(start=st.dates(dt.date(2016, 9, 1), dt.date(2021, 4, 30)), days=st.integers(min_value=0, max_value=400))
def test_period_rows_split_exactly_by_month(enc, start, days):
    period = Period(start, start + dt.timedelta(days=days))
    total = volume.patient_kpis(enc, period).first().total_patients
    assert sum(r.patients for r in volume.patients_per_month(enc, period).collect()) == total
