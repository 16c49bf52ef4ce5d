"""Sketch-based estimates and fits, checked against exact brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from wardlens import jobs
from wardlens.functions import charge_amount
from wardlens.sources.tables import read_encounters


@pytest.fixture(scope="module")
def rows(spark, mid_dir):
    df = read_encounters(spark, mid_dir).withColumn("charge", charge_amount("charges").cast("double"))
    return df.toPandas()


def test_approx_distinct_within_five_percent(spark, mid_dir, rows):
    exact = rows.dropna(subset=["department"]).groupby("department").patient_id.nunique()
    got = {r.department: r.approx_patients for r in jobs.approx_distinct_patients_by_department(spark, mid_dir).collect()}
    assert set(got) == set(exact.index)
    for dept, n in exact.items():
        assert abs(got[dept] - n) <= 0.05 * n, dept


def _check_quantiles(values: pd.Series, q: float, got: float) -> None:
    s = np.sort(values.to_numpy())
    n = len(s)
    target = math.ceil(q * n)
    positions = np.nonzero(s == got)[0] + 1
    assert len(positions) > 0, "not a value of the group"
    assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_length_of_stay_quantiles(spark, mid_dir, rows):
    inp = rows[(rows.admission_type == "INPATIENT") & rows.length_of_stay.notna() & rows.department.notna()]
    got = jobs.approx_length_of_stay_quantiles(spark, mid_dir).collect()
    assert len(got) == inp.department.nunique()
    for r in got:
        group = inp[inp.department == r.department].length_of_stay
        assert r.stays == len(group)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            _check_quantiles(group, q, v)


def test_charge_quantiles(spark, mid_dir, rows):
    charged = rows[rows.charge.notna() & rows.payer.notna()]
    for r in jobs.approx_charge_quantiles_by_payer(spark, mid_dir).collect():
        group = charged[charged.payer == r.payer].charge
        assert r.charged_rows == len(group)
        _check_quantiles(group, 0.5, r.p50)
        _check_quantiles(group, 0.95, r.p95)


def test_waiting_quantiles(spark, mid_dir, rows):
    waits = rows[rows.waiting_minutes.notna() & rows.department.notna()]
    for r in jobs.approx_waiting_time_quantiles(spark, mid_dir).collect():
        group = waits[waits.department == r.department].waiting_minutes
        assert r.waits == len(group)
        _check_quantiles(group, 0.5, r.p50)
        _check_quantiles(group, 0.9, r.p90)


def test_regression_matches_numpy(spark, mid_dir, rows):
    inp = rows[
        (rows.admission_type == "INPATIENT") & rows.length_of_stay.notna() & rows.charge.notna() & rows.department.notna()
    ]
    got = {r.department: r for r in jobs.charges_stay_regression(spark, mid_dir).collect()}
    assert set(got) == set(inp.department.unique())
    for dept, g in inp.groupby("department"):
        r = got[dept]
        assert r.n == len(g)
        if g.length_of_stay.nunique() < 2:
            assert r.slope is None and r.intercept is None and r.r2 is None
            continue
        slope, intercept = np.polyfit(g.length_of_stay, g.charge, 1)
        assert math.isclose(r.slope, slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.intercept, intercept, rel_tol=1e-6, abs_tol=1e-4)
        if g.charge.nunique() > 1:
            r2 = np.corrcoef(g.length_of_stay, g.charge)[0, 1] ** 2
            assert math.isclose(r.r2, r2, rel_tol=1e-6, abs_tol=1e-9)


def test_logistic_fit_is_the_maximum(spark, mid_dir, rows):
    answer = rows.satisfaction.str.strip(" \t\n\r\f\v").str.lower()
    data = rows[answer.isin(["yes", "no"]) & rows.waiting_minutes.notna()]
    y = (answer[data.index] == "yes").astype(float).to_numpy()
    x = data.waiting_minutes.to_numpy()
    r = jobs.satisfaction_wait_model(spark, mid_dir).collect()[0]
    assert r.rows == len(y)

    def nll(b0, b1):
        eta = b0 + b1 * x
        return float(np.mean(np.logaddexp(0, eta) - y * eta))

    assert math.isclose(r.log_loss, nll(r.intercept, r.minutes_coefficient), rel_tol=1e-9)
    # The gradient vanishes at the maximum, and nearby points are no better.
    p = 1 / (1 + np.exp(-(r.intercept + r.minutes_coefficient * x)))
    assert abs(np.mean(y - p)) < 1e-8 and abs(np.mean((y - p) * x)) < 1e-6
    for d0, d1 in ((1e-3, 0), (-1e-3, 0), (0, 1e-5), (0, -1e-5)):
        assert nll(r.intercept + d0, r.minutes_coefficient + d1) >= r.log_loss


def test_logistic_without_maximum_gives_nulls(spark):
    from wardlens.plans.models import satisfaction_wait_model
    from wardlens.schema import ENCOUNTER_SCHEMA

    # Made-up rows in which waiting time separates the answers perfectly.
    base = dict.fromkeys(ENCOUNTER_SCHEMA.fieldNames())
    rows = [dict(base, satisfaction="Yes", waiting_minutes=float(w)) for w in (1, 2, 3)] + [
        dict(base, satisfaction="no", waiting_minutes=float(w)) for w in (4, 5)
    ]
    df = spark.createDataFrame(rows, ENCOUNTER_SCHEMA)
    r = satisfaction_wait_model(df).collect()[0]
    assert r.rows == 5 and r.intercept is None and r.minutes_coefficient is None and r.log_loss is None
