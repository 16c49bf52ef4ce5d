"""Hand-derived answers on a small made-up encounter export.

The eleven rows below are invented for the test. The period is 2019-11-01 to
2020-02-29; the first eight rows fall inside it. Of the last three, one is
admitted at 10:00 on the end date, one a day early and one has no date.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from wardlens.plans import finance, operations, satisfaction, volume
from wardlens.schema import Period
from wardlens.sources.csv_files import read_encounters_csv, write_report_csv

GOLDEN_CSV = """PATIENT ID,ADMISSION DATE,DISCHARGE DATE,AGE,DEPARTMENT/SPECIALTY,ADMISSION TYPE,PAYER,LENGTH OF STAY,HOSPITAL CHARGES,READMISSION,CLIENT SATISFACTION,WAITING TIME,SCALE
P01,2019-11-01 00:00:00,2019-11-05,0,CARDIOLOGY,INPATIENT,PUBLIC,4,4000.00,Yes,Yes,10,HAPPY
P02,2019-11-15 00:00:00,2019-11-15,17,CARDIOLOGY,OUTPATIENT,PRIVATE,0,200.00,No,No,20,UNSATISFIED
P03,2019-12-31 00:00:00,2020-01-06,18,NEUROLOGY,INPATIENT,PUBLIC,6,9000.00," yes ",Yes,30,HAPPY
P02,2020-01-01 00:00:00,2020-01-01,17.5,NEUROLOGY,OUTPATIENT,SELF,0,300.00,0,No,40,AVERAGE
,2020-01-20 00:00:00,2020-01-22,64,NEUROLOGY,INPATIENT,PRIVATE,2,1000.00,2,,,
P06,2020-02-10 00:00:00,2020-02-10,65,ONCOLOGY,OUTPATIENT,None,0,N/A,maybe," YES ",50,SATISFIED
P07,2020-02-14 00:00:00,,91,,INPATIENT,SELF,,500.00,NO,unsure,60,GREAT
P08,2020-02-29 00:00:00,2020-03-10,101,ONCOLOGY,INPATIENT,PUBLIC,10,4200.00,1,yes,70,HAPPY
P09,2020-02-29 10:00:00,2020-03-01,40,CARDIOLOGY,INPATIENT,PUBLIC,1,700.00,No,Yes,5,HAPPY
P10,2019-10-31 00:00:00,2019-11-20,50,CARDIOLOGY,INPATIENT,PUBLIC,20,800.00,No,Yes,5,HAPPY
P11,,,30,CARDIOLOGY,OUTPATIENT,PUBLIC,0,900.00,No,Yes,5,HAPPY
"""

PERIOD = Period.of("2019-11-01", "2020-02-29")


@pytest.fixture(scope="module")
def enc(spark):
    folder = tempfile.mkdtemp(prefix="wardlens-golden-")
    path = os.path.join(folder, "encounters.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(GOLDEN_CSV)
    return read_encounters_csv(spark, path).cache()


def close(a, b):
    return a is None and b is None or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12))


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_load(enc):
    assert enc.count() == 11
    assert enc.where("payer IS NULL").count() == 1


def test_volume(enc):
    k = volume.patient_kpis(enc, PERIOD).first()
    assert (k.total_patients, k.avg_patients_per_day, k.avg_age) == (8, 8 / 121, 46.6875)
    months = {(r.year, r.month): r.patients for r in volume.patients_per_month(enc, PERIOD).collect()}
    assert months == {(2019, 11): 2, (2019, 12): 1, (2020, 1): 2, (2020, 2): 3}
    matrix = {r.year: r for r in volume.patients_year_month_matrix(enc, PERIOD).collect()}
    assert (matrix[2019].nov, matrix[2019].dec, matrix[2019].jan) == (2, 1, None)
    assert (matrix[2020].jan, matrix[2020].feb, matrix[2020].mar) == (2, 3, None)
    depts = [(r.department, r.patients) for r in volume.patients_per_department(enc, PERIOD).collect()]
    assert depts == [("NEUROLOGY", 3), ("CARDIOLOGY", 2), ("ONCOLOGY", 2)]
    trend = sorted((r.year, r.month, r.inpatient, r.outpatient) for r in volume.admission_type_trend(enc, PERIOD).collect())
    assert [t[2:] for t in trend] == [(1, 1), (1, 0), (1, 1), (2, 1)]
    mix = {r.payer: (r.patients, r.share_pct) for r in volume.payer_mix(enc, PERIOD).collect()}
    assert mix == {"PUBLIC": (3, 3 / 7 * 100), "PRIVATE": (2, 2 / 7 * 100), "SELF": (2, 2 / 7 * 100)}
    grid = {r.department: r for r in volume.department_month_volume(enc, PERIOD).collect()}
    assert grid["CARDIOLOGY"].nov == 2 and grid["CARDIOLOGY"].dec == 0
    assert (grid["NEUROLOGY"].dec, grid["NEUROLOGY"].jan, grid["ONCOLOGY"].feb) == (1, 2, 2)


def test_operations(enc):
    k = operations.operating_kpis(enc, PERIOD).first()
    assert close(k.avg_length_of_stay, 22 / 7) and close(k.readmission_rate_pct, 5 / 7 * 100)
    assert close(k.avg_treatment_cost, 19200 / 7)
    b = operations.bed_occupancy(enc, PERIOD).first()
    assert (b.inpatient_bed_days, b.available_bed_days, b.occupancy_band) == (22.0, 18150, "low")
    assert close(b.occupancy_pct, 22 / 18150 * 100)
    inp = {r.department: (r.total_admissions, r.avg_length_of_stay) for r in operations.inpatient_by_department(enc, PERIOD).collect()}
    assert inp == {"CARDIOLOGY": (1, 4.0), "NEUROLOGY": (1, 4.0), "ONCOLOGY": (1, 10.0)}
    stay = sorted((r.year, r.month, r.avg_length_of_stay) for r in operations.avg_stay_per_month(enc, PERIOD).collect())
    assert [s[2] for s in stay] == [2.0, 6.0, 1.0, 5.0]
    days = as_map(operations.inpatient_days_by_payer(enc, PERIOD), "payer", "inpatient_days")
    assert days == {"PRIVATE": 2.0, "PUBLIC": 20.0, "SELF": 0.0}
    cost = as_map(operations.avg_cost_by_age_group(enc, PERIOD), "age_group", "avg_treatment_cost")
    assert cost == {"1-17": 200.0, "18-64": 5000.0, "65-90": None}
    top = [(r.department, r.revenue) for r in operations.top_departments_by_revenue(enc, PERIOD).collect()]
    assert top == [("NEUROLOGY", 10300.0), ("CARDIOLOGY", 4200.0), ("ONCOLOGY", 4200.0)]
    assert [r.department for r in operations.top_departments_by_revenue(enc, PERIOD, 2).collect()] == ["NEUROLOGY", "CARDIOLOGY"]


def test_satisfaction(enc):
    k = satisfaction.satisfaction_kpis(enc, PERIOD).first()
    assert close(k.satisfaction_rate_pct, 2 / 7 * 100) and k.avg_waiting_minutes == 40.0
    best = satisfaction.top_satisfaction_department(enc, PERIOD).collect()
    assert [(r.department, r.satisfaction_rate_pct) for r in best] == [("CARDIOLOGY", 50.0)]
    split = {r.year: r for r in satisfaction.satisfaction_split_by_year(enc, PERIOD).collect()}
    assert close(split[2019].satisfaction_rate_pct, 2 / 3 * 100) and close(split[2019].dissatisfaction_rate_pct, 1 / 3 * 100)
    assert close(split[2020].satisfaction_rate_pct, 40.0) and close(split[2020].dissatisfaction_rate_pct, 20.0)
    assert not split[2019].meets_target and not split[2020].meets_target
    likert = [(r.position, r.responses) for r in satisfaction.likert_distribution(enc, PERIOD).orderBy("position").collect()]
    assert likert == [(1, None), (2, 1), (3, 1), (4, 1), (5, 3)]
    counts = {r.category: (r.responses, r.share_pct) for r in satisfaction.satisfaction_counts(enc, PERIOD).collect()}
    assert counts == {"Satisfied": (4, 4 / 6 * 100), "Unsatisfied": (2, 2 / 6 * 100)}
    by_dept = {r.department: (r.satisfaction_rate_pct, r.meets_target) for r in satisfaction.satisfaction_by_department(enc, PERIOD).collect()}
    assert by_dept["CARDIOLOGY"] == (50.0, False) and by_dept["ONCOLOGY"] == (100.0, True)
    assert close(by_dept["NEUROLOGY"][0], 1 / 3 * 100)


def test_finance(enc):
    k = finance.financial_kpis(enc, PERIOD).first()
    assert close(k.total_revenue_billions, 19200 / 1e9) and close(k.revenue_per_inpatient_day, 850.0)
    assert close(k.revenue_per_outpatient_visit, 500 / 3)
    ranked = [(r.department, r.revenue_rank, r.is_top) for r in finance.department_revenue(enc, PERIOD).orderBy("revenue_rank").collect()]
    assert ranked == [("NEUROLOGY", 1, True), ("CARDIOLOGY", 2, True), ("ONCOLOGY", 3, True)]
    assert as_map(finance.revenue_by_admission_type(enc, PERIOD), "admission_type", "revenue") == {"INPATIENT": 18700.0, "OUTPATIENT": 500.0}
    assert as_map(finance.revenue_by_month(enc, PERIOD), "year_month", "revenue") == {
        "2019-11": 4200.0, "2019-12": 9000.0, "2020-01": 1300.0, "2020-02": 4700.0,
    }
    assert as_map(finance.revenue_by_payer(enc, PERIOD), "payer", "revenue") == {"PRIVATE": 1200.0, "PUBLIC": 17200.0, "SELF": 800.0}
    bands = [r.revenue for r in finance.revenue_by_age_group(enc, PERIOD).orderBy("position").collect()]
    assert bands == [9500.0, 0.0, 0.0, 1000.0, 0.0, 500.0]


def test_empty_period(enc):
    empty = Period.of("2030-01-01", "2030-01-31")
    k = volume.patient_kpis(enc, empty).first()
    assert (k.total_patients, k.avg_age) == (0, None)
    assert satisfaction.top_satisfaction_department(enc, empty).count() == 0
    assert satisfaction.likert_distribution(enc, empty).count() == 5
    assert satisfaction.satisfaction_counts(enc, empty).count() == 2
    assert finance.revenue_by_age_group(enc, empty).count() == 6
    assert finance.financial_kpis(enc, empty).first().revenue_per_inpatient_day is None


def test_reversed_period_is_refused(enc):
    with pytest.raises(ValueError):
        volume.patient_kpis(enc, Period.of("2020-02-01", "2020-01-01"))


def test_csv_round_trip(spark, enc):
    folder = tempfile.mkdtemp(prefix="wardlens-export-") + "/departmental_revenue.csv"
    report = finance.department_revenue(enc, PERIOD)
    write_report_csv(report, folder, order_by=["revenue_rank"])
    back = spark.read.csv(folder, header=True, inferSchema=True)
    assert back.columns == report.columns
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in report.orderBy("revenue_rank").collect()]


def test_kpi_tiles_text(enc):
    from wardlens.plans.display import kpi_tiles_text

    tiles = {r.tile: r.value_text for r in kpi_tiles_text(enc, PERIOD).collect()}
    assert tiles == {
        "total_patients": "8",
        "avg_patients_per_day": "0.1",
        "avg_age": "46.7",
        "avg_length_of_stay": "3.1 days",
        "readmission_rate": "71.43%",
        "avg_treatment_cost": "$2,742.86",
        "satisfaction_rate": "28.57%",
        "avg_waiting_time": "40.0 min",
        "total_revenue": "$0.00B",
        "revenue_per_inpatient_day": "$850.00",
        "revenue_per_outpatient_visit": "$166.67",
        "top_department": "CARDIOLOGY",
        "top_department_rate": "50.00%",
    }


def test_csv_export_with_row_numbers(spark, enc):
    folder = tempfile.mkdtemp(prefix="wardlens-export-") + "/revenue_payer.csv"
    write_report_csv(finance.revenue_by_payer(enc, PERIOD), folder, order_by=["payer"], ordinal="row")
    back = [(r.row, r.payer) for r in spark.read.csv(folder, header=True, inferSchema=True).collect()]
    assert back == [(0, "PRIVATE"), (1, "PUBLIC"), (2, "SELF")]
