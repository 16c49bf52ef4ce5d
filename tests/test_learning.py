"""Learned models: checked on held-out rows and against simple baselines."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlens.plans import learning
from wardlens.sources.tables import read_encounters


@pytest.fixture(scope="module")
def enc(spark, mid_dir):
    return read_encounters(spark, mid_dir)


def test_risk_scores_cover_every_row_and_beat_the_base_rate(enc):
    scored = learning.readmission_risk_scores(enc).toPandas()
    assert len(scored) == enc.count()
    assert scored.risk_score.between(0, 1).all()
    train = scored[~scored.in_holdout & scored.readmission_flag.notna()]
    held = scored[scored.in_holdout]
    y = (held.readmission_flag > 0).astype(float).to_numpy()
    prior = float((train.readmission_flag > 0).mean())

    def log_loss(p):
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))

    assert log_loss(held.risk_score.to_numpy()) <= log_loss(np.full(len(y), prior)) + 1e-3


def _stay_errors(pred):
    train = pred[~pred.in_holdout & pred.length_of_stay.notna() & (pred.length_of_stay >= 0)]
    held = pred[pred.in_holdout]
    rmse = math.sqrt(float(np.mean((held.predicted_stay - held.length_of_stay) ** 2)))
    base = math.sqrt(float(np.mean((train.length_of_stay.mean() - held.length_of_stay) ** 2)))
    return rmse, base


def test_stay_predictions_do_not_overfit(enc):
    pred = learning.length_of_stay_prediction(enc).toPandas()
    assert len(pred) == enc.where("admission_type = 'INPATIENT'").count()
    assert (pred.predicted_stay >= 0).all()
    # Stays in this data barely depend on the inputs; the model must not do
    # worse than the training mean on rows it did not see.
    rmse, base = _stay_errors(pred)
    assert rmse <= base * 1.01


def test_stay_predictions_learn_a_planted_department_effect(spark):
    from wardlens.schema import ENCOUNTER_SCHEMA

    rng = np.random.default_rng(3)
    base = dict.fromkeys(ENCOUNTER_SCHEMA.fieldNames())
    rows = []
    # Made-up inpatient stays: one department stays four days longer.
    for i in range(3000):
        dept = ["LONG", "SHORT", "MID"][i % 3]
        stay = {"LONG": 8.0, "SHORT": 2.0, "MID": 4.0}[dept] + float(rng.integers(0, 3))
        rows.append(
            dict(base, admission_ts=dt.datetime(2019, 1 + i % 12, 1), department=dept, admission_type="INPATIENT",
                 payer="P", age=float(rng.integers(1, 90)), length_of_stay=stay)
        )
    pred = learning.length_of_stay_prediction(spark.createDataFrame(rows, ENCOUNTER_SCHEMA)).toPandas()
    rmse, base_rmse = _stay_errors(pred)
    assert rmse < 0.5 * base_rmse


def test_clusters_are_complete_and_repeatable(enc):
    first = {r.department: r.cluster for r in learning.department_profile_clusters(enc).collect()}
    again = {r.department: r.cluster for r in learning.department_profile_clusters(enc).collect()}
    assert first == again
    assert set(first) == {r.department for r in enc.select("department").distinct().collect() if r.department is not None}
    assert set(first.values()) <= set(range(4))


def test_forecast_beats_a_flat_mean_on_a_held_out_year(enc):
    cutoff = dt.datetime(2020, 4, 1)
    history = enc.where(F.col("admission_ts") < F.lit(cutoff))
    forecast = learning.admissions_forecast(history).toPandas()
    actual = (
        enc.where((F.col("admission_ts") >= F.lit(cutoff)) & F.col("department").isNotNull())
        .groupBy("department", F.year("admission_ts").alias("year"), F.month("admission_ts").alias("month"))
        .count()
        .toPandas()
    )
    top = actual.groupby("department")["count"].sum().nlargest(8).index
    hist = history.where(F.col("department").isin(list(top))).groupBy(
        "department", F.trunc(F.to_date("admission_ts"), "month").alias("m")
    ).count().toPandas()
    flat = hist.groupby("department")["count"].mean()
    merged = actual[actual.department.isin(top)].merge(forecast, on=["department", "year", "month"])
    assert len(merged) > 0
    err = float(np.mean(np.abs(merged.forecast_admissions - merged["count"])))
    base = float(np.mean(np.abs(merged.department.map(flat) - merged["count"])))
    assert err < base
    assert (forecast.forecast_admissions >= 0).all()
    assert forecast.groupby("department").size().eq(12).all()


def test_cluster_assignments_are_settled(enc):
    # At a settled clustering every department is nearest to its own cluster's centre.
    rows = learning.department_profile_clusters(enc).toPandas()
    cols = [f"share_m{i:02d}" for i in range(1, 13)] + ["avg_stay", "avg_charge"]
    x = rows[cols].astype(float).copy()
    x["log_volume"] = np.log1p(rows.encounters.astype(float))
    std = x.std(ddof=1).replace(0, 1.0)
    z = ((x - x.mean()) / std).to_numpy()
    labels = rows.cluster.to_numpy()
    weights = rows.encounters.to_numpy()  # departments count by their encounters
    centres = {c: np.average(z[labels == c], axis=0, weights=weights[labels == c]) for c in np.unique(labels)}
    for point, label in zip(z, labels):
        dist = {c: float(np.sum((point - centre) ** 2)) for c, centre in centres.items()}
        assert dist[label] <= min(dist.values()) + 1e-9
