"""Approximate distinct counts and quantiles over the whole encounter table.

These use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so each group's state stays small and combines map-side
however many rows a department or payer holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.aggregate import aggregate_by
from wardlens.plans.common import charge, is_inpatient

# Relative standard deviation of the distinct-count sketch. Estimates must lie
# within 5 %; 1 % puts that bound at five standard deviations.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: rank error at most n / accuracy, well inside the
# required 0.01 * n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_by_department(encounters: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct patient ids per department."""
    rows = encounters.select("department", "patient_id")
    return aggregate_by(rows, ["department"], F.approx_count_distinct("patient_id", rsd).alias("approx_patients"))


def _quantiles(rows: DataFrame, key: str, value: str, count_name: str, probs: dict[str, float]) -> DataFrame:
    qs = F.percentile_approx(value, list(probs.values()), QUANTILE_ACCURACY)
    agg = aggregate_by(rows, [key], F.count(F.lit(1)).alias(count_name), qs.alias("q"))
    return agg.select(key, count_name, *[F.col("q")[i].alias(name) for i, name in enumerate(probs)])


def approx_length_of_stay_quantiles(encounters: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile inpatient stay per department."""
    rows = encounters.where(is_inpatient() & F.col("length_of_stay").isNotNull()).select(
        "department", "length_of_stay"
    )
    return _quantiles(rows, "department", "length_of_stay", "stays", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_charge_quantiles_by_payer(encounters: DataFrame) -> DataFrame:
    """Median and 95th percentile charge per payer."""
    rows = encounters.select("payer", charge().cast("double").alias("charge")).where(F.col("charge").isNotNull())
    return _quantiles(rows, "payer", "charge", "charged_rows", {"p50": 0.5, "p95": 0.95})


def approx_waiting_time_quantiles(encounters: DataFrame) -> DataFrame:
    """Median and 90th percentile waiting time per department."""
    rows = encounters.where(F.col("waiting_minutes").isNotNull()).select("department", "waiting_minutes")
    return _quantiles(rows, "department", "waiting_minutes", "waits", {"p50": 0.5, "p90": 0.9})
