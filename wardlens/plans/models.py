"""Statistical fits over the whole encounter table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.aggregate import aggregate_by
from wardlens.plans.common import answer, charge, is_inpatient
from wardlens.plans.sql_terms import CHARGE
from wardlens.session import ensure_checkpoint_dir


def charges_stay_regression(encounters: DataFrame) -> DataFrame:
    """Least-squares line of charge on length of stay per department, for inpatients.

    Built from Spark's streaming moments (covariance, variances, means), which
    merge partial states exactly and stay numerically stable on large groups.
    Slope and intercept are null when all stays of a department are equal; r2
    is also null when all charges are equal.
    """
    rows = encounters.where(is_inpatient() & F.col("length_of_stay").isNotNull()).select(
        "department", F.col("length_of_stay").alias("x"), charge().cast("double").alias("y")
    ).where(F.col("y").isNotNull())
    agg = aggregate_by(
        rows,
        ["department"],
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("sxy"),
        F.var_pop("x").alias("sxx"),
        F.var_pop("y").alias("syy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    r2 = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return agg.select(
        "department",
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )


def satisfaction_wait_model(encounters: DataFrame, max_iterations: int = 50, tolerance: float = 1e-10) -> DataFrame:
    """Maximum-likelihood logistic fit of a satisfied answer on waiting time.

    The answers are first counted per waiting time, in one scan. Newton's
    method then works on those counts: every iteration is one aggregate of the
    gradient and the 2x2 Hessian, and only those five sums reach the driver. A
    fit that doesn't settle within ``max_iterations`` raises an error.
    When the labels are separated by waiting time (or only one label occurs)
    no maximum exists, and the coefficients are null.
    """
    spark = encounters.sparkSession
    labelled = encounters.select(answer().alias("a"), F.col("waiting_minutes").alias("x")).where(
        F.col("a").isin("yes", "no") & F.col("x").isNotNull()
    ).select(F.when(F.col("a") == "yes", 1.0).otherwise(0.0).alias("y"), "x")
    labelled = labelled.groupBy("x", "y").agg(F.count(F.lit(1)).alias("c"))
    ensure_checkpoint_dir(spark)
    labelled = labelled.checkpoint(eager=True)

    bounds = labelled.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("n"),
        F.min(F.when(F.col("y") == 1.0, F.col("x"))).alias("min1"),
        F.max(F.when(F.col("y") == 1.0, F.col("x"))).alias("max1"),
        F.min(F.when(F.col("y") == 0.0, F.col("x"))).alias("min0"),
        F.max(F.when(F.col("y") == 0.0, F.col("x"))).alias("max0"),
        F.try_divide(F.sum(F.col("y") * F.col("c")), F.sum("c")).alias("ybar"),
        F.try_divide(F.sum(F.col("x") * F.col("c")), F.sum("c")).alias("xbar"),
        F.stddev_pop("x").alias("xsd"),
    ).first()
    n = bounds["n"]
    exists = (
        n > 0
        and bounds["min1"] is not None
        and bounds["min0"] is not None
        and bounds["max1"] > bounds["min0"]
        and bounds["max0"] > bounds["min1"]
    )
    schema = "rows bigint, intercept double, minutes_coefficient double, log_loss double"
    if not exists:
        return spark.createDataFrame([(n, None, None, None)], schema)

    # Fit on a centred and scaled feature for conditioning, then map back.
    xbar, xsd = bounds["xbar"], bounds["xsd"] or 1.0
    z = (F.col("x") - F.lit(xbar)) / F.lit(xsd)
    b0, b1 = math.log(bounds["ybar"] / (1.0 - bounds["ybar"])), 0.0
    for _ in range(max_iterations):
        eta = F.lit(b0) + F.lit(b1) * z
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        w = p * (F.lit(1.0) - p)
        r = F.col("y") - p
        s = labelled.agg(
            F.sum(F.col("c") * r).alias("g0"),
            F.sum(F.col("c") * r * z).alias("g1"),
            F.sum(F.col("c") * w).alias("h00"),
            F.sum(F.col("c") * w * z).alias("h01"),
            F.sum(F.col("c") * w * z * z).alias("h11"),
        ).first()
        det = s["h00"] * s["h11"] - s["h01"] * s["h01"]
        if det <= 0:
            raise ArithmeticError("the fit is too ill-conditioned to go on")
        d0 = (s["h11"] * s["g0"] - s["h01"] * s["g1"]) / det
        d1 = (s["h00"] * s["g1"] - s["h01"] * s["g0"]) / det
        b0, b1 = b0 + d0, b1 + d1
        if abs(d0) + abs(d1) < tolerance:
            break
    else:
        raise ArithmeticError(f"the fit did not settle within {max_iterations} iterations")
    slope = b1 / xsd
    intercept = b0 - slope * xbar
    eta = F.lit(intercept) + F.lit(slope) * F.col("x")
    # Negative log-likelihood of one row, written to stay finite for large |eta|.
    nll = F.log1p(F.exp(-F.abs(eta))) + F.greatest(eta, F.lit(0.0)) - F.col("y") * eta
    return labelled.agg(
        F.sum("c").alias("rows"),
        F.lit(intercept).alias("intercept"),
        F.lit(slope).alias("minutes_coefficient"),
        (F.sum(nll * F.col("c")) / F.sum("c")).alias("log_loss"),
    )


CHARGES_STAY_REGRESSION_SQL = f"""
WITH r AS (SELECT department, length_of_stay AS x, CAST({CHARGE} AS DOUBLE) AS y FROM encounters
           WHERE admission_type = 'INPATIENT' AND length_of_stay IS NOT NULL AND department IS NOT NULL),
s AS (SELECT department, COUNT(*) AS n, COVAR_POP(x, y) AS sxy, VAR_POP(x) AS sxx, VAR_POP(y) AS syy,
             AVG(x) AS mx, AVG(y) AS my
      FROM r WHERE y IS NOT NULL GROUP BY department)
SELECT department, n,
       CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM s
"""
