"""Learned models over the encounter table: risk scores, stay predictions,
department clusters and admission forecasts.

All fitting is distributed: Spark ML estimators for the classifier, the
regression and the clustering, and plain grouped aggregates for the
forecast. Categorical inputs are indexed and one-hot encoded, with unseen or
missing categories kept as their own level; missing numbers are imputed with
the training mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.cleaning import charge_amount, readmission_flag
from wardlens.plans.common import is_inpatient

SEED = 7
# A fit that takes this many steps hasn't settled and is an error.
MOST_STEPS = 1000


def _check_settled(steps: int) -> None:
    if steps >= MOST_STEPS:
        raise ArithmeticError(f"the fit did not settle within {MOST_STEPS} steps")


def _features(categorical: list[str], numeric: list[str]) -> list:
    """Pipeline stages turning columns into one ``features`` vector."""
    indexer = StringIndexer(
        inputCols=categorical,
        outputCols=[f"{c}__idx" for c in categorical],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in categorical],
        outputCols=[f"{c}__vec" for c in categorical],
        handleInvalid="keep",
    )
    imputer = Imputer(inputCols=numeric, outputCols=[f"{c}__num" for c in numeric], strategy="mean")
    assembler = VectorAssembler(
        inputCols=[f"{c}__vec" for c in categorical] + [f"{c}__num" for c in numeric], outputCol="features"
    )
    return [indexer, encoder, imputer, assembler]


def _held_out(columns: list[str], fraction: float) -> Column:
    """A fixed share of the rows, by a hash of these columns, so that rows alike in them fall on one side."""
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_000)) < fraction * 1_000_000


def _modelling_rows(encounters: DataFrame) -> DataFrame:
    return encounters.select(
        "patient_id",
        "admission_ts",
        "department",
        "admission_type",
        "payer",
        "age",
        "length_of_stay",
        charge_amount("charges").cast("double").alias("charge"),
        readmission_flag("readmission").alias("readmission_flag"),
    )


def readmission_risk_scores(encounters: DataFrame, holdout_fraction: float = 0.2) -> DataFrame:
    """Chance of a readmission for every encounter, from a logistic classifier.

    The label is a readmission flag above zero. The model is fitted on the
    labelled rows outside a hold-out; every encounter, labelled or
    not, is scored. Columns: the encounter's identifying fields, its flag,
    ``risk_score`` (the predicted chance) and ``in_holdout``, which marks the
    labelled rows the model did not see.
    """
    identity = ["patient_id", "admission_ts", "department", "admission_type", "payer", "readmission_flag"]
    rows = _modelling_rows(encounters)
    rows = rows.withColumn("in_holdout", F.col("readmission_flag").isNotNull() & _held_out(identity, holdout_fraction))
    labelled = rows.where(F.col("readmission_flag").isNotNull() & ~F.col("in_holdout")).withColumn(
        "label", (F.col("readmission_flag") > 0).cast("double")
    )
    stages = _features(["department", "admission_type", "payer"], ["age", "length_of_stay", "charge"])
    classifier = LogisticRegression(maxIter=MOST_STEPS, regParam=1e-4, elasticNetParam=0.0)
    model = Pipeline(stages=[*stages, classifier]).fit(labelled)
    _check_settled(model.stages[-1].summary.totalIterations)
    scored = model.transform(rows)
    return scored.select(
        "patient_id",
        "admission_ts",
        "department",
        "admission_type",
        "payer",
        "readmission_flag",
        vector_to_array("probability")[1].alias("risk_score"),
        "in_holdout",
    )


def length_of_stay_prediction(encounters: DataFrame, holdout_fraction: float = 0.2) -> DataFrame:
    """Predicted length of stay for every inpatient encounter.

    Least squares on age, department, payer and admission month (one-hot),
    fitted on inpatient rows with a known, non-negative stay outside a
    hold-out. Columns: identifying fields, the actual stay, ``predicted_stay``
    and ``in_holdout``.
    """
    identity = ["patient_id", "admission_ts", "department", "payer", "age", "length_of_stay"]
    rows = _modelling_rows(encounters).where(is_inpatient()).withColumn(
        "admission_month", F.month("admission_ts").cast("string")
    )
    rows = rows.withColumn(
        "in_holdout",
        F.col("length_of_stay").isNotNull() & (F.col("length_of_stay") >= 0) & _held_out(identity, holdout_fraction),
    )
    train = rows.where(F.col("length_of_stay").isNotNull() & (F.col("length_of_stay") >= 0) & ~F.col("in_holdout"))
    stages = _features(["department", "payer", "admission_month"], ["age"])
    model = Pipeline(
        stages=[*stages, LinearRegression(labelCol="length_of_stay", regParam=0.05, solver="normal")]
    ).fit(train)
    return model.transform(rows).select(
        "patient_id",
        "admission_ts",
        "department",
        "payer",
        "age",
        "length_of_stay",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_stay"),
        "in_holdout",
    )


def department_profiles(encounters: DataFrame) -> DataFrame:
    """Per department: share of its volume in each calendar month, mean stay, mean charge, volume."""
    rows = encounters.where(F.col("department").isNotNull() & F.col("admission_ts").isNotNull()).select(
        "department", F.month("admission_ts").alias("m"), "length_of_stay", charge_amount("charges").alias("charge")
    )
    shares = [
        F.try_divide(F.count_if(F.col("m") == i), F.count(F.lit(1))).alias(f"share_m{i:02d}") for i in range(1, 13)
    ]
    return rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("encounters"),
        *shares,
        F.avg("length_of_stay").alias("avg_stay"),
        F.try_divide(F.sum("charge").cast("double"), F.count("charge")).alias("avg_charge"),
    )


def department_profile_clusters(encounters: DataFrame, k: int = 4) -> DataFrame:
    """Cluster departments by monthly volume shares, mean stay, mean charge and size.

    Features are standardized; k-means runs until no centre moves. Departments
    count by their encounters, and a missing mean stay or charge is that of all
    departments. Departments are one row each and clustered in a fixed order in
    one partition, so the result doesn't depend on how the data is partitioned. Columns: department, ``cluster`` and the profile.
    """
    profiles = department_profiles(encounters).withColumn("log_volume", F.log1p("encounters"))
    means = profiles.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in ("avg_stay", "avg_charge")]).first()
    profiles = profiles.na.fill(means.asDict()).repartition(1).sortWithinPartitions("department")
    cols = [f"share_m{i:02d}" for i in range(1, 13)] + ["avg_stay", "avg_charge", "log_volume"]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=SEED, maxIter=MOST_STEPS, tol=0.0, weightCol="encounters").fit(scaled)
    _check_settled(model.summary.numIter)
    out = model.transform(scaled).withColumnRenamed("prediction", "cluster")
    return out.select("department", "cluster", "encounters", *cols[:-1])


def admissions_forecast(encounters: DataFrame, horizon_months: int = 12, damping: float = 0.25) -> DataFrame:
    """Monthly admissions per department for the months after the history.

    The history of every department ends with the last month of the whole
    table, so all forecasts cover the same months. Per department, from its
    first admission on (months without admissions count as 0):

    * level - the mean of its last 12 months;
    * trend - the change of that mean against the 12 months before, per
      month, damped by ``damping`` so that a past ramp is not extrapolated
      at full slope;
    * season - a factor per calendar month, pooled over all departments: the
      admissions of that month over their centred 12-month moving average.
      Pooling keeps small departments from forecasting their own noise.

    Everything is grouped aggregates and windows over one row per department
    and month. Columns: department, year, month, ``forecast_admissions``
    (never below 0).
    """
    rows = encounters.where(F.col("department").isNotNull() & F.col("admission_ts").isNotNull())
    monthly = rows.groupBy("department", F.trunc(F.to_date("admission_ts"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    last = monthly.agg(F.max("month_start")).first()[0]
    span = monthly.groupBy("department").agg(F.min("month_start").alias("first")).withColumn("last", F.lit(last).cast("date"))
    calendar = span.select(
        "department", "last",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    )
    series = calendar.join(monthly, ["department", "month_start"], "left").select(
        "department",
        "month_start",
        F.months_between("last", "month_start").cast("int").alias("age"),
        F.coalesce("n", F.lit(0)).cast("double").alias("n"),
    )
    centred = Window.partitionBy("department").orderBy("month_start").rowsBetween(-6, 5)
    series = series.withColumn("moving", F.when(F.count(F.lit(1)).over(centred) == 12, F.avg("n").over(centred)))
    season = series.where(F.col("moving").isNotNull()).groupBy(F.month("month_start").alias("m")).agg(
        F.try_divide(F.sum("n"), F.sum("moving")).alias("factor")
    )
    levels = series.groupBy("department").agg(
        F.avg(F.when(F.col("age") < 12, F.col("n"))).alias("recent"),
        F.avg(F.when((F.col("age") >= 12) & (F.col("age") < 24), F.col("n"))).alias("previous"),
        F.max("month_start").alias("last_month"),
    )
    slope = F.coalesce((F.col("recent") - F.col("previous")) / F.lit(12.0), F.lit(0.0)) * F.lit(damping)
    future = levels.select(
        "department", "recent", slope.alias("slope"), "last_month",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_months))).alias("step"),
    ).withColumn("month_start", F.add_months("last_month", F.col("step")))
    future = future.withColumn("m", F.month("month_start"))
    out = future.join(season, "m", "left")
    # The recent mean sits 5.5 months before the last month.
    level = F.col("recent") + F.col("slope") * (F.col("step") + F.lit(5.5))
    value = level * F.coalesce(F.col("factor"), F.lit(1.0))
    return out.select(
        "department",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        F.greatest(value, F.lit(0.0)).alias("forecast_admissions"),
    )
