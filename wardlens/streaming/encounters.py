"""Running encounter aggregates kept current as rows arrive.

Rows may arrive in any order and none is dropped for lateness, so the
aggregations keep state for every group and use no watermark. Each result
is small (one row per month, day or department), so every micro-batch
writes the complete current aggregate to a new folder named after the
batch; the result is the latest batch folder whose write committed. A
replayed micro-batch writes another folder with the same content, so the
sink is idempotent and never deletes anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.cleaning import charge_amount, normalized_answer
from wardlens.operators.aggregate import money_total
from wardlens.plans.sql_terms import ANSWER, CHARGE
from wardlens.schema import ENCOUNTER_SCHEMA
from wardlens.session import stream_location
from wardlens.sources.runs import latest_complete


def read_encounter_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Encounter rows as a stream from a folder (or file) of Parquet data."""
    return parquet_stream(spark, source, ENCOUNTER_SCHEMA, max_files_per_trigger)


def parquet_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of a Parquet table, new files being new rows."""
    folder, name_filter = stream_location(spark, source)
    reader = spark.readStream.schema(schema)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def monthly_volume(stream: DataFrame) -> DataFrame:
    """Encounter rows per year and month of admission."""
    ts = F.col("admission_ts")
    return (
        stream.where(ts.isNotNull())
        .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
        .agg(F.count(F.lit(1)).alias("patients"))
    )


def daily_revenue(stream: DataFrame) -> DataFrame:
    """Encounter rows and exact revenue per admission day."""
    ts = F.col("admission_ts")
    return (
        stream.where(ts.isNotNull())
        .select(F.to_date(ts).alias("day"), charge_amount("charges").alias("charge"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("encounters"), money_total("charge").alias("revenue"))
    )


def department_satisfaction(stream: DataFrame) -> DataFrame:
    """Rows, yes answers and the lenient satisfaction rate per department."""
    rows = stream.where(F.col("department").isNotNull()).select(
        "department", normalized_answer("satisfaction").alias("answer")
    )
    agg = rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("answer") == F.lit("yes")).alias("yes_answers")
    )
    return agg.withColumn("satisfaction_rate_pct", F.try_divide(F.col("yes_answers"), F.col("rows")) * F.lit(100.0))


def batch_folder(sink: str, epoch_id: int) -> str:
    """A new folder for one micro-batch's output, sorting by batch number."""
    return f"{sink.rstrip('/')}/batch-{epoch_id:012d}-{uuid.uuid4().hex[:8]}"


def run_complete_aggregate(
    aggregate: DataFrame, sink: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Start a complete-mode query whose every micro-batch writes its result under ``sink``."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(batch_folder(sink, epoch_id))

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_completion(
    spark: SparkSession,
    source: str,
    state_dir: str,
    build: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process everything available from ``source``, then return the result table.

    Progress lives in ``<state_dir>/checkpoint``; results in
    ``<state_dir>/result``. Running again only processes input not yet seen.
    """
    stream = read_encounter_stream(spark, source, max_files_per_trigger)
    aggregate = build(stream)
    sink = f"{state_dir}/result"
    query = run_complete_aggregate(aggregate, sink, f"{state_dir}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return latest_result(spark, sink, aggregate.schema)


def latest_result(spark: SparkSession, sink: str, schema) -> DataFrame:
    """The newest committed micro-batch result under ``sink``; empty before the first."""
    folder = latest_complete(spark, sink, prefix="batch-")
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


STREAM_MONTHLY_VOLUME_SQL = """
SELECT CAST(year(admission_ts) AS INTEGER) AS year, CAST(month(admission_ts) AS INTEGER) AS month, COUNT(*) AS patients
FROM encounters WHERE admission_ts IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_REVENUE_SQL = f"""
SELECT CAST(admission_ts AS DATE) AS day, COUNT(*) AS encounters, CAST(COALESCE(SUM({CHARGE}), 0) AS DOUBLE) AS revenue
FROM encounters WHERE admission_ts IS NOT NULL GROUP BY ALL
"""

STREAM_DEPARTMENT_SATISFACTION_SQL = f"""
SELECT department, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {ANSWER} = 'yes') AS yes_answers,
       CAST(COUNT(*) FILTER (WHERE {ANSWER} = 'yes') AS DOUBLE) / COUNT(*) * 100 AS satisfaction_rate_pct
FROM encounters WHERE department IS NOT NULL GROUP BY department
"""
