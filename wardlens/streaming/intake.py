"""Continuous intake of landed CSV lines, as a file-level changelog.

Each micro-batch first stages its raw lines under its own epoch folder, then
re-derives the complete current state of every file it touched - the typed
rows, the quarantined lines and the file's status - from all staged lines of
those files, and writes that state under the same epoch. The current table
is, per file, the rows of the latest epoch that touched it.

This makes every step idempotent without deleting anything: a micro-batch
replayed after a crash writes new folders for its epoch with the same
content, readers take one committed folder per epoch, and nothing from an
unfinished epoch is visible because the state of a file is read from the
latest epoch recorded in its status. A later delivery of a file that has
already been taken changes nothing but its delivery count, and a delivery
that arrives out of order is handled because each file is re-derived from
all of its staged lines. Staged lines are bucketed by a hash of the file
name, so a micro-batch reads back only the buckets of the files it touched:
its work grows with those files, not with the whole intake history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardlens.schema import ENCOUNTER_SCHEMA
from wardlens.sources import intake
from wardlens.sources import runs
from wardlens.streaming.encounters import parquet_stream

INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_ts", T.TimestampNTZType()),
    ]
)

_TYPED_FIELDS = [
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    *[
        T.StructField(f.name, T.DecimalType(18, 2) if f.name == "charges" else f.dataType)
        for f in ENCOUNTER_SCHEMA.fields
    ],
]
PARSED_SCHEMA = T.StructType(
    [
        *_TYPED_FIELDS[:2],
        T.StructField("line", T.StringType()),
        T.StructField("received_ts", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        *_TYPED_FIELDS[2:],
        T.StructField("epoch", T.LongType()),
    ]
)
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("first_received_ts", T.TimestampNTZType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("data_lines", T.LongType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)
STAGED_SCHEMA = T.StructType([*INTAKE_SCHEMA.fields, T.StructField("epoch", T.LongType())])

# Staged lines are spread over this many buckets by a hash of the file name,
# so a micro-batch reads back only the buckets of the files it touched.
STAGE_BUCKETS = 256


def file_bucket(col: str = "file_name"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(STAGE_BUCKETS)).cast("int")


class IntakeState:
    """The folders of one continuous intake: staged lines, parsed lines, file status.

    Each table is a set of write-once folders ``epoch-<n>-<id>``, one (or, after
    a replay, more than one with equal content) per micro-batch. Readers take
    one committed folder per epoch.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.dir = state_dir.rstrip("/")

    @property
    def checkpoint(self) -> str:
        return f"{self.dir}/checkpoint"

    def _path(self, table: str) -> str:
        return f"{self.dir}/{table}"

    def _write(self, df: DataFrame, table: str, epoch_id: int, partition_by: str | None = None) -> DataFrame:
        """Write one epoch of a table to a new folder; return it as stored."""
        folder = f"{self._path(table)}/epoch-{epoch_id:012d}-{uuid.uuid4().hex[:8]}"
        df = df.withColumn("epoch", F.lit(epoch_id).cast("long"))
        if partition_by:
            # Else every task would write a small file for each value. Large values still get several tasks.
            df.hint("rebalance", partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(folder)
        else:
            df.write.mode("errorifexists").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def _epochs(self, table: str, up_to: int | None = None) -> list[str]:
        """One committed folder per epoch (up to ``up_to``)."""
        chosen: dict[int, str] = {}
        base = self._path(table)
        for name in runs.children(self.spark, base):
            if not name.startswith("epoch-"):
                continue
            epoch = int(name.split("-")[1])
            if (up_to is not None and epoch > up_to) or epoch in chosen:
                continue
            if runs.is_complete(self.spark, f"{base}/{name}"):
                chosen[epoch] = f"{base}/{name}"
        return list(chosen.values())

    def _read(self, table: str, schema: T.StructType, up_to: int | None = None) -> DataFrame:
        """One committed folder per epoch (up to ``up_to``), as one table."""
        folders = self._epochs(table, up_to)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _read_staged(self, up_to: int, buckets: list[int]) -> DataFrame:
        """Staged lines of the given buckets, from one committed folder per epoch."""
        wanted = {f"bucket={b}" for b in buckets}
        paths = [
            f"{folder}/{name}"
            for folder in self._epochs("staged", up_to)
            for name in runs.children(self.spark, folder)
            if name in wanted
        ]
        if not paths:
            return self.spark.createDataFrame([], STAGED_SCHEMA)
        return self.spark.read.schema(STAGED_SCHEMA).parquet(*paths)

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Stage the batch's lines, then re-derive and write the state of the files it touched.

        Each step reads what the one before it stored, so nothing has to stay
        in memory, nor is worked out again when it doesn't fit there.
        """
        if batch.isEmpty():
            return
        landed = self._write(batch.withColumn("bucket", file_bucket()), "staged", epoch_id, partition_by="bucket")
        touched = landed.select("file_name", "bucket").distinct().persist()
        try:
            buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
            staged = self._read_staged(epoch_id, buckets)
            lines = staged.join(touched.select("file_name"), "file_name", "left_semi").select(*INTAKE_SCHEMA.fieldNames())
            parsed = self._write(intake.parse_intake_lines(lines), "parsed", epoch_id)
            self._write(intake.intake_file_summary(lines, parsed), "status", epoch_id)
        finally:
            touched.unpersist()

    def start(self, source: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Start the intake query over landed lines stored as Parquet under ``source``."""
        writer = (
            parquet_stream(self.spark, source, INTAKE_SCHEMA, max_files_per_trigger)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def _latest_epoch_per_file(self) -> DataFrame:
        status = self._read("status", STATUS_SCHEMA)
        return status.groupBy("file_name").agg(F.max("epoch").alias("epoch"))

    def file_status(self) -> DataFrame:
        """Current status per file: its row from the latest epoch that touched it."""
        status = self._read("status", STATUS_SCHEMA)
        return status.join(self._latest_epoch_per_file(), ["file_name", "epoch"], "left_semi").drop("epoch")

    def parsed(self) -> DataFrame:
        """Current parsed lines: for each file, those of the latest epoch that touched it."""
        rows = self._read("parsed", PARSED_SCHEMA)
        return rows.join(self._latest_epoch_per_file(), ["file_name", "epoch"], "left_semi").drop("epoch")

    def encounters(self) -> DataFrame:
        """The typed encounter table as of the last finished micro-batch."""
        return intake.accepted_encounters(self.parsed())

    def quarantine(self) -> DataFrame:
        """The quarantined lines as of the last finished micro-batch."""
        return intake.quarantined_lines(self.parsed())


def run_intake(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> IntakeState:
    """Take in every landed line available under ``source``, resuming from saved progress."""
    state = IntakeState(spark, state_dir)
    query = state.start(source, available_now=True, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return state
