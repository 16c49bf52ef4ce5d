"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name (``encounters.parquet``,
``intake_lines.parquet``, ``report_requests.parquet``). Reads are lazy and
name their columns, so Catalyst prunes the rest and pushes filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.schema import ENCOUNTER_COLUMNS

REQUEST_COLUMNS = [
    "request_id",
    "section",
    "start_date",
    "end_date",
    "bed_capacity",
    "target_pct",
    "top_n",
    "requested_ts",
]

INTAKE_COLUMNS = ["file_name", "line_no", "line", "received_ts"]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


# Partition column of an encounter table stored by admission month.
MONTH_PARTITION = "admission_month"


def read_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw encounter table, its 13 columns in schema order.

    When the table is stored by admission month (see ``store_encounters``),
    the partition column is kept, so that period filters prune folders.
    """
    table = read_table(spark, data_dir, "encounters")
    extra = [MONTH_PARTITION] if MONTH_PARTITION in table.columns else []
    return table.select(*ENCOUNTER_COLUMNS, *extra)


def store_encounters(encounters: DataFrame, path: str) -> None:
    """Store an encounter table partitioned by admission month in the new folder ``path``.

    Each folder holds one month (rows without an admission time go to the
    null folder), and rows are sorted by admission time within each file, so
    a period filter skips whole folders and, inside a month, whole row
    groups. Rows are not shuffled to their month first: each task writes the
    months it holds, which for data arriving in admission order is one or
    two, so no task has to take a whole month.
    """
    month = F.trunc(F.to_date("admission_ts"), "month")
    (
        encounters.select(*ENCOUNTER_COLUMNS)
        .withColumn(MONTH_PARTITION, month)
        .sortWithinPartitions(MONTH_PARTITION, "admission_ts")
        .write.mode("errorifexists")
        .partitionBy(MONTH_PARTITION)
        .parquet(path)
    )


def read_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard requests: section, period and optional parameters."""
    return read_table(spark, data_dir, "report_requests").select(*REQUEST_COLUMNS)


def read_intake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed CSV lines, one row per physical line."""
    return read_table(spark, data_dir, "intake_lines").select(*INTAKE_COLUMNS)
