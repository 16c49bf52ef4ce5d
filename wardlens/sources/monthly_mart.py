"""A stored monthly department table that is kept current day by day.

Every day adds the CSV files that landed on it: new totals, only for the months
those files touch. A run stores the totals of all days that are still missing,
usually one, each as of its own day, then a list of the files as its last step.
That list makes the run count: totals without one are ignored, so a run stopped
half-way leaves no trace and can simply be made again. Readers take each month
from the latest day that wrote it. Nothing is ever replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.plans.common import is_inpatient, month, year
from wardlens.schema import MONEY_TYPE
from wardlens.sources.intake import parse_intake_lines
from wardlens.sources.runs import matching, new_run_folder, new_run_name

KEYS = ["year", "month", "department"]
SCHEMA = f"year int, month int, department string, encounters bigint, inpatient_days double, revenue {MONEY_TYPE}, last_changed date"
#: Lists of seen files that a run reads; with more, it writes one that holds them all.
LISTS = 16


def of_month() -> Column:
    """The month of a row as it stands in folder names."""
    return F.format_string("%04d-%02d", "year", "month")


def landed_totals(lines: DataFrame) -> DataFrame:
    """The table for some landed lines, taken alone, apart for each day they landed on."""
    rows = parse_intake_lines(lines).where("reason is null and admission_ts is not null and department is not null")
    days = F.when(is_inpatient(), F.col("length_of_stay"))
    return rows.groupBy(F.to_date("received_ts").alias("last_changed"), year().alias("year"), month().alias("month"), "department").agg(
        F.count("*").alias("encounters"),
        F.coalesce(F.sum(days), F.lit(0.0)).alias("inpatient_days"),
        F.coalesce(F.sum("charges"), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
    )


class MonthlyMart:
    """The stored table below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def runs(self) -> list[str]:
        """Names of the finished runs, ``<last day>_<run>``, in order."""
        return sorted(path.split("/")[-2] for path in matching(self.spark, f"{self.folder}/files/*/_SUCCESS"))

    def days_done(self) -> set[dt.date]:
        done = set(self.runs())
        paths = [path.split("/")[-2:] for path in matching(self.spark, f"{self.folder}/days/*/day=*")]
        return {dt.date.fromisoformat(part.split("=")[1]) for run, part in paths if run in done}

    def month_folders(self) -> dict[str, str]:
        """For each month the folder of the latest day of a finished run that wrote it."""
        done = set(self.runs())
        latest: dict[str, str] = {}
        for path in sorted(matching(self.spark, f"{self.folder}/totals/*/of_day=*/of_month=*")):
            run, _, part = path.split("/")[-3:]
            if run in done:
                latest[part.split("=")[1]] = path
        return latest

    def read(self, folders: list[str] | None = None) -> DataFrame:
        """The table as of the last finished run, or some of its months."""
        folders = list(self.month_folders().values()) if folders is None else folders
        return self.spark.read.schema(SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMA)

    def seen_files(self) -> tuple[DataFrame, bool]:
        """Files that earlier runs took, and whether their lists should be joined into one."""
        lists: list[str] = []
        for name in reversed(self.runs()):
            lists.append(f"{self.folder}/files/{name}")
            if name.endswith("_all"):
                break
        empty = self.spark.createDataFrame([], "file_name string")
        return (self.spark.read.schema("file_name string").parquet(*lists) if lists else empty), len(lists) >= LISTS

    def totals_by_day(self, added: DataFrame, months: list[str]) -> DataFrame:
        """For each day the whole table of every month that it adds to, as of that day (``of_day``).

        ``added`` holds the totals of each day's own lines, ``months`` the months there.
        """
        before = self.month_folders()
        earlier = self.read([before[m] for m in months if m in before]).withColumn("of_day", F.lit(None).cast("date"))
        own = added.withColumn("of_day", F.col("last_changed"))
        parts = earlier.unionByName(own)
        # A department without new lines still belongs to the month's table of that day.
        cells = own.select("of_day", "year", "month").distinct().join(parts.select(*KEYS).distinct(), ["year", "month"])
        parts = parts.unionByName(cells, allowMissingColumns=True)
        sums = [F.sum(c).alias(c) for c in ("encounters", "inpatient_days", "revenue")]
        daily = parts.groupBy("of_day", *KEYS).agg(*sums, F.max("last_changed").alias("last_changed"))
        so_far = Window.partitionBy(*KEYS).orderBy("of_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return daily.select(
            "of_day",
            *KEYS,
            F.sum("encounters").over(so_far).alias("encounters"),
            F.sum("inpatient_days").over(so_far).alias("inpatient_days"),
            F.sum("revenue").over(so_far).cast(MONEY_TYPE).alias("revenue"),
            F.max("last_changed").over(so_far).alias("last_changed"),
        ).where("of_day is not null and encounters is not null")

    def add_days(self, days: list[dt.date], added: DataFrame, months: list[str], files: DataFrame, lists_joined: bool = False) -> None:
        """Add the totals of some days to the months they belong to, then the files they came from.

        Days must be added in order: a file counts with its first delivery.
        """
        name = f"{max(days)}_{new_run_name()}{'_all' if lists_joined else ''}"
        if months:
            by_month = self.totals_by_day(added, months).withColumn("of_month", of_month()).repartition("of_month")
            by_month.write.mode("errorifexists").partitionBy("of_day", "of_month").parquet(f"{self.folder}/totals/{name}")
        listed = self.spark.createDataFrame([(day, 1) for day in days], "day date, runs int")
        listed.coalesce(1).write.mode("errorifexists").partitionBy("day").parquet(f"{self.folder}/days/{name}")
        files.select("file_name").coalesce(1).write.mode("errorifexists").parquet(f"{self.folder}/files/{name}")


def refresh_monthly_mart(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Add the days that are still missing and return the table.

    All missing days are parsed together, into small totals for each day, and
    stored together. So catching up after a pause reads the landed lines once,
    in a number of jobs that doesn't depend on the number of days.
    """
    mart = MonthlyMart(spark, folder)
    landed = {r[0] for r in lines.select(F.to_date("received_ts")).distinct().collect()}
    missing = sorted(landed - mart.days_done())
    if missing:
        seen, join_lists = mart.seen_files()
        new = lines.where(F.col("received_ts") >= F.lit(missing[0])).join(seen, "file_name", "left_anti")
        staged = new_run_folder(f"{folder}/staged")
        landed_totals(new).coalesce(1).write.parquet(f"{staged}/totals")
        new.select("file_name").distinct().coalesce(1).write.parquet(f"{staged}/files")
        totals, files = spark.read.parquet(f"{staged}/totals"), spark.read.parquet(f"{staged}/files")
        months = [r[0] for r in totals.select(of_month()).distinct().collect()]
        mart.add_days(missing, totals, months, files.unionAll(seen) if join_lists else files, join_lists)
    return mart.read().withColumn("revenue", F.col("revenue").cast("double"))
