"""Headed CSV files: reading exported encounters and writing report exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.cleaning import charge_amount, null_if_missing_token
from wardlens.schema import ENCOUNTER_SCHEMA, EXPORT_HEADERS

# Date formats accepted in exported files besides ``yyyy-MM-dd HH:mm:ss``, tried in this order.
DATE_FORMATS = ["yyyy-MM-dd", "M/d/yyyy"]

# Spark's CSV writer would otherwise strip the outer spaces of keys, which are compared as stored.
WRITE_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def parse_timestamp(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """A zone-less timestamp from text with a time of day or a date in one of ``formats``; null if none fits.

    No value passes through the session's time zone, so a time that a change
    to summer time skips there stays as written.

    Impossible dates such as ``2019-02-30`` give null rather than rolling over.
    """
    timed = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"), text.try_cast("timestamp_ntz"))
    return F.coalesce(timed, *[F.try_to_date(text, fmt).cast("timestamp_ntz") for fmt in formats])


def files_by_layout(spark: SparkSession, path: str) -> list[tuple[list[str], bool]]:
    """The files under ``path``, those with the same header line together, and whether each of their lines can be read alone.

    A line break inside quotes leaves an odd number of quotes on its line.
    Lines of white space count as rows only where a file is read whole.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    # The task that reads the start of a file meets its lines in order.
    place = F.when(F.col("file_block_start") == 0, F.monotonically_increasing_id())
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    alone = (quotes % 2 == 0) & ~F.col("value").rlike(r"^[\x00-\x20]+$")
    lines = lines.select("file_path", "value", place.alias("place"), alone.alias("alone"))
    files = lines.groupBy("file_path").agg(F.min_by("value", "place").alias("header"), F.bool_and("alone").alias("alone"))
    layouts = files.groupBy("header", "alone").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("header", "alone")
    return [([unquote(f) for f in row.files], row.alone) for row in layouts.collect()]


def read_encounters_csv(
    spark: SparkSession, path: str, date_formats: Sequence[str] = DATE_FORMATS, strict_dates: bool = True, multi_line: bool = True
) -> DataFrame:
    """Load headed encounter CSV files as the raw encounter table.

    Every field is read as text and columns are bound by each file's own
    header, so files with reordered, missing or extra columns load together.
    Missing-value tokens become null; numbers that do not parse become null;
    charges stay text, as in the stored table, for the cleaning rules to judge.

    A date that no format fits raises an error when the rows are read, since
    its row would silently leave every report; with ``strict_dates=False`` it
    becomes null. A file with line breaks inside quoted fields is read in one
    task; large files without any are split. With ``multi_line=False`` all are,
    and every line break ends a row.
    """

    def encounters(source: str | list[str], alone: bool) -> DataFrame:
        whole = multi_line and not alone
        raw = spark.read.csv(source, header=True, inferSchema=False, escape='"', multiLine=whole, enforceSchema=False)
        cols = []
        for header, name in EXPORT_HEADERS.items():
            dtype = ENCOUNTER_SCHEMA[name].dataType.simpleString()
            text = null_if_missing_token(F.col(f"`{header}`")) if header in raw.columns else F.lit(None).cast("string")
            if dtype == "timestamp_ntz":
                value = parse_timestamp(text, date_formats)
                if strict_dates:
                    unread = F.raise_error(F.concat(F.lit(f"Unreadable date in {header}: "), text))
                    value = F.when(text.isNotNull() & value.isNull(), unread).otherwise(value)
            elif dtype == "string":
                value = text
            else:
                value = text.try_cast(dtype)
            cols.append(value.alias(name))
        return raw.select(*cols)

    return reduce(DataFrame.unionAll, [encounters(*layout) for layout in files_by_layout(spark, path) or [(path, False)]])


def load_encounter_exports(spark: SparkSession, path: str) -> DataFrame:
    """All exports under ``path`` as one typed table, with charges as exact cents.

    Text stays as it was written, outer spaces and line breaks included.
    """
    return read_encounters_csv(spark, path).withColumn("charges", charge_amount("charges"))


def write_report_csv(df: DataFrame, path: str, order_by: Sequence[str | Column] = (), ordinal: str | None = None) -> None:
    """Write a report as one headed CSV file in the new folder ``path``.

    The folder must not exist yet; nothing is ever replaced.

    Reports are small (one row per group), so a single output file is the
    convenient export: the rows are gathered into one partition and sorted
    there, which needs neither a range-partitioning sample nor a shuffle.
    ``ordinal`` adds a 0-based row number column in ``order_by`` order.
    """
    out = df.coalesce(1)
    if ordinal:
        w = Window.orderBy(*order_by) if order_by else Window.orderBy(F.monotonically_increasing_id())
        out = out.withColumn(ordinal, F.row_number().over(w) - 1).select(ordinal, *df.columns)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("errorifexists").csv(path, **WRITE_OPTIONS)
