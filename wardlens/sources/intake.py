"""Loading landed encounter CSV files from their raw lines.

Files land as rows of ``(file_name, line_no, line, received_ts)``. A file
may be delivered more than once and a line may be stored twice; only the
earliest delivery of each file counts, and each line of it once. Line 1 is
the header; columns bind to the export headers by name, so files may order
columns differently or add their own.

Parsing is done with native string expressions: a line is split into
fields by one regular expression that honours double quotes, which keeps the
work inside Spark's generated code rather than a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.cleaning import PLAIN_NUMBER, charge_amount, null_if_missing_token, strip_outer_space
from wardlens.schema import ENCOUNTER_SCHEMA, EXPORT_HEADERS
from wardlens.sources.csv_files import parse_timestamp

# One CSV field: runs of plain characters and double-quoted sections, in
# which a doubled quote stands for one quote. Possessive quantifiers keep
# matching linear on long free-text fields.
_FIELD = '(?:[^,"]++|"(?:[^"]++|"")*+")*+'
# A whole line of fields; a quote that does not close makes it fail.
WELL_FORMED_LINE = f"\\A{_FIELD}(?:,{_FIELD})*+\\z"
# A field starts the line or follows a comma.
_FIELD_AT = f"(?:\\A|(?<=,))({_FIELD})"
_QUOTED = '(?s)\\A"(.*)"\\z'

ACCEPTED = "accepted"
FIELD_COUNT = "field_count"
BAD_DATE = "bad_date"

TYPED_COLUMNS = ["file_name", "line_no", *EXPORT_HEADERS.values()]


def split_fields(line: Column) -> Column:
    """The fields of a CSV line as an array of text, quotes removed."""
    raw = F.regexp_extract_all(line, F.lit(_FIELD_AT), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(_QUOTED), F.regexp_replace(F.regexp_extract(f, _QUOTED, 1), '""', '"')
        ).otherwise(f),
    )


def earliest_delivery(lines: DataFrame) -> DataFrame:
    """The lines of each file's earliest delivery, each stored line once.

    A file may hold a large share of all lines, so its lines are never
    gathered into one task: the earliest delivery is a small per-file table
    joined back (a broadcast when small, a skew-split join otherwise), and
    copies are dropped by (file, line number), which spreads a file's lines.
    """
    first = lines.groupBy("file_name").agg(F.min("received_ts").alias("received_ts"))
    return lines.join(first, ["file_name", "received_ts"], "left_semi").dropDuplicates(["file_name", "line_no"])


def _text(line: Column) -> Column:
    """A line without one trailing carriage return."""
    return F.regexp_replace(line, "\\r\\z", "")


def parse_intake_lines(lines: DataFrame) -> DataFrame:
    """Every data line of every file's earliest delivery, typed or rejected.

    Returns ``file_name, line_no, line`` (as stored), the ``received_ts`` of
    the delivery taken, ``reason`` (null when accepted, else ``field_count``
    or ``bad_date``) and the 13 typed encounter columns, null for rejected
    lines. Blank lines are left out.
    """
    taken = earliest_delivery(lines).withColumn("text", _text(F.col("line")))
    headers = taken.where(F.col("line_no") == 1).select(
        "file_name",
        split_fields(F.regexp_replace(F.col("text"), "\\A\\x{FEFF}", "")).alias("header"),
    )
    data = taken.where((F.col("line_no") > 1) & (strip_outer_space(F.col("text")) != F.lit("")))
    # One header per file: a small table, broadcast when small; a file's
    # data lines are not shuffled together just to meet their header.
    # Without a header no field can be named, so every line of the file is rejected.
    data = (
        data.join(headers, "file_name", "left")
        .withColumn("header", F.coalesce("header", F.array().cast("array<string>")))
        .withColumn("fields", split_fields(F.col("text")))
    )

    # One step after the other, each over columns of the one before: nested in
    # one expression, the fields would be searched anew wherever their text is used.
    stored = ["file_name", "line_no", "line", "received_ts"]

    def field(header: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(header)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))

    shape_ok = F.col("text").rlike(WELL_FORMED_LINE) & (F.size("fields") == F.size("header"))
    texts = data.select(*stored, shape_ok.alias("shape_ok"), *[field(header).alias(name) for header, name in EXPORT_HEADERS.items()])
    texts = texts.select(*stored, "shape_ok", *[null_if_missing_token(F.col(name)).alias(name) for name in EXPORT_HEADERS.values()])

    typed = {}
    dates = []
    for name in EXPORT_HEADERS.values():
        dtype = ENCOUNTER_SCHEMA[name].dataType.simpleString()
        text = F.col(name)
        if dtype == "timestamp_ntz":
            value = parse_timestamp(text)
            dates.append(name)
        elif name == "charges":
            value = charge_amount(text)
        elif dtype == "double":
            stripped = strip_outer_space(text)
            value = F.when(stripped.rlike(PLAIN_NUMBER), stripped.try_cast("double"))
        else:
            value = text
        typed[name] = value

    given = [F.col(name).isNotNull().alias(f"{name}_given") for name in dates]
    values = texts.select(*stored, "shape_ok", *given, *[v.alias(k) for k, v in typed.items()])
    bad_dates = [F.col(f"{name}_given") & F.col(name).isNull() for name in dates]
    reason = F.when(~F.col("shape_ok"), F.lit(FIELD_COUNT)).when(bad_dates[0] | bad_dates[1], F.lit(BAD_DATE))
    parsed = values.withColumn("reason", reason)
    keep = F.col("reason").isNull()
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        "received_ts",
        "reason",
        *[F.when(keep, F.col(k)).alias(k) for k in typed],
    )


def accepted_encounters(parsed: DataFrame) -> DataFrame:
    """The typed encounter rows of accepted lines, keyed by file and line."""
    return parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def late_lines_by_delivery_day(parsed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per delivery day: loaded lines with an admission date, how many came late, the longest lag.

    A line is late when its admission date is more than ``late_after_days``
    before the day its file was received.
    """
    loaded = parsed.where(F.col("reason").isNull() & F.col("admission_ts").isNotNull()).select(
        F.to_date("received_ts").alias("received_date"),
        F.datediff(F.to_date("received_ts"), F.to_date("admission_ts")).alias("lag"),
    )
    return loaded.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("loaded_lines"),
        F.count_if(F.col("lag") > late_after_days).alias("late_lines"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Rejected data lines with their stored text and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def ingest_encounter_csv(lines: DataFrame) -> DataFrame:
    """Typed encounter rows from landed CSV lines."""
    return accepted_encounters(parse_intake_lines(lines))


def intake_file_summary(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per landed file: first arrival, deliveries, and data lines loaded or rejected.

    ``parsed`` may pass in ``parse_intake_lines(lines)`` when already computed.
    """
    deliveries = lines.groupBy("file_name").agg(
        F.min("received_ts").alias("first_received_ts"),
        F.count_distinct("received_ts").alias("deliveries"),
    )
    parsed = parse_intake_lines(lines) if parsed is None else parsed
    outcome = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    zero = F.lit(0).cast("bigint")
    return deliveries.join(outcome, "file_name", "left").select(
        "file_name",
        "first_received_ts",
        "deliveries",
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("accepted", zero).alias("accepted"),
        F.coalesce("rejected", zero).alias("rejected"),
    )


def write_intake(parsed: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed table and the quarantine to two new folders.

    The typed table is rebuilt from the landed lines as a whole, so a later
    run writes the same rows into folders of its own: never a second copy in
    one table, and nothing earlier is removed.
    """
    parsed = parsed.persist()
    try:
        accepted_encounters(parsed).write.mode("errorifexists").parquet(table_path)
        quarantined_lines(parsed).write.mode("errorifexists").parquet(quarantine_path)
    finally:
        parsed.unpersist()
