"""Data quality: the cleaned table, rejected raw values, column profiles, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.functions.cleaning import charge_amount, is_blank, normalized_answer, readmission_flag
from wardlens.plans.common import dealt
from wardlens.plans.sql_terms import ANSWER, CHARGE, READMISSION_FLAG
from wardlens.schema import ENCOUNTER_COLUMNS, ENCOUNTER_SCHEMA, LIKERT_LEVELS
from wardlens.sources.runs import new_run_folder


def clean_encounters(encounters: DataFrame) -> DataFrame:
    """The 13 raw columns plus numeric charge, readmission flag and normalized answer.

    One output row per input row; nothing is dropped or de-duplicated.
    """
    return encounters.select(
        *ENCOUNTER_COLUMNS,
        charge_amount("charges").alias("charge_amount"),
        readmission_flag("readmission").alias("readmission_flag"),
        normalized_answer("satisfaction").alias("satisfaction_norm"),
    )


CLEAN_ENCOUNTERS_SQL = f"""
SELECT *, {CHARGE} AS charge_amount, {READMISSION_FLAG} AS readmission_flag, {ANSWER} AS satisfaction_norm
FROM encounters
"""


def cleaning_rejects(encounters: DataFrame) -> DataFrame:
    """Each raw value that cleaning cannot use, per column, with its row count.

    One pass: every row emits its rejected (column, value) pairs, which are
    counted with a map-side partial aggregate before the shuffle.
    """
    checks = {
        "charges": charge_amount("charges").isNull(),
        "readmission": readmission_flag("readmission").isNull(),
        "satisfaction": ~normalized_answer("satisfaction").isin("yes", "no"),
        "likert": ~F.col("likert").isin(LIKERT_LEVELS),
    }
    pairs = F.filter(
        F.array(
            *[
                F.when(F.col(c).isNotNull() & bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
                for c, bad in checks.items()
            ]
        ),
        lambda x: x.isNotNull(),
    )
    rejected = encounters.select(F.inline(pairs))
    return rejected.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


CLEANING_REJECTS_SQL = f"""
WITH e AS (SELECT charges, readmission, satisfaction, likert,
                  {CHARGE} AS charge, {READMISSION_FLAG} AS flag, {ANSWER} AS answer FROM encounters)
SELECT 'charges' AS column_name, charges AS raw_value, COUNT(*) AS rows FROM e
 WHERE charges IS NOT NULL AND charge IS NULL GROUP BY charges
UNION ALL
SELECT 'readmission', readmission, COUNT(*) FROM e
 WHERE readmission IS NOT NULL AND flag IS NULL GROUP BY readmission
UNION ALL
SELECT 'satisfaction', satisfaction, COUNT(*) FROM e
 WHERE satisfaction IS NOT NULL AND answer NOT IN ('yes', 'no') GROUP BY satisfaction
UNION ALL
SELECT 'likert', likert, COUNT(*) FROM e
 WHERE likert IS NOT NULL AND likert NOT IN ('VERY UNSATISFIED', 'UNSATISFIED', 'AVERAGE', 'SATISFIED', 'HAPPY')
 GROUP BY likert
"""


def column_quality_profile(encounters: DataFrame) -> DataFrame:
    """Rows, nulls, blank text and exact distinct values for every column.

    Each row is unfolded into one narrow (column, value) pair per column, with
    the value as text (numbers and times have one text form per value; -0.0
    is folded into 0.0). Grouping by (column, value) de-duplicates map-side;
    a second, small grouping by column counts the distinct values. This keeps
    the exact distinct counts of all 13 columns in one scan without widening
    every row 13 times.
    """
    pairs = []
    for f in ENCOUNTER_SCHEMA.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            text, blank = c, is_blank(c)
        else:
            value = c + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else c
            text, blank = value.cast("string"), F.lit(False)
        pairs.append(F.struct(F.lit(f.name).alias("column_name"), text.alias("value"), blank.alias("blank")))
    unfolded = encounters.select(F.inline(F.array(*pairs)))
    per_value = unfolded.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("blank").alias("blanks")
    )
    profile = per_value.groupBy("column_name").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.sum("blanks").cast("bigint").alias("blank_count"),
        F.count("value").alias("distinct_count"),
    )
    # Every column appears even for an empty table.
    names = encounters.sparkSession.createDataFrame([(n,) for n in ENCOUNTER_COLUMNS], "column_name string")
    zero = F.lit(0).cast("bigint")
    return names.join(profile, "column_name", "left").select(
        "column_name",
        F.coalesce("row_count", zero).alias("row_count"),
        F.coalesce("null_count", zero).alias("null_count"),
        F.coalesce("blank_count", zero).alias("blank_count"),
        F.coalesce("distinct_count", zero).alias("distinct_count"),
    )


def _profile_sql() -> str:
    parts = []
    for f in ENCOUNTER_SCHEMA.fields:
        blank = (
            f"COUNT(*) FILTER (WHERE regexp_full_match({f.name}, '[ \\t\\n\\r\\f\\x0B]*'))"
            if isinstance(f.dataType, T.StringType)
            else "0"
        )
        parts.append(
            f"SELECT '{f.name}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({f.name}) AS null_count, "
            f"{blank} AS blank_count, COUNT(DISTINCT {f.name}) AS distinct_count FROM encounters"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_PROFILE_SQL = _profile_sql()


def duplicate_encounter_rows(encounters: DataFrame) -> DataFrame:
    """Full rows stored two or more times, with their number of copies.

    Grouping treats null as equal to null, so rows with missing fields are
    matched too.
    """
    # Grouping has its own form of floating numbers, so rows are dealt by all other columns.
    keys = [f.name for f in ENCOUNTER_SCHEMA.fields if not isinstance(f.dataType, T.DoubleType)]
    grouped = dealt(encounters, encounters.count(), *keys).groupBy(*ENCOUNTER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2)


DUPLICATE_ENCOUNTER_ROWS_SQL = f"""
SELECT {", ".join(ENCOUNTER_COLUMNS)}, COUNT(*) AS copies
FROM encounters GROUP BY ALL HAVING COUNT(*) >= 2
"""


def write_clean_encounters(spark, encounters: DataFrame, base: str) -> DataFrame:
    """Write the cleaned table to a new run folder under ``base``; return it as stored.

    Each run writes a complete table of its own, so a rerun never appends a
    second copy to an earlier one and never removes it either.
    """
    path = new_run_folder(base)
    clean_encounters(encounters).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
