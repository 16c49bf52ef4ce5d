"""An encounter extract that can leave the hospital.

Patient ids become keyed pseudonyms, dates become years and ages become bands.
Rows that share year, age band and department are released only if enough
different patients stand behind them, so nobody can be singled out by what is
known about them from elsewhere.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.bands import band_by_edges
from wardlens.functions.cleaning import strip_outer_space
from wardlens.plans.common import charge, flag
from wardlens.schema import PLACEHOLDER_PATIENT, REVENUE_AGE_EDGES, REVENUE_AGE_LABELS

GROUP = ["admission_year", "age_band", "department"]
HASH_BLOCK = 64


class Release(NamedTuple):
    """The rows that may leave, and the number of withheld rows by ``reason``."""

    rows: DataFrame
    withheld: DataFrame


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of ``text`` as hex. Query plans and event logs show the padded key, so keep them inside as well."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def deidentified_encounters(encounters: DataFrame, secret: str, k: int = 5) -> Release:
    """Split encounters into released rows and counts of withheld ones.

    A row is withheld for the first of these reasons that holds: no patient,
    the placeholder patient, no admission time, no department, no age band,
    or a group with fewer than ``k`` patients. The same secret gives a patient
    the same pseudonym in every release; without it nobody can work one out.

    Patients are counted per group after each has been reduced to one row
    there, and the counts, one row per group, are joined back to the rows.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    rows = encounters.select(
        F.upper(strip_outer_space("patient_id")).alias("patient"),
        F.year("admission_ts").alias("admission_year"),
        band_by_edges(F.col("age"), REVENUE_AGE_EDGES, REVENUE_AGE_LABELS).alias("age_band"),
        F.upper(strip_outer_space("department")).alias("department"),
        "payer",
        "length_of_stay",
        charge().alias("charge_amount"),
        flag().alias("readmission_flag"),
    )
    reason = (
        F.when(F.col("patient").isNull(), "no patient")
        .when(F.col("patient") == PLACEHOLDER_PATIENT, "placeholder patient")
        .when(F.col("admission_year").isNull(), "no admission time")
        .when(F.col("department").isNull(), "no department")
        .when(F.col("age_band").isNull(), "no age band")
    )
    judged = rows.withColumn("reason", reason)
    complete = judged.where("reason is null")
    sizes = complete.groupBy(*GROUP, "patient").agg(F.count("*").alias("n")).groupBy(*GROUP).agg(F.count("*").alias("patients"), F.sum("n").alias("n"))
    released = complete.join(sizes.where(F.col("patients") >= k).select(*GROUP), GROUP, "left_semi").select(
        keyed_digest(F.col("patient"), secret).alias("pseudonym"), *GROUP, "payer", "length_of_stay", "charge_amount", "readmission_flag"
    )
    small = sizes.where(F.col("patients") < k).agg(F.sum("n").alias("withheld_rows")).where("withheld_rows is not null")
    withheld = judged.where("reason is not null").groupBy("reason").agg(F.count("*").alias("withheld_rows"))
    return Release(released, withheld.unionByName(small.select(F.lit("small group").alias("reason"), "withheld_rows")))


def write_release(release: Release, folder: str) -> None:
    """Write both parts below the new folder ``folder``; only ``encounters`` is meant to leave."""
    release.withheld.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/withheld")
    release.rows.write.mode("errorifexists").parquet(f"{folder}/encounters")
