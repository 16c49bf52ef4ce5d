"""Continuous jobs: input split over several arrivals, with a stop and restart in between."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of_spark
from wardlens.plans import volume
from wardlens.schema import Period
from wardlens.sources import intake
from wardlens.sources.tables import read_encounters, read_intake_lines
from wardlens.streaming import encounters as streams
from wardlens.streaming.intake import IntakeState, run_intake

WHOLE = Period.of("1900-01-01", "2100-12-31")


def _landing(df, order, parts):
    """Write ``df`` in ``order`` as ``parts`` arrivals, each a folder of Parquet files."""
    holding = tempfile.mkdtemp(prefix="wardlens-hold-")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    folders = []
    for i in range(1, parts + 1):
        folder = f"{holding}/arrival{i:02d}"
        ranked.where(F.col("_part") == i).drop("_part").write.parquet(folder)
        folders.append(folder)
    return folders


def _arrive(folder, source, index):
    """Copy one arrival's files into the watched source folder."""
    for f in glob.glob(f"{folder}/*.parquet"):
        shutil.copy(f, f"{source}/{index:02d}-{os.path.basename(f)}")


def test_encounter_stream_survives_restart(spark, small_dir):
    build = streams.monthly_volume
    enc = read_encounters(spark, small_dir)
    # Late rows first: the newest admissions land before the oldest.
    staged = _landing(enc, F.desc_nulls_first("admission_ts"), 4)
    source = tempfile.mkdtemp(prefix="wardlens-src-")
    state = tempfile.mkdtemp(prefix="wardlens-state-")
    for i, part in enumerate(staged[:2]):
        _arrive(part, source, i)
    first = streams.run_to_completion(spark, source, state, build, max_files_per_trigger=1)
    assert first.count() > 0
    for i, part in enumerate(staged[2:], start=2):
        _arrive(part, source, i)
    final = streams.run_to_completion(spark, source, state, build, max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(final), rows_of_spark(volume.patients_per_month(enc, WHOLE)))
    again = streams.run_to_completion(spark, source, state, build)
    assert_same_rows(rows_of_spark(again), rows_of_spark(final))


def test_intake_stream_equals_batch_load(spark, odd_dir):
    lines = read_intake_lines(spark, odd_dir)
    staged = _landing(lines, F.asc("received_ts"), 5)
    source = tempfile.mkdtemp(prefix="wardlens-src-")
    state_dir = tempfile.mkdtemp(prefix="wardlens-state-")
    for i, part in enumerate(staged[:3]):
        _arrive(part, source, i)
    run_intake(spark, source, state_dir, max_files_per_trigger=1)
    for i, part in enumerate(staged[3:], start=3):
        _arrive(part, source, i)
    state = run_intake(spark, source, state_dir, max_files_per_trigger=1)
    parsed = intake.parse_intake_lines(lines)
    assert_same_rows(rows_of_spark(state.encounters()), rows_of_spark(intake.accepted_encounters(parsed)))
    assert_same_rows(rows_of_spark(state.quarantine()), rows_of_spark(intake.quarantined_lines(parsed)))
    assert_same_rows(rows_of_spark(state.file_status()), rows_of_spark(intake.intake_file_summary(lines)))


def test_intake_stream_takes_earliest_delivery_whatever_the_arrival_order(spark, odd_dir):
    lines = read_intake_lines(spark, odd_dir)
    # Later deliveries land first.
    staged = _landing(lines, F.desc("received_ts"), 3)
    source = tempfile.mkdtemp(prefix="wardlens-src-")
    state_dir = tempfile.mkdtemp(prefix="wardlens-state-")
    for i, part in enumerate(staged):
        _arrive(part, source, i)
    state = run_intake(spark, source, state_dir, max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(state.file_status()), rows_of_spark(intake.intake_file_summary(lines)))
    assert_same_rows(rows_of_spark(state.encounters()), rows_of_spark(intake.ingest_encounter_csv(lines)))


def test_staged_lines_take_one_file_for_each_bucket(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="wardlens-state-")
    IntakeState(spark, folder).process_batch(read_intake_lines(spark, small_dir).repartition(6), 0)
    buckets = glob.glob(f"{folder}/staged/*/bucket=*")
    assert buckets and len(glob.glob(f"{folder}/staged/*/bucket=*/*.parquet")) == len(buckets)
