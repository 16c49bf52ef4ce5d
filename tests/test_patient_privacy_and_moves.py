"""Pathways between departments and releases for sharing, against plain Python on rows with nulls, copies and ties."""

from __future__ import annotations

import hmac
import tempfile
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from wardlens.plans.patients import patient_pathways
from wardlens.plans.release import deidentified_encounters, keyed_digest, write_release
from wardlens.sources.tables import read_encounters

SPACE = " \t\n\r\f\x0b"
PLACEHOLDER = "P0000000000"
BANDS = [("0-18", 0, 18), ("19-35", 18, 35), ("36-50", 35, 50), ("51-65", 50, 65), ("66-80", 65, 80), ("81-100", 80, 100)]


def name(text: str | None) -> str | None:
    return None if text is None else text.strip(SPACE).upper()


def test_pathways_equal_plain_python(spark, odd_dir):
    encounters = read_encounters(spark, odd_dir)
    visits = defaultdict(set)
    for r in encounters.select("patient_id", "department", "admission_ts").collect():
        if None not in tuple(r) and name(r.patient_id) != PLACEHOLDER:
            visits[name(r.patient_id)].add((r.admission_ts, name(r.department)))
    moves = defaultdict(list)
    for patient, own in visits.items():
        own = sorted(own)
        for (t, one), (after, other) in zip(own, own[1:]):
            if one != other and after - t <= timedelta(days=30):
                moves[one, other].append((patient, (after - t) / timedelta(days=1)))
    leaving = Counter()
    for (one, _), found in moves.items():
        leaving[one] += len(found)
    rows = patient_pathways(encounters).collect()
    assert len(rows) == len(moves) > 200
    for r in rows:
        found = moves[r.from_department, r.to_department]
        assert (r.moves, r.patients) == (len(found), len({p for p, _ in found}))
        assert r.avg_days == pytest.approx(sum(d for _, d in found) / len(found))
        assert r.share_pct == pytest.approx(100 * len(found) / leaving[r.from_department])


def test_pseudonyms_are_keyed_digests(spark):
    for secret in ("made up for the test", "x" * 100):
        got = spark.createDataFrame([("P1",), ("é",)], "p string").select(keyed_digest(F.col("p"), secret)).collect()
        assert [r[0] for r in got] == [hmac.new(secret.encode(), t.encode(), "sha256").hexdigest() for t in ("P1", "é")]


@pytest.mark.parametrize("k", [1, 5, 40])
def test_no_small_group_gets_out(spark, odd_dir, k):
    encounters = read_encounters(spark, odd_dir)
    groups, reasons = defaultdict(list), Counter()
    for r in encounters.select("patient_id", "admission_ts", "age", "department").collect():
        band = next((b for b, low, high in BANDS if r.age is not None and low < r.age <= high), None)
        patient, department = name(r.patient_id), name(r.department)
        checks = [
            (patient is None, "no patient"),
            (patient == PLACEHOLDER, "placeholder patient"),
            (r.admission_ts is None, "no admission time"),
            (department is None, "no department"),
            (band is None, "no age band"),
        ]
        reason = next((text for failed, text in checks if failed), None)
        if reason:
            reasons[reason] += 1
        else:
            groups[r.admission_ts.year, band, department].append(patient)
    small = sum(len(g) for g in groups.values() if len(set(g)) < k)
    if small:
        reasons["small group"] = small

    folder = tempfile.mkdtemp(prefix="release-") + "/first"
    write_release(deidentified_encounters(encounters, "made up for the test", k), folder)
    released = spark.read.parquet(f"{folder}/encounters").collect()
    found = defaultdict(list)
    for r in released:
        found[r.admission_year, r.age_band, r.department].append(r.pseudonym)
    want = {key: g for key, g in groups.items() if len(set(g)) >= k}
    assert {key: (len(g), len(set(g))) for key, g in found.items()} == {key: (len(g), len(set(g))) for key, g in want.items()}
    assert len({r.pseudonym for r in released}) == len({p for g in want.values() for p in g})
    assert {r.reason: r.withheld_rows for r in spark.read.parquet(f"{folder}/withheld").collect()} == dict(reasons)
    assert len(released) + sum(reasons.values()) == encounters.count()


def test_a_release_needs_a_secret(spark, small_dir):
    with pytest.raises(ValueError, match="secret"):
        deidentified_encounters(read_encounters(spark, small_dir), "")
