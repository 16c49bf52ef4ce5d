"""Work that is dealt into tasks and files by its size."""

from __future__ import annotations

import pytest

from wardlens.plans import common
from wardlens.plans.patients import episode_grouping
from wardlens.plans.quality import duplicate_encounter_rows
from wardlens.sources.tables import read_encounters


@pytest.mark.parametrize("report", [episode_grouping, duplicate_encounter_rows])
def test_more_rows_are_grouped_in_more_tasks(spark, small_dir, monkeypatch, report):
    encounters = read_encounters(spark, small_dir)
    rows = sorted(map(repr, report(encounters).collect()))
    monkeypatch.setattr(common, "TASK_ROWS", 100)
    grouped = report(encounters)
    assert grouped.rdd.getNumPartitions() == -(-encounters.count() // 100)
    assert sorted(map(repr, grouped.collect())) == rows
