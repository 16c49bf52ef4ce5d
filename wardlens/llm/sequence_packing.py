"""Best-two-fit packing of documents into training sequences of a fixed length.

A sequence is filled greedily, longest fitting document first. When nothing
fits its gap any more, its smallest document gives way to two unpacked ones
that together use the widened gap better.

Documents of equal length are interchangeable, so the packing is worked out on
the number of documents of each length. That table has one row per possible
length whatever the size of the corpus, and every filling found is repeated as
often as the counts allow. The documents then take their places by their
number within their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.tables import add_columns

#: Documents numbered by one task, about: lengths with more are numbered in several parts.
NUMBERED_TOGETHER = 1_000_000


def fill_one(left: np.ndarray, capacity: int) -> list[int]:
    """The lengths that fill the next sequence, given how many documents of each length are left."""
    taken: list[int] = []
    lengths = np.flatnonzero(left)
    gap = capacity
    while (k := int(np.searchsorted(lengths, gap, "right"))) and gap:
        size = int(lengths[k - 1])
        fits = min(gap // size, int(left[size]))
        taken += [size] * fits
        gap -= size * fits
        lengths = lengths[: k - 1]
    if not gap or len(taken) < 2:
        return taken
    room = gap + taken[-1]
    spare = left.copy()
    np.subtract.at(spare, taken[:-1], 1)
    lengths = np.flatnonzero(spare)
    lengths = lengths[lengths < room]
    partner = np.searchsorted(lengths, room - lengths, "right") - 1
    twice = (partner >= 0) & (lengths[partner] == lengths) & (spare[lengths] < 2)
    partner = partner - twice
    both = np.where(partner >= 0, lengths + lengths[partner], 0)
    best = int(both.argmax()) if len(both) else 0
    if len(both) and both[best] > taken[-1]:
        taken[-1:] = sorted((int(lengths[best]), int(lengths[partner[best]])), reverse=True)
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` documents of each length, as rows (length, first, sequence, offset).

    Documents number ``first`` and up of that length, until the next row's
    ``first``, take ``offset`` in ``sequence`` and the sequences after it.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, places, sequence = np.zeros_like(left), [], 0
    while left.any():
        taken = fill_one(left, capacity)
        kinds, each = np.unique(taken, return_counts=True)
        repeats = int((left[kinds] // each).min())
        offset = 0
        for length in taken:
            places.append((length, used[length], sequence, offset))
            used[length] += repeats
            left[length] -= repeats
            offset += length
        sequence += repeats
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def pack_sequences(documents: DataFrame, order: list[str | Column], length: str = "length", capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both long) to every row of ``documents``.

    ``length`` is between 1 and ``capacity``; a null or other length raises an
    error. ``order`` identifies a row; rows alike in it are interchangeable.
    ``documents`` is read twice, so it should be a stored table. No rows give
    no sequences.
    """
    size = F.col(length)
    checked = F.when(size.between(1, capacity), size.cast("long")).otherwise(
        F.raise_error(F.lit(f"{length} must be between 1 and {capacity}"))
    )
    rows = documents.withColumn("_length", checked)
    counts = {r["_length"]: r["n"] for r in rows.groupBy("_length").agg(F.count("*").alias("n")).collect()}
    places = plan_sequences(counts, capacity)
    # Places of all lengths in one line: documents are numbered on from the shorter ones.
    before = np.zeros(capacity + 2, np.int64)
    for n, count in counts.items():
        before[n + 1] = count
    before = np.cumsum(before)
    firsts = places[:, 1] + before[places[:, 0]] if len(places) else places[:, 0]

    parts = max(1, -(-max(counts.values(), default=0) // NUMBERED_TOGETHER))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    each = rows.groupBy("_length", "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    each = each.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    within = F.row_number().over(Window.partitionBy("_length", "_part").orderBy(*order))
    numbered = (
        rows.withColumn("_within", within)
        .join(each, ["_length", "_part"])
        .withColumn("_number", F.col("_earlier") + F.col("_within") - 1)
    )

    def place(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        number = batch.column("_number").to_numpy() + before[batch.column("_length").to_numpy()]
        k = np.searchsorted(firsts, number, "right") - 1
        return {"sequence_id": pa.array(places[k, 2] + number - firsts[k]), "offset": pa.array(places[k, 3])}

    placed = add_columns(numbered.drop("_part", "_within", "_earlier"), place, "sequence_id long, offset long")
    return placed.select(*[F.col(f"`{c}`") for c in documents.columns if c not in ("sequence_id", "offset")], "sequence_id", "offset")
