"""Removal of passages that occur more than once, found by sorting the text that follows and precedes shared anchors.

A passage counts as repeated when its ``length`` bytes also start anywhere
else. Sorting the suffixes of a whole corpus would move every byte hundreds of
times. But equal passages hold equal anchors: among the shorter strings inside
a passage, the one with the smallest hash. So one anchor in about a hundred
bytes stands for all the passages around it, and only anchors that occur again
matter.

Anchors whose surroundings are equal as well settle their passages at once. The
others lie where a repeated stretch begins or ends. There the texts after the
anchor, and those before it read backwards, are sorted with a deep-shallow
suffix sort. Neighbours in that order tell how far each text agrees with any
other on either side, and so which passages around the anchor recur.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.rolling_hashes import SPACE, byte_sums, mixed, unpowers
from wardlens.llm.suffix_sort import sort_strings
from wardlens.llm.tables import add_columns, concluded, stored

#: Bytes hashed at a time; longer texts are taken in overlapping parts.
PART = 1 << 18
#: Surroundings that are sorted together, at most. More of them are first parted by the bytes next to their anchor.
SORTED_TOGETHER = 4_000
POSITION = np.uint64(0xFFFFFFFF)
#: Bytes of the hash that stands for a word.
WORD = 8


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values, from running minima within blocks of that width."""
    filled = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(filled, 1).ravel()
    behind = np.minimum.accumulate(filled[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchors_of(parts: list[tuple[int, int, bytes]], length: int) -> list[np.ndarray]:
    """Anchors in parts of texts (text id, offset of the part, bytes), as columns.

    Columns: hash of the anchor, hash of all it stands for, text id, first
    passage it stands for, number of passages, anchor's distance from the first.
    """
    inner = length // 2
    data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
    sums, inverse = byte_sums(data), unpowers(np.arange(len(data) + 1))
    hashes = mixed((sums[inner:] - sums[:-inner]) * inverse[: len(data) - inner + 1])
    ranked = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64)
    smallest = (sliding_minimum(ranked, length - inner + 1) & POSITION).astype(np.int64)

    sizes = np.array([len(p[2]) for p in parts])
    starts = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - length + 1, 0)
    part = np.repeat(np.arange(len(parts)), counts)
    passage = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + starts[part]
    anchor = smallest[passage]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])])
    first, last = passage[new], passage[np.r_[new[1:] - 1, len(passage) - 1]]
    anchor, part = anchor[new], part[new]
    shape = ((anchor - first) * (length + 1) + last - first).astype(np.uint64)
    around = mixed((sums[last + length] - sums[first]) * inverse[first] ^ mixed(shape))
    ids, offsets = (np.array([p[k] for p in parts], np.int64) for k in (0, 1))
    return [
        hashes[anchor].view(np.int64), around.view(np.int64), ids[part], first - starts[part] + offsets[part],
        (last - first + 1).astype(np.int32), (anchor - first).astype(np.int32),
    ]


ANCHOR = "anchor long, around long, row long, first long, passages int, before int"


def list_anchors(texts: DataFrame, length: int, coded: Callable[[bytes], bytes] = bytes) -> DataFrame:
    """The anchors of all texts after ``coded``, which runs in the same Python process, as each one keeps its memory for later tasks."""
    names = [f.split()[0] for f in ANCHOR.split(", ")]

    def run(batches):
        waiting, size = [], 0

        def settle():
            return pa.RecordBatch.from_arrays([pa.array(c) for c in anchors_of(waiting, length)], names=names)

        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), map(coded, batch.column("body").to_pylist())):
                for offset in range(0, len(text) - length + 1, PART):
                    part = text[offset : offset + PART + length - 1]
                    waiting.append((row, offset, part))
                    size += len(part)
                    if size > PART:
                        yield settle()
                        waiting, size = [], 0
        if waiting:
            yield settle()

    return texts.select("row", "body").mapInArrow(run, ANCHOR)


def recurring(texts: list[bytes], before: np.ndarray, passages: np.ndarray, length: int, low: int, high: int) -> np.ndarray:
    """Which passages around one anchor occur in more than one of the different ``texts``.

    Entry (i, d) is true when the passage that starts d bytes before the anchor
    in text i also occurs around the anchor in another text. Only passages with
    d from ``low`` to ``high`` are looked at.
    """
    inner = length // 2
    free = length - inner  # bytes of a passage outside the anchor
    classes = []
    for sides in ([t[b + inner :] for t, b in zip(texts, before)], [t[:b][::-1] for t, b in zip(texts, before)]):
        order, shared = sort_strings(sides)
        new = np.array(shared)[:, None] < np.arange(free + 1)  # (place, depth): differs from the one before within that depth
        new[0] = True
        leader = np.maximum.accumulate(np.where(new, np.arange(len(texts))[:, None], 0), 0)
        by_text = np.empty_like(leader)
        by_text[order] = leader
        classes.append(by_text)
    both = classes[0][:, ::-1] * len(texts) + classes[1]  # after: free - d bytes; before: d bytes
    places = np.arange(free + 1)
    valid = (places <= before[:, None]) & (places > (before - passages)[:, None]) & (places >= low) & (places <= high)
    both = np.where(valid, both, -1 - np.arange(len(texts))[:, None])
    order = np.argsort(both, 0, kind="stable")
    ranked = np.take_along_axis(both, order, 0)
    equal = ranked[1:] == ranked[:-1]
    twice = np.zeros_like(valid)
    twice[1:] |= equal
    twice[:-1] |= equal
    found = np.zeros_like(valid)
    np.put_along_axis(found, order, twice, 0)
    return found


#: What tells groups of surroundings apart that are sorted together.
GROUP = ["anchor", "low", "high", "next"]


def part_surroundings(around: DataFrame, length: int, together: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Groups of surroundings that are small enough to sort, and single passages that are equal in all of a group.

    A passage that starts ``low`` to ``high`` bytes before its anchor contains
    the ``low`` bytes before the anchor and some bytes after it. So only
    surroundings that are equal there can share such a passage. A group with
    too many members looks at either half of its passages alone, which takes in
    more bytes, and in the end at single passages, whose bytes are all equal.
    """
    inner, free = length // 2, length - length // 2
    groups = around.selectExpr("*", "0 as low", f"{free} as high", "binary('') as next")
    small, equal = [], []
    while True:
        crowded = stored(groups.groupBy(*GROUP).count().where(F.col("count") > together).drop("count"), "crowded")
        small.append(groups.join(crowded, GROUP, "left_anti"))
        if crowded.isEmpty():
            return small, equal
        crowd = groups.join(crowded, GROUP, "left_semi")
        equal.append(crowd.where("low = high"))
        half = F.expr("(low + high) div 2").cast("int")
        halves = F.array(
            F.struct("low", half.alias("high")),
            F.struct((half + 1).alias("low"), F.col("high")),
        )
        parted = crowd.where("low < high").withColumn("half", F.explode(halves)).withColumn("low", F.col("half.low")).withColumn("high", F.col("half.high"))
        bytes_before = F.expr("substring(text, before - low + 1, low)")
        bytes_after = F.expr(f"substring(text, before + {inner} + 1, {free} - high)")
        held = parted.where("low <= before and high > before - passages").withColumn("next", F.concat(bytes_before, bytes_after))
        groups = stored(held.drop("half"), "parted-surroundings")


def sort_surroundings(around: DataFrame, length: int) -> DataFrame:
    """Stretches (row, start, end) of the passages found to recur by sorting, for texts that stand alone so far."""

    def run(batches):
        held: list[dict] = []

        def settle():
            out = []
            before = np.array([r["before"] for r in held])
            passages = np.array([r["passages"] for r in held])
            found = recurring([r["text"] for r in held], before, passages, length, held[0]["low"], held[0]["high"])
            for r, marks in zip(held, found):
                if r["copies"] == 1 and (marks := np.flatnonzero(marks)).size:
                    anchor = r["first"] + r["before"]
                    breaks = np.flatnonzero(np.diff(marks) > 1)
                    for low, high in zip(marks[np.r_[0, breaks + 1]], marks[np.r_[breaks, len(marks) - 1]]):
                        out.append((r["row"], anchor - high, anchor - low + length))
            return out

        def batch_of(rows):
            columns = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "start", "end"])

        ready = []
        for batch in batches:
            for r in batch.to_pylist():
                if held and any(held[0][c] != r[c] for c in GROUP):
                    ready += settle()
                    held = []
                    if len(ready) > 10_000:
                        yield batch_of(ready)
                        ready = []
                held.append(r)
        if held:
            ready += settle()
        yield batch_of(ready)

    columns = [*GROUP, "row", "first", "passages", "before", "copies", "text"]
    return around.select(*columns).repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(run, "row long, start long, end long")


def repeated_stretches(
    texts: DataFrame, length: int, together: int = SORTED_TOGETHER, coded: Callable[[bytes], bytes] | None = None
) -> DataFrame:
    """Stretches (row, start, end) of ``texts`` (row, body) covered by passages that occur again; they can overlap.

    With ``coded``, they are those of what it makes of each body.
    """
    anchors = list_anchors(texts, length, coded or bytes)
    common = stored(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "common-anchors")
    listed = stored(anchors.join(common, "anchor", "left_semi"), "anchors")
    place = ["row", "first", "passages", "before"]
    # Counts are small however common an anchor is; rows of a common one are only ever joined with them, never gathered.
    alike = listed.groupBy("anchor", "around").agg(F.count("*").alias("copies"), *(F.first(c).alias(c) for c in place))
    alike = stored(alike, "surroundings-counts")
    whole = (F.col("first") + F.col("passages") - 1 + length).alias("end")
    copied = alike.where("copies > 1").select("anchor", "around")
    settled = listed.join(copied, ["anchor", "around"], "left_semi").select("row", F.col("first").alias("start"), whole)

    open_ones = alike.groupBy("anchor").agg(F.min("copies").alias("fewest"), F.count("*").alias("different")).where("fewest = 1 and different > 1")
    unsettled = alike.join(open_ones.select("anchor"), "anchor", "left_semi").drop("around")
    wanted = unsettled.groupBy("row").agg(F.collect_list(F.struct(*[c for c in unsettled.columns if c != "row"])).alias("own"))
    wanted = stored(wanted, "wanted")  # Spark then knows its size and leaves the texts where they are if it can
    body: Column = F.substring("body", F.col("one.first").cast("int") + 1, F.col("one.passages") - 1 + length)
    if coded:
        texts = add_columns(texts, lambda batch: {"body": pa.array(map(coded, batch.column("body").to_pylist()), pa.binary())}, "body binary")
    around = texts.join(wanted, "row").select("row", "body", F.explode("own").alias("one")).select("row", "one.*", body.alias("text"))
    small, equal = part_surroundings(stored(around, "surroundings"), length, together)
    found = settled
    for group in small:
        found = found.unionAll(sort_surroundings(group, length))
    for group in equal:
        start = F.col("first") + F.col("before") - F.col("low")
        found = found.unionAll(group.select("row", start.alias("start"), (start + length).alias("end")))
    return found


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end; ASCII white space parts them."""
    inside = ~SPACE[np.frombuffer(b" " + text + b" ", np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> bytes:
    """The hashes of a text's words in a row."""
    starts, ends = word_places(text)
    sums = byte_sums(np.frombuffer(text, np.uint8))
    return mixed((sums[ends] - sums[starts]) * unpowers(starts)).tobytes()


def repeated_words(texts: DataFrame, words: int, together: int = SORTED_TOGETHER) -> DataFrame:
    """Stretches (row, start, end) of ``texts`` in runs of ``words`` words that occur again, whatever white space parts them.

    Places are counted in words.
    """
    stretches = repeated_stretches(texts, words * WORD, together, word_hashes)
    # Hashes can agree in a few bytes beyond the last equal word, so only whole words count.
    whole = stretches.selectExpr("row", f"(start + {WORD - 1}) div {WORD} as start", f"end div {WORD} as end")
    return whole.where(F.col("end") - F.col("start") >= words)


def runs_by_row(stretches: DataFrame, name: str) -> DataFrame:
    """For each ``_row`` its stretches, joined where they overlap or touch, as one array.

    They are joined before they are gathered, so a text gets one entry for each run.
    """
    order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        stretches.withColumn("new", F.when(reached >= F.col("start"), 0).otherwise(1))
        .withColumn("run", F.sum("new").over(order))
        .groupBy("row", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(F.col("row").alias("_row"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(name))
    )


def merged_runs(text: bytes, in_bytes: list[dict], in_words: list[dict]) -> list[tuple[int, int]]:
    """Runs counted in bytes and runs counted in words as runs of bytes, ascending and apart."""
    runs = [(r["start"], r["end"]) for r in in_bytes]
    if in_words:
        starts, ends = word_places(text)
        runs = sorted(runs + [(int(starts[r["start"]]), int(ends[r["end"] - 1])) for r in in_words])
    joined: list[tuple[int, int]] = []
    for start, end in runs:
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def remove_repeated(
    df: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text", together: int = SORTED_TOGETHER, words: int | None = None
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    With ``words``, runs of so many words that occur again go as well, however
    short they are in bytes.

    Works on the UTF-8 bytes of whole texts; strings never reach across texts,
    and all are judged on the input. Adds ``kept_bytes`` (binary), ``n_bytes``,
    ``removed`` (maximal removed runs as (start, end)) to the rows of ``df``.
    Null texts count as empty; texts shorter than ``length`` stay whole. A row
    is identified by key and text, so repeated rows lose the same bytes.
    """
    row = F.xxhash64(F.col(key), F.col(text))
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = df.select(row.alias("row"), body.alias("body"))
    joined = df.drop("removed").withColumn("_at", row)
    ways = {"_bytes": lambda: repeated_stretches(texts, length, together)}
    if words:
        ways["_words"] = lambda: repeated_words(texts, words, together)
    for name, find in ways.items():
        runs = concluded(lambda: runs_by_row(find(), name), "runs")
        joined = joined.join(runs, F.col("_at") == F.col("_row"), "left").drop("_row")
    names = list(ways)

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        kept, sizes, removed = [], [], []
        texts = batch.column(text).fill_null("").cast(pa.binary())
        in_runs = [batch.column(name).to_pylist() for name in names]
        for whole, *runs in zip(texts.to_pylist(), *in_runs):
            at, parts = 0, []
            runs = merged_runs(whole, *(r or [] for r in runs), *[[]] * (2 - len(runs)))
            for start, end in runs:
                parts.append(whole[at:start])
                at = end
            kept.append(b"".join(parts) + whole[at:] if parts else whole)
            sizes.append(len(whole))
            removed.append([{"start": s, "end": e} for s, e in runs])
        run = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return {"kept_bytes": pa.array(kept, pa.binary()), "n_bytes": pa.array(sizes, pa.int64()), "removed": pa.array(removed, run)}

    schema = "removed array<struct<start: bigint, end: bigint>>, kept_bytes binary, n_bytes long"
    return add_columns(joined.drop("_at"), cut, schema).drop(*names)
