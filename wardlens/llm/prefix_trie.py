"""What conversations have in common at their beginnings, as a trie over their turns.

A model that has read one conversation can reuse that work for all others that
begin alike. Sorting the conversations by their turns brings equal beginnings
together. Each task then holds a stretch of that order and builds its trie as
balanced parentheses. Only the paths at a stretch's two borders can go on in
its neighbours: these few nodes are merged in order, everything else is final
where it was made. So a beginning that a third of all conversations share is
spread over as many tasks as they need.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.balanced_trie import BalancedTrie, smallest_between
from wardlens.llm.tables import stored

#: Bytes of the digest that stands for a turn.
STEP = 16
#: Turns in one trie, unless a single conversation has more.
TURNS = 100_000

FIGURES = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved long"
PART = f"segment long, slot int, parent_slot int, parent_conv_id long, step binary, size long, {FIGURES}, conv_ids array<long>"
MERGED = f"segment long, slot int, node long, parent long, {FIGURES}"


def names_of(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def table_of(columns: list, schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    made = [pa.array(c, types[f.split()[1]]) for c, f in zip(columns, schema.split(", "))]
    return pa.RecordBatch.from_arrays(made, names=names_of(schema))


def segment_nodes(segment: int, ids: np.ndarray, paths: list[bytes], sizes: np.ndarray) -> pa.RecordBatch:
    """All nodes of one stretch of conversations; those on its border have a ``slot`` and figures of the nodes hanging off it."""
    trie = BalancedTrie(paths, STEP)
    starts = np.cumsum([0] + [len(p) // STEP for p in paths])
    size = np.r_[0, sizes[starts[trie.first[1:]] + trie.depth[1:] - 1]]
    n_convs = trie.behind - trie.first
    smallest = smallest_between(ids, trie.first, trie.behind)
    figures = {
        "n_children": np.bincount(trie.parent[1:], minlength=len(size)),
        "n_leaves": trie.below(trie.leaf),
        "saved": trie.below((n_convs - 1) * size),
    }
    border = trie.border()
    slot = np.full(len(size), -1)
    slot[border] = np.arange(len(border))
    inner = np.flatnonzero(slot < 0)
    hanging = inner[slot[trie.parent[inner]] >= 0]
    for name, one_each in (("n_children", True), ("n_leaves", False), ("saved", False)):
        totals = np.zeros(len(size), np.int64)
        np.add.at(totals, trie.parent[hanging], 1 if one_each else figures[name][hanging])
        figures[name] = np.where(slot >= 0, totals, figures[name])

    above = np.maximum(trie.parent, 0)
    outside = (slot < 0) & (slot[above] >= 0)
    steps = [None] * len(size)
    for node in border[1:]:
        depth = trie.depth[node]
        steps[node] = paths[trie.first[node]][(depth - 1) * STEP : depth * STEP]
    bounds = np.searchsorted(trie.last, np.arange(len(size) + 1))
    columns = [
        np.full(len(size), segment),
        pa.array(slot.astype(np.int32), mask=slot < 0),
        pa.array(slot[above].astype(np.int32), mask=~outside),
        pa.array(smallest[above], mask=outside | (slot >= 0)),
        steps,
        size,
        smallest,
        trie.depth,
        n_convs,
        figures["n_children"],
        figures["n_leaves"],
        figures["saved"],
        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
    ]
    return table_of(columns, PART)


def build_segments(turns: int):
    """Cut a sorted partition into stretches of about so many ``turns`` and return the nodes of each."""

    def run(batches):
        segment = TaskContext.get().partitionId() << 32
        ids, paths, sizes, held = [], [], [], 0
        for batch in batches:
            for key, path, lengths in zip(*(batch.column(c) for c in ("conv_id", "path", "lengths"))):
                if held >= turns:
                    yield segment_nodes(segment, np.array(ids), paths, np.concatenate(sizes))
                    segment += 1
                    ids, paths, sizes, held = [], [], [], 0
                ids.append(key.as_py())
                paths.append(path.as_py())
                sizes.append(lengths.values.to_numpy())
                held += 1 + len(lengths)
        if ids:
            yield segment_nodes(segment, np.array(ids), paths, np.concatenate(sizes))

    return run


def merge_borders(batches):
    """Join the border nodes of all stretches, which come in order, keeping only the nodes of the current path.

    Returns which merged node each border node belongs to, and the figures of
    every merged node once no later stretch can add to it.
    """
    path: list[dict] = []
    rows: list[tuple] = []
    count = 0

    def close(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            node["n_leaves"] += not node["n_children"]
            node["saved"] += (node["n_convs"] - 1) * node["size"]
            above = path[-1] if path else None
            if above:
                above["n_children"] += 1
                above["n_leaves"] += node["n_leaves"]
                above["saved"] += node["saved"]
            rows.append((None, None, node["node"], above and above["node"], *(node[c] for c in names_of(FIGURES))))

    for batch in batches:
        for part in batch.to_pylist():
            depth = part["depth"]
            if depth < len(path) and path[depth]["step"] == part["step"]:
                node = path[depth]
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved"):
                    node[name] += part[name]
            else:
                close(depth)
                node = part | {"node": count}
                path.append(node)
                count += 1
            rows.append((part["segment"], part["slot"], node["node"], *[None] * 7))
        if len(rows) > 10_000:
            yield table_of(list(zip(*rows)), MERGED)
            rows = []
    close(0)
    if rows:
        yield table_of(list(zip(*rows)), MERGED)


def prefix_trie(conversations: DataFrame, turns: int = TURNS) -> tuple[DataFrame, DataFrame]:
    """The trie of all beginnings of ``conversations`` (conv_id, turns as an array of role and text).

    The first result has a row for each different sequence of the first
    ``depth`` turns, from the root without turns on: ``conv_id``, the smallest
    one that begins so (with ``depth`` it names the node); ``parent_conv_id``,
    null for the root; ``n_convs`` that begin so; ``n_children``; ``n_leaves``,
    the nodes without children in its subtree; ``saved``, the characters that
    needn't be read again if every beginning is read once, over its subtree.
    The second lists the conversations that end at a node, ascending, in
    pieces numbered in order: ``conv_id``, ``depth``, ``piece``, ``conv_ids``.
    A task holds about ``turns`` turns at a time.

    A null role or text is empty, and so are null turns. Each row is a
    conversation of its own, also where ids repeat; rows without an id are
    left out. Without conversations there are no nodes.
    """
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digest = F.transform("turns", lambda t: F.substring(F.sha2(F.concat(F.length(role(t)), F.lit(":"), role(t), text(t)).cast("binary"), 256), 1, 2 * STEP))
    paths = stored(
        conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long"),
            F.unhex(F.coalesce(F.array_join(digest, ""), F.lit(""))).alias("path"),
            F.coalesce(F.transform("turns", lambda t: F.length(text(t)).cast("long")), F.array().cast("array<long>")).alias("lengths"),
        ),
        "conversation-paths",
    )
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = stored(ordered.mapInArrow(build_segments(turns), PART), "trie-segments")

    border = parts.where("slot is not null")
    in_order = border.drop("conv_ids", "parent_slot", "parent_conv_id").repartition(1).sortWithinPartitions("segment", "slot")
    merged = stored(in_order.mapInArrow(merge_borders, MERGED), "trie-borders")
    whole = merged.where("segment is null").drop("segment", "slot")
    named = merged.where("segment is not null").select("segment", "slot", "node").join(whole.select("node", "conv_id", "depth"), "node")

    figures = names_of(FIGURES)
    above = named.select("segment", F.col("slot").alias("parent_slot"), F.col("conv_id").alias("_above"))
    inner = parts.where("slot is null").join(above, ["segment", "parent_slot"], "left")
    top = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = inner.select(F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), *figures).unionByName(
        whole.join(top, "parent", "left").select("parent_conv_id", *figures)
    )
    pieces = ["conv_id", "depth", F.col("segment").alias("piece"), "conv_ids"]
    ends = parts.where("slot is null").select(*pieces).unionAll(border.drop("conv_id", "depth").join(named, ["segment", "slot"]).select(*pieces))
    return nodes, ends.where(F.size("conv_ids") > 0)
