"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length 1, so a least cosine is a greatest distance
(epsilon). They are sorted by their grid cells, of epsilon's width, on the
leading principal dimensions. The sorted sequence is cut into blocks and joined
with itself by intervals: pairs of long intervals are split into pairs of
shorter ones, and a pair whose boxes lie further apart than epsilon is dropped
with everything in it. Only pairs of blocks that remain are compared vector by
vector, in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.links import connected, smallest_ties
from wardlens.llm.tables import stored

#: Vectors of one block; intervals that one interval is split into.
BLOCK, FAN_OUT = 512, 16
#: Vectors that the principal dimensions are fitted on, at most. They only decide how much can be skipped.
SAMPLE = 20_000


def principal_dimensions(units: DataFrame, count: int) -> dict[int, np.ndarray]:
    """For each vector size in a bounded sample, directions along which its vectors differ most."""
    sample = units.select("unit").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow().column("unit").to_pylist()
    found = {}
    for size in {len(v) for v in sample}:
        some = np.array([v for v in sample if len(v) == size])
        found[size] = np.linalg.eigh(np.cov(some.T) if len(some) > 1 and size > 1 else np.eye(size))[1][:, ::-1][:, :count]
    return found


def cut_blocks(units: DataFrame, epsilon: float, dims: int) -> DataFrame:
    """Blocks of vectors in grid order: where they stand, their boxes, and their vectors."""
    axes = principal_dimensions(units, dims)

    def locate(batches):
        for batch in batches:
            places = []
            for v in batch.column("unit").to_pylist():
                near = np.asarray(v) @ axes[len(v)] if len(v) in axes else np.zeros(0)
                places.append(np.pad(near, (0, dims - len(near))).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.list_(pa.float64()))], names=[*batch.schema.names, "place"])

    located = units.mapInArrow(locate, units.schema.simpleString()[7:-1] + ", place array<double>")
    cells = [F.floor(F.col("place")[k] / epsilon).alias(f"cell{k}") for k in range(dims)]
    order = ["label", "size", *[f"cell{k}" for k in range(dims)], "id"]
    located = stored(located.select("*", *cells), "vectors")
    arranged = located.repartitionByRange(*order).sortWithinPartitions(*order)
    label = units.schema["label"].dataType.simpleString()

    def cut(batches):
        part, number, held = TaskContext.get().partitionId(), 0, None

        def block(rows: pa.Table) -> pa.RecordBatch:
            nonlocal number
            number += 1
            place = np.array(rows.column("place").to_pylist())
            unit = np.array(rows.column("unit").to_pylist(), float)
            values = [
                [part], [number - 1], [rows.column("label")[0].as_py()], [rows.column("size")[0].as_py()],
                [place.min(0).tolist()], [place.max(0).tolist()],
                [rows.column("id").to_pylist()], [rows.column("code").to_pylist()], [rows.column("copies").to_pylist()], [unit.tobytes()],
            ]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, target)], schema=target)

        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            groups = list(zip(table.column("label").to_pylist(), table.column("size").to_pylist()))
            first = 0
            for row in range(1, len(groups)):
                if row - first == BLOCK or groups[row] != groups[first]:
                    yield block(table.slice(first, row - first))
                    first = row
            held = table.slice(first)
        if held is not None and held.num_rows:
            yield block(held)

    kinds = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}
    target = pa.schema(
        [("part", pa.int32()), ("number", pa.int32()), ("label", kinds[label]), ("size", pa.int32())]
        + [("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]
        + [("ids", pa.list_(pa.int64())), ("codes", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("vectors", pa.binary())]
    )
    schema = (
        f"part int, number int, label {label}, size int, low array<double>, high array<double>,"
        " ids array<long>, codes array<long>, copies array<long>, vectors binary"
    )
    return stored(arranged.select("id", "code", "copies", "label", "size", "unit", "place").mapInArrow(cut, schema), "vector-blocks")


def near_blocks(blocks: DataFrame, epsilon: float, dims: int) -> DataFrame:
    """Pairs (a, b) of blocks with equal labels whose boxes are within epsilon, found from long intervals down."""
    last = blocks.agg(F.max("part"), F.max("number")).first()
    width = (last[1] or 0) + 1
    levels = max(1, math.ceil(math.log(max(2, width * ((last[0] or 0) + 1)), FAN_OUT)))
    at = (F.col("part").cast("long") * width + F.col("number")).alias("at")
    boxes = blocks.select(at, "label", "size", "low", "high")
    pairs = None
    for level in range(levels - 1, -1, -1):
        span = FAN_OUT**level
        ends = [f(F.col(c)[k]).alias(f"{c}{k}") for k in range(dims) for c, f in (("low", F.min), ("high", F.max))]
        group = F.struct("label", "size")
        nodes = boxes.groupBy(F.floor(F.col("at") / span).alias("node")).agg(F.min(group).alias("from"), F.max(group).alias("to"), *ends)
        nodes = nodes.withColumn("above", F.floor(F.col("node") / FAN_OUT))
        a, b = (nodes.select([F.col(c).alias(f"{side}_{c}") for c in nodes.columns]) for side in "ab")
        gaps = [
            F.greatest(F.lit(0.0), F.col(f"a_low{k}") - F.col(f"b_high{k}"), F.col(f"b_low{k}") - F.col(f"a_high{k}"))
            for k in range(dims)
        ]
        near = (F.col("a_from") <= F.col("b_to")) & (F.col("b_from") <= F.col("a_to"))
        near &= sum((g * g for g in gaps), F.lit(0.0)) <= epsilon * epsilon + 1e-9
        if pairs is None:
            joined = a.join(b, (F.col("a_above") == F.col("b_above")) & (F.col("a_node") <= F.col("b_node")) & near)
        else:
            joined = pairs.join(a, F.col("a") == F.col("a_above")).join(
                b, (F.col("b") == F.col("b_above")) & (F.col("a_node") <= F.col("b_node")) & near
            )
        pairs = joined.select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
    return stored(pairs, "block-pairs"), at


def compare(a_vectors: np.ndarray, b_vectors: np.ndarray, same: bool, least: float) -> np.ndarray:
    close = a_vectors @ b_vectors.T >= least
    if same:
        np.fill_diagonal(close, False)
    return close


def compare_blocks(blocks: DataFrame, pairs: DataFrame, at, least: float) -> DataFrame:
    """``id`` and ``code`` of a vector, the number of vectors linked to it in a pair of blocks, and the smallest id it is tied to there."""
    wanted = ["ids", "codes", "copies", "vectors"]
    sides = [blocks.select(at.alias(side), *[F.col(c).alias(f"{side}_{c}") for c in wanted]) for side in "ab"]
    joined = pairs.join(sides[0], "a").join(sides[1], "b")

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                a, b, a_copies, b_copies = (batch.column(c)[row].values.to_numpy() for c in ("a_ids", "b_ids", "a_copies", "b_copies"))
                a_codes, b_codes = (batch.column(c)[row].values.to_numpy() for c in ("a_codes", "b_codes"))
                va, vb = (np.frombuffer(batch.column(f"{s}_vectors")[row].as_py()).reshape(len(i), -1) for s, i in (("a", a), ("b", b)))
                same = batch.column("a")[row].as_py() == batch.column("b")[row].as_py()
                close = compare(va, vb, same, least)
                if not close.any():
                    continue
                left, right = smallest_ties(close, a, b)
                sums = [(a, a_codes, close @ b_copies, left)] + ([] if same else [(b, b_codes, close.T @ a_copies, right)])
                for columns in sums:
                    some = columns[2] > 0
                    yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in columns], names=["id", "code", "links", "tie"])

    return joined.mapInArrow(run, "id long, code long, links long, tie long")


def link_vectors(
    df: DataFrame, least: float = 0.98, dims: int = 6, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Links between vectors of equal labels with a cosine of at least ``least``, and the groups they form.

    Returns ``key``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest key reachable) and ``kept`` for every row.
    Vectors that are null, empty or zero, or hold a null or a number that isn't
    finite, link with nothing, nor do rows with a null label or key. Vectors of
    different sizes aren't linked. Equal vectors count as copies of one.
    Rows that repeat a key count one by one in ``n_links``, each by its own
    vector. They belong to one group, and are kept or not together.
    """
    v = F.col(vector).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    usable = F.coalesce(F.col(key).isNotNull() & F.col(label).isNotNull() & sound, F.lit(False))
    rows = df.where(usable).select(F.col(key).alias("key"), F.col(key).cast("long").alias("id"), F.col(label).alias("label"), v.alias("vector"))
    different = rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    # Tells apart different vectors of one id.
    code = F.xxhash64("label", "vector").alias("code")
    different = stored(different.select("*", code), "different-vectors")
    scale = F.array_max(F.transform("vector", F.abs))
    scaled = different.withColumn("vector", F.transform("vector", lambda x: x / scale)).withColumn(
        "norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    )
    units = scaled.select("id", "code", "copies", "label", F.size("vector").alias("size"), F.transform("vector", lambda x: x / F.col("norm")).alias("unit"))

    epsilon = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-7
    blocks = cut_blocks(units, epsilon, dims)
    pairs, at = near_blocks(blocks, epsilon, dims)
    found = stored(compare_blocks(blocks, pairs, at, least), "vector-links")
    # Ids with several vectors tie the groups of these together.
    several = rows.select("id", code).groupBy("id").agg(F.min("code").alias("low"), F.max("code").alias("high")).where("low < high")
    several = rows.join(several, "id", "left_semi").select(F.col("id").alias("a"), "label", "vector")
    shared = several.join(different, ["label", "vector"]).select("a", F.col("id").alias("b"))
    groups = connected(found.select(F.col("id").alias("a"), F.col("tie").alias("b")).unionAll(shared))
    sums = found.groupBy("id", "code").agg(F.sum("links").alias("links"))
    settled = (
        different.join(sums, ["id", "code"], "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            F.col("label").alias("_label"), F.col("vector").alias("_vector"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = rows.join(settled, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")))
    linked = linked.select(F.col("key").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    alone = df.where(~usable).select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    return linked.unionAll(alone)
