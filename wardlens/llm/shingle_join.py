"""Near-duplicate documents by an exact Jaccard join on word shingles.

All shingles have one global order: those that are common in the corpus last,
the others by hash. Two sets that are similar enough share a shingle among the
first few of each (their prefixes), and each shingle by which both prefixes are
lengthened is one more that they must share there. A document whose prefix
reaches common shingles takes the length with the fewest expected candidates
for its number of required matches. So a passage that many documents quote
doesn't make them candidates of each other.

Copies of one set count once. Large groups of near copies would have all their
members paired. So documents that share a shingle are first compared with a few
members of the largest group there, round after round while that links many of
them. Documents that still meet in different groups are put into blocks of
neighbours, and blocks that meet are compared as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.llm.links import connected, smallest_ties
from wardlens.llm.rolling_hashes import shingle_sets
from wardlens.llm.tables import concluded, stored

#: Common shingles that the order knows, at most (16 bytes each), and the documents of one task that make one common.
COMMON, REPORTED = 500_000, 4
#: What an entry of the index costs, a possible candidate being 1.
ENTRY_COST = 0.15
#: Members of larger groups that a set is compared with in one round, and the share of links among them that asks for another.
TRIED, FRUITFUL = 4, 0.05
#: Sets of one block, and shingles whose occurrences in two blocks are multiplied at a time.
BLOCK, COLUMNS = 128, 8192
#: Numbers in the outline of a set: how many of its shingles have each value of their last bits.
OUTLINE = 256


def batched_sets(batches, key: str, text: str, words: int):
    """(keys, sets) of some documents at a time."""
    for batch in batches:
        texts = batch.column(text).fill_null("").cast(pa.binary())
        for first in range(0, batch.num_rows, 200):
            yield batch.column(key).slice(first, 200), shingle_sets(texts.slice(first, 200).to_pylist(), words)


def set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def summarize_sets(df: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """``key``, set size and set id of every document; and from each task (with size -1) its common shingles."""
    schema = T.StructType(
        [df.schema[key], *T._parse_datatype_string("size long, set long, common array<struct<shingle:long,docs:long>>").fields]
    )
    pairs = pa.list_(pa.struct([("shingle", pa.int64()), ("docs", pa.int64())]))
    kind = None

    def run(batches):
        nonlocal kind
        held, count, common = [], 0, []

        def settle():
            shingles, docs = np.unique(np.concatenate(held), return_counts=True)
            often = docs >= REPORTED
            common.extend({"shingle": int(s), "docs": int(d)} for s, d in zip(shingles[often].view(np.int64), docs[often]))

        for keys, sets in batched_sets(batches, key, text, words):
            kind = keys.type
            held += sets
            count += sum(map(len, sets))
            if count > 8_000_000:
                settle()
                held, count = [], 0
            yield pa.RecordBatch.from_arrays(
                [
                    keys, pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_id(s) for s in sets], pa.int64()), pa.nulls(len(sets), pairs),
                ],
                names=schema.fieldNames(),
            )
        if held:
            settle()
        if common:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, kind), pa.array([-1]), pa.array([0]), pa.array([common], pairs)], names=schema.fieldNames()
            )

    return stored(df.select(key, text).mapInArrow(run, schema), "shingle-sets")


def least_overlap(size, percent: int):
    """Shingles that a set of this size has in common with any set that is similar enough."""
    return (percent * size + 99) // 100


def choose_prefix(shingles: np.ndarray, common: np.ndarray, docs: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set, and how many of its shingles a similar set must have in its own prefix."""
    first = len(shingles) - least_overlap(len(shingles), percent) + 1
    place = np.minimum(np.searchsorted(common, shingles), max(0, len(common) - 1))
    cost = np.where(common[place] == shingles, docs[place], 0) if len(common) else np.zeros(len(shingles), np.int64)
    order = np.lexsort((shingles, cost))
    matches = np.arange(1, len(shingles) - first + 2)
    candidates = np.cumsum(cost[order] + 1)[first - 1 :] / matches
    matches = int(np.argmin(candidates + ENTRY_COST * matches)) + 1
    return shingles[order[: first + matches - 1]], matches


def index_prefixes(df: DataFrame, common: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    """``shingle``, ``set`` and ``size``: enough entries for any two similar sets to meet in one of them.

    Only shingles that another prefix has too matter. A set that must share
    several of its ``n`` such shingles with any similar set needs no entry for
    its most frequent ones, by the same rule as for the prefix itself.
    """
    top = common.orderBy(F.desc("docs"), "shingle").limit(COMMON).toArrow()
    known, docs = top.column("shingle").to_numpy().view(np.uint64), top.column("docs").to_numpy()
    order = np.argsort(known)
    known, docs = known[order], docs[order]

    def run(batches):
        seen = set()
        for _, sets in batched_sets(batches, key, text, words):
            ids, sizes, matches, prefixes = [], [], [], []
            for shingles in sets:
                own = set_id(shingles)
                if len(shingles) and own not in seen:
                    seen.add(own)
                    prefix, needed = choose_prefix(shingles, known, docs, percent)
                    ids.append(own), sizes.append(len(shingles)), matches.append(needed), prefixes.append(prefix)
            lengths = [len(p) for p in prefixes]
            flat = np.concatenate(prefixes).view(np.int64) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(flat), *[pa.array(np.repeat(np.array(v, k), lengths)) for v, k in ((ids, np.int64), (sizes, np.int32), (matches, np.int32))]],
                names=["shingle", "set", "size", "matches"],
            )

    entries = df.select(key, text).mapInArrow(run, "shingle long, set long, size int, matches int")
    same = Window.partitionBy("shingle")
    for column, value in (("first", F.min("set")), ("last", F.max("set")), ("fewest", F.min("matches"))):
        entries = entries.withColumn(column, value.over(same))
    shared = stored(entries.where("first < last").select("shingle", "set", "size", "fewest").distinct(), "shared-shingles")
    own = Window.partitionBy("set")
    shared = (
        shared.withColumn("frequency", F.count("*").over(same))
        .withColumn("place", F.row_number().over(own.orderBy("frequency", "shingle")))
        .withColumn("spare", F.count("*").over(own) - F.min("fewest").over(own))
    )
    return shared.where("place <= spare + 1").select("shingle", "set", "size")


def meetings(entries: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Entries of shingles that still connect different groups, with the largest group there and one of its members."""
    group = F.lit(None).cast("long") if groups is None else F.col("component")
    joined = entries if groups is None else entries.join(groups, F.col("set") == F.col("node"), "left")
    grouped = joined.select("shingle", "set", "size", F.coalesce(group, "set").alias("group"))
    member = F.min_by(F.struct(F.col("set").alias("member"), F.col("size").alias("member_size")), F.xxhash64("set", "shingle"))
    counts = grouped.groupBy("shingle", "group").agg(F.count("*").alias("n"), member.alias("member"))
    largest = counts.groupBy("shingle").agg(
        F.max_by(F.struct(F.col("group").alias("largest"), "member.*"), F.struct("n", "group")).alias("most"), F.count("*").alias("groups")
    )
    return stored(grouped.join(largest.where("groups > 1").select("shingle", "most.*"), "shingle"), "meetings")


def comparable(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def some_pairs(met: DataFrame, percent: int) -> DataFrame:
    """Each set outside the largest group with a few of the members that its shingles name."""
    named = met.where((F.col("group") != F.col("largest")) & comparable("size", "member_size", percent))
    few = F.slice(F.array_sort(F.collect_set(F.struct(F.xxhash64("set", "member").alias("order"), "member"))), 1, TRIED)
    named = named.groupBy("set").agg(few.alias("few")).select("set", F.explode("few.member").alias("member"))
    return named.select(F.least("set", "member").alias("a"), F.greatest("set", "member").alias("b")).distinct()


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` has in common with each of ``b``."""
    flat = [np.concatenate(sets) for sets in (a, b)]
    shared = np.intersect1d(*flat)
    counts = np.zeros((len(a), len(b)), np.float32)
    if not len(shared):
        return counts
    places = []
    for sets, shingles in zip((a, b), flat):
        column = np.minimum(np.searchsorted(shared, shingles), len(shared) - 1)
        found = shared[column] == shingles
        places.append((np.repeat(np.arange(len(sets)), [len(s) for s in sets])[found], column[found]))
    for first in range(0, len(shared), COLUMNS):
        sides = []
        for sets, (row, column) in zip((a, b), places):
            side = np.zeros((len(sets), min(COLUMNS, len(shared) - first)), np.float32)
            inside = (column >= first) & (column < first + COLUMNS)
            side[row[inside], column[inside] - first] = 1
            sides.append(side)
        counts += sides[0] @ sides[1].T
    return counts


def may_be_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two blocks can hold similar sets, going by the outlines: two sets share at most the smaller of each number."""
    sizes = b.sum(1)
    for outline in a:
        both = np.minimum(outline, b).sum(1)
        if (100 * both >= percent * (outline.sum() + sizes - both)).any():
            return True
    return False


def promising(pairs: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """The pairs of blocks that outlines, much smaller than sets, don't rule out."""

    def draw(batches):
        for batch in batches:
            drawn = []
            for row in range(batch.num_rows):
                sets = [np.frombuffer(x, np.uint64) for x in batch.column("sets")[row].values.field("shingles").to_pylist()]
                counts = [np.bincount((s % np.uint64(OUTLINE)).astype(np.int64), minlength=OUTLINE) for s in sets]
                drawn.append(np.array(counts, np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(drawn, pa.binary())], names=["block", "outlines"])

    def rule_out(batches):
        for batch in batches:
            sides = [[np.frombuffer(x, np.int32).reshape(-1, OUTLINE) for x in batch.column(f"{side}_outlines").to_pylist()] for side in "ab"]
            left = pa.array([may_be_similar(a, b, percent) for a, b in zip(*sides)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(left) for c in "ab"], names=["a", "b"])

    outlines = stored(blocks.mapInArrow(draw, "block long, outlines binary"), "outlines")
    first, second = (outlines.select(F.col("block").alias(side), F.col("outlines").alias(f"{side}_outlines")) for side in "ab")
    return stored(pairs.join(first, "a").join(second, "b").mapInArrow(rule_out, "a long, b long"), "promising-pairs")


def compare_blocks(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar among all sets that meet in different groups."""
    near = met.groupBy("set").agg(F.min("largest").alias("near"))
    place = F.row_number().over(Window.partitionBy("near").orderBy("set"))
    near = stored(near.select("set", F.xxhash64("near", F.floor((place - 1) / BLOCK)).alias("block")), "blocks")
    blocks = near.join(sets.dropDuplicates(["set"]), "set").groupBy("block").agg(F.collect_list(F.struct("set", "shingles")).alias("sets"))
    blocks = stored(blocks, "set-blocks")
    entries = stored(met.select("shingle", "set").join(near, "set").select("shingle", "block").distinct(), "block-shingles")
    pairs = entries.withColumnRenamed("block", "a").join(entries.withColumnRenamed("block", "b"), "shingle").where("a <= b")
    pairs = promising(stored(pairs.select("a", "b").distinct(), "block-pairs"), blocks, percent)
    first, second = (blocks.select(F.col("block").alias(side), F.col("sets").alias(f"{side}_sets")) for side in "ab")

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [batch.column(f"{side}_sets")[row].values for side in "ab"]
                ids = [s.field("set").to_numpy() for s in sides]
                shingles = [[np.frombuffer(x, np.uint64) for x in s.field("shingles").to_pylist()] for s in sides]
                sizes = [np.array([len(x) for x in own]) for own in shingles]
                both = overlaps(*shingles).astype(np.int64)
                similar = 100 * both >= percent * (sizes[0][:, None] + sizes[1] - both)
                for own, least in zip(ids, smallest_ties(similar, *ids)):
                    tied = own != least
                    yield pa.RecordBatch.from_arrays([pa.array(own[tied]), pa.array(least[tied])], names=["a", "b"])

    compared = pairs.join(first, "a").join(second, "b").select("a_sets", "b_sets")
    return compared.mapInArrow(run, "a long, b long")


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by comparing the whole sets."""
    first = sets.select(F.col("set").alias("a"), F.col("shingles").alias("a_shingles"))
    second = sets.select(F.col("set").alias("b"), F.col("shingles").alias("b_shingles"))

    def run(batches):
        for batch in batches:
            similar = []
            for a, b in zip(batch.column("a_shingles"), batch.column("b_shingles")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            chosen = pa.array(similar, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(chosen) for c in "ab"], names=["a", "b"])

    return stored(pairs.join(first, "a").join(second, "b").mapInArrow(run, "a long, b long"), "similar-sets")


def link_documents(df: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents connected by shingle sets with a Jaccard similarity of at least ``percent``/100.

    Returns ``key``, ``n_shingles`` (size of the set) and ``component_id``
    (smallest key reachable, the document itself included) for every row.
    Documents without words, and null texts, have an empty set and are linked
    with nothing.
    """
    summary = summarize_sets(df, words, key, text)
    common = summary.where("size = -1").select(F.inline("common")).groupBy("shingle").agg(F.sum("docs").alias("docs"))
    documents = summary.where("size >= 0").drop("common")
    entries = concluded(lambda: index_prefixes(df, common, words, percent, key, text), "meeting-shingles")

    owners = documents.where("size > 0").groupBy("set").agg(F.min(key).alias("owner"))
    wanted = entries.select("set").distinct().join(owners, "set").select(F.col("owner").alias(key))

    def whole(batches):
        for _, sets in batched_sets(batches, key, text, words):
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["set", "shingles"]
            )

    texts = df.select(key, text).join(wanted, key, "left_semi")
    sets = stored(texts.mapInArrow(whole, "set long, shingles binary"), "whole-sets")

    def untried(groups: DataFrame | None, tried: DataFrame | None) -> DataFrame:
        pairs = some_pairs(meetings(entries, groups), percent)
        return pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti")

    links = tried = groups = None
    fruitful = True
    while fruitful:
        pairs = concluded(lambda: untried(groups, tried), "pairs")
        found = verify(pairs, sets, percent)
        fruitful = found.count() > FRUITFUL * pairs.count()
        links, tried = (found, pairs) if links is None else (links.unionAll(found), tried.unionAll(pairs))
        groups = concluded(lambda: connected(links), "groups")
    others = concluded(lambda: compare_blocks(meetings(entries, groups), sets, percent), "similar-sets")
    groups = connected(links.unionAll(others))

    placed = documents.join(groups, F.col("set") == F.col("node"), "left").withColumn(
        "group", F.when(F.col("size") > 0, F.coalesce("component", "set"))
    )
    smallest = placed.where("size > 0").groupBy("group").agg(F.min(key).alias("component_id"))
    return placed.join(smallest, "group", "left").select(
        key, F.col("size").alias("n_shingles"), F.coalesce("component_id", key).alias("component_id")
    )
