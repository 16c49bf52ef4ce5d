"""Quality of documents by the perplexity of a character n-gram model.

The model is an interpolated n-gram model with modified Kneser-Ney discounts.
Half of the trusted documents, chosen by a hash of their text, teach it; the
others show how surprising good text is that the model hasn't seen.

The counts grow with the corpus, so they stay in tables that are joined by
n-gram. Each n-gram of the corpus gets its cost there once. Only the costs of
the ``COMMON`` most frequent ones, a table of fixed size, go to every task.
They settle nearly all characters beside the documents. What is left moves to
the costs in a join, where no n-gram can be a hot key, being a rare one.

A document is judged against the trusted ones of its language. Junk is not only
surprising: endless repetition can be too predictable. So there is a limit on
either side, set at quantiles of the trusted documents' own deviations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.tables import map_batches, stored

#: Characters of an n-gram, and the bits that each takes: digits count as one, and those beyond the first 4096 of Unicode share numbers.
ORDER, BITS = 5, 12
#: N-grams whose costs go to every task (12 bytes each).
COMMON = 2**18
#: Characters handled at a time, and documents scored together.
WINDOW, SCORED_TOGETHER = 2**18, 1_000
#: Counts that one task gathers before it adds up equal n-grams, and different n-grams that it holds before it passes them on.
GATHERED, HELD = 500_000, 2_000_000


def grams_of(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-gram that ends at each character and the place of its text, a window at a time; texts start after white space."""
    before = ORDER - 1
    chars = np.frombuffer("".join(" " * before + t for t in texts).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.array([len(t) + before for t in texts], np.int64)
    owners = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    inside = np.ones(len(chars), bool)
    for k in range(before):
        inside[np.cumsum(sizes) - sizes + k] = False
    for first in range(0, len(chars), WINDOW):
        lead = min(first, before)
        codes = chars[first - lead : first + WINDOW]
        codes = np.where((codes >= ord("0")) & (codes <= ord("9")), ord("0"), codes)
        codes = ((codes ^ (codes >> BITS)) & (2**BITS - 1)).astype(np.int64)
        grams = codes.copy()
        for back in range(1, ORDER):
            grams[back:] += codes[:-back] << (BITS * back)
        real = inside[first : first + WINDOW]
        yield grams[lead:][real], owners[first : first + WINDOW][real]


def some_texts(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch, a few at a time, with the place of the first; null counts as empty."""
    for first in range(0, len(column), 200):
        yield first, [t or "" for t in column.slice(first, 200).to_pylist()]


def count_grams(texts: DataFrame, text: str = "text") -> DataFrame:
    """``gram`` and ``n`` over all texts."""

    def summed(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by("gram", use_threads=False).aggregate([("n", "sum")]).rename_columns(["gram", "n"])

    def run(batches):
        held = []
        for batch in batches:
            for _, some in some_texts(batch.column(text)):
                for grams, _ in grams_of(some):
                    held.append(pa.table(dict(zip(("gram", "n"), np.unique(grams, return_counts=True)))))
                if sum(t.num_rows for t in held[1:]) > GATHERED:
                    held = [summed(held)]
                    if held[0].num_rows > HELD:
                        yield from held.pop().to_batches()
        if held:
            yield from summed(held).to_batches()

    return texts.select(text).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discount(n: str, seen: list[int]) -> Column:
    """What modified Kneser-Ney takes off a count, given how many n-grams were seen once to four times."""
    n1, n2, n3, n4 = (max(1, k) for k in seen)
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    one, two, more = (min(max(d, 0.1), most) for most, d in enumerate(raw, 1))
    return F.when(F.col(n) == 1, one).when(F.col(n) == 2, two).otherwise(more)


class Model:
    """Kneser-Ney statistics of all orders, as tables keyed by n-gram and by context."""

    def __init__(self, counts: DataFrame):
        self.levels = {}
        for order in range(ORDER, 0, -1):
            seen = counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
            level = counts.withColumn("less", discount("n", seen))
            contexts = level.groupBy(F.shiftright("gram", BITS).alias("context")).agg(F.sum("n").alias("total"), F.sum("less").alias("rest"))
            self.levels[order] = level.select("gram", (F.col("n") - F.col("less")).alias("own")), contexts
            # A shorter n-gram counts the different characters seen before it.
            if order > 1:
                counts = stored(counts.groupBy(self.shorter("gram", order).alias("gram")).agg(F.count("*").alias("n")), "shorter-grams")

    @staticmethod
    def shorter(gram: str, order: int) -> Column:
        return F.col(gram).bitwiseAND(F.lit(2 ** (BITS * (order - 1)) - 1))

    def chances(self, grams: DataFrame) -> DataFrame:
        """``gram`` and ``chance``, the probability of its last character after the others, for distinct n-grams.

        They build on those of shorter n-grams. Each length is a stored table, as
        one plan for all of them takes much of the driver's memory to optimise.
        """
        wanted = {ORDER: grams.select("gram")}
        for order in range(ORDER, 1, -1):
            wanted[order - 1] = stored(wanted[order].select(self.shorter("gram", order).alias("gram")).distinct(), "wanted-grams")
        chances = wanted[1].select("gram", F.lit(1 / 2**BITS).alias("backed"))
        for order in range(1, ORDER + 1):
            if order > 1:
                short = stored(chances, "chances").select(F.col("gram").alias("short"), F.col("chance").alias("backed"))
                chances = wanted[order].withColumn("short", self.shorter("gram", order)).join(short, "short")
            counts, contexts = self.levels[order]
            found = chances.withColumn("context", F.shiftright("gram", BITS)).join(counts, "gram", "left").join(contexts, "context", "left")
            mixed = (F.coalesce("own", F.lit(0.0)) + F.col("rest") * F.col("backed")) / F.col("total")
            chances = found.select("gram", F.coalesce(mixed, "backed").alias("chance"))
        return chances


class CommonCosts:
    """Looks up many n-grams at once in a table sorted by n-gram."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        self.grams, self.costs = grams, costs
        self.slots = np.zeros(2**21, np.int32)
        self.slots[self.slot(grams)] = np.arange(len(grams))

    @staticmethod
    def slot(grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cost of each n-gram, 0 if it isn't in the table, and whether it is."""
        place = self.slots[self.slot(grams)]
        known = self.grams[place] == grams
        other = np.flatnonzero(~known)
        place[other] = np.minimum(np.searchsorted(self.grams, grams[other]), len(self.grams) - 1)
        known[other] = self.grams[place[other]] == grams[other]
        return np.where(known, self.costs[place], 0), known


def most_common(costs: DataFrame) -> DataFrame:
    """The n-grams above some frequency, chosen so that at most ``COMMON`` are.

    Only the numbers of n-grams by order of magnitude come to the driver to find it.
    """
    magnitude = F.floor(F.log2("n") * 16)
    left, least = COMMON, None
    for r in costs.groupBy(magnitude.alias("magnitude")).count().orderBy(F.desc("magnitude")).collect():
        left -= r["count"]
        if left < 0:
            break
        least = r["magnitude"]
    return costs.where(F.lit(False) if least is None else magnitude >= least)


def score_texts(df: DataFrame, costs: DataFrame, key: str = "doc_id", lang: str = "lang", text: str = "text") -> DataFrame:
    """``key``, ``lang``, ``taught``, ``chars`` and ``surprise``, the mean negative log-probability of a character (0 for no text).

    ``costs`` holds ``gram``, ``n`` and ``cost`` for every n-gram of the texts.
    """
    common = most_common(costs).select("gram", "cost").toArrow().sort_by("gram")
    grams, known_costs = (common.column(c).to_numpy() for c in ("gram", "cost"))
    # The table can't be empty; an n-gram of no cost that no text holds changes nothing.
    grams, known_costs = (grams, known_costs) if len(grams) else (np.array([-1]), np.zeros(1))
    table = None

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        nonlocal table
        table = table or CommonCosts(grams, known_costs)
        cost, chars = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
        rare, owner = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, texts in some_texts(batch.column(text)):
            for found, owners in grams_of(texts):
                own, known = table.find(found)
                cost[first : first + len(texts)] += np.bincount(owners, own, len(texts))
                rare.append(found[~known])
                owner.append(owners[~known] + first)
            chars[first : first + len(texts)] = [len(t) for t in texts]
        offsets = np.searchsorted(np.concatenate(owner), np.arange(batch.num_rows + 1))
        return {
            key: batch.column(key), "lang": batch.column(lang), "taught": batch.column("taught"), "chars": pa.array(chars), "cost": pa.array(cost),
            "rare": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(rare))),
        }

    schema = f"{key} {df.schema[key].dataType.simpleString()}, lang string, taught boolean, chars long, cost double, rare array<long>"
    taught = teaches(text).alias("taught")
    scored = map_batches(df.select(key, F.col(lang).cast("string").alias(lang), taught, text), work, schema, SCORED_TOGETHER)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "common-scores")
    rest = scored.select("row", F.explode("rare").alias("gram")).join(costs, "gram").groupBy("row").agg(F.sum("cost").alias("more"))
    surprise = (F.col("cost") + F.coalesce("more", F.lit(0.0))) / F.greatest("chars", F.lit(1))
    return scored.join(rest, "row", "left").select(key, "lang", "taught", "chars", surprise.alias("surprise"))


def teaches(text: str) -> Column:
    """Whether a trusted document with this text teaches the model, or else sets the limits."""
    return F.pmod(F.xxhash64(text), F.lit(2)) == 0


def judge_quality(
    documents: DataFrame, trusted: DataFrame, outside: float = 0.001, slack: float = 1.5,
    key: str = "doc_id", lang: str = "lang", text: str = "text",
) -> DataFrame:
    """Whether each document reads like the trusted ones of its language.

    ``trusted`` holds the keys of trusted documents. Returns ``key``, ``lang``,
    ``perplexity`` (per character), ``deviation`` and ``kept``. The deviation
    is the distance of a document's mean surprise from the language's median,
    times the square root of its length, since the mean of a long text varies
    less. A document is kept while it lies within ``slack`` times the
    deviations that all but ``outside`` of the trusted documents have on either
    side. Median and upper limit come from trusted documents that didn't teach
    the model. Languages without such documents, and null, are judged by those
    of all languages together; without any, everything is kept, and so is a
    document without text.
    """
    known = trusted.select(F.col(key).alias("_trusted")).distinct()
    good = documents.select(key, text).where(teaches(text)).join(known, F.col(key) == F.col("_trusted"), "left_semi")
    model = Model(stored(count_grams(good, text), "trusted-grams"))
    used = stored(count_grams(documents, text), "all-grams")
    costs = used.join(model.chances(used), "gram").select("gram", "n", (-F.log("chance")).alias("cost"))
    scores = stored(score_texts(documents, stored(costs, "gram-costs"), key, lang, text), "scores")
    learned = scores.join(known, F.col(key) == F.col("_trusted"), "left_semi").where("chars > 0")
    # The language "" stands for all trusted documents together.
    learned = learned.where("lang is not null and lang != ''").unionAll(learned.withColumn("lang", F.lit("")))
    # Stored, so that Spark knows how small the table is and joins it without moving the scores by language.
    middles = stored(learned.where("not taught").groupBy("lang").agg(F.percentile_approx("surprise", 0.5).alias("middle")), "middles")
    deviation = (F.col("surprise") - F.col("middle")) * F.sqrt("chars")
    limits = (
        learned.join(middles, "lang")
        .groupBy("lang", "middle")
        .agg(
            (F.percentile_approx(deviation, outside) * slack).alias("low"),
            (F.percentile_approx(F.when(~F.col("taught"), deviation), 1 - outside) * slack).alias("high"),
        )
    )
    limits = stored(limits, "limits")
    pooled = limits.where("lang = ''").first()
    otherwise = {c: F.lit(pooled[c] if pooled else None).cast("double") for c in ("middle", "low", "high")}
    judged = scores.join(limits, "lang", "left")
    for column, value in otherwise.items():
        judged = judged.withColumn(column, F.coalesce(column, value))
    return judged.withColumn("deviation", deviation).select(
        key,
        "lang",
        F.exp("surprise").alias("perplexity"),
        "deviation",
        F.coalesce((F.col("chars") == 0) | F.col("deviation").between(F.col("low"), F.col("high")), F.lit(True)).alias("kept"),
    )
