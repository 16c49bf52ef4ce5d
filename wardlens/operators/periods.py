"""Totals over many periods at once.

A batch of requests, each with its own inclusive period, is answered in one
job. Time is cut into slots, two a day: exactly midnight, and the rest of the
day. The fact rows are added up once per slot and group, and those sums again
in blocks of 8, 64, 512 and more slots. A period is then put together from the
few largest blocks that fill it, as a year is counted in months and days, so
it meets some dozens of blocks however long it is, and never its single days.
Blocks are only added, never subtracted: sums of floating numbers stay as
exact as over the rows themselves, and one bad value harms no other period.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each block holds 2**3 blocks of the level below; the largest span 359 years.
BITS = 3
LEVELS = 7


def time_slot(ts: str = "admission_ts") -> Column:
    """The number of a row's slot: even at exactly midnight, odd later that day."""
    day = F.to_date(F.col(ts))
    later = (F.col(ts) != day.cast("timestamp_ntz")).cast("bigint")
    return F.unix_date(day).cast("bigint") * 2 + later


def slot_day() -> Column:
    """The day of a row with a ``slot``."""
    return F.date_from_unix_date(F.shiftright("slot", 1).cast("int"))


def slot_sums(rows: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], ts: str = "admission_ts") -> DataFrame:
    """One row per time slot and keys, with the sum of each measure.

    ``measures`` maps a name to a per-row additive value (1 for a count, the
    value or null for a sum). Rows without a timestamp are dropped.
    """
    dated = rows.where(F.col(ts).isNotNull())
    return dated.groupBy(time_slot(ts).alias("slot"), *keys).agg(*[F.sum(v).alias(n) for n, v in measures.items()])


def _blocks(level: int, first: Column, after: Column) -> Column:
    """Blocks ``first`` to before ``after`` of a level, as an array of (level, block)."""
    numbers = F.when(first < after, F.sequence(first, after - 1)).otherwise(F.array().cast("array<bigint>"))
    return F.transform(numbers, lambda n: F.struct(F.lit(level).alias("level"), n.alias("block")))


def period_blocks(requests: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """The blocks that fill each request's period, as columns ``level`` and ``block``.

    A period reaches from its first day to midnight of its last day, both
    included. Requests with a missing or reversed period have no blocks.
    """
    valid = requests.where(F.col(start) <= F.col(end))
    first = F.unix_date(F.col(start)).cast("bigint") * 2
    after = F.unix_date(F.col(end)).cast("bigint") * 2 + 1
    # Per level, the first block that lies wholly inside the period and the one after the last.
    inside = [
        (F.shiftright(first + (2 ** (BITS * level) - 1), BITS * level), F.shiftright(after, BITS * level))
        for level in range(LEVELS)
    ]
    parts = [_blocks(LEVELS - 1, *inside[-1])]
    for level in range(LEVELS - 1):
        low, high = inside[level]
        above_low, above_high = inside[level + 1]
        larger_fit = above_low < above_high
        parts.append(_blocks(level, low, F.when(larger_fit, above_low * 2**BITS).otherwise(high)))
        parts.append(_blocks(level, F.when(larger_fit, above_high * 2**BITS).otherwise(high), high))
    return valid.select("*", F.inline(F.concat(*parts)))


def block_sums(sums: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """The sums of ``slot_sums`` per block of every level, and keys."""
    levels = sums.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    block = F.expr(f"shiftright(slot, {BITS} * level)").alias("block")
    return levels.groupBy("level", block, *keys).agg(*[F.sum(n).alias(n) for n in names])


def totals_per_period(
    sums: DataFrame, blocks: DataFrame, request_keys: Sequence[str], keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Add up each measure over every request's period, per request and keys.

    ``sums`` comes from ``block_sums``, ``blocks`` from ``period_blocks``. A
    (request, keys) pair appears when a row of those keys lies in the period.
    """
    joined = blocks.select(*request_keys, "level", "block").join(sums, ["level", "block"])
    return joined.groupBy(*request_keys, *keys).agg(*[F.sum(n).alias(n) for n in names])
