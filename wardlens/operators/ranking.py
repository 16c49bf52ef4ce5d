"""Shares, ranks, sorts and top-k over aggregated rows.

These run after an aggregation, on one row per group. The unpartitioned
windows therefore see a handful of rows (one per department or payer), never
the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(agg: DataFrame, col: str, name: str = "share_pct", partition_by: Sequence[str] = ()) -> DataFrame:
    """Each row's percentage of the column total (within ``partition_by``).

    Null when the total is zero.
    """
    w = Window.partitionBy(*partition_by)
    return agg.withColumn(name, F.try_divide(F.col(col), F.sum(col).over(w)) * F.lit(100.0))


def rank_rows(agg: DataFrame, col: str, key: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """1-based place by ``col`` descending, ties to the smaller ``key``."""
    w = Window.partitionBy(*partition_by).orderBy(F.desc(col), F.asc(key))
    return agg.withColumn(name, F.row_number().over(w))


def flag_top_n(agg: DataFrame, col: str, key: str, n: int = 10, rank: str = "rank", flag: str = "is_top") -> DataFrame:
    """Rank every row and mark the first ``n``; all rows are kept."""
    return rank_rows(agg, col, key, rank).withColumn(flag, F.col(rank) <= F.lit(n))


def sort_by(df: DataFrame, col: str, key: str, ascending: bool = False) -> DataFrame:
    """Order by a measure, with the key ascending as the tie-break."""
    measure = F.asc(col) if ascending else F.desc(col)
    return df.orderBy(measure, F.asc(key))


def top_k(df: DataFrame, col: str, key: str, k: int = 10) -> DataFrame:
    """The ``k`` largest rows by ``col``; ties go to the smaller key and never extend the result."""
    return sort_by(df, col, key).limit(k)


def arg_max(agg: DataFrame, key: str, col: str) -> DataFrame:
    """The row with the largest non-null measure; the smallest key wins a tie."""
    return top_k(agg.where(F.col(col).isNotNull()), col, key, 1)


def order_by_domain(df: DataFrame, col: str, domain: Sequence[str]) -> DataFrame:
    """Order rows by the position of ``col`` in a declared category order."""
    return df.orderBy(F.array_position(F.array(*[F.lit(v) for v in domain]), F.col(col)))
