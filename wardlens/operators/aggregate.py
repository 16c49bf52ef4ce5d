"""Aggregations and reshaping.

Grouped operators drop rows whose group key is null, so that a breakdown
lists only real categories; whole-table figures still count those rows.
Every grouping runs as a partial aggregate before the shuffle, so a hot key
is reduced to one row per task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.schema import MONEY_TYPE


def _keys_present(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def summarize(df: DataFrame, *measures: Column) -> DataFrame:
    """One row of whole-table measures, e.g. ``F.count('*')``, ``F.avg(c)``.

    A global aggregate returns its row even on empty input.
    """
    return df.agg(*measures)


def aggregate_by(df: DataFrame, keys: Sequence[str], *measures: Column) -> DataFrame:
    """Named measures per group, null keys dropped."""
    return _keys_present(df, keys).groupBy(*keys).agg(*measures)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group."""
    return aggregate_by(df, keys, F.count(F.lit(1)).alias(name))


def money_total(c: str | Column) -> Column:
    """Exact sum of a money column as a double; 0 when nothing is summed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast(MONEY_TYPE)), F.lit(0).cast(MONEY_TYPE)).cast("double")


def money_mean(c: str | Column) -> Column:
    """Mean of a money column: the exact total over the non-null count."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None, money: bool = False) -> DataFrame:
    """Sum per group; a group with nothing to add gives 0, not null."""
    total = money_total(col) if money else F.coalesce(F.sum(col), F.lit(0))
    return aggregate_by(df, keys, total.alias(name or col))


def mean_by(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Mean per group, skipping nulls; null when a group has none."""
    return aggregate_by(df, keys, F.avg(col).alias(name or col))


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency of each non-null value, largest first, then by value."""
    return count_by(df, [col], name).orderBy(F.desc(name), F.asc(col))


def rate(cond: Column, denominator: Column) -> Column:
    """Percentage of rows meeting ``cond`` out of ``denominator``; null on 0.

    Divides first, then multiplies by 100.
    """
    return F.try_divide(F.count_if(cond), denominator) * F.lit(100.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Total over total; null when the divisor is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator)


def pivot_counts(
    df: DataFrame,
    rows: Sequence[str],
    col: Column,
    values: Sequence,
    names: Sequence[str] | None = None,
    fill_zero: bool = True,
) -> DataFrame:
    """Cross-tab of row counts with one column per declared value.

    Written as conditional counts in a single aggregate, so the shape is fixed
    by ``values``, no discovery job runs and there is one shuffle, not two.
    Empty cells are 0, or null with ``fill_zero=False``.
    """
    names = list(names) if names is not None else [str(v) for v in values]
    cells = []
    for v, name in zip(values, names):
        n = F.count_if(col == F.lit(v))
        cells.append((n if fill_zero else F.nullif(n, F.lit(0))).alias(name))
    if rows:
        return aggregate_by(df, rows, *cells)
    return df.agg(*cells)


def column_totals(matrix: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row holding the sum of each listed column; 0 when empty."""
    return matrix.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def measures_to_rows(df: DataFrame, cols: Sequence[str], key: str = "category", value: str = "value") -> DataFrame:
    """Turn measure columns into ``(key, value)`` rows, one per column."""
    ids = [c for c in df.columns if c not in cols]
    return df.unpivot(ids, list(cols), key, value)


def complete_domain(spark, agg: DataFrame, key: str, domain: Sequence[str], fill=None) -> DataFrame:
    """One row per declared category, in domain order, with its 1-based position.

    Categories absent from ``agg`` get null measures (or ``fill``); values not
    in the domain are dropped. ``agg`` must hold one row per key. It is first
    cut to the domain's values with a semi-join against the (literal, short)
    domain, so the side that is then broadcast has at most one row per domain
    value, whatever the size of ``agg``.
    """
    dom = spark.createDataFrame([(i + 1, v) for i, v in enumerate(domain)], f"position int, {key} string")
    kept = agg.join(F.broadcast(dom.select(key)), on=key, how="left_semi")
    out = dom.join(F.broadcast(kept), on=key, how="left")
    if fill is not None:
        measures = [c for c in agg.columns if c != key]
        out = out.na.fill({c: fill for c in measures})
    return out.select("position", key, *[c for c in agg.columns if c != key])


def aggregate_where(df: DataFrame, keys: Sequence[str], **measures: tuple[str, Column, str | None]) -> DataFrame:
    """Count or sum only the rows meeting a condition, overall or per group.

    Each measure is ``name=(kind, condition, column)`` with kind ``count`` or
    ``sum``; all are computed in one aggregate.
    """
    cols = []
    for name, (kind, cond, col) in measures.items():
        if kind == "count":
            cols.append(F.count_if(cond).alias(name))
        elif kind == "sum":
            cols.append(F.sum(F.when(cond, F.col(col))).alias(name))
        else:
            raise ValueError(f"unknown measure kind {kind!r}")
    return aggregate_by(df, keys, *cols) if keys else df.agg(*cols)


def rate_by(df: DataFrame, keys: Sequence[str], cond: Column, denominator: Column | None = None, name: str = "rate_pct") -> DataFrame:
    """Percentage of rows meeting ``cond`` per group; out of all rows unless ``denominator`` is given."""
    denom = denominator if denominator is not None else F.count(F.lit(1))
    measure = rate(cond, denom).alias(name)
    return aggregate_by(df, keys, measure) if keys else df.agg(measure)


def ratio_of_totals(df: DataFrame, numerator: Column, denominator: Column, where: Column | None = None, name: str = "ratio") -> DataFrame:
    """Total of ``numerator`` over total of ``denominator`` for the rows in ``where``.

    A ratio of totals, not a mean of row ratios; null when the divisor is 0.
    """
    cond = where if where is not None else F.lit(True)
    return df.agg(ratio(F.sum(F.when(cond, numerator)), F.sum(F.when(cond, denominator))).alias(name))


def per_period_rate(df: DataFrame, col: str, days: int, capacity: float = 1.0, name: str | None = None) -> DataFrame:
    """A total per calendar day, or per capacity-day: ``col / (capacity * days)``."""
    return df.withColumn(name or f"{col}_per_day", F.col(col) / F.lit(float(capacity) * days))
