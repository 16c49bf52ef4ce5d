"""Labelling a numeric column by ranges or bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_by_ranges(c: Column, ranges: Sequence[tuple[str, float, float]], other: str | None = None) -> Column:
    """Label by closed ranges ``lo <= value <= hi``; ``other`` elsewhere.

    With ``other=None`` a value outside every range, or null, gets null.
    """
    expr = None
    for label, lo, hi in ranges:
        cond = c.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other)) if other is not None else expr


def band_by_edges(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by right-closed bins ``edges[i] < value <= edges[i+1]``.

    The lowest edge itself and anything beyond the last edge get null.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("band_by_edges needs one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_position(c: Column, edges: Sequence[float]) -> Column:
    """1-based number of the right-closed bin holding the value, else null."""
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
