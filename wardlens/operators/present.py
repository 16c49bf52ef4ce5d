"""Shaping report output: renames, targets, unit scaling and display text."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.formatting import format_fixed


def shape_report(df: DataFrame, columns: Sequence[str] | Mapping[str, str], types: Mapping[str, str] | None = None) -> DataFrame:
    """Select output columns, renaming with a mapping and casting with ``types``."""
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    types = types or {}
    cols = []
    for src, dst in mapping.items():
        c = F.col(src)
        if dst in types:
            c = c.cast(types[dst])
        cols.append(c.alias(dst))
    return df.select(*cols)


def compare_to_target(df: DataFrame, col: str, target: float, target_name: str = "target_pct", flag: str = "meets_target") -> DataFrame:
    """Set a rate against a constant target: the target and whether it is met."""
    t = F.lit(float(target))
    return df.withColumn(target_name, t).withColumn(flag, F.col(col) >= t)


def scale_measures(df: DataFrame, spec: Mapping[str, float], places: int | None = None) -> DataFrame:
    """Multiply measures by a factor, e.g. ``{'revenue': 1e-9}`` for billions, and round them to ``places`` if given."""
    scaled = {c: F.col(c) * F.lit(factor) for c, factor in spec.items()}
    return df.withColumns(scaled if places is None else {c: F.round(v, places) for c, v in scaled.items()})


def format_measures(df: DataFrame, spec: Mapping[str, int | Callable[[Column], Column]]) -> DataFrame:
    """Replace measures by text: with a number of decimals, or as a function such as ``format_money`` writes them."""
    return df.withColumns({c: how(F.col(c)) if callable(how) else format_fixed(F.col(c), how) for c, how in spec.items()})
