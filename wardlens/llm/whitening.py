"""Whitening of embeddings: uncorrelated components of equal variance, the widest first.

Every task sums up its vectors as a count, a sum and a matrix of products
around its own mean. Such sums merge exactly, so one scan gives the covariance
of any number of vectors, and only matrices as large as the square of the
dimension ever move.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.spectral_split import leading_eigenvectors
from wardlens.llm.tables import add_columns, stored

#: Numbers taken into one matrix at a time.
BLOCK = 1 << 20
#: Sums merged in one task, and in the end by the caller.
FAN_IN = 16


class Moments(NamedTuple):
    """Number, sum, and products around the mean of some vectors."""

    count: int
    sums: np.ndarray
    products: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.count

    @property
    def covariance(self) -> np.ndarray:
        return self.products / self.count


class Whitening(NamedTuple):
    """What ``whiten`` learned: eigenvalues fall, and the columns of ``directions`` are unit eigenvectors."""

    count: int
    sums: np.ndarray
    total_variance: float
    eigenvalues: np.ndarray
    directions: np.ndarray


def merged(one: Moments | None, other: Moments) -> Moments:
    if one is None:
        return other
    apart = other.mean - one.mean
    count = one.count + other.count
    between = np.outer(apart, apart) * (one.count * other.count / count)
    return Moments(count, one.sums + other.sums, one.products + other.products + between)


def matrix_of(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def moments(df: DataFrame, vector: str) -> Moments | None:
    """The moments of a column of vectors of equal length without nulls; None without rows."""
    schema = "count long, sums array<double>, products array<double>"

    def packed(found: list[Moments]) -> pa.RecordBatch:
        columns = [[m.count for m in found], [m.sums for m in found], [m.products.ravel() for m in found]]
        types = [pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["count", "sums", "products"])

    def unpacked(batch: pa.RecordBatch) -> list[Moments]:
        counts, sums, products = batch.columns
        return [
            Moments(n.as_py(), s, p.reshape(len(s), -1))
            for n, s, p in zip(counts, (s.values.to_numpy() for s in sums), (p.values.to_numpy() for p in products))
        ]

    def measure(batches):
        total = None
        for batch in batches:
            column = batch.column(0)
            step = max(1, BLOCK // max(1, len(column[0]))) if len(column) else 1
            for first in range(0, len(column), step):
                rows = matrix_of(column.slice(first, step))
                sums = rows.sum(0)
                centred = rows - sums / len(rows)
                total = merged(total, Moments(len(rows), sums, centred.T @ centred))
        yield packed([total] if total else [])

    def merge(batches):
        total = reduce(merged, (part for batch in batches for part in unpacked(batch)), None)
        yield packed([total] if total else [])

    partial = stored(df.select(vector).mapInArrow(measure, schema), "moments")
    left = partial.count()
    while left > FAN_IN:
        left = -(-left // FAN_IN)
        partial = partial.repartition(left).mapInArrow(merge, schema)
    found = [Moments(r["count"], np.array(r["sums"]), np.array(r["products"]).reshape(len(r["sums"]), -1)) for r in partial.collect()]
    return reduce(merged, found, None)


def usable(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has only finite numbers and the most common length (of equally common ones the longest)."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c.cast("double")))
    sound = df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    length = sound.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size(vector) == (length["length"] if length else 0))


def whiten(df: DataFrame, vector: str = "embedding", components: int = 8) -> tuple[DataFrame, Whitening | None]:
    """Project vectors on their widest components, scaled to variance 1.

    Adds ``whitened`` (an array of at most ``components`` numbers) to the rows
    of ``df`` and returns what was learned beside them. Rows whose vector is
    null or empty, holds a null or non-finite number or differs in length from
    most others are left out. Repeated rows count and come back as often as
    they are there. Directions without variance can't be scaled and are left
    out, so equal vectors have no components. Without any usable row the
    second result is None.
    """
    sound = usable(df, vector)
    found = moments(sound, vector)
    if found is None:
        return sound.withColumn("whitened", F.array().cast("array<double>")), None
    covariance = found.covariance
    values, directions = leading_eigenvectors(covariance, components)
    wide = values > len(values) * 1e-14 * np.abs(values).max(initial=0)
    learned = Whitening(found.count, found.sums, float(np.trace(covariance)), values[wide], directions[:, wide])
    scaled = learned.directions / np.sqrt(learned.eigenvalues)

    def project(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column = batch.column(vector)
        made = (matrix_of(column) - found.mean) @ scaled if len(column) else np.empty((0, scaled.shape[1]))
        ends = pa.array(np.arange(len(column) + 1, dtype=np.int32) * scaled.shape[1])
        return {"whitened": pa.ListArray.from_arrays(ends, pa.array(made.ravel()))}

    return add_columns(sound, project, "whitened array<double>"), learned


def identity_error(whitened: DataFrame) -> float | None:
    """How far the covariance of ``whitened`` is from the identity, at its worst entry; None without components."""
    found = moments(whitened.where(F.size("whitened") > 0), "whitened")
    return None if found is None else float(np.abs(found.covariance - np.eye(len(found.sums))).max())
