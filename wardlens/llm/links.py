"""Groups of rows that are connected by links, found with joins and stored intermediates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Every round ties each node's larger neighbours, then its smaller ones, to
    the smallest node around it. Neighbourhoods so turn into stars, in a number
    of rounds that grows with the logarithm of the longest chain. No links give
    no rows; a link of a node to itself or to a null is ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = stored(edges, "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        larger = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        below = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (
            larger.join(below, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
            .select("col.*")
            .where("a > b")
            .distinct()
        )
        edges = stored(smaller, "links")
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def smallest_ties(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the ids ``a`` (rows) and ``b`` (columns) the smallest id that each reaches through ``linked``."""
    top = np.iinfo(np.int64).max
    left, right = a.copy(), b.copy()
    while True:
        lower = np.minimum(left, np.where(linked, right, top).min(1, initial=top))
        right = np.minimum(right, np.where(linked, lower[:, None], top).min(0, initial=top))
        if (lower == left).all():
            return left, right
        left = lower
