"""Small tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = "river stone lamp oak ferry cloud seven bridge paper green hollow winter salt north candle grain mill otter".split()


def prose(seed: int, words: int = 120) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(words))


def documents(spark, texts: list[str | None], partitions: int = 3):
    """doc_id, text and other columns whose names operators use themselves."""
    rows = [(i, t, "en", "web", None if t is None else len(t), 7, "x") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, size int, removed string"
    return spark.createDataFrame(rows, schema).repartition(partitions, "doc_id")
