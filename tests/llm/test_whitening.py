"""Whitened embeddings against numpy's own eigenvectors, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from wardlens.llm.queries import component_rows
from wardlens.llm.spectral_split import leading_eigenvectors
from wardlens.llm.whitening import identity_error, whiten

SCHEMA = "vec_id long, embedding array<double>, whitened string, deviation int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(rows)], SCHEMA).repartition(5)


@pytest.mark.parametrize("size", [1, 2, 7, 60])
@pytest.mark.parametrize("spectrum", ["equal", "random", "one wide", "steep", "two levels"])
def test_leading_eigenvectors(size, spectrum):
    rng = np.random.default_rng(size)
    values = {
        "equal": np.ones(size),
        "random": rng.random(size) * 1e4,
        "one wide": np.r_[1e6, np.ones(size - 1)],
        "steep": 2.0 ** -np.arange(size),
        "two levels": np.r_[np.zeros(size // 2), np.ones(size - size // 2)],
    }[spectrum]
    basis = np.linalg.qr(rng.standard_normal((size, size)))[0]
    matrix = basis * values @ basis.T
    found, directions = leading_eigenvectors((matrix + matrix.T) / 2, 8)
    scale = values.max()
    assert np.allclose(found, np.sort(values)[::-1][:8], atol=1e-12 * scale)
    assert np.allclose(matrix @ directions, directions * found, atol=1e-12 * scale)
    assert np.allclose(directions.T @ directions, np.eye(len(found)), atol=1e-12)


def test_whitened_components(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((900, 12)) @ rng.standard_normal((12, 12)) * 100) + 100_000
    odd = [None, [], [1.0], [float("nan")] * 12, [None] * 12, [float("inf")] + [0.0] * 11]
    df = vectors(spark, [*odd, *x.tolist(), x[0].tolist()])
    x = np.vstack([x, x[:1]])
    rows = component_rows(df).toPandas()
    assert len(rows) == 8 * len(x) and rows.vec_id.min() == len(odd)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = rows.pivot(index="vec_id", columns="component", values="whitened").sort_index().to_numpy()
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(np.cov(got.T, bias=True), np.eye(8), atol=1e-9)
    assert rows.identity_error.nunique() == 1 and rows.identity_error[0] < 1e-9
    assert np.allclose(rows.groupby("component").explained.first(), values[::-1][:8] / values.sum())
    sums = [int(s) for s in x.sum(0)]
    exact = [sum((len(x) * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    assert rows[rows.component == 1].sort_values("vec_id").deviation.tolist() == exact


def test_other_columns_stay_and_equal_vectors_have_no_components(spark):
    same, learned = whiten(vectors(spark, [[1.0, 2.0]] * 4).drop("whitened"))
    assert [r.whitened for r in same.collect()] == [[]] * 4 and learned.count == 4
    assert same.columns == ["vec_id", "embedding", "deviation", "whitened"]
    assert identity_error(same) is None
    assert component_rows(vectors(spark, [[1.0, 2.0]] * 4)).count() == 0


def test_no_vectors(spark):
    for rows in ([], [None, []]):
        df, learned = whiten(vectors(spark, rows))
        assert learned is None and df.count() == 0
        assert component_rows(vectors(spark, rows)).count() == 0


def test_many_partial_sums_merge(spark):
    x = np.random.default_rng(5).standard_normal((400, 3))
    _, learned = whiten(vectors(spark, x.tolist()).repartition(60))
    assert learned.count == 400
    assert np.allclose(learned.eigenvalues, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1])
