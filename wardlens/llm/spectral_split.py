"""Leading eigenvectors of a symmetric matrix by splitting its spectrum again and again.

The orthogonal polar factor of a shifted symmetric matrix is its sign: it has
the same eigenvectors, with eigenvalue 1 above the shift and -1 below. Half the
sum of that factor and the identity projects on the eigenvectors above the
shift. An orthogonal basis of both sides parts the matrix into two smaller ones
that don't interact, and each goes on alone. The polar factor comes from
QR-based iterations with dynamic weights (QDWH), at most about six of them.
"""

from __future__ import annotations

import numpy as np

#: A shift closer to an eigenvalue than this part of the spectrum's width can't tell on which side it lies.
TOO_CLOSE = 1e-12
#: Shifts to try, in standard deviations of the eigenvalues around their mean.
NUDGES = (0.0, 0.07, -0.07, 0.15, -0.15, 0.31, -0.31)


def polar_factor(matrix: np.ndarray, smallest: float) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix with singular values from ``smallest`` > 0 to 1."""
    factor, low, eye = matrix, smallest, np.eye(len(matrix))
    while 1 - low > 1e-15:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square / square)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(c) * factor, eye]))[0]
        upper, lower = basis[: len(matrix)], basis[len(matrix) :]
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * upper @ lower.T
        low = min(1.0, low * (a + b * square) / (1 + c * square))
    return (factor + factor.T) / 2


def split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors above and below a shift near the mean eigenvalue."""
    size = len(matrix)
    mean = np.trace(matrix) / size
    width = np.linalg.norm(matrix - mean * np.eye(size))
    for nudge in NUDGES:
        shifted = (matrix - (mean + nudge * width / np.sqrt(size)) * np.eye(size)) / (2 * width)
        try:
            smallest = 1 / np.linalg.norm(np.linalg.inv(shifted))
        except np.linalg.LinAlgError:
            continue
        if smallest > TOO_CLOSE:
            projector = (np.eye(size) + polar_factor(shifted, smallest)) / 2
            above = round(np.trace(projector))
            if 0 < above < size:
                start = np.random.default_rng(size).standard_normal((size, above))
                basis = np.linalg.qr(projector @ start)[0]
                basis = np.linalg.qr(projector @ basis, mode="complete")[0]
                return basis[:, :above], basis[:, above:]
    raise ArithmeticError("no shift parts the eigenvalues")


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Parts of the spectrum below them are never taken apart. The largest entry
    of each eigenvector is positive. Equal eigenvalues get some orthonormal
    basis of their common space.
    """
    count = min(count, len(matrix))
    scale = np.linalg.norm(matrix)
    done: list[np.ndarray] = []
    waiting = [np.eye(len(matrix))]
    while waiting and sum(b.shape[1] for b in done) < count:
        basis = waiting.pop()
        inside = basis.T @ matrix @ basis
        inside = (inside + inside.T) / 2
        values = np.diag(inside)
        # Alone, or all equal as far as the numbers can tell: nothing is left to part.
        if np.linalg.norm(inside - values.mean() * np.eye(len(values))) <= 1e-15 * len(matrix) * scale:
            done.append(basis)
        else:
            above, below = split(inside)
            waiting += [basis @ below, basis @ above]
    vectors = np.hstack(done)[:, :count] if done else np.empty((len(matrix), 0))
    values = np.einsum("ij,ik,kj->j", vectors, matrix, vectors)
    largest = vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])] if len(matrix) else np.ones(0)
    return values, vectors * np.sign(largest)
