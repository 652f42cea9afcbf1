"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections bring the matrix to tridiagonal form. The number of
eigenvalues below a point is the number of negative pivots there (a Sturm count),
so bisection finds each of them. Inverse iteration gives the vectors; those
of eigenvalues that lie close together are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

_TINY = np.finfo(np.float64).tiny
_EPS = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal, and the orthogonal matrix whose columns lead back."""
    work = np.array(matrix, np.float64)
    size = len(work)
    back = np.eye(size)
    for k in range(size - 2):
        mirror = work[k + 1 :, k].copy()
        scale = np.abs(mirror).max()
        if scale == 0:
            continue
        mirror /= scale
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror /= np.linalg.norm(mirror)
        work[k + 1 :] -= 2 * np.outer(mirror, mirror @ work[k + 1 :])
        work[:, k + 1 :] -= 2 * np.outer(work[:, k + 1 :] @ mirror, mirror)
        back[:, k + 1 :] -= 2 * np.outer(back[:, k + 1 :] @ mirror, mirror)
    return work.diagonal().copy(), work.diagonal(-1).copy(), back


def count_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each point."""
    floor = _TINY / _EPS + _EPS * np.abs(beside).max(initial=0) ** 2 * _EPS
    squares = np.concatenate([[0.0], beside**2])
    pivot, count = np.ones(len(points)), np.zeros(len(points), np.int64)
    for value, square in zip(diagonal, squares, strict=True):
        pivot = value - points - square / pivot
        pivot = np.where(np.abs(pivot) < floor, -floor, pivot)
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, beside: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` largest eigenvalues of a tridiagonal matrix, the largest first."""
    size = len(diagonal)
    reach = np.concatenate([np.abs(beside), [0.0]]) + np.concatenate([[0.0], np.abs(beside)])
    low = np.full(wanted, (diagonal - reach).min())
    high = np.full(wanted, (diagonal + reach).max())
    place = size - 1 - np.arange(wanted)  # how many eigenvalues lie below the one that is sought
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, beside, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right for a tridiagonal T, by elimination with row exchanges."""
    size = len(diagonal)
    scale = np.abs(diagonal).max() + np.abs(beside).max(initial=0) or 1.0
    rows = np.zeros((size, 4))  # the pivot, the two entries right of it, and the right side
    now = [diagonal[0] - shift, beside[0] if size > 1 else 0.0, 0.0, right[0]]
    for k in range(size - 1):
        after = [beside[k], diagonal[k + 1] - shift, beside[k + 1] if k + 2 < size else 0.0, right[k + 1]]
        if abs(after[0]) > abs(now[0]):
            now, after = after, now
        if now[0] == 0:
            now[0] = _EPS * scale
        rows[k] = now
        part = after[0] / now[0]
        now = [after[1] - part * now[1], after[2] - part * now[2], 0.0, after[3] - part * now[3]]
    if abs(now[0]) < _EPS * scale:
        now[0] = _EPS * scale
    rows[-1] = now
    out = np.zeros(size + 2)
    for k in range(size - 1, -1, -1):
        pivot, one, two, value = rows[k]
        out[k] = (value - one * out[k + 1] - two * out[k + 2]) / pivot
    return out[:size]


def leading(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    With fewer dimensions than that, all are returned. The entry of a vector that is largest is positive.
    """
    size = len(matrix)
    wanted = min(wanted, size)
    diagonal, beside, back = tridiagonal(matrix)
    values = largest_values(diagonal, beside, wanted)
    near = 1e-3 * max(np.abs(values).max(initial=0), _TINY)
    vectors = np.zeros((size, wanted))
    source = np.random.default_rng(0)
    for k, value in enumerate(values):
        first = k
        while first and values[first - 1] - values[first] < near:
            first -= 1
        cluster = vectors[:, first:k]
        vector = source.normal(size=size)
        for _ in range(5):
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
            vector /= np.linalg.norm(vector)
            vector = _solve(diagonal, beside, value, vector)
            vector /= np.abs(vector).max()
        for _ in range(2):
            vector -= cluster @ (cluster.T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, k] = vector
    vectors = back @ vectors
    peaks = vectors[np.abs(vectors).argmax(axis=0), np.arange(wanted)]
    return values, vectors * np.where(peaks < 0, -1.0, 1.0)
