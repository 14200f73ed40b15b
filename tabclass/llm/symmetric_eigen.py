"""Leading eigenvalues and eigenvectors of a symmetric matrix that fits on one machine."""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix norm count as one cluster.
CLUSTER_GAP = 1e-3
ITERATIONS = 5


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections to a tridiagonal matrix T with ``matrix = Q T Q'``: its diagonal, the one beside it, and Q."""
    a = np.array(matrix, np.float64)
    size = len(a)
    q = np.eye(size)
    for k in range(size - 2):
        column = a[k + 1 :, k].copy()
        if not column[1:].any():
            continue
        length = np.copysign(np.linalg.norm(column), column[0])
        v = column
        v[0] += length
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] = -length
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each point (Sturm's theorem)."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = np.ones(len(points))
    count = np.zeros(len(points), int)
    for value, square in zip(diagonal, np.concatenate([[0.0], beside**2])):
        pivot = value - points - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The greatest eigenvalues in falling order, each by bisection to the last bit that matters."""
    reach = np.concatenate([[0.0], np.abs(beside)]) + np.concatenate([np.abs(beside), [0.0]])
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    smallest = np.finfo(float).eps ** 2 * reach.max(initial=0.0)
    wanted = len(diagonal) - np.arange(1, count + 1)  # so many eigenvalues are smaller
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= smallest)).all():
            return middle
        above = count_below(diagonal, beside, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, smallest: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges; zero pivots become ``smallest``."""
    size = len(diagonal)
    main, upper, second = diagonal - shift, np.append(beside, 0.0), np.zeros(size)
    x = right.copy()
    for k in range(size - 1):
        row = [beside[k], main[k + 1], upper[k + 1]]
        if abs(row[0]) > abs(main[k]):
            main[k], upper[k], second[k], row = row[0], row[1], row[2], [main[k], upper[k], second[k]]
            x[k], x[k + 1] = x[k + 1], x[k]
        main[k] = main[k] if abs(main[k]) > smallest else smallest
        factor = row[0] / main[k]
        main[k + 1], upper[k + 1] = row[1] - factor * upper[k], row[2] - factor * second[k]
        x[k + 1] -= factor * x[k]
    main[-1] = main[-1] if abs(main[-1]) > smallest else smallest
    for k in reversed(range(size)):
        known = (upper[k] * x[k + 1] if k + 1 < size else 0.0) + (second[k] * x[k + 2] if k + 2 < size else 0.0)
        x[k] = (x[k] - known) / main[k]
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, and their unit eigenvectors as columns.

    Vectors come from inverse iteration; those of close eigenvalues are made
    perpendicular to each other in every step. All entries have to be finite.
    """
    scale = np.abs(matrix).max()
    if not np.isfinite(scale):
        raise ValueError("the matrix has entries that are not finite")
    scale = max(scale, np.finfo(float).tiny)
    diagonal, beside, q = tridiagonalise(matrix / scale)
    count = min(count, len(diagonal))
    values = leading_eigenvalues(diagonal, beside, count)
    norm = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0))
    smallest = max(np.finfo(float).eps * norm, np.finfo(float).tiny)
    starts = np.random.default_rng(0).standard_normal((count, len(diagonal)))
    vectors = np.zeros((len(diagonal), count))
    first = 0
    for k in range(count):
        if k and values[k - 1] - values[k] > CLUSTER_GAP * norm:
            first = k
        near = vectors[:, first:k]
        x = starts[k]
        for _ in range(ITERATIONS):
            x = solve_shifted(diagonal, beside, values[k], x / np.abs(x).max(), smallest)
            x /= np.abs(x).max()
            for _ in range(2):  # a second pass removes what rounding left in the first
                x = x - near @ (near.T @ x)
            x /= np.linalg.norm(x)
        vectors[:, k] = x
    return values * scale, q @ vectors
