"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are taken on a grid of whole numbers, so that their sums are exact in whatever
order tasks finish. Two passes over the table give the mean and the covariance of the
centred vectors, as one small partial result per task. The covariance matrix, whose
size depends only on the length of the vectors, is decomposed on the driver, and the
components go to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.symmetric_eigen import leading_eigenvectors

COMPONENTS = 32
CHUNK_ROWS = 4096
#: Entries beyond these bounds are moved to them.
LARGEST = 2.0**60
LOW_BITS = 30


@dataclass(frozen=True)
class Grid:
    """Entry c becomes the whole number ``floor(scale * c) + offset``."""

    scale: float = float(1 << 20)
    offset: int = 0

    def place(self, values: np.ndarray) -> np.ndarray:
        return np.clip(np.floor(self.scale * values), -LARGEST, LARGEST).astype(np.int64) + self.offset


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors: mean ``base + rest / n``, components as columns, their share of the variance."""

    grid: Grid
    n: int
    base: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    explained: list[float]

    def centred(self, points: np.ndarray) -> np.ndarray:
        return (points - self.base) - self.rest / self.n

    def project(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points) @ self.components

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Squared distance of n times each point from the sum of all, exact; null where it exceeds 64 bits."""
        with np.errstate(over="ignore"):
            exact = ((self.n * (points - self.base) - self.rest) ** 2).sum(axis=1)  # right modulo 2^64
        about = (self.centred(points) ** 2).sum(axis=1) * float(self.n) ** 2
        return pa.array(exact, mask=(about >= 2.0**63) | (exact < 0))


def usable_vectors(vectors: pa.Array, grid: Grid) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (points, which rows they are) for a few thousand rows at a time.

    Left out are null vectors and those with a null, NaN or infinite entry. Vectors of
    different lengths are an error.
    """
    for first in range(0, len(vectors), CHUNK_ROWS):
        part = vectors.slice(first, CHUNK_ROWS)
        lengths = part.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
        present = np.flatnonzero(lengths >= 0)
        if len(present) == 0:
            continue
        width = lengths[present[0]]
        if (lengths[present] != width).any():
            raise ValueError("vectors have different lengths")
        entries = part.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, width)
        finite = np.isfinite(entries).all(axis=1)
        yield grid.place(entries[finite]), first + present[finite]


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = COMPONENTS, grid: Grid = Grid()) -> Whitening | None:
    """Learn mean and components from all usable vectors of the table; None without any.

    Directions in which the vectors don't vary have no component, so there may be fewer
    than asked for.
    """
    vectors = df.select(F.col(vector).alias("vector"))

    def sums(batches: Iterator[pa.Array]) -> np.ndarray | None:
        total = None
        for points, _ in _points(batches, grid):
            # High and low bits apart: neither sum can leave 64 bits.
            part = np.stack([np.full(points.shape[1], len(points)), (points >> LOW_BITS).sum(axis=0), (points & ((1 << LOW_BITS) - 1)).sum(axis=0)])
            total = _plus(total, part)
        return total

    counts = _add_up(vectors, sums, "bigint")
    if counts is None:
        return None
    n = int(counts[0].max())
    if (counts[0] != n).any():
        raise ValueError("vectors have different lengths")
    total = [(int(high) << LOW_BITS) + int(low) for high, low in zip(counts[1], counts[2])]
    base = np.array([value // n for value in total], np.int64)
    rest = np.array([value % n for value in total], np.int64)
    centre = Whitening(grid, n, base, rest, np.eye(len(base)), [])
    covariance = _covariance(vectors, centre)
    values, directions = leading_eigenvectors(covariance, components)
    real = values > len(values) * np.finfo(float).eps * max(values[0], 0.0)
    return Whitening(grid, n, base, rest, directions[:, real] / np.sqrt(values[real]), (values[real] / np.trace(covariance)).tolist())


def identity_error(df: DataFrame, whitening: Whitening, vector: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    found = _covariance(df.select(F.col(vector).alias("vector")), whitening)
    return float(np.abs(found - np.eye(len(found))).max(initial=0.0))


def whiten(df: DataFrame, whitening: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``whitened``, the vector's components, and ``deviation``; both null for unusable vectors.

    Columns of these names are replaced; all others stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(whitening)

    @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        width = own.components.shape[1]
        for vectors in batches:
            scores, deviations, rows = [np.zeros((0, width))], [pa.array([], pa.int64())], [np.zeros(0, np.int64)]
            for points, at in usable_vectors(vectors, own.grid):
                scores.append(own.project(points))
                deviations.append(own.deviations(points))
                rows.append(at)
            usable = np.concatenate(rows)
            place = np.full(len(vectors), -1)
            place[usable] = np.arange(len(usable))
            index = pa.array(place, mask=place < 0)
            bounds = np.arange(len(usable) + 1, dtype=np.int32) * width
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(scores).ravel()))
            yield pa.StructArray.from_arrays([lists.take(index), pa.concat_arrays(deviations).take(index)], ["whitened", "deviation"])

    kept = [name for name in df.columns if name not in ("whitened", "deviation")]
    return df.select(*kept, apply(F.col(vector)).alias("whitened")).select(*kept, "whitened.whitened", "whitened.deviation")


def _points(batches: Iterator[pa.RecordBatch], grid: Grid) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield from usable_vectors(batch.column(0), grid)


def _plus(total: np.ndarray | None, part: np.ndarray) -> np.ndarray:
    if total is not None and total.shape != part.shape:
        raise ValueError("vectors have different lengths")
    return part if total is None else total + part


def _covariance(vectors: DataFrame, whitening: Whitening) -> np.ndarray:
    """Covariance of the projected vectors over all usable rows."""

    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for points, _ in _points(batches, whitening.grid):
            scores = whitening.project(points)
            total = _plus(total, scores.T @ scores)
        return total

    return _add_up(vectors, products, "double") / whitening.n


def _add_up(vectors: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None], kind: str) -> np.ndarray | None:
    """Sum the small matrix that ``partial`` makes of every partition; None if none makes one."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = partial(batches)
        if matrix is not None:
            rows, columns = np.indices(matrix.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(rows.ravel()), pa.array(columns.ravel()), pa.array(matrix.ravel())], ["i", "j", "value"])

    summed = vectors.mapInArrow(cells, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    if summed.num_rows == 0:
        return None
    i, j, value = (column.to_numpy() for column in summed.columns)
    matrix = np.zeros((i.max() + 1, j.max() + 1), value.dtype)
    matrix[i, j] = value
    return matrix
