"""Whitening of embeddings: centred, uncorrelated components of unit variance.

Vectors are rounded to whole steps first, so that sums over any number of them
are exact. The model is fitted on every distinct vector once. Tasks add up a
matrix each; only their sums, of the vectors' width, reach the Spark driver,
which finds the leading components and sends them to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.llm.storage import written

STEPS_PER_UNIT = 64
SHIFT = 1_000_000
#: Entries with more steps than this have no exact sums and count as infinite.
_MOST_STEPS = 2.0**61
#: A component with a smaller share of the largest variance is rounding noise.
_LEAST_VARIANCE = 1e-10
#: Eigenvalues closer than this share of the largest get their vectors made orthogonal explicitly.
_CLUSTER = 1e-3
_EPS = np.finfo(float).eps


# -- leading eigenvectors of a symmetric matrix ---------------------------------


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal ``q`` with ``matrix = q t q'``, by Householder reflections."""
    rest, q = matrix.astype(float), np.eye(len(matrix))
    for i in range(len(matrix) - 2):
        mirror = rest[i + 1 :, i].copy()
        if not mirror[1:].any():
            continue
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror /= np.linalg.norm(mirror)
        rest[i + 1 :] -= 2 * np.outer(mirror, mirror @ rest[i + 1 :])
        rest[:, i + 1 :] -= 2 * np.outer(rest[:, i + 1 :] @ mirror, mirror)
        q[:, i + 1 :] -= 2 * np.outer(q[:, i + 1 :] @ mirror, mirror)
    return rest.diagonal().copy(), rest.diagonal(1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point: negative terms of the Sturm sequence."""
    tiny = np.finfo(float).tiny
    term = diagonal[0] - points
    below = (term < 0).astype(int)
    for entry, square in zip(diagonal[1:], off**2):
        term = entry - points - square / np.where(np.abs(term) < tiny, tiny, term)
        below += term < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection."""
    reach = np.abs(diagonal) + np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low, high = np.full(count, -reach.max() - 1), np.full(count, reach.max() + 1)
    place = len(diagonal) - 1 - np.arange(count)  # from the smallest, counted from 0
    for _ in range(128):
        middle = (low + high) / 2
        above = count_below(diagonal, off, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors as columns, by inverse iteration."""
    diagonal, off, q = tridiagonal(matrix)
    values = leading_values(diagonal, off, min(count, len(matrix)))
    full = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size = np.abs(full).max(initial=0) or 1.0
    vectors = np.zeros((len(matrix), len(values)))
    for i, value in enumerate(values):
        near = vectors[:, :i][:, np.abs(values[:i] - value) <= _CLUSTER * size]
        shifted = full - (value + 2 * _EPS * size * (i + 1)) * np.eye(len(full))  # not quite singular
        vector = np.random.default_rng(i).standard_normal(len(full))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= near @ (near.T @ vector)
        vectors[:, i] = vector / np.linalg.norm(vector)
    return values, q @ vectors


# -- vectors in whole steps --------------------------------------------------------


def whole_steps(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows are usable, their lengths, and their entries in steps, one row after the other.

    A usable vector has entries, and all are finite numbers.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float) * STEPS_PER_UNIT
    usable = np.abs(entries) < _MOST_STEPS  # false for nulls and NaN
    ends, failed = np.cumsum(lengths), np.concatenate([[0], np.cumsum(~usable)])
    rows = (lengths > 0) & (failed[ends] == failed[ends - lengths])
    return rows, lengths[rows], np.floor(entries[np.repeat(rows, lengths)]).astype(np.int64) + SHIFT


def distinct_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Every distinct usable vector once, as the bytes of its steps (column ``steps``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, lengths, steps = whole_steps(batch.column(0))
            ends = np.concatenate([[0], np.cumsum(lengths * 8)]).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(steps)])
            yield pa.RecordBatch.from_arrays([data], ["steps"])

    return vectors.select(column).mapInArrow(run, "steps binary").distinct()


def _added(fit: DataFrame, width: int, shape: tuple[int, ...], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part(steps)`` over all rows of ``fit``; tasks' sums are added in a tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    kind = part(np.zeros((1, width), np.int64)).dtype
    totals = fit.mapInArrow(run, "total binary").rdd.map(lambda row: np.frombuffer(row[0], kind).reshape(shape))
    return totals.treeAggregate(np.zeros(shape, kind), np.add, np.add)


@dataclass
class Whitening:
    """A fitted projection onto the leading components."""

    count: int
    centre: np.ndarray  # the mean of every dimension, rounded down
    remainder: list[int]  # what is left of its sum: sum = count * centre + remainder
    projection: np.ndarray  # a column per component, scaled to unit variance
    explained: list[float]
    identity_error: float = 0.0

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """Vectors minus the mean; only the last subtraction rounds."""
        return (steps - self.centre) - np.array([r / self.count for r in self.remainder])

    def deviations(self, steps: np.ndarray) -> list[Decimal | None]:
        """Exact squared distances of ``count`` times a vector from the sum; null beyond 38 digits."""
        apart, left = steps - self.centre, np.array(self.remainder)
        most = int(np.abs(apart).max(initial=1))
        if most * max(most, self.count) * apart.shape[1] >= 1 << 62:
            apart, left = apart.astype(object), left.astype(object)
        squares, products = (apart * apart).sum(axis=1).tolist(), (apart * left).sum(axis=1).tolist()
        own = sum(r * r for r in self.remainder)
        exact = (self.count**2 * s - 2 * self.count * p + own for s, p in zip(squares, products, strict=True))
        return [Decimal(value) if value < 10**38 else None for value in exact]


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 16) -> Whitening | None:
    """Fit on every distinct vector of ``column``; null if there is none.

    Vectors of another length than most distinct ones (of equals, the longest)
    are left out. There are fewer components where the vectors vary in fewer
    directions.
    """
    fit = written(distinct_vectors(vectors, column), "distinct-vectors")
    common = fit.groupBy(F.length("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    width, count = common["size"] // 8, common["count"]
    fit = fit.where(F.length("steps") == common["size"])
    halves = _added(fit, width, (2, width), lambda x: np.stack([(x >> 31).sum(axis=0), (x & 0x7FFFFFFF).sum(axis=0)]))
    sums = [(high << 31) + low for high, low in zip(*halves.tolist(), strict=True)]
    model = Whitening(count, np.array([s // count for s in sums]), [s % count for s in sums], np.zeros((width, 0)), [])

    def scatter(x: np.ndarray) -> np.ndarray:
        apart = model.centred(x)
        return apart.T @ apart

    covariance = _added(fit, width, (width, width), scatter) / count
    values, directions = leading_components(covariance, components)
    kept = (values > _LEAST_VARIANCE * values[0]) & covariance.any()
    model.projection = directions[:, kept] / np.sqrt(values[kept])
    model.explained = [value / np.trace(covariance) for value in values[kept].tolist()]
    size = len(model.explained)

    def white_scatter(x: np.ndarray) -> np.ndarray:
        white = model.centred(x) @ model.projection
        return white.T @ white

    if size:
        model.identity_error = float(np.abs(_added(fit, width, (size, size), white_scatter) / count - np.eye(size)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, key: str, column: str = "embedding") -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` (an entry per component) of every row with a usable vector."""
    width = len(model.centre)
    schema = T.StructType([vectors.schema[key], T.StructField("deviation", T.DecimalType(38, 0)),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, steps = whole_steps(batch.column(1))
            fitting = lengths == width
            rows[rows] = fitting
            steps = steps[np.repeat(fitting, lengths)].reshape(-1, width)
            white = model.centred(steps) @ model.projection
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(rows)), pa.array(model.deviations(steps), pa.decimal128(38, 0)),
                 pa.array(list(white), pa.list_(pa.float64()))],
                [key, "deviation", "whitened"])

    return vectors.select(key, column).mapInArrow(run, schema)
