"""Whitens embeddings: decorrelated components of unit variance, by falling variance.

Spark sums up the covariance of all distinct vectors; only a matrix as wide as the vectors reaches the driver. Its
largest eigenvalues are found by contour integration. A circle in the complex plane encloses an interval of eigenvalues.
Solving the shifted covariance at points on the circle and adding up the solutions projects random vectors onto the
components inside, from which the Rayleigh-Ritz method extracts them. Inertia counts tell how many eigenvalues lie above
a bound; they place the interval, and verify that none in it was missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.session import Stash

COMPONENTS = 4
#: Vectors are scaled by this and rounded down to whole numbers.
SCALE = 256
#: Points on the upper half of the circle.
POINTS = 8
#: Scaled entries beyond this are no measurement; such vectors are left out like those with non-finite entries.
LARGEST = float(1 << 31)


# ---------------------------------------------------------------- eigenvalues of one matrix

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1:, :] -= 2 * np.outer(v, v @ a[k + 1:, :])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, bound: float) -> int:
    """Inertia: how many eigenvalues exceed ``bound``, from the signs of the pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = 0, 1.0
    for i, entry in enumerate(diagonal):
        pivot = entry - bound - (beside[i - 1] ** 2 / pivot if i else 0.0)
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def interval_of(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval that holds the ``wanted`` largest eigenvalues, with those close to the last, and how many it holds.

    Its lower end lies in a gap of the spectrum. Eigenvalues of zero, up to rounding, don't count.
    """
    diagonal, beside = tridiagonal(matrix)
    top = float(np.abs(matrix).sum(axis=1).max())
    floor, high, narrow = top * len(matrix) * np.finfo(float).eps * 8, top * 1.01, top * 1e-8

    def furthest(bound: float, end: float, held: int) -> float:
        """How far towards ``end`` as many eigenvalues lie above as above ``bound``."""
        if count_above(diagonal, beside, end) == held:
            return end
        for _ in range(50):
            middle = (bound + end) / 2
            bound, end = (middle, end) if count_above(diagonal, beside, middle) == held else (bound, middle)
        return bound

    low, few = floor, high  # more than ``wanted`` may lie above the first, fewer lie above the second
    while few - low > narrow:
        middle = (low + few) / 2
        low, few = (low, middle) if count_above(diagonal, beside, middle) < wanted else (middle, few)
    while True:
        held = count_above(diagonal, beside, low)
        below, above = furthest(low, floor, held), furthest(low, high, held)
        if below == floor or above - below > narrow:
            return (floor if below == floor else (below + above) / 2), high, held
        low = max(floor, below - narrow)


def largest_components(matrix: np.ndarray, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    There are fewer if fewer differ from zero.
    """
    size = len(matrix)
    if not size or not np.abs(matrix).max():
        return np.zeros(0), np.zeros((size, 0))
    low, high, held = interval_of(matrix, wanted)
    if not held:
        return np.zeros(0), np.zeros((size, 0))
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    basis = np.random.default_rng(seed).normal(size=(size, min(size, 2 * held + 4)))
    best = np.inf
    for _ in range(60):
        # The lower half of the circle mirrors the upper one, so the real part is enough.
        projected = sum((weight / 2 * radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis)).real
                        for turn, weight in zip(turns, weights, strict=True))
        basis = np.linalg.qr(projected)[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ inner
        inside = np.flatnonzero((values > low) & (values < high))
        error = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside]) if len(inside) == held else np.inf
        if error < np.inf and error >= best / 2:
            order = inside[::-1][:wanted]
            return values[order], basis[:, order]
        best = min(best, error)
    raise ArithmeticError(f"{held} eigenvalues lie between {low} and {high}, but {len(inside)} were found")


# ---------------------------------------------------------------- statistics of all vectors

def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(vectors: DataFrame, mean: np.ndarray, rows: int, onto: np.ndarray | None = None) -> np.ndarray:
    """Covariance of all rows of ``x``, after taking ``mean`` off and, if given, projecting them ``onto`` columns.

    Every task adds up its own rows. What the tasks found is added up by matrix entry.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column(0)) - mean
                centred = centred if onto is None else centred @ onto
                total = total + centred.T @ centred
        if np.ndim(total):
            row, column = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])], ["i", "j", "product"])

    found = vectors.select("x").mapInArrow(add_up, "i bigint, j bigint, product double").groupBy("i", "j").agg(F.sum("product").alias("product")).toArrow()
    width = len(mean) if onto is None else onto.shape[1]
    out = np.zeros((width, width))
    i, j, product = (found[name].to_numpy() for name in ("i", "j", "product"))
    out[i, j] = out[j, i] = product / rows
    return out


def whiten(embeddings: DataFrame, stash: Stash, components: int = COMPONENTS) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error of every vector, for each component.

    Entries are scaled by ``SCALE`` and rounded down. Statistics count each distinct vector once: ``n`` is their number
    and ``deviation`` the exact square of n times the distance from their mean. ``whitened`` is the value of a
    component over its standard deviation, ``explained`` the component's share of all variance. ``identity_error`` tells how far the
    covariance of the whitened values is from the identity.

    Vectors that are null or empty or hold null, non-finite or absurdly large entries are left out. Vectors of each
    length are whitened among themselves. Components without variance are left out, so equal vectors give no rows.
    """
    entry = F.col("embedding").cast("array<double>")
    sound = F.coalesce((F.size(entry) > 0) & F.forall(entry, lambda c: F.coalesce(F.abs(c) < LARGEST / SCALE, F.lit(False))), F.lit(False))
    scaled = stash(embeddings.where(sound).select("vec_id", F.transform(entry, lambda c: F.floor(c * SCALE)).alias("x")), "scaled-vectors")
    distinct = stash(scaled.select("x").distinct(), "distinct-vectors")
    result = None
    for (width,) in distinct.select(F.size("x")).distinct().collect():
        own = _whiten_width(scaled.where(F.size("x") == width), distinct.where(F.size("x") == width), width, components)
        result = own if result is None else result.union(own)
    if result is None:
        result = _whiten_width(scaled, distinct, 0, components)
    return result


def _whiten_width(scaled: DataFrame, distinct: DataFrame, width: int, components: int) -> DataFrame:
    sums = {r[0]: (r[1], r[2]) for r in distinct.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(
        F.sum(F.col("c").cast("decimal(20,0)")), F.count("*")).collect()}
    total, n = [int(sums[i][0]) for i in range(width)], int(sums[0][1]) if sums else 0
    mean = np.array([s / n for s in total])
    matrix = covariance(distinct, mean, n) if n else np.zeros((0, 0))
    values, vectors = largest_components(matrix, components)
    onto = vectors / np.sqrt(values)
    error = float(np.abs(covariance(distinct, mean, n, onto) - np.eye(len(values))).max()) if len(values) else 0.0
    share = values / np.trace(matrix) if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(values):
                x, times = _matrix(batch.column(1)), len(values)
                # Whole numbers of any size, if those of 64 bits might not hold the squares.
                wide = width * (2.0 * n * max(np.abs(x).max(), 1)) ** 2 >= 2.0 ** 62
                away = x.astype(object if wide else np.int64) * n - np.array(total, object if wide else np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), times))),
                     pa.array(np.tile(np.arange(1, times + 1, dtype=np.int32), len(x))),
                     pa.array(np.repeat((away * away).sum(axis=1).astype(str), times).tolist(), pa.string()),
                     pa.array(((x - mean) @ onto).ravel()), pa.array(np.tile(share, len(x)))],
                    ["vec_id", "component", "deviation", "whitened", "explained"])

    found = scaled.mapInArrow(project, f"vec_id {scaled.schema['vec_id'].dataType.simpleString()}, component int, "
                                       "deviation string, whitened double, explained double")
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"),
                        F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened", "explained",
                        F.lit(error).alias("identity_error"))
