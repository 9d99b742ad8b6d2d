"""Whitening of embeddings: uncorrelated components of unit variance.

Entries become whole numbers, so that sums are exact and equal vectors are
recognised. Each distinct vector counts once in the fit. The tasks add up their
part of the centred covariance; only one matrix of the vector's width squared
reaches the driver. There it is reduced to a tridiagonal matrix by Householder
reflections, the leading eigenvalues are found by bisection on Sturm counts, and
the eigenvectors by inverse iteration, kept orthogonal within clusters of close
eigenvalues. The few components then go to all tasks, which project their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.common import stored

SCALE = 256
COMPONENTS = 4
EPSILON = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(diagonal, subdiagonal, reflections) of a symmetric matrix."""
    a, reflections = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflections.append(v)
        part = a[k + 1:, k + 1:]
        p = 2 * part @ v
        p -= (p @ v) * v
        part -= np.outer(v, p) + np.outer(p, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def sturm_counts(diagonal: np.ndarray, sub: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each shift."""
    tiny = EPSILON ** 2 * (np.abs(diagonal).max() + np.abs(sub).max(initial=0)) + np.finfo(float).tiny
    below, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for d, s in zip(diagonal, np.append(0.0, sub)):
        pivot = d - shifts - s * s / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, sub: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each by bisection."""
    reach = np.abs(np.append(sub, 0)) + np.abs(np.append(0, sub))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    rank = len(diagonal) - 1 - np.arange(count)  # so many eigenvalues are smaller
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        over = sturm_counts(diagonal, sub, middle) > rank
        low, high = np.where(over, low, middle), np.where(over, middle, high)


def _solve(diagonal: np.ndarray, sub: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a tridiagonal system with row exchanges; a zero pivot becomes a tiny one."""
    n, tiny = len(diagonal), EPSILON * (np.abs(diagonal).max() + np.abs(sub).max(initial=0)) or 1.0
    rows = np.zeros((n, 4))  # entries at the diagonal and the two places after it, and the right side
    rows[:, 0], rows[:-1, 1], rows[:, 3] = diagonal, sub, right
    for i in range(n - 1):
        below = np.array([sub[i], rows[i + 1, 0], rows[i + 1, 1], rows[i + 1, 3]])
        if abs(below[0]) > abs(rows[i, 0]):
            below, rows[i] = rows[i].copy(), below
        rows[i, 0] = rows[i, 0] or tiny
        below -= below[0] / rows[i, 0] * rows[i]
        rows[i + 1] = below[1], below[2], 0, below[3]
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        pivot = rows[i, 0] if abs(rows[i, 0]) > tiny else tiny
        x[i] = (rows[i, 3] - rows[i, 1] * x[i + 1] - rows[i, 2] * x[i + 2]) / pivot
    return x[:n]


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of a symmetric matrix, by falling eigenvalue."""
    diagonal, sub, reflections = tridiagonal(matrix)
    values, vectors = leading_eigenvalues(diagonal, sub, count), []
    close = 1e-3 * max(np.abs(values).max(initial=0), np.finfo(float).tiny)
    for k, value in enumerate(values):
        cluster = [v for v, other in zip(vectors, values) if other - value <= close]
        vector = np.random.default_rng(k).standard_normal(len(diagonal))
        for _ in range(4):
            vector = _solve(diagonal - value, sub, vector / np.linalg.norm(vector))
            for _ in range(2):  # once more removes what rounding left
                for other in cluster:
                    vector -= (vector @ other) * other
        vectors.append(vector / np.linalg.norm(vector))
    basis = np.stack(vectors, axis=1)
    for k in reversed(range(len(reflections))):
        v = reflections[k]
        basis[k + 1:] -= 2 * np.outer(v, v @ basis[k + 1:])
    return values, basis


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _covariance(vectors: DataFrame, centre: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Mean of the outer products of (vector - centre) turned by a matrix; only its rows are collected."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((turn.shape[1],) * 2), 0
        for batch in batches:
            x = (_matrix(batch.column("x")) - centre) @ turn
            total, n = total + x.T @ x, n + len(x)
        if n:
            yield pa.record_batch([pa.array(range(len(total))), pa.array([n] * len(total)),
                                   pa.array(list(total))], ["row", "n", "products"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, n, values in zip(batch.column("row").to_pylist(), batch.column("n").to_pylist(),
                                      _matrix(batch.column("products"))):
                sums[row] = sums.get(row, 0) + np.append(values, n)
        if sums:
            yield pa.record_batch([pa.array(list(sums)), pa.array([s[:-1] / s[-1] for s in sums.values()])],
                                  ["row", "mean"])

    parts = vectors.mapInArrow(products, "row long, n long, products array<double>").repartition("row")
    means = parts.mapInArrow(add, "row long, mean array<double>").collect()
    return np.array([r["mean"] for r in sorted(means)])


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) per row and component.

    Rows whose vector is null or holds null, infinite or NaN entries are left
    out. An entry c counts as the whole number floor(scale * c). ``n`` is the
    number of distinct vectors; all statistics are over these. ``deviation`` is
    the sum of (n * entry - sum)^2, null beyond a long. ``whitened`` is null for
    a component without variance. ``identity_error`` is how far the covariance
    of the whitened vectors is from the identity. Equal rows give equal results;
    without any row left the result is empty. All vectors must have one width.
    """
    spark = rows.sparkSession
    whole = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).filter(
        F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))).select(
        "id", F.transform("v", lambda c: F.floor(c * scale)).alias("x"))
    distinct = stored(whole.select("x").distinct())
    widths = distinct.agg(F.min(F.size("x")), F.max(F.size("x")), F.count("*")).first()
    if widths[0] != widths[1]:
        raise ValueError(f"vectors have {widths[0]} to {widths[1]} entries; all must have one width")
    width, n = widths[0] or 0, widths[2]
    schema = ("id " + whole.schema["id"].dataType.simpleString() + ", component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if not width:
        return spark.createDataFrame([], schema)
    sums = distinct.select(*[F.sum(F.col("x")[i].cast("decimal(19,0)")) for i in range(width)]).first()
    centre = np.array([float(s / n) for s in sums])
    covariance = _covariance(distinct, centre, np.eye(width))
    values, basis = leading_components(covariance, min(components, width))
    spread = values > width * EPSILON * np.trace(covariance)
    projection = basis[:, spread] / np.sqrt(values[spread])
    count, found = len(values), int(spread.sum())
    error = float(np.abs(_covariance(distinct, centre, projection) - np.eye(found)).max()) if found else None
    explained = values / np.trace(covariance) if found else np.full(count, np.nan)
    wrapped = np.array([int(s) % (1 << 64) for s in sums], np.uint64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            white = np.full((len(x), count), np.nan)
            white[:, :found] = (x - centre) @ projection
            # Whole numbers modulo 2^64 are exact wherever the result fits.
            off = x.astype(np.uint64) * np.uint64(n) - wrapped
            deviation, size = (off * off).sum(axis=1).view(np.int64), (((x - centre) * n) ** 2).sum(axis=1)
            repeat = lambda a: pa.array(np.repeat(a, count))
            yield pa.record_batch([
                batch.column("id").take(repeat(np.arange(len(x)))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * count, n)),
                pa.array(np.repeat(deviation, count), mask=np.repeat(size >= 2.0 ** 63, count)),
                pa.array(white.reshape(-1), from_pandas=True), pa.array(np.tile(explained, len(x)), from_pandas=True),
                pa.array([error] * len(x) * count, pa.float64())], [f.split()[0] for f in schema.split(", ")])

    return whole.mapInArrow(project, schema)
