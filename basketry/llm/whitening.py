"""Whitening of vectors: uncorrelated components of unit variance.

The covariance is summed exactly over the distinct vectors. Its eigenvectors come from
spectral divide-and-conquer: the polar factor of the covariance shifted by s is the matrix
sign of (V - sI), so (I + sign) / 2 projects on the eigenvectors above s. The two subspaces are
split again until each holds one component. Only matrices of the vector's dimension reach the
driver; the resulting projection is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.tables import materialize

EPS = np.finfo(float).eps
EXACT = 1 << 53
CHUNK_ROWS = 4096


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a square matrix, by the QR-based dynamically weighted Halley iteration."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = EPS  # lower bound of the singular values of x
    while True:
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(c) * x, np.eye(n))))
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        if low == 1:
            return x
        low = low * (weight + b * low ** 2) / (1 + c * low ** 2)
        low = 1 if low > 1 - 10 * EPS else low


def _split(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """(orthogonal basis, k): its first k columns span the eigenvectors with the larger eigenvalues."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n))
    found = []
    # An eigenvalue close to the shift belongs to neither side; then other shifts are tried.
    for nudge in (0, 0.01, -0.01, 0.03, -0.03, 0.07, -0.07, 0.13, -0.13):
        above = (polar_factor(a - (mean + nudge * spread) * np.eye(n)) + np.eye(n)) / 2
        k = int(round(np.trace(above)))
        if 0 < k < n:
            mixed = rng.standard_normal((n, n))
            basis, _ = np.linalg.qr(np.hstack((above @ mixed[:, :k], mixed[:, k:] - above @ mixed[:, k:])))
            found.append((np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k]), len(found), basis, k))
            if found[-1][0] <= max(10, n / 4) * EPS * spread:
                break
    return min(found)[2:]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(falling eigenvalues, their unit eigenvectors as columns) of a symmetric matrix."""
    rng = np.random.default_rng(0)
    tiny = EPS * np.linalg.norm(a)
    done, open_parts = [], [(a, np.eye(len(a)))]
    while open_parts:
        part, basis = open_parts.pop()
        if np.linalg.norm(part - np.diag(np.diag(part))) <= tiny:
            done += zip(np.diag(part), basis.T)
            continue
        q, k = _split(part, rng)
        for side in (q[:, :k], q[:, k:]):
            inner = side.T @ part @ side
            open_parts.append(((inner + inner.T) / 2, basis @ side))
    done.sort(key=lambda pair: -pair[0])
    return np.array([value for value, _ in done]), np.reshape([vector for _, vector in done], a.shape).T


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _exact(x: np.ndarray, terms: int) -> np.ndarray:
    """Doubles if sums of `terms` products of two entries stay exact in them, else Python integers."""
    largest = int(np.abs(x).max(initial=0))
    return x.astype(float) if largest ** 2 * terms < EXACT else x.astype(object)


def _sums(frame: DataFrame, kind: str, per_chunk) -> dict[int, object]:
    """Add up, entry by entry, the arrays that `per_chunk` makes of chunks of the vector column."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = np.ravel(per_chunk(_matrix(batch["vector"].slice(at, CHUNK_ROWS))))
                total = total + (part if kind == "double" else np.array([int(v) for v in part], object))
        if isinstance(total, np.ndarray):
            value = pa.array(total if kind == "double" else [str(v) for v in total])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), value], ["entry", "value"])

    out = "double" if kind == "double" else "string"
    parts = frame.select("vector").mapInArrow(partial, f"entry long, value {out}")
    return {row.entry: row.value for row in parts.groupBy("entry").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect()}


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project integer vectors, given as (id, vector array<long>), on their whitened components.

    Mean and covariance (divisor n) are those of the n distinct vectors. Returns one row per
    input row and component, numbered from 1 by falling variance: id, component, n, deviation
    (n^2 times the squared distance to the mean, exact, decimal), whitened, explained (the
    component's share of the total variance) and identity_error (the largest entry by which the
    covariance of the whitened distinct vectors differs from the identity, measured on them).

    Entries must not be null. Vectors of another length than the most common one (the longer,
    if two are equally common) take no part and have no rows. A direction in which the vectors do not
    vary cannot be whitened and has no component, so equal vectors, a single row and an empty
    table give an empty result. Rows may repeat ids or vectors; each is returned. Other columns
    are ignored. The driver holds matrices of dimension x dimension, never rows.
    """
    vectors = materialize(vectors.select("id", "vector"), "whitening-input")
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    vectors = vectors.where(F.size("vector") == (usual.length if usual else 0))
    fit = materialize(vectors.select("vector").distinct(), "distinct-vectors")
    n = fit.count()
    totals = _sums(fit, "decimal(38,0)", lambda x: _exact(x, CHUNK_ROWS).sum(axis=0))
    dims = len(totals)
    s = [int(totals[i]) for i in range(dims)]
    # Centred on the rounded mean, so products stay small and exact; the rest of the mean is taken off below.
    centre = np.array([v // n for v in s], np.int64)
    rest = np.array([v % n for v in s], object)

    def products(x: np.ndarray) -> np.ndarray:
        centred = _exact(x - centre, CHUNK_ROWS)
        return centred.T @ centred

    raw = _sums(fit, "decimal(38,0)", products)
    covariance = np.array([[(n * int(raw[i * dims + j]) - rest[i] * rest[j]) / n ** 2 for j in range(dims)]
                           for i in range(dims)], float).reshape(dims, dims)
    variance, axes = eigenvectors(covariance)
    count = min(components, int((variance > dims * EPS * variance.max(initial=0)).sum()))
    explained = variance[:count] / max(np.trace(covariance), EPS)
    projection = axes[:, :count] / np.sqrt(variance[:count])
    mean_rest = np.array([v / n for v in rest], float)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - mean_rest) @ projection

    def moments(x: np.ndarray) -> np.ndarray:
        z = np.hstack((np.ones((len(x), 1)), project(x)))
        return z.T @ z

    error = 0.0
    if count:
        found = _sums(fit, "double", moments)
        z = np.array([found[i] for i in range((count + 1) ** 2)]).reshape(count + 1, -1) / n
        error = float(np.abs(z[1:, 1:] - np.outer(z[0, 1:], z[0, 1:]) - np.eye(count)).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows if count else 0, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                x = _matrix(part["vector"])
                apart = _exact(x - centre, dims)
                # n^2 |x - S/n|^2, from sums over the row that are exact.
                squares, cross = (apart * apart).sum(axis=1), (apart.astype(object) * rest).sum(axis=1)
                offset = int((rest * rest).sum())
                deviation = [str(n * n * int(a) - 2 * n * int(b) + offset) for a, b in zip(squares, cross)]
                own = np.repeat(np.arange(len(x)), count)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(own)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                     pa.array(deviation).take(pa.array(own)), pa.array(project(x).ravel()),
                     pa.array(np.tile(explained, len(x)))],
                    ["id", "component", "deviation", "whitened", "explained"])

    schema = f"id {vectors.schema['id'].dataType.simpleString()}, component int, deviation string, whitened double, explained double"
    return vectors.mapInArrow(rows, schema).select(
        "id", "component", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", "explained", F.lit(error).alias("identity_error"))
