"""Truncated SVD of a tall, narrow matrix through its Gram matrix.

For an n x d matrix A with small d, the right singular vectors and singular
values come from the d x d matrix AᵀA, which one distributed aggregation
computes (each task sums its rows' outer products; only d(d+1)/2 numbers leave
the executors). Only that tiny matrix is decomposed on the driver. The
denoised rows x·V·Vᵀ are plain column expressions with V as literals, so the
projection stays inside whole-stage code generation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SVD_SCHEMA = T.StructType([
    T.StructField("component", T.IntegerType()),
    T.StructField("singular_value", T.DoubleType()),
    T.StructField("v", T.ArrayType(T.DoubleType())),
])


def gram_matrix(df: DataFrame, col: str, dim: int) -> np.ndarray:
    """AᵀA of the ``dim``-wide array column ``col``, as a NumPy matrix."""
    x = [F.col(col)[i] for i in range(dim)]
    sums = [F.sum(x[i] * x[j]).alias(f"g{i}_{j}") for i in range(dim) for j in range(i, dim)]
    row = df.agg(*sums).first()
    g = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            g[i, j] = g[j, i] = row[f"g{i}_{j}"] or 0.0
    return g


def truncated_svd(df: DataFrame, col: str, dim: int, rank: int = 3, rcond: float = 1e-9):
    """Singular values and unit right singular vectors of the top ``rank`` components.

    Each vector is signed so that its entry of largest magnitude is positive
    (the first such entry on a tie). Components whose singular value is at most
    ``rcond`` times the largest are dropped. Returns (values, V) with V of shape
    (dim, kept components).
    """
    g = gram_matrix(df, col, dim)
    evals, evecs = np.linalg.eigh(g)
    order = np.argsort(evals)[::-1]
    evals, evecs = evals[order], evecs[:, order]
    s = np.sqrt(np.clip(evals, 0.0, None))
    keep = [i for i in range(min(rank, dim)) if s[0] > 0 and s[i] > rcond * s[0]]
    values = s[keep]
    v = evecs[:, keep]
    for c in range(v.shape[1]):
        lead = int(np.argmax(np.abs(v[:, c])))
        if v[lead, c] < 0:
            v[:, c] = -v[:, c]
    return values, v


def svd_table(spark, values: np.ndarray, v: np.ndarray) -> DataFrame:
    """The decomposition as rows (component, singular_value, v)."""
    rows = [(i + 1, float(values[i]), [float(x) for x in v[:, i]]) for i in range(len(values))]
    return spark.createDataFrame(rows, SVD_SCHEMA)


def project(col: str, v: np.ndarray) -> Column:
    """x·V: coordinates of each row in the kept singular directions."""
    x = F.col(col)
    return F.array(*[
        sum((x[i] * F.lit(float(v[i, c])) for i in range(v.shape[0])), F.lit(0.0))
        for c in range(v.shape[1])])


def reconstruct(col: str, v: np.ndarray) -> Column:
    """x·V·Vᵀ: the row's rank-limited reconstruction, in the original coordinates."""
    p = v @ v.T
    x = F.col(col)
    return F.array(*[
        sum((x[i] * F.lit(float(p[i, j])) for i in range(p.shape[0])), F.lit(0.0))
        for j in range(p.shape[1])])
