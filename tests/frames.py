"""Helpers for comparing a Spark result with the same query restated in DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["departments", "aisles", "products", "product_text", "users", "basket_orders",
          "order_products", "requests", "documents", "embeddings"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[cols].itertuples(index=False, name=None)]


def compare(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-9) -> list[str]:
    """Differences between two results matched on ``key`` (empty when equal)."""
    cols = list(expected.columns)
    problems = []
    missing_cols = [c for c in cols if c not in actual.columns]
    if missing_cols:
        return [f"missing columns {missing_cols}"]
    a = {tuple(r[: len(key)]): r for r in rows_of(actual, key + [c for c in cols if c not in key])}
    e = {tuple(r[: len(key)]): r for r in rows_of(expected, key + [c for c in cols if c not in key])}
    if len(a) != len(actual):
        problems.append(f"actual has repeated keys: {len(actual)} rows, {len(a)} keys")
    for k in e.keys() - a.keys():
        problems.append(f"missing {e[k]}")
    for k in a.keys() - e.keys():
        problems.append(f"extra {a[k]}")
    for k in a.keys() & e.keys():
        if not _close(a[k], e[k], tol):
            problems.append(f"differs: got {a[k]} want {e[k]}")
    return problems
