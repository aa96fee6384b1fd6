"""Exact top-k over all pairs of two vector tables, scored block by block.

Both sides are hashed into blocks; every (left block, right block) pair meets in
one task of a cogroup, which scores it with matrix products and keeps each
left row's best k. A final per-row window merges the block winners. No side is
ever collected to the driver or broadcast, the work of one task is bounded by
the block size, and the total work is the unavoidable all-pairs product.

Every row is copied once for each block of the other side, so blocks are as large
as a task can hold. A task scores them tile by tile, so its memory follows the
vectors, not the pairs.

Vectors come in two forms:

* dense: a ``vec`` column of ``array<double>`` with a fixed width;
* sparse: ``didx``/``dval`` for terms with a small integer index (the frequent
  terms, scored by matrix product) plus ``terms``/``tval`` for the remaining
  rare terms, scored by looking up the term inside the task. Frequent terms make
  most pairs meet, so they go through BLAS; rare terms meet few pairs, so a
  lookup is cheap for them.

Scores are either ``cosine`` (rows must be unit vectors; ranking uses the score
rounded to 9 decimals and only positive rounded scores count) or ``dot``
(ranking uses the raw score). Ties go to the smaller ``tie`` value.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.session import ship_package

PAIR_SCHEMA = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("nkey", T.LongType()),
    T.StructField("ntie", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("skey", T.DoubleType()),
])

ROUND_SCALE = 1e9
MAX_PAIR_PARTITIONS = 16384

# Rows of the largest blocks, and of the tiles in which a task scores them.
LEFT_BLOCK_ROWS, RIGHT_BLOCK_ROWS = 1 << 15, 1 << 16
TILE_ROWS, TILE_COLUMNS = 1024, 2048
# Smaller inputs are cut into this many tasks, unless those would have fewer pairs than TASK_PAIRS.
LEAST_TASKS, TASK_PAIRS = 64, 1 << 22

# Selection margin on raw cosines: any entry whose 9-decimal rounding can tie or beat the
# rounding of a row's k-th best raw cosine lies within this distance below it.
RAW_MARGIN = 2e-9


def _lists(block: pa.Table, name: str) -> tuple[pa.Array, np.ndarray]:
    """All values of a list column, and where each row's begin and end."""
    column = pa.concat_arrays(block[name].chunks)
    offsets = column.offsets.to_numpy()
    return column.flatten(), offsets - offsets[0]


def _dense_rows(block: pa.Table, dense_dims: int | None) -> Callable[[int, int], np.ndarray]:
    """A function that gives the dense vectors of a run of the block's rows."""
    if "vec" in block.column_names:
        matrix = _lists(block, "vec")[0].to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(block.num_rows, -1)
        return lambda a, b: matrix[a:b]
    (places, bounds), (weights, _) = _lists(block, "didx"), _lists(block, "dval")
    places, weights = places.to_numpy(zero_copy_only=False), weights.to_numpy(zero_copy_only=False)

    def rows(a: int, b: int) -> np.ndarray:
        m = np.zeros((b - a, dense_dims or 0))
        chosen = slice(bounds[a], bounds[b])
        m[np.repeat(np.arange(b - a), np.diff(bounds[a:b + 1])), places[chosen]] = weights[chosen]
        return m

    return rows


def _rare_terms(left: pa.Table, right: pa.Table) -> Callable[[np.ndarray, int, int], None] | None:
    """A function that adds the products of shared rare terms to the scores of one tile."""
    if "terms" not in left.column_names:
        return None
    (terms, bounds), (right_terms, right_bounds) = _lists(left, "terms"), _lists(right, "terms")
    if not len(terms) or not len(right_terms):
        return None
    encoded = pa.concat_arrays([terms, right_terms]).dictionary_encode()
    codes, n_terms = encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)
    weights = _lists(left, "tval")[0].to_numpy(zero_copy_only=False)
    column = np.repeat(np.arange(right.num_rows), np.diff(right_bounds))
    # Entries of the right side by tile, then by term.
    place = column // TILE_COLUMNS * n_terms + codes[len(terms):]
    order = np.argsort(place, kind="stable")
    place, column = place[order], column[order]
    right_weights = _lists(right, "tval")[0].to_numpy(zero_copy_only=False)[order]

    def add(scores: np.ndarray, a: int, c: int) -> None:
        rows, columns = scores.shape
        own = slice(bounds[a], bounds[a + rows])
        wanted = c // TILE_COLUMNS * n_terms + codes[own]
        first = np.searchsorted(place, wanted)
        met = np.searchsorted(place, wanted, side="right") - first
        at = np.repeat(first - np.cumsum(met) + met, met) + np.arange(met.sum())
        row = np.repeat(np.repeat(np.arange(rows), np.diff(bounds[a:a + rows + 1])), met)
        scores += np.bincount(row * columns + column[at] - c, weights=np.repeat(weights[own], met) * right_weights[at],
                              minlength=scores.size).reshape(scores.shape)

    return add


def _tile_candidates(scores: np.ndarray, best: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, columns, new best): every entry that can rank among its row's best.

    ``best`` holds each row's highest scores so far, as many as are kept, in any order.
    """
    k = best.shape[1]
    rows, columns = np.nonzero(scores >= best.min(axis=1, keepdims=True) - margin)
    count = np.bincount(rows, minlength=len(scores))
    if count.max() <= 4 * k:
        new = np.full((len(scores), count.max()), -np.inf)
        new[rows, np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)] = scores[rows, columns]
        return rows, columns, np.partition(np.hstack([best, new]), new.shape[1], axis=1)[:, new.shape[1]:]
    kept = min(k, scores.shape[1])
    new = np.partition(scores, scores.shape[1] - kept, axis=1)[:, scores.shape[1] - kept:]
    best = np.partition(np.hstack([best, new]), kept, axis=1)[:, kept:]
    return *np.nonzero(scores >= best.min(axis=1, keepdims=True) - margin), best


def _block_top_k(left: pa.Table, right: pa.Table, k: int, metric: str, dense_dims: int | None,
                 exclude_self: bool) -> pa.Table:
    """Best k right rows of each left row."""
    lkey, rkey, rtie = left["key"].to_numpy(), right["key"].to_numpy(), right["tie"].to_numpy()
    want = left["want"].to_numpy() if "want" in left.column_names else np.full(len(lkey), k)
    left_rows, right_rows, add_rare = _dense_rows(left, dense_dims), _dense_rows(right, dense_dims), _rare_terms(left, right)
    margin = RAW_MARGIN if metric == "cosine" else 0.0
    parts = []
    for a in range(0, len(lkey), TILE_ROWS):
        mine = left_rows(a, min(a + TILE_ROWS, len(lkey)))
        best, found = np.full((len(mine), k), -np.inf), []
        for c in range(0, len(rkey), TILE_COLUMNS):
            scores = mine @ right_rows(c, min(c + TILE_COLUMNS, len(rkey))).T
            if add_rare:
                add_rare(scores, a, c)
            if exclude_self:
                scores[lkey[a:a + len(mine), None] == rkey[None, c:c + TILE_COLUMNS]] = -np.inf
            rows, columns, best = _tile_candidates(scores, best, margin)
            found.append((rows, columns + c, scores[rows, columns]))
        rows, columns, score = (np.concatenate(x) for x in zip(*found))
        rank = np.floor(score * ROUND_SCALE + 0.5) if metric == "cosine" else score
        live = (score >= best.min(axis=1)[rows] - margin) & (rank > (0 if metric == "cosine" else -np.inf))
        rows, columns, score, rank = rows[live], columns[live], score[live], rank[live]
        order = np.lexsort((rtie[columns], -rank, rows))
        count = np.bincount(rows, minlength=len(mine))
        order = order[np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count) < want[a + rows[order]]]
        rows, columns = rows[order], columns[order]
        parts.append((lkey[a + rows], rkey[columns], rtie[columns], score[order], rank[order]))
    return pa.table([np.concatenate(x) for x in zip(*parts)], PAIR_SCHEMA.fieldNames())


def _vector_columns(df: DataFrame) -> list[str]:
    if "vec" in df.columns:
        return ["vec"]
    cols = ["didx", "dval"]
    if "terms" in df.columns:
        cols += ["terms", "tval"]
    return cols


def block_counts(n_left: int, n_right: int, block_rows: int | None = None,
                 right_block_rows: int | None = None) -> tuple[int, int]:
    """Into how many blocks each side is cut, at most ``block_rows`` and ``right_block_rows`` rows in one.

    Right blocks are larger, because each adds candidates for every left row.
    """
    tasks = min(LEAST_TASKS, max(1, n_left * n_right // TASK_PAIRS))
    edge = math.sqrt(n_left * n_right / tasks)
    return (max(1, math.ceil(n_left / (block_rows or max(1, min(LEFT_BLOCK_ROWS, edge / 2))))),
            max(1, math.ceil(n_right / (right_block_rows or max(1, min(RIGHT_BLOCK_ROWS, edge * 2))))))


def pairwise_top_k(left: DataFrame, right: DataFrame, k: int, metric: str = "cosine",
                   dense_dims: int | None = None, exclude_self: bool = False,
                   block_rows: int | None = None, right_block_rows: int | None = None,
                   left_rows: int | None = None, right_rows: int | None = None) -> DataFrame:
    """For every left row, its best ``k`` right rows, exactly.

    ``left`` has ``key`` and vector columns; ``right`` has ``key``, ``tie`` and
    the same vector columns. A ``want`` column on the left lowers ``k`` row by row.
    A task scores one pair of blocks; ``block_rows`` and ``right_block_rows`` set their
    sizes, which otherwise follow the number of rows. Returns (key, rank, nkey, ntie, score, skey),
    ranked by ``skey`` descending then ``ntie`` ascending. ``left_rows`` and ``right_rows`` are row
    counts if the caller knows them (else counted).
    """
    ship_package(left.sparkSession)
    vcols = _vector_columns(left)
    n_left = left_rows if left_rows is not None else left.count()
    n_right = right_rows if right_rows is not None else right.count()
    bl, br = block_counts(n_left, n_right, block_rows, right_block_rows)
    want = ["want"] if "want" in left.columns else []
    lhs = (left.select(*[F.col(c).alias(c) for c in ["key", *vcols, *want]])
           .withColumn("lb", F.pmod(F.xxhash64("key"), F.lit(bl)).cast("int"))
           .withColumn("rb", F.explode(F.sequence(F.lit(0), F.lit(br - 1)))))
    rhs = (right.select(*[F.col(c).alias(c) for c in ["key", "tie", *vcols]])
           .withColumn("rb", F.pmod(F.xxhash64("key"), F.lit(br)).cast("int"))
           .withColumn("lb", F.explode(F.sequence(F.lit(0), F.lit(bl - 1)))))

    def score_block(mine: pa.Table, others: pa.Table) -> pa.Table:
        best = min(k, max(mine["want"].to_pylist(), default=0)) if want and mine.num_rows else k
        if not mine.num_rows or not others.num_rows or best < 1:
            return pa.table([pa.array([], t) for t in [pa.int64()] * 3 + [pa.float64()] * 2], PAIR_SCHEMA.fieldNames())
        return _block_top_k(mine, others, best, metric, dense_dims, exclude_self)

    # The block tables are small in bytes but heavy in compute, so adaptive execution
    # would coalesce them into a few partitions. An explicit partition count (about two
    # per block pair) keeps the block pairs spread over all cores.
    parts = min(2 * bl * br, MAX_PAIR_PARTITIONS)
    lhs = lhs.repartition(parts, "lb", "rb")
    rhs = rhs.repartition(parts, "lb", "rb")
    pairs = (lhs.groupBy("lb", "rb").cogroup(rhs.groupBy("lb", "rb"))
             .applyInArrow(score_block, PAIR_SCHEMA))
    if br == 1:
        return pairs.withColumn("rank", F.row_number().over(
            Window.partitionBy("key").orderBy(F.desc("skey"), F.asc("ntie")))).select(
            "key", "rank", "nkey", "ntie", "score", "skey")
    ranked = pairs.withColumn("rank", F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("skey"), F.asc("ntie")))).where(F.col("rank") <= k)
    return ranked.select("key", "rank", "nkey", "ntie", "score", "skey")
