"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it. Sorting by that key
and cutting the order into runs gives annuli: a pivot with an inner and an outer radius.
For a query at distance d from the pivot, the triangle inequality keeps every vector of an
annulus at least `gap` away, so no inner product there exceeds
(|query|^2 + longest^2 - gap^2) / 2. A query first ranks its own annulus, which gives it a
score to beat, and then visits only the annuli whose bound can reach that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.tables import materialize

SAMPLE_VECTORS = 4096
MAX_PIVOTS = 128
VECTORS_PER_PIVOT = 2048
ANNULUS_ROWS = 4096
QUERIES_PER_TASK = 16384
NO_SCORE = -(1 << 62)
SLACK = 1e-6

KEYED = "id long, wanted boolean, pivot int, distance double, vector binary"
ANNULI = ("annulus long, pivot int, inner double, outer double, longest double, "
          "ids binary, vectors binary, queries binary, floors binary")
VISITS = "pivot int, query_id long, distance double, length double, floor long, vector binary"
HITS = "query_id long, vec_id long, score long"


def _dense(column: pa.Array, dim: int) -> np.ndarray:
    """Integer lists as rows of one matrix, shorter ones padded with zeros."""
    lengths = np.diff(column.offsets.to_numpy(zero_copy_only=False))
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dim), dtype=np.int32)
    out[np.arange(dim)[None, :] < lengths[:, None]] = values
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    v = vectors.astype(np.float64)
    square = (v * v).sum(1)[:, None] + (pivots * pivots).sum(1)[None, :] - 2 * v @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in the fastest type that holds them exactly."""
    reach = np.sqrt((queries.astype(float) ** 2).sum(1).max() * (vectors.astype(float) ** 2).sum(1).max())
    kind = np.float32 if reach < 2 ** 23 else np.float64 if reach < 2 ** 52 else np.int64
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's k highest scores; columns come in id order, which breaks ties."""
    n = scores.shape[1]
    if n <= k:
        return np.broadcast_to(np.arange(n), scores.shape)
    kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
    above = scores > kth
    ties = scores == kth
    take = above | (ties & (np.cumsum(ties, axis=1) <= k - above.sum(1, keepdims=True)))
    return np.nonzero(take)[1].reshape(len(scores), k)


def choose_pivots(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of a few rounds of k-means over the sample, started from spread-out rows."""
    sample = sample.astype(np.float64)
    centres = sample[np.linspace(0, len(sample) - 1, count).astype(int)]
    for _ in range(rounds):
        near = _distances(sample, centres).argmin(1)
        for j in range(count):
            if (near == j).any():
                centres[j] = sample[near == j].mean(0)
    return centres


def top_k_by_inner_product(vectors: DataFrame, k: int) -> DataFrame:
    """The k best partners of every wanted vector, by exact integer inner product.

    `vectors` has id (long), wanted (boolean: whether the row is a query) and vector
    (array of int). Every row is a candidate for every query but itself. Equal scores go
    to the smaller id; with fewer than k candidates all are returned. Rows with a null id
    or vector take no part, an id that repeats counts once with its smallest vector, and
    vectors of unequal length are compared as if padded with zeros. Returns query_id, rank
    (from 1), vec_id and score. The pivots are fitted on at most SAMPLE_VECTORS rows; they
    shape the index, never the result.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors.where("id is not null and vector is not null").groupBy("id")
                       .agg(F.min("vector").alias("vector"), F.max("wanted").alias("wanted")), "vectors")
    total, wanted, dim = rows.agg(F.count("*"), F.count_if("wanted"), F.max(F.size("vector"))).first()
    if not total or not wanted:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("vector").toArrow()
    pivots = choose_pivots(_dense(sample["vector"].combine_chunks(), dim),
                           int(np.clip(total // VECTORS_PER_PIVOT, 1, min(MAX_PIVOTS, sample.num_rows))))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dense = _dense(batch["vector"], dim)
            away = _distances(dense, pivots)
            near = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["wanted"], pa.array(near.astype(np.int32)),
                 pa.array(away[np.arange(len(near)), near]), pa.array([row.tobytes() for row in dense], pa.binary())],
                ["id", "wanted", "pivot", "distance", "vector"])

    def annulus(number: int, pivot: int, ids, wanted, away, dense) -> pa.RecordBatch:
        order = np.argsort(ids)
        ids, wanted, dense = ids[order], wanted[order], dense[order]
        asking = np.flatnonzero(wanted)
        floors = np.full(len(asking), NO_SCORE, dtype=np.int64)
        if len(ids) > k:
            for at in range(0, len(asking), 256):
                some = asking[at:at + 256]
                scores = _scores(dense[some], dense)
                scores[np.arange(len(some)), some] = NO_SCORE
                floors[at:at + 256] = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        longest = np.sqrt((dense.astype(float) ** 2).sum(1).max())
        return pa.RecordBatch.from_pylist([{
            "annulus": number, "pivot": pivot, "inner": float(away.min()), "outer": float(away.max()),
            "longest": float(longest), "ids": ids.tobytes(), "vectors": dense.tobytes(),
            "queries": asking.astype(np.int32).tobytes(), "floors": floors.tobytes()}],
            schema=pa.schema([("annulus", pa.int64()), ("pivot", pa.int32()), ("inner", pa.float64()),
                              ("outer", pa.float64()), ("longest", pa.float64()), ("ids", pa.binary()),
                              ("vectors", pa.binary()), ("queries", pa.binary()), ("floors", pa.binary())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut a sorted partition into annuli of one pivot and at most ANNULUS_ROWS rows."""
        number = TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        current = None

        def flush():
            nonlocal number, held
            parts = [np.concatenate(x) for x in zip(*held)]
            held = []
            number += 1
            return annulus(number, current, *parts)

        for batch in batches:
            pivot = batch["pivot"].to_numpy()
            ids, away = batch["id"].to_numpy(), batch["distance"].to_numpy()
            wanted = batch["wanted"].to_numpy(zero_copy_only=False)
            dense = np.frombuffer(b"".join(batch["vector"].to_pylist()), np.int32).reshape(-1, dim)
            at = 0
            while at < len(ids):
                if held and (pivot[at] != current or sum(len(x[0]) for x in held) >= ANNULUS_ROWS):
                    yield flush()
                current = int(pivot[at])
                room = ANNULUS_ROWS - sum(len(x[0]) for x in held)
                end = min(int(np.searchsorted(pivot, current, side="right")), at + room)
                held.append((ids[at:end], wanted[at:end], away[at:end], dense[at:end]))
                at = end
        if held:
            yield flush()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["pivot", "distance", "id"]
    annuli = materialize(rows.mapInArrow(key, KEYED).repartitionByRange(parts, *order)
                         .sortWithinPartitions(*order).mapInArrow(cut, ANNULI), "annuli")

    # One row per pivot: which pivots a query has to look at, before looking at single annuli.
    cells = annuli.groupBy("pivot").agg(F.min("inner"), F.max("outer"), F.max("longest")).toArrow()
    cell_pivot, cell_inner, cell_outer, cell_longest = (c.to_numpy() for c in cells.columns)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, queries, floors in zip(*(batch[c].to_pylist() for c in ("ids", "vectors", "queries", "floors"))):
                asking = np.frombuffer(queries, np.int32)
                dense = np.frombuffer(vectors, np.int32).reshape(-1, dim)[asking]
                if not len(asking):
                    continue
                floor = np.frombuffer(floors, np.int64)
                away = _distances(dense, pivots[cell_pivot])
                length = np.sqrt((dense.astype(float) ** 2).sum(1))
                gap = np.maximum(0, np.maximum(away - cell_outer, cell_inner - away))
                bound = (length[:, None] ** 2 + cell_longest ** 2 - gap ** 2) / 2
                q, c = np.nonzero(bound * (1 + SLACK * np.sign(bound)) + SLACK >= floor[:, None])
                packed = np.array([row.tobytes() for row in dense], dtype=object)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell_pivot[c].astype(np.int32)), pa.array(np.frombuffer(ids, np.int64)[asking][q]),
                     pa.array(away[q, c]), pa.array(length[q]), pa.array(floor[q]), pa.array(packed[q], pa.binary())],
                    ["pivot", "query_id", "distance", "length", "floor", "vector"])

    salts = -(-int(wanted) // QUERIES_PER_TASK)
    rings = annuli.select("annulus", "pivot", "inner", "outer", "longest")
    gap = F.greatest(F.lit(0.0), F.col("distance") - F.col("outer"), F.col("inner") - F.col("distance"))
    bound = (F.col("length") * F.col("length") + F.col("longest") * F.col("longest") - gap * gap) / 2
    todo = (annuli.select("ids", "vectors", "queries", "floors").mapInArrow(visits, VISITS).join(rings, "pivot")
            .where(bound + F.abs(bound) * SLACK + SLACK >= F.col("floor"))
            .select("annulus", F.pmod(F.xxhash64("query_id"), F.lit(salts)).cast("int").alias("salt"),
                    "query_id", "floor", "vector"))
    spread = annuli.select("annulus", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"), "ids", "vectors")

    def rank(asked: pa.Table, ring: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and ring.num_rows:
            ids = np.frombuffer(ring["ids"][0].as_py(), np.int64)
            dense = np.frombuffer(ring["vectors"][0].as_py(), np.int32).reshape(-1, dim)
            query, floor = asked["query_id"].to_numpy(), asked["floor"].to_numpy()
            ask = np.frombuffer(b"".join(asked["vector"].to_pylist()), np.int32).reshape(-1, dim)
            for at in range(0, len(query), 256):
                q, scores = query[at:at + 256], _scores(ask[at:at + 256], dense)
                scores[q[:, None] == ids[None, :]] = NO_SCORE
                best = _best(scores, k)
                value = np.take_along_axis(scores, best, axis=1)
                keep = (value >= floor[at:at + 256, None]) & (value > NO_SCORE)
                found.append((np.broadcast_to(q[:, None], best.shape)[keep], ids[best][keep], value[keep]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    hits = todo.groupBy("annulus", "salt").cogroup(spread.groupBy("annulus", "salt")).applyInArrow(rank, HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
