"""The blocked top-k kernel against brute force, including ties and sparse terms."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators.factors import top_dot
from basketry.operators.pairwise import block_counts, pairwise_top_k
from basketry.operators.similarity import neighbor_index


def brute_cosine(ids, mat, k):
    norms = np.linalg.norm(mat, axis=1)
    live = norms > 0
    ids, mat, norms = ids[live], mat[live], norms[live]
    unit = mat / norms[:, None]
    s = unit @ unit.T
    out = {}
    for i, a in enumerate(ids):
        cand = [(np.floor(s[i, j] * 1e9 + 0.5), b, s[i, j]) for j, b in enumerate(ids)
                if b != a and np.floor(s[i, j] * 1e9 + 0.5) > 0]
        cand.sort(key=lambda t: (-t[0], t[1]))
        out[a] = [b for _, b, _ in cand[:k]]
    return out


@pytest.mark.parametrize("block_rows,right_block_rows", [(7, 11), (1000, 100000)])
def test_dense_neighbors_match_brute_force(spark, block_rows, right_block_rows):
    rng = np.random.default_rng(3)
    # Small integer vectors repeat often, so identical vectors and exact ties are common.
    mat = rng.integers(0, 3, size=(120, 3)).astype(float)
    ids = rng.permutation(1000)[:120].astype(np.int64)
    df = spark.createDataFrame([(int(i), [float(x) for x in r]) for i, r in zip(ids, mat)],
                               "id bigint, vec array<double>")
    got = neighbor_index(df, 5, block_rows=block_rows, right_block_rows=right_block_rows).toPandas()
    want = brute_cosine(ids, mat, 5)
    for a, nbrs in want.items():
        rows = got[got.id == a].sort_values("rank")
        assert list(rows.neighbor_id) == nbrs
        assert list(rows["rank"]) == list(range(1, len(nbrs) + 1))
    zero_ids = set(ids[np.linalg.norm(mat, axis=1) == 0])
    assert not (set(got.id) & zero_ids) and not (set(got.neighbor_id) & zero_ids)


def test_sparse_terms_match_dense(spark):
    rng = np.random.default_rng(5)
    n, terms = 60, 12
    mat = rng.integers(0, 3, size=(n, terms)).astype(float) * (rng.random((n, terms)) < 0.3)
    ids = np.arange(n, dtype=np.int64) * 3 + 1
    dense_part, rare_part = 4, terms - 4
    rows = []
    for i in range(n):
        d = [(j, float(mat[i, j])) for j in range(dense_part) if mat[i, j]]
        r = [(f"t{j}", float(mat[i, j])) for j in range(dense_part, terms) if mat[i, j]]
        rows.append((int(ids[i]), [j for j, _ in d], [w for _, w in d], [t for t, _ in r], [w for _, w in r]))
    df = spark.createDataFrame(rows, "id bigint, didx array<int>, dval array<double>, terms array<string>, "
                                     "tval array<double>")
    got = neighbor_index(df, 4, dense_dims=dense_part, block_rows=9, right_block_rows=13).toPandas()
    want = brute_cosine(ids, mat, 4)
    for a, nbrs in want.items():
        assert list(got[got.id == a].sort_values("rank").neighbor_id) == nbrs


def test_dot_top_k_breaks_ties_by_id(spark):
    left = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0])], "key bigint, vec array<double>")
    right = spark.createDataFrame([(10, 10, [2.0, 5.0]), (9, 9, [2.0, 1.0]), (8, 8, [1.0, 0.0]),
                                   (7, 7, [-1.0, 0.0])], "key bigint, tie bigint, vec array<double>")
    got = pairwise_top_k(left, right, 3, metric="dot", block_rows=1, right_block_rows=2).where(
        F.col("key") == 1).orderBy("rank").toPandas()
    assert list(got.nkey) == [9, 10, 8]
    assert list(got.score) == [2.0, 2.0, 1.0]


@pytest.mark.parametrize("rows", [50_000, 500_000])
def test_rows_are_copied_to_few_blocks(rows):
    assert sum(block_counts(rows, rows)) <= 25


def test_equal_vectors_are_scored_once(spark):
    rng = np.random.default_rng(8)
    orders, products = rng.integers(-2, 3, (400, 2)), rng.integers(-2, 3, (90, 2))
    left = spark.createDataFrame([(i, v.astype(float).tolist(), i % 7) for i, v in enumerate(orders)],
                                 "key long, vec array<double>, want int")
    right = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(products)],
                                  "key long, vec array<double>")
    scored = []

    def search(a, b):
        scored.extend([a.count(), b.count()])
        return pairwise_top_k(a, b.withColumn("tie", F.col("key")), 6, metric="dot")

    score = orders @ products.T
    want = [(i, rank + 1, int(j), float(score[i, j])) for i in range(len(orders))
            for rank, j in enumerate(np.argsort(-score[i], kind="stable")[:i % 7])]
    assert sorted(map(tuple, top_dot(left, right, 6).collect())) == want
    assert sorted(map(tuple, top_dot(left, right, 6, search).collect())) == want
    assert max(scored) <= 25


def test_a_search_of_different_vectors_serves_all_equal_ones(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i % 3)]) for i in range(60)], "id long, vec array<double>")
    seen = []

    def search(units):
        seen.append(units.count())
        return pairwise_top_k(units, units.withColumn("tie", F.col("key")), 5, exclude_self=True).withColumnRenamed(
            "score", "similarity")

    columns = ["id", "rank", "neighbor_id"]
    found, exact = (neighbor_index(vectors, 5, search=s).select(columns).collect() for s in (search, None))
    assert sorted(found) == sorted(exact) and len(found) == 300 and seen == [3]
