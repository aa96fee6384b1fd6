"""Whitening, clustering and line removal against plain NumPy and Python on made-up rows."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from basketry.llm import jobs
from basketry.llm.integer_kmeans import cluster_vectors
from basketry.llm.line_dedup import drop_repeated_lines
from basketry.llm.whitening import eigenvectors, whiten

VECTORS = "id long, vector array<long>, cluster string, n string"


def frame(spark, vectors):
    """Rows with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, [int(v) for v in x], "x", "y") for i, x in enumerate(vectors)], VECTORS)


@pytest.mark.parametrize("values", [[3.0], [2.0, 2.0, 2.0], [5.0, 1.0, 0.0, 0.0], [1e6, 1.0, 1e-3, 1e-3, 0.5],
                                    list(range(40)), [7.0] * 10 + [1.0] * 20])
def test_eigenvectors_of_known_matrices(values):
    q, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values),) * 2))
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    tiny = 1e-13 * max(values)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=tiny)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=tiny)


@pytest.mark.parametrize("far", [0, 1 << 26])
def test_whitening_equals_numpy(spark, far):
    rng = np.random.default_rng(1)
    x = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 40).astype(int) + 1_000_000
    x[:, 5] = x[:, 4]  # a direction without variance
    x = np.vstack((x, x[:1].repeat(100, axis=0), x[:5]))
    x[7, 2] += far
    got = whiten(frame(spark, x).union(frame(spark, [[1, 2]])), components=16).collect()
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    value, vector = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    assert {r.component for r in got} == {1, 2, 3, 4, 5} and len(got) == 5 * len(x)
    assert all(r.n == n and r.identity_error < 1e-6 for r in got)
    sums = [int(v) for v in fit.sum(axis=0)]
    assert {(r.id, int(r.deviation)) for r in got} == {
        (i, sum((n * int(v) - s) ** 2 for v, s in zip(row, sums))) for i, row in enumerate(x)}
    for c in range(1, 6):
        mine = np.array([r.whitened for r in sorted((r for r in got if r.component == c), key=lambda r: r.id)])
        want = (x - mean) @ vector[:, -c] / np.sqrt(value[-c])
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-6
    share = {r.component: r.explained for r in got}
    assert np.allclose([share[c] for c in range(1, 6)], value[:0:-1] / value.sum())


def test_whitening_without_variance(spark):
    assert whiten(frame(spark, [[1, 2]] * 3)).count() == 0
    assert whiten(frame(spark, [[1, 2]]).limit(0)).count() == 0


def kmeans(ids, x, clusters, rounds, seed):
    """The same clustering in plain Python integers."""
    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), x[i]))
    centroids = [x[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for v in x]
        centroids = [[sum(col) // own.count(k) for col in zip(*(v for v, o in zip(x, own) if o == k))] if k in own else c
                     for k, c in enumerate(centroids)]
    return [nearest(v) for v in x], centroids


@pytest.mark.parametrize("rows", [200, 3])
def test_clusters_equal_plain_python(spark, rows):
    rng = np.random.default_rng(2)
    x = [[int(v) for v in row] for row in rng.integers(-3, 4, (rows, 3))] + [[50, -50, 0]] * 2
    want, centroids = kmeans(range(len(x)), x, 7, 4, "s")
    got = cluster_vectors(frame(spark, x), 7, 4, "s").orderBy("id").collect()
    assert [(r.distance, r.cluster) for r in got] == want
    total = sum(d for d, _ in want)
    for r in got:
        assert r.inertia == total and r.cluster_inertia == sum(d for d, k in want if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_of_nothing(spark):
    empty = cluster_vectors(frame(spark, [[1]]).limit(0), 3, 2, "s")
    assert empty.columns == cluster_vectors(frame(spark, [[1]]), 3, 2, "s").columns and empty.count() == 0


def without_repeated_lines(docs, min_chars, min_docs):
    """The same removal in plain Python."""
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    holders = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    lost = {k: max(ids) for k, ids in holders.items() if len(k) >= min_chars and len(ids) >= min_docs}
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if lost.get(key(line), i) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_repeated_lines_equal_plain_python(spark):
    common = ["Accept ALL cookies", "ÀÉ menu | home | über", "short"]
    docs = [(i, "\n".join([f"own line number {i}", common[i % 2], " \t" + common[0].upper() + "\r", "short", ""])) for i in range(12)]
    docs += [(20, None), (21, ""), (22, "\n\n"), (23, common[0]), (24, "\n".join([common[0]] * 3)), (5, "x\n" + common[0]),
             (5, docs[5][1]), (25, "long " * 200_000 + "\n" + common[1]), (26, "àé menu | home | über\n" + common[1])]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, line string, id int")
    for min_docs in (1, 3, 9, 13):
        got = drop_repeated_lines(table, min_chars=10, min_docs=min_docs)
        assert sorted(map(tuple, got.collect())) == without_repeated_lines(docs, 10, min_docs)
    assert drop_repeated_lines(table.limit(0)).count() == 0


def test_jobs_on_exported_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = [(i, n, lost, hashlib.sha256(text.encode()).hexdigest()) for i, text, n, lost in without_repeated_lines(docs, 40, 5)]
    assert sorted(map(tuple, jobs.texts_without_repeated_lines(spark, folder).collect())) == want

    rows = [(r.vec_id, np.array(r.embedding, float)) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    x = [[int(v) for v in np.floor(256 * e)] for _, e in rows]
    want, centroids = kmeans([i for i, _ in rows], x, 40, 5, "2")
    got = {r.vec_id: r for r in jobs.embedding_clusters(spark, folder).collect()}
    assert {i: (r.distance, r.cluster) for i, r in got.items()} == {i: w for (i, _), w in zip(rows, want)}

    white = jobs.whitened_embeddings(spark, folder).collect()
    grid = np.array([np.floor(64 * e) for _, e in rows])
    fit = np.unique(grid, axis=0)
    value = np.linalg.eigvalsh(np.cov(fit.T, bias=True))
    assert len(white) == 16 * len(rows) and white[0].n == len(fit) and white[0].identity_error < 1e-9
    assert np.allclose(sorted({r.explained for r in white}), sorted(value[-16:] / value.sum()))
