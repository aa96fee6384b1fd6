"""Approximate indexes: exact similarities, valid rows and high recall against the exact index."""

from __future__ import annotations

import os

import numpy as np
import pytest
from basketry.plans import jobs

CASES = [("approx_order_neighbors", "order_neighbors", "order_id"),
         ("approx_embedding_neighbors", "embedding_neighbors", "vec_id"),
         ("approx_product_neighbors", "product_neighbors_by_terms", "product_id")]


@pytest.mark.parametrize("approx,exact,key", CASES)
def test_recall_against_exact(spark, data_root, approx, exact, key):
    folder = os.path.join(data_root, "sf0.001")
    a = getattr(jobs, approx)(spark, folder).toPandas()
    e = getattr(jobs, exact)(spark, folder).toPandas()
    assert (a.similarity > 0).all()
    assert (a[key] != a.neighbor_id).all()
    assert not a.duplicated([key, "neighbor_id"]).any()
    assert not a.duplicated([key, "rank"]).any()
    # Listed similarities are true cosines: compare with the exact index where both list a pair.
    both = a.merge(e, on=[key, "neighbor_id"], suffixes=("_a", "_e"))
    assert np.allclose(both.similarity_a, both.similarity_e, atol=1e-9)
    threshold = e.groupby(key).similarity.min().rename("t").reset_index()
    m = a.merge(threshold, on=key, how="left")
    hits = (m.similarity >= m.t - 1e-9).groupby(m[key]).sum()
    counts = e.groupby(key).size()
    recall = (hits.reindex(counts.index).fillna(0) / counts).mean()
    assert recall >= 0.9


def test_approx_top_products_lists_full_count_with_exact_scores(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = jobs.approx_top_products_per_order(spark, folder).toPandas()
    e = jobs.top_products_per_order_fixed_factors(spark, folder).toPandas()
    assert set(a.order_id) == set(e.order_id)
    assert (a.groupby("order_id").size() == e.groupby("order_id").size().reindex(
        a.groupby("order_id").size().index)).all()
    both = a.merge(e, on=["order_id", "product_id"], suffixes=("_a", "_e"))
    assert (both.score_a == both.score_e).all()
    threshold = e.groupby("order_id").score.min().rename("t").reset_index()
    m = a.merge(threshold, on="order_id")
    recall = ((m.score >= m.t).groupby(m.order_id).sum() / e.groupby("order_id").size()).mean()
    assert recall >= 0.9


def test_invalid_requests_are_quarantined(spark, data_root, tmp_path):
    judged = jobs.validate_requests(spark, os.path.join(data_root, "odd"), str(tmp_path)).where("not valid")
    kept = spark.read.parquet(str(tmp_path / "request_quarantine"))
    rows = sorted(map(tuple, judged.select("request_id", "reason").collect()), key=str)
    assert rows and rows == sorted(map(tuple, kept.select("request_id", "reason").collect()), key=str)
