"""Stored tables that follow newly arrived orders, against full rebuilds and NumPy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators.factors import fold_in
from basketry.plans import jobs


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return jobs.Inputs(spark, os.path.join(data_root, "sf0.001"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def weights(df):
    return {(r.order_id, r.product_id): r.weight for r in df.collect()}


def solved(lines, factors):
    """The weighted least-squares problem written out over all products."""
    y = np.array(list(factors.values()))
    c, p, n = np.ones(len(y)), np.zeros(len(y)), 0
    for product, weight in lines:
        if product in factors:
            at = list(factors).index(product)
            c[at], p[at], n = 1 + weight, float(weight > 0), n + (weight > 0)
    if not n:
        return np.zeros(y.shape[1])
    return np.linalg.solve((y.T * c) @ y + 0.01 * n * np.eye(y.shape[1]), (y.T * c) @ p)


def test_folding_in_odd_orders(spark):
    factors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 2.0])], "id long, features array<double>")
    lines = spark.createDataFrame([(1, 1, 0.0), (2, 99, 1.0), (3, 1, 1.0), (3, 99, 2.0)], "order_id long, product_id long, weight double")
    got = {r.order_id: r.features for r in fold_in(lines, factors).collect()}
    assert got[1] == got[2] == [0.0, 0.0]
    assert np.allclose(got[3], solved([(1, 1.0)], {1: [1.0, 0.0], 2: [0.5, 2.0]}))
    assert fold_in(lines.limit(0), factors).count() == 0 and fold_in(lines, factors.limit(0)).count() == 3


def test_open_orders_are_answered_like_any_request(spark, inputs, tmp_path):
    folder = inputs.raw.data_dir
    got = jobs.recommend_open_orders(spark, folder, out_dir=str(tmp_path / "all"))
    asked = jobs.open_order_requests(inputs.orders)
    assert got.select("order_id").distinct().count() > 10
    models = jobs._fixed_models(inputs)
    models.order_index = jobs._save_index(spark, jobs.denoised_order_index(inputs), str(tmp_path), "index")
    # Half of the requests, beside copies of them that want far more.
    half = asked.where("request_id % 2 = 0")
    more = half.withColumn("request_id", -F.col("request_id")).withColumn("total", F.lit(60))
    part = jobs.recommend_requests(half.unionByName(more), inputs.orders, inputs.product_dim, models, str(tmp_path / "half"))
    assert rows(part.where("request_id > 0")) == rows(got.where("order_id % 2 = 0"))
