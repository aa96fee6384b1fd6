"""Factor model, exports and evaluation: properties without a SQL statement."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from basketry.operators.factors import fit_als, top_products
from basketry.plans import jobs

BIG = 1 << 40


def _ratings(spark, offset):
    rows = []
    # Two planted groups: orders 0-19 buy products 0-4, orders 20-39 buy products 5-9.
    for o in range(40):
        group = range(0, 5) if o < 20 else range(5, 10)
        for p in group:
            rows.append((offset + o, offset + p, 1.0 + (o + p) % 3 / 2))
    rows.append((offset + 99, offset + 3, 0.0))  # an order whose only line weighs zero
    return spark.createDataFrame(rows, "order_id bigint, product_id bigint, weight double")


def test_als_handles_wide_ids_zero_orders_and_reruns(spark):
    ratings = _ratings(spark, BIG)
    first = fit_als(ratings).toPandas()
    second = fit_als(ratings).toPandas()
    assert set(first[first.kind == "order"].id) == {BIG + o for o in list(range(40)) + [99]}
    assert set(first[first.kind == "product"].id) == {BIG + p for p in range(10)}
    zero = first[(first.kind == "order") & (first.id == BIG + 99)].features.iloc[0]
    assert np.allclose(zero, 0.0)
    merged = first.merge(second, on=["kind", "id"])
    assert all(np.allclose(a, b) for a, b in zip(merged.features_x, merged.features_y))


def test_als_recovers_planted_groups(spark):
    factors = fit_als(_ratings(spark, 0))
    top = top_products(factors, 5).toPandas()
    assert not (top.order_id == 99).any()
    for o in (0, 7, 25, 39):
        picked = set(top[top.order_id == o].product_id)
        assert picked == (set(range(0, 5)) if o < 20 else set(range(5, 10)))


def test_holdout_training_never_sees_held_out_orders(spark, data_root):
    inp = jobs.Inputs(spark, os.path.join(data_root, "sf0.001"))
    train, held = jobs.holdout_split(inp)
    assert train.orders.where(F.col("eval_set") != "prior").count() == 0
    leaked = train.user_products.join(held.select("order_id"), "order_id", "left_semi").count()
    assert leaked == 0


def test_saved_models_reload_to_the_same_recommendations(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="basketry-models-")
    summary = jobs.fit_models(spark, folder, out_dir=out).toPandas()
    assert set(summary.model) == {"order_index", "product_index", "first_cart", "als_factors"}
    inp = jobs.Inputs(spark, folder)
    direct = jobs.run_cascade(inp, jobs.load_models(spark, out))["final"].toPandas()
    again = jobs.recommend_with_saved_models(spark, folder, out).toPandas()
    cols = ["request_id", "rank", "product_id", "votes", "rec_percent"]
    assert direct.sort_values(cols)[cols].values.tolist() == again.sort_values(cols)[cols].values.tolist()
    assert len(direct) > 0


def test_invalid_requests_are_listed_with_reasons(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="basketry-quarantine-")
    final = jobs.recommend_fixed_factors(spark, folder, out_dir=out).toPandas()
    listed = spark.read.parquet(f"{out}/request_quarantine").toPandas()
    judged = jobs.validate_requests(spark, folder).toPandas()
    assert set(listed.request_id) == set(judged[~judged.valid].request_id)
    assert listed.reason.notna().all()
    assert not (set(final.request_id) & set(listed.request_id))
