"""Every job with a SQL restatement returns exactly what DuckDB computes."""

from __future__ import annotations

import os

import pytest

from basketry.plans import jobs
from basketry.plans.reference_sql import ALL
from frames import compare, duck

KEYS = {
    "load_basket_orders": ["order_id"], "load_order_products": ["order_id", "product_id"],
    "load_products": ["product_id"], "load_product_text": ["product_id", "text"],
    "validate_requests": ["request_id"], "build_user_products": ["order_id", "product_id"],
    "first_cart_position": ["product_id"], "order_features": ["order_id"],
    "product_popularity": ["product_id"], "user_frequent_products": ["user_id", "rank"],
    "order_sequence_audit": ["user_id"], "reorder_flag_audit": ["order_id", "product_id"],
    "purchase_graph_vertices": ["vertex"], "purchase_graph_edges": ["src", "dst"],
    "catalog_product_text": ["product_id"], "matching_orders": ["request_id", "order_id"],
    "purchase_history": ["request_id", "order_id", "product_id"],
    "order_neighbors_raw": ["order_id", "rank"], "similar_orders_raw": ["request_id", "rank"],
    "top_products_per_order_fixed_factors": ["order_id", "rank"],
    "document_tfidf": ["doc_id", "term"], "embedding_neighbors": ["vec_id", "rank"],
}
# The brute-force order index is quadratic in DuckDB, so it runs on the smallest tables only.
QUADRATIC = {"order_neighbors_raw", "similar_orders_raw"}

CASES = [(name, "sf0.001") for name in ALL] + [(name, "odd") for name in ALL if name not in QUADRATIC]


@pytest.mark.parametrize("name,folder", CASES)
def test_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    expected = duck(path).execute(ALL[name]).df()
    actual = getattr(jobs, name)(spark, path).toPandas()
    problems = compare(actual, expected, KEYS[name])
    assert not problems, problems[:10]
