"""The three-stage cascade on a hand-worked example, in all three request modes.

Expected lists were worked out by hand from the scoring rules; entries read
id:votes:rec_percent in rank order. Factors are hand-picked stand-ins for ALS.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import factors as fx
from basketry.operators.similarity import neighbor_index
from basketry.operators.svd import reconstruct, truncated_svd
from basketry.operators.text_model import term_counts, tfidf
from basketry.plans import cascade, clean, prepare

# Orders, baskets, products and factors below are made up for the test.
ORDERS = [  # order_id, user_id, number, weekday, hour, gap
    (101, 24, 1, 0, 16, None), (102, 24, 2, 1, 9, 7), (103, 500, 1, 1, 21, None),
    (104, 500, 2, 4, 15, 30), (105, 700, 1, 0, 16, None), (106, 700, 2, 2, 18, 14),
    (107, 700, 3, 6, 8, 3), (108, 900, 1, 5, 10, None)]
LINES = [(101, 1, 1, 0), (101, 4, 2, 0), (102, 1, 1, 1), (102, 2, 2, 0), (102, 3, 3, 0), (102, 4, 4, 1),
         (103, 5, 1, 0), (103, 6, 2, 0), (104, 5, 1, 1), (105, 4, 1, 0), (106, 3, 1, 0), (106, 4, 2, 1),
         (108, 2, 1, 0)]
PRODUCTS = [(1, "Organic Whole Milk", 1, 4), (2, "Large Brown Eggs", 5, 4), (3, "Organic Lemon", 2, 1),
            (4, "Banana", 2, 1), (5, "Soda", 3, 3), (6, "Coffee Liqueur", 4, 2)]
AISLES = [(1, "milk"), (2, "fresh fruits"), (3, "soft drinks"), (4, "spirits"), (5, "eggs")]
DEPARTMENTS = [(1, "produce"), (2, "alcohol"), (3, "beverages"), (4, "dairy eggs")]
ORDER_FACTORS = {101: [1, 0], 102: [2, 1], 103: [0, 1], 104: [0, 2], 105: [1, 0], 106: [1, 2], 108: [1, 1]}
PRODUCT_FACTORS = {1: [5, 0], 2: [3, 1], 3: [2, 3], 4: [4, 2], 5: [0, 5], 6: [0, 4]}
REQUESTS = [(1, 3, 24, 1.0, 21.0), (2, 2, 500, None, None), (3, 2, None, 6.0, 8.0), (4, 2, 1, None, None)]

EXPECTED = {
    1: {"stage1": "101:3:96 105:3:92 103:3:88 106:3:84 102:3:80 107:3:76 108:2:48 104:1:23",
        "stage2": "4:5:92 1:4:67 5:3:46 2:3:41 6:1:12", "stage3": "3:2:75 1:2:50 2:2:25", "display": [1, 2, 3]},
    2: {"stage1": "103:2:96 101:2:92 108:2:88 102:2:84 106:2:80 107:2:76 105:1:36 104:1:34",
        "stage2": "1:4:88 5:3:58 4:3:50 6:1:13", "stage3": "3:2:66 1:1:16", "display": [1, 3]},
    3: {"stage1": "107:1:96 108:1:92 102:1:88 106:1:84 103:1:80 101:1:76 105:1:73",
        "stage2": "1:4:88 4:4:77 5:2:33 6:1:13", "stage3": "3:2:66 1:1:16", "display": [1, 3]},
}


def _listing(df, id_col):
    out = {}
    for r in df.orderBy("request_id", "rank").collect():
        out.setdefault(r.request_id, []).append(f"{r[id_col]}:{r.votes}:{r.rec_percent}")
    return {k: " ".join(v) for k, v in out.items()}


@pytest.fixture(scope="module")
def results(spark):
    orders = spark.createDataFrame(
        [(o, u, "prior", float(n), float(d), float(h), None if g is None else float(g))
         for o, u, n, d, h, g in ORDERS],
        "order_id bigint, user_id bigint, eval_set string, order_number double, order_dow double, "
        "order_hour_of_day double, days_since_prior_order double")
    lines = spark.createDataFrame(LINES, "order_id bigint, product_id bigint, add_to_cart_order int, reordered int")
    products = spark.createDataFrame(PRODUCTS, "product_id bigint, product_name string, aisle_id bigint, "
                                               "department_id bigint")
    dim = clean.clean_products(products, spark.createDataFrame(AISLES, "aisle_id bigint, aisle string"),
                               spark.createDataFrame(DEPARTMENTS, "department_id bigint, department string")).accepted
    texts = prepare.catalog_product_text(dim)
    weights = tfidf(term_counts(texts, "product_id"), len(PRODUCTS))
    term_vecs = (weights.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("e"))
                 .select("id", F.array().cast("array<int>").alias("didx"), F.array().cast("array<double>").alias("dval"),
                         F.col("e.term").alias("terms"), F.col("e.weight").alias("tval")))
    product_index = neighbor_index(term_vecs, 10, dense_dims=0)
    feats = prepare.order_features(orders)
    _, v = truncated_svd(feats, "features", 4, rank=3)
    order_index = neighbor_index(feats.select(F.col("order_id").alias("id"),
                                              reconstruct("features", v).alias("vec")), 10)
    factors = spark.createDataFrame(
        [("order", k, [float(x) for x in f]) for k, f in ORDER_FACTORS.items()]
        + [("product", k, [float(x) for x in f]) for k, f in PRODUCT_FACTORS.items()],
        "kind string, id bigint, features array<double>")
    requests = clean.valid_requests(spark.createDataFrame(
        REQUESTS, "request_id bigint, total int, user_id bigint, order_dow double, order_hour_of_day double"))
    s1 = cascade.similar_orders(requests, orders, order_index)
    top = fx.top_products(factors, 3, orders=s1)
    s2 = cascade.basket_candidates(s1, requests, top, prepare.first_cart_position(lines))
    s3 = cascade.display_order(cascade.with_product_names(cascade.content_rerank(s2, product_index), dim))
    return {"stage1": _listing(s1, "order_id"), "stage2": _listing(s2, "product_id"),
            "stage3": _listing(s3, "product_id"),
            "display": {rid: [r.product_id for r in s3.where(F.col("request_id") == rid)
                              .orderBy("display_order").collect()] for rid in (1, 2, 3, 4)}}


@pytest.mark.parametrize("request_id", [1, 2, 3])
@pytest.mark.parametrize("stage", ["stage1", "stage2", "stage3"])
def test_stage_lists(results, request_id, stage):
    assert results[stage][request_id] == EXPECTED[request_id][stage]


@pytest.mark.parametrize("request_id", [1, 2, 3])
def test_display_order(results, request_id):
    assert results["display"][request_id] == EXPECTED[request_id]["display"]


def test_user_without_orders_gets_nothing(results):
    assert 4 not in results["stage1"] and results["display"][4] == []
