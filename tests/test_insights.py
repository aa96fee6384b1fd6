"""Companions, substitutes, replenishment, segments and reorder predictions against plain Python."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketry.operators.segments import segment_vectors
from basketry.plans import insights, jobs, reorders


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    inp = jobs.Inputs(spark, os.path.join(data_root, "sf0.001"))
    inp.order_rows = {r.order_id: r for r in inp.orders.collect()}
    inp.line_rows = inp.lines.collect()
    return inp


def test_companions(spark, inputs):
    baskets = defaultdict(set)
    for r in inputs.line_rows:
        baskets[r.order_id].add(r.product_id)
    # One made-up basket with every product of the catalogue.
    everything = [(-1, p) for p in {r.product_id for r in inputs.line_rows}]
    baskets[-1] = {p for _, p in everything}
    held, pairs = Counter(), defaultdict(Counter)
    for basket in baskets.values():
        held.update(basket)
        for x, y in itertools.permutations(basket, 2):
            pairs[x][y] += 1
    want = {}
    for x, others in pairs.items():
        score = {y: n / math.sqrt(held[x] * held[y]) for y, n in others.items()}
        for rank, y in enumerate(sorted(score, key=lambda y: (-round(score[y], 9), y))[:10], 1):
            want[x, rank] = (y, others[y], score[y], others[y] / held[x], others[y] * len(baskets) / (held[x] * held[y]))
    lines = inputs.lines.select("order_id", "product_id").unionByName(
        spark.createDataFrame(everything, "order_id long, product_id long"))
    got = {(r[0], r[1]): tuple(r[2:]) for r in insights.companions(lines).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:2] == row[:2] and np.allclose(got[key][2:], row[2:], rtol=1e-12)


def test_substitutes(inputs):
    aisle = {r.product_id: r.aisle_id for r in inputs.product_dim.collect()}
    visits = defaultdict(lambda: defaultdict(set))
    for r in inputs.line_rows:
        order = inputs.order_rows[r.order_id]
        if aisle[r.product_id] is not None:
            visits[order.user_id, aisle[r.product_id]][order.order_number, order.order_id].add(r.product_id)
    dropped, switches = Counter(), defaultdict(Counter)
    for orders in visits.values():
        for a, b in itertools.pairwise(orders[k] for k in sorted(orders)):
            for x in a - b:
                dropped[x] += 1
                switches[x].update(b - a)
    want = {(x, rank, y, n, n / dropped[x]) for x, found in switches.items()
            for rank, (y, n) in enumerate(sorted(found.items(), key=lambda p: (-p[1], p[0]))[:10], 1)}
    got = insights.substitutes(inputs.lines, inputs.orders, inputs.product_dim).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 0


@pytest.mark.parametrize("chunk", [insights.DAYS_CHUNK, 3])
def test_replenishment(inputs, monkeypatch, chunk):
    monkeypatch.setattr(insights, "DAYS_CHUNK", chunk)
    users, day, today = defaultdict(list), {}, {}
    for r in inputs.order_rows.values():
        users[r.user_id].append(r)
    for user, orders in users.items():
        now = 0.0
        for r in sorted(orders, key=lambda r: (r.order_number, r.order_id)):
            now += r.days_since_prior_order or 0.0
            day[r.order_id] = now
        today[user] = now
    bought = defaultdict(list)
    for r in inputs.line_rows:
        bought[inputs.order_rows[r.order_id].user_id, r.product_id].append(day[r.order_id])
    want = set()
    for (user, product), days in bought.items():
        if len(days) > 1:
            cycle, since = (max(days) - min(days)) / (len(days) - 1), today[user] - max(days)
            want.add((user, product, len(days), cycle, since, cycle - since))
    assert set(map(tuple, insights.replenishment(inputs.lines, inputs.orders).collect())) == want


@pytest.mark.parametrize("kinds", [40, 5, 1])
def test_segments_are_settled(spark, kinds):
    rng = np.random.default_rng(5)
    vectors = rng.dirichlet(np.full(4, 0.4), kinds)[rng.integers(0, kinds, 500)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found, means = segment_vectors(rows, 8)
    got = {r.id: (r.segment, r.distance) for r in found.collect()}
    own = np.array([got[i][0] for i in range(500)])
    sizes = [int((own == s).sum()) for s in range(1, len(means) + 1)]
    assert len(means) == min(8, len(np.unique(vectors, axis=0))) and min(sizes) > 0 and sizes == sorted(sizes, reverse=True)
    true = np.array([vectors[own == s].mean(axis=0) for s in range(1, len(means) + 1)])
    apart = np.linalg.norm(vectors[:, None] - true[None], axis=2)
    mine = apart[np.arange(500), own - 1]
    assert np.allclose(mine, [got[i][1] for i in range(500)], atol=1e-6) and np.allclose(true, means, atol=1e-9)
    assert (mine <= apart.min(axis=1) + 1e-9).mean() >= 0.99
    assert segment_vectors(rows.limit(0), 8)[0].count() == 0


def test_user_segments_cover_all_buyers(spark, inputs, tmp_path):
    got = insights.user_segments(spark, inputs.raw.data_dir, out_dir=str(tmp_path)).collect()
    assert {r.user_id for r in got} == {inputs.order_rows[r.order_id].user_id for r in inputs.line_rows}
    means = spark.read.parquet(f"{tmp_path}/segment_shares").groupBy("segment").sum("mean_share").collect()
    assert len(means) == 8 and all(abs(r[1] - 1) < 1e-9 for r in means)


def area_under_curve(labels, scores):
    """Share of (bought, not bought) pairs in the right order; ties count half."""
    _, place, times = np.unique(scores, return_inverse=True, return_counts=True)
    rank = (np.cumsum(times) - (times - 1) / 2)[place]
    good = labels == 1
    return (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_reorder_predictions(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    got = reorders.predict_reorders(spark, folder, out_dir=str(tmp_path)).toPandas()
    assert not got.duplicated(["order_id", "product_id"]).any() and got.probability.between(0, 1).all()
    known, plain = got[got.bought.notna()], None
    plain = (known.times_bought / known.orders_before).to_numpy()
    labels = known.bought.to_numpy()
    assert area_under_curve(labels, known.probability.to_numpy()) >= area_under_curve(labels, plain) - 0.01
    assert abs(known.probability.mean() - labels.mean()) < 0.05 and got.bought.isna().any()


def test_reorder_candidates(spark, inputs):
    basket, prior = defaultdict(set), defaultdict(list)
    for r in inputs.line_rows:
        basket[r.order_id].add(r.product_id)
    for order, products in basket.items():
        if inputs.order_rows[order].eval_set == "prior":
            prior[inputs.order_rows[order].user_id].append((inputs.order_rows[order].order_number, products))
    want = set()
    for r in inputs.order_rows.values():
        if r.eval_set == "test" or (r.eval_set == "train" and basket.get(r.order_id)):
            past = [products for number, products in prior[r.user_id] if number < r.order_number]
            for product, times in Counter(itertools.chain(*past)).items():
                bought = None if r.eval_set == "test" else int(product in basket[r.order_id])
                want.add((r.order_id, product, r.user_id, len(past), times, bought))
    got = reorders.reorder_candidates(inputs.lines, inputs.orders)
    assert set(map(tuple, got.select("order_id", "product_id", "user_id", "orders_before", "times_bought", "bought").collect())) == want
    # Without known orders there is still a model.
    reorders.fit_reorder_models(got.where("bought is null"), jobs.scratch_path(spark, "models"))
