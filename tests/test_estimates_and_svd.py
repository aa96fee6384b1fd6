"""Sketched popularity within its error bounds; SVD and denoised features against NumPy."""

from __future__ import annotations

import os

import numpy as np

from basketry.plans import jobs


def test_sketched_reach_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = jobs.product_popularity(spark, folder).toPandas().set_index("product_id")
    approx = jobs.product_popularity_approx(spark, folder).toPandas().set_index("product_id")
    assert set(exact.index) == set(approx.index)
    approx = approx.loc[exact.index]
    assert (approx.orders == exact.orders).all() and (approx.reorders == exact.reorders).all()
    err = (approx.users_estimate - exact.users).abs() / exact.users
    assert (approx.users_estimate >= 1).all()
    assert (err <= 0.05).mean() >= 0.95 and (err <= 0.15).all()
    top = exact.orders.idxmax()
    assert err.loc[top] <= 0.05


def test_svd_and_denoised_features_match_numpy(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    feats = jobs.order_features(spark, folder).toPandas().sort_values("order_id")
    a = np.stack(feats.features.to_numpy())
    _, s, vt = np.linalg.svd(a, full_matrices=False)
    svd = jobs.order_feature_svd(spark, folder).toPandas().sort_values("component")
    assert list(svd.component) == [1, 2, 3]
    assert np.allclose(svd.singular_value, s[:3], rtol=1e-9)
    v = np.stack(svd.v.to_numpy()).T
    for c in range(3):
        ref = vt[c] if vt[c][np.argmax(np.abs(vt[c]))] > 0 else -vt[c]
        assert np.allclose(v[:, c], ref, atol=1e-8)
    den = jobs.order_features_denoised(spark, folder).toPandas().sort_values("order_id")
    want = a @ vt[:3].T @ vt[:3]
    assert np.allclose(np.stack(den.features.to_numpy()), want, atol=1e-9 * s[0])
