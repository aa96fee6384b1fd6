"""Neighbours computed only for the seed orders give the same cascade as the full index."""

from __future__ import annotations

import os

from basketry.plans import jobs
from basketry.sources.tables import materialize
from frames import compare


def test_seed_only_index_matches_full_index(spark, data_root):
    folder = os.path.join(data_root, "odd")
    inp = jobs.Inputs(spark, folder)
    full = jobs.Models(jobs.denoised_order_index(inp), jobs.hashed_product_index(inp),
                       materialize(jobs.fixed_factors(inp), "factors"), inp.first_cart)
    want = jobs.run_cascade(inp, full)["final"].toPandas()
    got = jobs.recommend_fixed_factors(spark, folder).toPandas()
    assert len(want) > 0
    assert not compare(got, want, ["request_id", "rank"])[:5]
