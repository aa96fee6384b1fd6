"""Edge cases of the loaders and of the held-out scores, on rows made up for the tests."""

from __future__ import annotations

from basketry.functions.text import strip_ws
from basketry.plans import clean
from basketry.plans.jobs import _write_cleaned, holdout_scores


def test_only_white_space_at_the_very_end_is_trimmed(spark):
    rows = spark.createDataFrame([(" abc \u0085",), ("abc \n",)], "t string")
    assert [r[0] for r in rows.select(strip_ws(rows.t)).collect()] == ["abc \u0085", "abc"]


def test_loader_without_accepted_rows_gives_an_empty_table(spark, tmp_path):
    rejected = spark.createDataFrame([(1, "bad")], "order_id long, reason string")
    cleaned = clean.Cleaned(rejected.select("order_id").limit(0), rejected)
    assert _write_cleaned(spark, cleaned, str(tmp_path), "orders").count() == 0


def test_hits_are_counted_for_each_held_out_order(spark):
    final = spark.createDataFrame([(1, 10), (1, 11)], "request_id long, product_id long")
    held = spark.createDataFrame([(100, 1), (101, 1)], "order_id long, user_id long")
    lines = spark.createDataFrame([(100, 10), (101, 11), (101, 12)], "order_id long, product_id long")
    got = {r.held_out_order_id: (r.hits, r.recall) for r in holdout_scores(final, held, lines).collect()}
    assert got == {100: (1, 1.0), 101: (1, 0.5)}
