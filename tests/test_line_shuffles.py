"""The large basket-line table moves as seldom as its steps allow."""

from __future__ import annotations

import os

import pytest

from basketry.plans import clean, jobs, prepare
from basketry.session import work_dir
from basketry.sources.schemas import TABLES
from basketry.sources.tables import Tables


@pytest.fixture
def without_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_merge_and_order_check_share_one_shuffle(without_broadcast, data_root):
    raw = Tables(without_broadcast, os.path.join(data_root, "odd"))
    lines = clean.clean_order_products(raw.order_products, raw.basket_orders, raw.products).accepted
    # Lines and orders are dealt by order, then lines and products by product.
    assert len(_exchanges(lines)) == 4


def test_weights_need_no_copy_of_the_lines(spark, data_root):
    raw = Tables(spark, os.path.join(data_root, "odd"))
    before = set(os.listdir(work_dir(spark)))
    prepare.user_products(raw.order_products, raw.basket_orders).count()
    assert set(os.listdir(work_dir(spark))) == before


@pytest.mark.parametrize("job", [jobs.product_popularity, jobs.user_frequent_products])
def test_reports_write_the_lines_once_and_compute_no_unused_weights(spark, tmp_path, job):
    tables = {
        "users": [(1,), (2,)],
        "products": [(10, "tea", None, None), (11, "milk", None, None)],
        "basket_orders": [(order, user, "prior", number, 1.0, 9.0, None)
                          for order, user, number in ((100, 1, 1.0), (101, 1, 2.0), (102, 2, 1.0))],
        "order_products": [(100, 10, 1, 0), (101, 10, 1, 1), (101, 11, 2, 0), (102, 10, 1, 0), (999, 10, 1, 0)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = set(os.listdir(work_dir(spark)))
    report = job(spark, str(tmp_path))
    written = {x.rsplit("-", 1)[0] for x in set(os.listdir(work_dir(spark))) - before}
    assert written == {"orders", "bought-lines"}
    assert "_m#" not in report._jdf.queryExecution().optimizedPlan().toString()
    counts = {(r.product_id, r.orders) for r in report.collect()}
    assert counts == ({(10, 3), (11, 1)} if job is jobs.product_popularity else {(10, 2), (11, 1), (10, 1)})
