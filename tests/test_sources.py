"""Typed readers: the same collection read from Parquet, JSON lines and CSV exports."""

from __future__ import annotations

import os
import tempfile

from basketry.sources.tables import load_table


def test_json_and_csv_exports_read_with_declared_schema(spark, data_root):
    folder = os.path.join(data_root, "odd")
    products = load_table(spark, folder, "products")
    out = tempfile.mkdtemp(prefix="basketry-sources-")
    products.write.json(os.path.join(out, "products.json"))
    (products.write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(os.path.join(out, "products.csv")))
    as_json = load_table(spark, out, "products", fmt="json")
    as_csv = load_table(spark, out, "products", fmt="csv")
    assert as_json.schema == products.schema == as_csv.schema
    key = ["product_id", "product_name", "aisle_id", "department_id"]
    want = sorted(products.select(*key).collect())
    assert sorted(as_json.select(*key).collect()) == want
    assert sorted(as_csv.select(*key).collect()) == want
