"""Validation of the raw exports: every later job reads the clean tables made here.

Each cleaner returns a :class:`Cleaned` pair: the accepted rows, normalised, and a
quarantine of rejected rows with the first reason that failed. Reasons are
checked in a fixed order so the result does not depend on row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.text import squeeze_ws, strip_ws


@dataclass
class Cleaned:
    accepted: DataFrame
    quarantine: DataFrame


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first failing check, or NULL when all pass."""
    expr = None
    for reason, failed in reversed(checks):
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def _whole_between(c: Column, lo: float, hi: float | None) -> Column:
    """True when c is a finite whole number in [lo, hi]; NaN never passes."""
    ok = (~F.isnan(c)) & (c >= lo) & (c == F.floor(c).cast("double"))
    if hi is not None:
        ok = ok & (c <= hi)
    return ok


def clean_orders(orders: DataFrame, users: DataFrame) -> Cleaned:
    """Accepted orders: exact repeats once, conflicting ids rejected, values range-checked.

    Exact repeats are removed first, by an aggregation on the whole row that
    combines map-side, so even an order id repeated across a large share of the
    export reaches the per-id conflict count as a handful of distinct rows.
    """
    cols = orders.columns
    distinct = orders.dropDuplicates(cols)
    known_users = users.select("user_id").distinct().withColumn("_known", F.lit(True))
    eval_norm = F.lower(strip_ws(F.col("eval_set")))
    counted = (
        distinct.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("order_id")))
        .join(known_users, "user_id", "left")
    )
    checks = [
        ("duplicate_id", F.col("_rows") > 1),
        ("bad_eval_set", ~F.coalesce(eval_norm.isin("prior", "train", "test"), F.lit(False))),
        ("bad_order_number", ~F.coalesce(_whole_between(F.col("order_number"), 1, None), F.lit(False))),
        ("bad_weekday", F.col("order_dow").isNotNull() & ~_whole_between(F.col("order_dow"), 0, 6)),
        ("bad_hour", F.col("order_hour_of_day").isNotNull()
         & ~_whole_between(F.col("order_hour_of_day"), 0, 23)),
        ("bad_gap", F.col("days_since_prior_order").isNotNull()
         & ~((~F.isnan("days_since_prior_order")) & F.col("days_since_prior_order").between(0, 30))),
        ("unknown_user", F.col("_known").isNull()),
    ]
    judged = counted.withColumn("reason", _first_reason(checks)).withColumn("eval_set_norm", eval_norm)
    accepted = judged.where(F.col("reason").isNull()).select(
        "order_id", "user_id", F.col("eval_set_norm").alias("eval_set"), "order_number", "order_dow",
        "order_hour_of_day", "days_since_prior_order")
    quarantine = judged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return Cleaned(accepted, quarantine)


def clean_order_products(lines: DataFrame, accepted_orders: DataFrame, products: DataFrame,
                         with_buyer: bool = False) -> Cleaned:
    """Merge repeats of (order_id, product_id) and reject lines that point nowhere.

    Lines are dealt by order before the merge, which also serves the join with the
    orders. So a hot product (one product sits in a tenth of all lines) never
    concentrates raw rows in one task, and the lines move once for both steps.
    ``with_buyer`` adds the order's user_id to the accepted lines, which needs no further move.
    """
    buyer = ["user_id"] if with_buyer else []
    merged = lines.repartition("order_id").groupBy("order_id", "product_id").agg(
        F.min("add_to_cart_order").alias("add_to_cart_order"),
        F.max("reordered").alias("reordered"))
    known_orders = accepted_orders.select("order_id", *buyer).withColumn("_order_ok", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_product_ok", F.lit(True))
    judged = (
        merged.join(known_orders, "order_id", "left")
        .join(known_products, "product_id", "left")
        .withColumn("reason", _first_reason([
            ("unknown_order", F.col("_order_ok").isNull()),
            ("unknown_product", F.col("_product_ok").isNull()),
            ("bad_cart_position", F.coalesce(F.col("add_to_cart_order") < 1, F.lit(True))),
            ("bad_reordered", ~F.coalesce(F.col("reordered").isin(0, 1), F.lit(False))),
        ]))
    )
    out = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    return Cleaned(judged.where(F.col("reason").isNull()).select(*out, *buyer),
                   judged.where(F.col("reason").isNotNull()).select(*out, "reason"))


def clean_products(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> Cleaned:
    """The product dimension: tidy names, keep only references that resolve, add names.

    ``aisles`` and ``departments`` are fixed-size dimensions (134 and 21 rows),
    so they are broadcast. The quarantine here is the side report of products
    whose aisle or department id was dropped; those products stay accepted.
    """
    a = F.broadcast(aisles.select("aisle_id", F.lower(strip_ws(F.col("aisle"))).alias("aisle"))
                    .dropDuplicates(["aisle_id"]))
    d = F.broadcast(departments.select("department_id",
                                       F.lower(strip_ws(F.col("department"))).alias("department"))
                    .dropDuplicates(["department_id"]))
    joined = (
        products.withColumn("product_name", squeeze_ws(F.col("product_name")))
        .withColumnRenamed("aisle_id", "raw_aisle_id")
        .withColumnRenamed("department_id", "raw_department_id")
        .join(a, F.col("raw_aisle_id") == a.aisle_id, "left")
        .join(d, F.col("raw_department_id") == d.department_id, "left")
    )
    accepted = joined.select("product_id", "product_name", "aisle_id", "department_id", "aisle",
                             "department")
    report = joined.where(
        (F.col("raw_aisle_id").isNotNull() & F.col("aisle_id").isNull())
        | (F.col("raw_department_id").isNotNull() & F.col("department_id").isNull())
    ).select("product_id", "raw_aisle_id", "raw_department_id",
             _first_reason([("dangling_aisle", F.col("raw_aisle_id").isNotNull() & F.col("aisle_id").isNull()),
                            ("dangling_department", F.lit(True))]).alias("reason"))
    return Cleaned(accepted, report)


def clean_product_text(texts: DataFrame, products: DataFrame) -> Cleaned:
    """Trimmed, non-empty texts of known products, one row per distinct (product_id, text)."""
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    trimmed = (texts.withColumn("text", strip_ws(F.col("text")))
               .where(F.col("text").isNotNull() & (F.length("text") > 0)))
    judged = trimmed.join(known, "product_id", "left")
    accepted = judged.where(F.col("_known").isNotNull()).select("product_id", "text").distinct()
    quarantine = judged.where(F.col("_known").isNull()).select(
        "product_id", "text", F.lit("unknown_product").alias("reason"))
    return Cleaned(accepted, quarantine)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Each request with its mode (user, time or both) or the reason it is invalid."""
    dow, hour, user = F.col("order_dow"), F.col("order_hour_of_day"), F.col("user_id")
    has_time = dow.isNotNull() & hour.isNotNull()
    reason = _first_reason([
        ("bad_total", F.coalesce(F.col("total") < 1, F.lit(True))),
        ("bad_weekday", dow.isNotNull() & ~_whole_between(dow, 0, 6)),
        ("bad_hour", hour.isNotNull() & ~_whole_between(hour, 0, 23)),
        ("partial_time", dow.isNull() != hour.isNull()),
        ("no_mode", user.isNull() & ~has_time),
    ])
    mode = (F.when(user.isNotNull() & has_time, "both").when(user.isNotNull(), "user")
            .otherwise("time"))
    return (requests.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("mode", F.when(F.col("valid"), mode)))


def valid_requests(requests: DataFrame) -> DataFrame:
    """The valid requests with their mode, ready for the recommender."""
    return (validate_requests(requests).where("valid")
            .select("request_id", "total", "user_id", "order_dow", "order_hour_of_day", "mode"))
