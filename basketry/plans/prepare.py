"""Training inputs and catalogue tables derived from the clean collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.scoring import vote_percent
from basketry.sources.tables import materialize


def user_products(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Basket lines with their buyer and implicit-feedback weight (see ``interaction_weights``).

    Each user's largest cart position is found from one row per order and attached to the
    orders, so the lines themselves move once, to their order. ``lines`` is read twice, so
    pass a written table.
    """
    last = lines.groupBy("order_id").agg(F.max("add_to_cart_order").alias("_last"))
    buyers = orders.select("order_id", "user_id")
    user_max = buyers.join(last, "order_id").groupBy("user_id").agg(F.max("_last").alias("_m"))
    return _weighted(lines.join(buyers.join(user_max, "user_id"), "order_id"))


def _weighted(lines: DataFrame) -> DataFrame:
    """Lines with their weight, from the user's largest cart position ``_m``."""
    return lines.withColumn(
        "weight", F.col("reordered") + F.lit(1.0) - F.col("add_to_cart_order").cast("double") / F.col("_m").cast("double")
    ).select("order_id", "product_id", "user_id", "add_to_cart_order", "reordered", "weight")


def interaction_weights(bought: DataFrame) -> DataFrame:
    """Lines of whole users with weight = reordered + 1 - add_to_cart_order / m.

    m is the user's largest cart position over all of the user's lines. It comes from a
    grouped maximum (partial aggregation, so a very active user costs no single task more
    than its share) joined back on user_id; adaptive execution splits a hot user's join
    partition. ``bought`` is read twice, so pass a written table. Every user has a maximum;
    the join is an outer one because Spark leaves that out for readers that need no weight.
    """
    bought = bought.where(F.col("user_id").isNotNull())
    user_max = bought.groupBy("user_id").agg(F.max("add_to_cart_order").alias("_m"))
    return _weighted(bought.join(user_max, "user_id", "left"))


def first_cart_position(lines: DataFrame) -> DataFrame:
    """Cart position of each product in its first order (lowest order_id)."""
    return lines.groupBy("product_id").agg(
        F.min("order_id").alias("first_order_id"),
        F.min_by("add_to_cart_order", "order_id").alias("cart_position"))


FEATURE_COLUMNS = ["order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]


def order_features(orders: DataFrame) -> DataFrame:
    """Each order as [order_number, order_dow, order_hour_of_day, days_since_prior_order].

    NULL becomes 0.0; values are neither centred nor scaled.
    """
    return orders.select(
        "order_id",
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURE_COLUMNS]).alias("features"))


def product_popularity(up: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per product: lines (each a distinct order), distinct users and reorders.

    The exact distinct count is planned by Spark as a two-level aggregation on
    (product, user) then product, which keeps a hot product's work spread out.
    The approximate form uses a HyperLogLog++ sketch with relative error ``rsd``
    instead, so a single partial aggregation suffices at any scale. Each group
    holds a full register array (about 6 KB at the default 0.02), which the
    aggregation spills when a task sees very many products.
    """
    users = (F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("bigint")
             .alias("users_estimate")) if approximate else F.countDistinct("user_id").alias("users")
    return up.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), users,
        F.count(F.when(F.col("reordered") == 1, 1)).alias("reorders"))


def user_frequent_products(up: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """Each user's ``n`` most bought products with the rank-decayed vote percentage.

    Ties go to the product bought earliest (smallest order_number, then cart
    position), then to the smaller product_id. The per-user window has a literal
    bound, so Spark applies a partial group limit before the shuffle.
    """
    per = (
        up.join(orders.select("order_id", "order_number"), "order_id")
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("orders"),
             F.min(F.struct("order_number", "add_to_cart_order")).alias("_first"))
    )
    w = Window.partitionBy("user_id").orderBy(F.desc("orders"), F.asc("_first"), F.asc("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    fmax = F.max("orders").over(Window.partitionBy("user_id"))
    return ranked.select(
        "user_id", "rank", "product_id", "orders",
        vote_percent(F.lit(n), F.col("rank"), F.col("orders"), fmax).alias("rec_percent"))


def order_sequence_audit(orders: DataFrame) -> DataFrame:
    """Per user: is the order numbering 1..n, and is there at most one held-out last order?"""
    held = F.col("eval_set").isin("train", "test")
    per = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("order_number").alias("max_order_number"),
        F.min("order_number").alias("_min"),
        F.countDistinct("order_number").alias("_distinct"),
        F.count(F.when(held, 1)).alias("held_out"),
        F.max(F.when(held, F.col("order_number"))).alias("_held_number"),
        F.count(F.when(F.col("order_number") == 1, 1)).alias("_firsts"),
        F.count(F.when((F.col("order_number") == 1) & F.col("days_since_prior_order").isNotNull(), 1))
        .alias("_firsts_with_gap"),
    )
    return per.select(
        "user_id", "orders", "max_order_number",
        ((F.col("_min") == 1) & (F.col("max_order_number") == F.col("orders").cast("double"))
         & (F.col("_distinct") == F.col("orders"))).alias("dense"),
        "held_out",
        ((F.col("held_out") == 0)
         | ((F.col("held_out") == 1) & (F.col("_held_number") == F.col("max_order_number")))).alias("last_held_out"),
        ((F.col("_firsts") > 0) & (F.col("_firsts_with_gap") == 0)).alias("first_gap_null"),
    )


def reorder_flag_audit(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose stored reordered flag disagrees with the user's own history.

    derived is 1 when the user bought the product in an order with a smaller
    order_number. The earliest order_number per (user, product) is a grouped
    minimum joined back, so no window holds a hot key's raw lines. The lines
    with their user are written once and read by both sides of that join.
    """
    lu = materialize(lines.join(orders.select("order_id", "user_id", "order_number"), "order_id"),
                     "lines-with-users")
    first = lu.groupBy("user_id", "product_id").agg(F.min("order_number").alias("_first"))
    return (
        lu.join(first, ["user_id", "product_id"])
        .withColumn("derived", (F.col("order_number") > F.col("_first")).cast("int"))
        .where(~F.col("reordered").eqNullSafe(F.col("derived")))
        .select("order_id", "product_id", "user_id", "reordered", "derived")
    )


def catalog_product_text(product_dim: DataFrame) -> DataFrame:
    """One text per product: name, aisle and department joined by blanks, NULLs skipped."""
    return product_dim.select(
        "product_id", F.concat_ws(" ", "product_name", "aisle", "department").alias("text"))


def graph_vertices(departments: DataFrame, aisles: DataFrame, product_dim: DataFrame,
                   users: DataFrame, orders: DataFrame) -> DataFrame:
    """Every entity as a vertex with a ``collection/key`` handle."""
    parts = [
        (departments, "departments", "department_id"),
        (aisles, "aisles", "aisle_id"),
        (product_dim, "products", "product_id"),
        (users, "users", "user_id"),
        (orders, "orders", "order_id"),
    ]
    out = None
    for df, kind, key in parts:
        v = df.select(F.col(key).alias("id")).distinct().select(
            F.concat_ws("/", F.lit(kind), F.col("id").cast("string")).alias("vertex"),
            F.lit(kind).alias("kind"), "id")
        out = v if out is None else out.unionByName(v)
    return out


def graph_edges(lines: DataFrame) -> DataFrame:
    """Each clean basket line as an edge from its order vertex to its product vertex."""
    return lines.select(
        F.concat(F.lit("orders/"), F.col("order_id").cast("string")).alias("src"),
        F.concat(F.lit("products/"), F.col("product_id").cast("string")).alias("dst"),
        "add_to_cart_order", "reordered")
