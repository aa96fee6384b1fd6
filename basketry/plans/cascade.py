"""The three-stage recommender, planned for a whole table of requests at once.

Stage 1 votes similar orders from each request's first matching orders and
their order neighbours; stage 2 votes products from those orders' best factor
products, prioritised by first cart position; stage 3 re-votes the stage-2
products together with their text neighbours. Every stage is a DataFrame plan
keyed by request_id, so the number of jobs does not grow with the number of
requests, and one request's result never depends on the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.scoring import vote_percent

MAX_SEEDS = 10
ORDER_FANOUT = 6
N_SIMILAR_ORDERS = 25
PRODUCT_FANOUT = 4
POOL_FACTOR = 5
CANDIDATE_FACTOR = 4


@dataclass(frozen=True)
class Settings:
    """Sizes of the recommender's stages."""

    max_seeds: int = MAX_SEEDS  # matching orders that start a request
    order_fanout: int = ORDER_FANOUT  # neighbours that each of them adds
    similar_orders: int = N_SIMILAR_ORDERS  # orders that stage 1 keeps
    pool_factor: int = POOL_FACTOR  # stage 2 votes on this many times the total, plus one
    candidate_factor: int = CANDIDATE_FACTOR  # and keeps this many times the total
    product_fanout: int = PRODUCT_FANOUT  # neighbours that each product adds in stage 3


def matching_orders(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (request, order) pair where the user matches OR weekday and hour both match.

    The OR is planned as two equi-joins and a union, never as a join on an OR
    condition (which Spark can only run as a nested loop).
    """
    by_user = (requests.where(F.col("user_id").isNotNull()).select("request_id", "user_id")
               .join(orders.select("order_id", "user_id"), "user_id")
               .select("request_id", "order_id", F.lit(True).alias("by_user"), F.lit(False).alias("by_time")))
    by_time = (requests.where(F.col("order_dow").isNotNull() & F.col("order_hour_of_day").isNotNull())
               .select("request_id", "order_dow", "order_hour_of_day")
               .join(orders.select("order_id", "order_dow", "order_hour_of_day"),
                     ["order_dow", "order_hour_of_day"])
               .select("request_id", "order_id", F.lit(False).alias("by_user"), F.lit(True).alias("by_time")))
    return (by_user.unionByName(by_time).groupBy("request_id", "order_id")
            .agg(F.max("by_user").alias("by_user"), F.max("by_time").alias("by_time")))


def _lowest_orders(orders: DataFrame, keys: list[str], n: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("order_id")
    return orders.select(*keys, "order_id").withColumn("_r", F.row_number().over(w)).where(
        F.col("_r") <= n).drop("_r")


def seed_orders(requests: DataFrame, orders: DataFrame, max_seeds: int = MAX_SEEDS) -> DataFrame:
    """(request_id, seed, order_id): each request's ``max_seeds`` matching orders with the lowest ids.

    The limit is pushed below the join: only each user's and each weekday-hour
    slot's lowest ``max_seeds`` order ids can be seeds, and those per-key lists
    are cut with a literal window bound, which Spark pre-limits before the
    shuffle, so a very active user or a busy hour costs no more than any other.
    """
    per_user = _lowest_orders(orders, ["user_id"], max_seeds)
    timed = orders.where(F.col("order_dow").isNotNull() & F.col("order_hour_of_day").isNotNull())
    per_slot = _lowest_orders(timed, ["order_dow", "order_hour_of_day"], max_seeds)
    by_user = (requests.where(F.col("user_id").isNotNull()).select("request_id", "user_id")
               .join(per_user, "user_id").select("request_id", "order_id"))
    by_time = (requests.where(F.col("order_dow").isNotNull() & F.col("order_hour_of_day").isNotNull())
               .select("request_id", "order_dow", "order_hour_of_day")
               .join(per_slot, ["order_dow", "order_hour_of_day"]).select("request_id", "order_id"))
    w = Window.partitionBy("request_id").orderBy("order_id")
    return (by_user.unionByName(by_time).distinct()
            .withColumn("seed", F.row_number().over(w) - 1)
            .where(F.col("seed") < max_seeds))


def expand_with_neighbors(parents: DataFrame, parent_col: str, parent_rank: Column,
                          neighbors: DataFrame, fanout: int) -> DataFrame:
    """Each parent at pos rank*(fanout+1), then its neighbours 1..fanout at pos + neighbour rank.

    Repeats are kept on purpose: they are the votes. ``neighbors`` has
    (id, rank, neighbor_id).
    """
    base = parents.select("request_id", F.col(parent_col).alias("id"),
                          (parent_rank * (fanout + 1)).alias("pos"))
    nb = neighbors.where(F.col("rank") <= fanout).select(
        F.col("id").alias("_pid"), F.col("rank").alias("_nrank"), F.col("neighbor_id"))
    near = (base.join(nb, base.id == nb._pid)
            .select("request_id", F.col("neighbor_id").alias("id"), (F.col("pos") + F.col("_nrank")).alias("pos")))
    return base.unionByName(near)


def vote_rank(cands: DataFrame, limit: Column) -> DataFrame:
    """Rank candidate ids per request by votes, then earliest position; keep ``limit``.

    ``cands`` has (request_id, id, pos) and a column per request from which
    ``limit`` (the stage's N) is computed. Returns (request_id, rank, id, votes,
    rec_percent) plus the limit columns.
    """
    extra = [c for c in cands.columns if c not in ("request_id", "id", "pos")]
    votes = cands.groupBy("request_id", "id", *extra).agg(
        F.count(F.lit(1)).alias("votes"), F.min("pos").alias("pos"))
    w = Window.partitionBy("request_id").orderBy(F.desc("votes"), F.asc("pos"))
    ranked = (votes.withColumn("rank", F.row_number().over(w))
              .withColumn("_fmax", F.max("votes").over(Window.partitionBy("request_id")))
              .withColumn("_n", limit)
              .where(F.col("rank") <= F.col("_n")))
    return ranked.select(
        "request_id", F.col("rank").cast("int").alias("rank"), "id", "votes",
        vote_percent(F.col("_n"), F.col("rank"), F.col("votes"), F.col("_fmax")).alias("rec_percent"),
        *extra)


def similar_orders(requests: DataFrame, orders: DataFrame, order_neighbors: DataFrame,
                   n: int = N_SIMILAR_ORDERS, max_seeds: int = MAX_SEEDS,
                   fanout: int = ORDER_FANOUT) -> DataFrame:
    """Stage 1: up to ``n`` voted orders per request, with the orders' details."""
    seeds = seed_orders(requests, orders, max_seeds)
    cands = expand_with_neighbors(seeds, "order_id", F.col("seed"), order_neighbors, fanout)
    ranked = vote_rank(cands, F.lit(n))
    details = orders.select("order_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
                            "days_since_prior_order")
    return (ranked.withColumnRenamed("id", "order_id").join(details, "order_id")
            .select("request_id", "rank", "order_id", "votes", "rec_percent", "user_id", "order_number",
                    "order_dow", "order_hour_of_day", "days_since_prior_order"))


def basket_candidates(stage1: DataFrame, requests: DataFrame, top_products: DataFrame,
                      first_cart: DataFrame, pool_factor: int = POOL_FACTOR,
                      candidate_factor: int = CANDIDATE_FACTOR) -> DataFrame:
    """Stage 2: up to ``candidate_factor``·total products per request.

    Each stage-1 order adds its ``total`` best products; candidates are ordered
    by (first cart position, order rank, item rank), the first ``pool_factor``·total + 1 are
    kept (repeats included) and then voted. ``top_products`` must hold at least
    ``total`` products per order for the largest total.
    """
    t = requests.select("request_id", "total")
    cands = (
        stage1.select("request_id", F.col("rank").alias("order_rank"), "order_id")
        .join(t, "request_id")
        .join(top_products.select("order_id", F.col("rank").alias("item_rank"), "product_id"), "order_id")
        .where(F.col("item_rank") <= F.col("total"))
        .join(first_cart.select("product_id", "cart_position"), "product_id")
    )
    w = Window.partitionBy("request_id").orderBy("cart_position", "order_rank", "item_rank")
    pool = (cands.withColumn("pos", F.row_number().over(w))
            .where(F.col("pos") <= pool_factor * F.col("total").cast("long") + 1)
            .select("request_id", F.col("product_id").alias("id"), "pos", "total"))
    return (vote_rank(pool, candidate_factor * F.col("total").cast("long")).withColumnRenamed("id", "product_id")
            .select("request_id", "rank", "product_id", "votes", "rec_percent", "total"))


def content_rerank(stage2: DataFrame, product_neighbors: DataFrame,
                   fanout: int = PRODUCT_FANOUT) -> DataFrame:
    """Stage 3: re-vote stage-2 products with their text neighbours; keep ``total``."""
    parents = stage2.select("request_id", "product_id", "rank", "total")
    base = parents.select("request_id", F.col("product_id").alias("id"),
                          ((F.col("rank") - 1) * (fanout + 1)).alias("pos"), "total")
    nb = product_neighbors.where(F.col("rank") <= fanout).select(
        F.col("id").alias("_pid"), F.col("rank").alias("_nrank"), "neighbor_id")
    near = (base.join(nb, base.id == nb._pid)
            .select("request_id", F.col("neighbor_id").alias("id"), (F.col("pos") + F.col("_nrank")).alias("pos"),
                    "total"))
    return (vote_rank(base.unionByName(near), F.col("total")).withColumnRenamed("id", "product_id")
            .select("request_id", "rank", "product_id", "votes", "rec_percent"))


def with_product_names(df: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Add product_name, department and aisle (NULL when the product is unknown)."""
    names = product_dim.select("product_id", "product_name", "department", "aisle", "department_id")
    return df.join(names, "product_id", "left")


def display_order(final: DataFrame) -> DataFrame:
    """Number each request's rows by department_id descending (NULL last), then rank."""
    w = Window.partitionBy("request_id").orderBy(F.desc_nulls_last("department_id"), F.asc("rank"))
    return final.withColumn("display_order", F.row_number().over(w).cast("int"))
