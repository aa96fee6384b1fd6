"""What baskets say about products and users: companions, substitutes, replenishment, segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.segments import segment_vectors
from basketry.plans import jobs
from basketry.sources.tables import materialize, write_table

DAYS_CHUNK = 1000


def _top(pairs: DataFrame, by: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows per key with their rank; the literal bound lets Spark cut before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order)).cast("int")
    return pairs.withColumn("rank", rank).where(F.col("rank") <= n)


# ---------------------------------------------------------------- bought together


def companions(lines: DataFrame, n: int = 10) -> DataFrame:
    """Each product's ``n`` most typical companions, from clean lines (order_id, product_id).

    Ranked by the cosine of the two products' sets of baskets, rounded to 9 decimals, then by
    the smaller id. Every pair within every basket counts. Each unordered pair is made once and
    counted before the shuffle, so a product that is in most baskets sends only its counts.
    """
    lines = materialize(lines.select("order_id", "product_id"), "basket-products")
    other = lines.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = (lines.join(other, "order_id").where("product_id < companion_id")
             .groupBy("product_id", "companion_id").agg(F.count("*").alias("baskets")))
    both = pairs.select("baskets", F.explode(F.array(
        F.struct("product_id", "companion_id"),
        F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")))).alias("p"))
    held = materialize(lines.groupBy("product_id").agg(F.count("*").alias("held")), "product-baskets")
    all_baskets = lines.select("order_id").distinct().count()
    scored = (both.select("p.*", "baskets").join(held, "product_id")
              .join(held.select(F.col("product_id").alias("companion_id"), F.col("held").alias("companion_held")), "companion_id")
              .withColumn("similarity", F.col("baskets") / F.sqrt(F.col("held").cast("double") * F.col("companion_held"))))
    return _top(scored, "product_id", [F.desc(F.round("similarity", 9)), F.asc("companion_id")], n).select(
        "product_id", "rank", "companion_id", "baskets", "similarity", (F.col("baskets") / F.col("held")).alias("confidence"),
        (F.col("baskets").cast("double") * all_baskets / (F.col("held").cast("double") * F.col("companion_held"))).alias("lift"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the ten products most typically bought in the same basket."""
    return companions(jobs.Inputs(spark, data_dir).lines)


# ---------------------------------------------------------------- substitutes


def substitutes(lines: DataFrame, orders: DataFrame, product_dim: DataFrame, n: int = 10) -> DataFrame:
    """Each product's ``n`` most frequent replacements within its aisle.

    Of each user's orders with a product of an aisle, every one is compared with the next. A
    product that only the earlier holds was dropped, and switches once to each product that
    only the later holds. Products without an aisle play no part.
    """
    bought = (lines.join(orders.select("order_id", "user_id", "order_number"), "order_id")
              .join(product_dim.where("aisle_id is not null").select("product_id", "aisle_id"), "product_id"))
    # One row per order and aisle, so a window sees visits, not lines.
    visits = bought.groupBy("user_id", "aisle_id", "order_number", "order_id").agg(F.collect_set("product_id").alias("now"))
    after = F.lead("now").over(Window.partitionBy("user_id", "aisle_id").orderBy("order_number", "order_id"))
    dropped = materialize(
        visits.withColumn("after", after).where("after is not null")
        .select(F.explode(F.array_except("now", "after")).alias("product_id"), F.array_except("after", "now").alias("gained")),
        "dropped-products")
    times = dropped.groupBy("product_id").agg(F.count("*").alias("times"))
    switches = (dropped.select("product_id", F.explode("gained").alias("substitute_id"))
                .groupBy("product_id", "substitute_id").agg(F.count("*").alias("switches")))
    return (_top(switches, "product_id", [F.desc("switches"), F.asc("substitute_id")], n).join(times, "product_id")
            .select("product_id", "rank", "substitute_id", "switches", (F.col("switches") / F.col("times")).alias("share")))


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the ten products of its aisle that its buyers switch to."""
    inp = jobs.Inputs(spark, data_dir)
    return substitutes(inp.lines, inp.orders, inp.product_dim)


# ---------------------------------------------------------------- replenishment


def order_days(orders: DataFrame) -> DataFrame:
    """Each order with its day: the user's gaps between orders, added up to and including it.

    Orders are cut into stretches of consecutive order numbers. A window adds up each stretch
    and the stretches' totals are added up apart, so no task holds all orders of one user.
    """
    orders = materialize(orders.select(
        "user_id", "order_id", "order_number", F.coalesce("days_since_prior_order", F.lit(0.0)).alias("gap"),
        F.floor(F.col("order_number") / DAYS_CHUNK).alias("stretch")), "order-gaps")
    earlier = Window.partitionBy("user_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = orders.groupBy("user_id", "stretch").agg(F.sum("gap").alias("days")).select(
        "user_id", "stretch", F.coalesce(F.sum("days").over(earlier), F.lit(0.0)).alias("start"))
    within = (Window.partitionBy("user_id", "stretch").orderBy("order_number", "order_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (orders.withColumn("days", F.sum("gap").over(within)).join(starts, ["user_id", "stretch"])
            .select("user_id", "order_id", (F.col("start") + F.col("days")).alias("day")))


def replenishment(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """How often each user buys each product, and in how many days it is due again.

    Only products with at least two purchases have a row; a ``due_in`` of zero or less means
    now. Orders without lines still move a user's calendar on.
    """
    days = materialize(order_days(orders), "order-days")
    today = days.groupBy("user_id").agg(F.max("day").alias("today"))
    cycles = (lines.select("order_id", "product_id").join(days, "order_id").groupBy("user_id", "product_id")
              .agg(F.count("*").alias("purchases"), F.min("day").alias("first"), F.max("day").alias("last"))
              .where("purchases > 1"))
    cycle, since = (F.col("last") - F.col("first")) / (F.col("purchases") - 1), F.col("today") - F.col("last")
    return cycles.join(today, "user_id").select(
        "user_id", "product_id", "purchases", cycle.alias("cycle_days"), since.alias("days_since"), (cycle - since).alias("due_in"))


def replenishment_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product a user keeps buying, how often and in how many days it is due."""
    inp = jobs.Inputs(spark, data_dir)
    return replenishment(inp.lines, inp.orders)


# ---------------------------------------------------------------- segments


def department_shares(lines: DataFrame, orders: DataFrame, product_dim: DataFrame, departments: list[int | None]) -> DataFrame:
    """(user_id, shares): the part of each user's lines that falls to each of ``departments``."""
    bought = (lines.join(orders.select("order_id", "user_id"), "order_id")
              .join(product_dim.select("product_id", "department_id"), "product_id"))
    counts = [F.count_if(F.col("department_id").eqNullSafe(F.lit(d))) for d in departments]
    totals = bought.groupBy("user_id").agg(F.array(*counts).alias("counts"), F.count("*").alias("lines"))
    return totals.select("user_id", F.transform("counts", lambda c: c / F.col("lines")).alias("shares"))


def user_segments(spark: SparkSession, data_dir: str, segments: int = 8, out_dir: str | None = None) -> DataFrame:
    """Group all users by the departments they buy from, the largest segment first.

    Writes each segment's mean department shares as the table ``segment_shares``.
    """
    inp = jobs.Inputs(spark, data_dir)
    # The departments are a fixed, small dimension; products without one count as one more.
    departments = [None, *sorted(r.department_id for r in inp.raw.departments.select("department_id").distinct().collect())]
    shares = department_shares(inp.lines, inp.orders, inp.product_dim, departments)
    found, means = segment_vectors(shares.select(F.col("user_id").alias("id"), F.col("shares").alias("vector")), segments)
    rows = [(number, department, share) for number, mean in enumerate(means, 1) for department, share in zip(departments, mean)]
    write_table(spark.createDataFrame(rows, "segment int, department_id long, mean_share double"),
                jobs._out(spark, out_dir, "segment_shares"))
    return found.withColumnRenamed("id", "user_id")
