"""Implicit-feedback matrix factorisation and top-N scoring by factor dot product.

The order plays the user and the product the item. Training uses Spark ML's
ALS; scoring every order against the catalogue reuses the blocked pairwise
kernel with a dot-product score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.pairwise import pairwise_top_k
from basketry.session import work_dir
from basketry.sources.tables import materialize

INT_MAX = 2**31 - 1


def _surrogates(ids: DataFrame, col: str) -> DataFrame:
    """Dense 32-bit surrogates for an id column (id, sid), by ascending id.

    Ids are sorted into ranges and numbered within each from the count of those before it.
    The map is written once, so every reader sees the same numbers.
    """
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(ids.select(col).distinct().repartitionByRange(parts, col)
                         .withColumn("part", F.spark_partition_id()), "id-ranges")
    # One row per range, so the ordered window runs over a few hundred rows.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("part").agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(col))
    return materialize(ranged.withColumn("place", place).join(F.broadcast(starts), "part")
                       .select(col, (F.col("start") + F.col("place") - 1).cast("int").alias("sid")), "id-map")


def fit_als(ratings: DataFrame, rank: int = 10, max_iter: int = 5, reg_param: float = 0.01,
            alpha: float = 1.0, seed: int = 42, user_col: str = "order_id",
            item_col: str = "product_id", rating_col: str = "weight", blocks: int = 16) -> DataFrame:
    """Train implicit ALS and return its factors as (kind, id, features array<float>).

    Every parameter is explicit, because library defaults differ between APIs.
    Ids that do not fit in 32 bits are mapped to surrogates for training and
    mapped back afterwards. ``blocks`` cuts orders and products into that many parts,
    each solved by one task; the start values, and so the factors, depend on it.

    Each iteration saves the product factors in the shared work folder. Only then can Spark
    delete the order factors that the iteration shuffled; else those of all iterations stay
    on disk until training ends.
    """
    work_dir(ratings.sparkSession)
    bounds = ratings.agg(F.min(user_col), F.max(user_col), F.min(item_col), F.max(item_col)).first()
    fits = all(b is not None and 0 <= b <= INT_MAX for b in bounds)
    r = ratings.select(F.col(user_col).alias("u"), F.col(item_col).alias("i"),
                       F.col(rating_col).cast("float").alias("r"))
    umap = imap = None
    if not fits:
        umap = _surrogates(r, "u")
        imap = _surrogates(r, "i")
        r = (r.join(umap, "u").select(F.col("sid").alias("u"), "i", "r")
             .join(imap, "i").select("u", F.col("sid").alias("i"), "r"))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, alpha=alpha, implicitPrefs=True,
              seed=seed, userCol="u", itemCol="i", ratingCol="r", nonnegative=False,
              coldStartStrategy="drop", numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=1)
    # A zero weight adds neither preference nor confidence to implicit ALS, so training on
    # the positive weights gives the same factors, and avoids solving an unregularised
    # system for an order whose lines all weigh zero. Such ids get the all-zero factor.
    positive = r.where(F.col("r") > 0)
    model = als.fit(positive.select(F.col("u").cast("int"), F.col("i").cast("int"), "r"))
    trained = factor_table(model, umap, imap)
    zero = F.array_repeat(F.lit(0.0).cast("float"), rank)
    unseen = [
        ratings.select(F.col(col).alias("id")).distinct()
        .join(trained.where(F.col("kind") == kind).select("id"), "id", "left_anti")
        .select(F.lit(kind).alias("kind"), F.col("id").cast("bigint").alias("id"), zero.alias("features"))
        for kind, col in (("order", user_col), ("product", item_col))
    ]
    return trained.unionByName(unseen[0]).unionByName(unseen[1])


def factor_table(model: ALSModel, umap: DataFrame | None = None,
                 imap: DataFrame | None = None) -> DataFrame:
    users, items = model.userFactors, model.itemFactors
    if umap is not None:
        users = users.join(umap.withColumnRenamed("sid", "id"), "id").select(F.col("u").alias("id"), "features")
        items = items.join(imap.withColumnRenamed("sid", "id"), "id").select(F.col("i").alias("id"), "features")
    return (users.select(F.lit("order").alias("kind"), F.col("id").cast("bigint").alias("id"),
                         F.col("features").cast("array<float>").alias("features"))
            .unionByName(items.select(F.lit("product").alias("kind"), F.col("id").cast("bigint").alias("id"),
                                      F.col("features").cast("array<float>").alias("features"))))


def fold_in(lines: DataFrame, product_factors: DataFrame, reg_param: float = 0.01, alpha: float = 1.0) -> DataFrame:
    """Factors of orders that the model was not trained on, from its product factors.

    ``lines`` has (order_id, product_id, weight), ``product_factors`` (id, features). Each
    order gets the least-squares solution that implicit ALS would give it with these
    products: preference 1 with confidence 1 + alpha * weight for its lines of positive
    weight, preference 0 for everything else, and regularisation times the number of such
    lines. Lines of unknown products are ignored; an order without a usable line gets
    zeros. Returns (order_id, features).

    What all orders share, the products' Gram matrix, is summed once; an order adds only
    its own lines. No factors yet, or no lines, give zeros or an empty result.
    """
    products = product_factors.select(F.col("id").alias("product_id"), F.col("features").cast("array<double>").alias("y"))
    first = products.first()
    dims = range(len(first.y) if first else 0)
    pairs = [(i, j) for i in dims for j in dims if i <= j]

    def upper(weight) -> list:
        return [F.coalesce(F.sum(weight * F.col("y")[i] * F.col("y")[j]), F.lit(0.0)).alias(f"a_{i}_{j}") for i, j in pairs]

    def square(upper_rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(upper_rows), len(dims), len(dims)))
        for at, (i, j) in enumerate(pairs):
            out[:, i, j] = out[:, j, i] = upper_rows[:, at]
        return out

    shared = square(np.array([list(products.agg(F.lit(0), *upper(F.lit(1.0))).first())[1:]]))
    weight = F.col("weight") * alpha
    liked = F.when(F.col("weight") > 0, 1 + weight)
    # Lines move once, by order; both halves of the aggregation then run in the same task.
    sums = (lines.select("order_id", "product_id", "weight").join(products, "product_id", "left").repartition("order_id")
            .groupBy("order_id").agg(
                F.count(F.when(F.col("y").isNotNull(), liked)).cast("double").alias("n"),
                *[F.coalesce(F.sum(liked * F.col("y")[i]), F.lit(0.0)).alias(f"b_{i}") for i in dims], *upper(weight)))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(c).to_numpy() for c in range(1, batch.num_columns)])
            n, right, own = values[:, 0], values[:, 1:1 + len(dims)], values[:, 1 + len(dims):]
            x = np.zeros_like(right)
            some = n > 0
            left = shared + square(own[some]) + reg_param * n[some, None, None] * np.eye(len(dims))
            x[some] = np.linalg.solve(left, right[some][:, :, None])[:, :, 0]
            features = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(dims), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), features], ["order_id", "features"])

    return sums.mapInArrow(solve, "order_id long, features array<double>")


def formula_factors(user_products: DataFrame, dims: int = 10) -> DataFrame:
    """Deterministic integer stand-in factors for checking the ranking kernels exactly.

    order_factor[j] = (order_id * (2j + 3) + j) mod 101 - 50 and
    product_factor[j] = (product_id * (j*j + 7) + j) mod 1009 - 504, for the
    orders and products that occur in ``user_products``.
    """
    j = F.sequence(F.lit(0), F.lit(dims - 1))
    orders = user_products.select(F.col("order_id").alias("id")).distinct().select(
        F.lit("order").alias("kind"), "id",
        F.transform(j, lambda x: F.pmod(F.col("id") * (2 * x + 3) + x, F.lit(101)) - 50).alias("features"))
    products = user_products.select(F.col("product_id").alias("id")).distinct().select(
        F.lit("product").alias("kind"), "id",
        F.transform(j, lambda x: F.pmod(F.col("id") * (x * x + 7) + x, F.lit(1009)) - 504).alias("features"))
    return orders.unionByName(products)


def _as_vectors(factors: DataFrame, kind: str) -> DataFrame:
    return (factors.where(F.col("kind") == kind)
            .select(F.col("id").alias("key"), F.col("features").cast("array<double>").alias("vec")))


def product_vectors(factors: DataFrame) -> DataFrame:
    """Product factors as (key, vec)."""
    return _as_vectors(factors, "product")


def nonzero_order_factors(factors: DataFrame) -> DataFrame:
    """Order factors that are not all zero (those orders have no preference signal)."""
    return _as_vectors(factors, "order").where(F.exists("vec", lambda x: x != 0.0))


def _distinct(vectors: DataFrame) -> bool:
    """Whether most of the vectors occur once."""
    rows, different = vectors.agg(F.count("*"), F.approx_count_distinct(F.xxhash64("vec"))).first()
    return different * 2 > rows


def top_dot(left: DataFrame, right: DataFrame, k: int, search: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Each left row's best ``k`` right rows by dot product: (key, rank, nkey, score), ties to the smaller key.

    Both sides have (key, vec); a ``want`` column on the left lowers ``k`` row by row. Rows with
    equal vectors get equal scores, so if vectors repeat on the left, every different vector is scored
    once against every different one on the right. ``search`` finds the best (key, nkey, score)
    of such groups, in place of the exact kernel.
    """
    def exact(left: DataFrame, right: DataFrame) -> DataFrame:
        return pairwise_top_k(left, right.withColumn("tie", F.col("key")), k, metric="dot")

    if search is None and _distinct(left):
        return exact(left, right).select("key", "rank", "nkey", "score")
    want = [F.max("want").alias("want")] if "want" in left.columns else []
    groups = materialize(left.groupBy("vec").agg(F.min("key").alias("key"), *want), "left-vectors")
    # Of equal right vectors only the k smallest keys can be among anyone's best k.
    place = F.row_number().over(Window.partitionBy("vec").orderBy("key"))
    lowest = materialize(right.select("key", "vec").withColumn("place", place).where(F.col("place") <= k), "right-vectors")
    found = (search or exact)(groups, lowest.where("place = 1").select("key", "vec")).select("key", "nkey", "score")
    members = lowest.groupBy("vec").agg(F.min("key").alias("nkey"), F.collect_list("key").alias("members")).drop("vec")
    order = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), F.asc("nkey")))
    ranked = (found.join(members, "nkey").select("key", F.explode("members").alias("nkey"), "score")
              .withColumn("rank", order).where(F.col("rank") <= k))
    lists = ranked.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("rank", "nkey", "score"))).alias("best"))
    lists = materialize(lists.join(groups.select("key", "vec"), "key").drop("key"), "best-of-vectors")
    best = F.slice("best", F.lit(1), F.col("want")) if want else F.col("best")
    return left.join(lists, "vec").select("key", F.inline(best)).select("key", "rank", "nkey", "score")


def top_products(factors: DataFrame, k: int, orders: DataFrame | None = None) -> DataFrame:
    """Each order's best ``k`` products by dot product: (order_id, rank, product_id, score).

    Ties go to the smaller product_id; products already in the order are not
    excluded. Orders with an all-zero factor get no rows. ``orders`` optionally
    restricts the scoring to a set of order ids; with a ``want`` column it also
    lowers ``k`` for each order to the largest number wanted there.
    """
    left = nonzero_order_factors(factors)
    if orders is not None and "want" in orders.columns:
        left = left.join(orders.groupBy(F.col("order_id").alias("key")).agg(F.max("want").alias("want")), "key")
    elif orders is not None:
        left = left.join(orders.select(F.col("order_id").alias("key")).distinct(), "key", "left_semi")
    out = top_dot(left, product_vectors(factors), k)
    return out.select(F.col("key").alias("order_id"), "rank", F.col("nkey").alias("product_id"),
                      F.col("score"))
