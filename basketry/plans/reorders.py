"""Predict which products a user bought before will be in that user's next order."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans import jobs
from basketry.sources.tables import materialize

FOLDS = 2
FEATURES = ["frequency", "recency", "length", "habit"]


def reorder_candidates(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per target order and product that its user bought in an earlier prior order.

    Targets are the open (test) orders and the train orders with lines. Returns the counts,
    ``bought`` (null for open orders) and the model's features, in steps coarse enough that
    their combinations stay few however many orders there are:

    * frequency: share of the earlier orders that hold the product
    * recency: 1 / orders since the product was last bought
    * length: logarithm of the number of earlier orders
    * habit: how often prior orders that hold the product repeat it, over all users
    """
    bought = materialize(lines.select("order_id", "product_id", "reordered").join(
        orders.select("order_id", "user_id", "eval_set", "order_number"), "order_id"), "bought-products")
    prior = bought.where("eval_set = 'prior'").select("user_id", "product_id", "order_id", F.col("order_number").alias("number"))
    known = bought.where("eval_set = 'train'")
    targets = materialize(
        orders.where("eval_set = 'test'").select("order_id", "user_id", "order_number", F.lit(False).alias("known"))
        .unionByName(known.select("order_id", "user_id", "order_number", F.lit(True).alias("known")).distinct())
        .withColumnRenamed("order_id", "target"), "target-orders")
    earlier = F.col("number") < F.col("order_number")
    lengths = (targets.join(prior.select("user_id", "order_id", "number").distinct(), "user_id").where(earlier)
               .groupBy("target").agg(F.count("*").alias("orders_before")))
    pairs = (targets.join(prior, "user_id").where(earlier).groupBy("target", "user_id", "order_number", "known", "product_id")
             .agg(F.count("*").alias("times_bought"), F.max("number").alias("last")))
    habits = bought.where("eval_set = 'prior'").groupBy("product_id").agg(F.round(F.avg("reordered"), 1).alias("habit"))
    hits = known.select(F.col("order_id").alias("target"), "product_id", F.lit(1).alias("hit"))
    return (pairs.join(lengths, "target").join(habits, "product_id").join(hits, ["target", "product_id"], "left")
            .select(F.col("target").alias("order_id"), "product_id", "user_id", "orders_before", "times_bought",
                    F.when(F.col("known"), F.coalesce("hit", F.lit(0))).alias("bought"),
                    (F.round(20 * F.col("times_bought") / F.col("orders_before")) / 20).alias("frequency"),
                    (1 / F.least(F.col("order_number") - F.col("last"), F.lit(20))).alias("recency"),
                    (F.floor(2 * F.log2("orders_before")) / 2).alias("length"), "habit",
                    F.pmod(F.xxhash64("user_id"), F.lit(FOLDS)).cast("int").alias("fold")))


def fit_reorder_models(candidates: DataFrame, path: str) -> None:
    """Save one logistic regression per fold of users, learned from the other folds' known orders.

    Training sees each combination of features once with its number of rows, so it takes the
    same time for any number of orders and does not depend on their order.
    """
    cells = materialize(candidates.where("bought is not null").groupBy("fold", "bought", *FEATURES)
                        .agg(F.count("*").cast("double").alias("rows")), "reorder-cells")
    # Without any known order, what was always bought is expected again.
    start = candidates.sparkSession.createDataFrame(
        [(-1, label, float(label), float(label), 0.0, float(label), 0.01) for label in (0, 1)],
        "fold int, bought int, frequency double, recency double, length double, habit double, rows double")
    model = LogisticRegression(labelCol="bought", weightCol="rows", regParam=1e-5, maxIter=100)
    for fold in range(FOLDS):
        rows = cells.unionByName(start).where(F.col("fold") != fold).coalesce(1).sortWithinPartitions("fold", "bought", *FEATURES)
        fitted = model.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
        fitted.write().overwrite().save(f"{path}/fold-{fold}")


def score_reorders(candidates: DataFrame, path: str) -> DataFrame:
    """Add ``probability`` from the saved models; no user is scored by a model that saw their orders."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates)
    scored = None
    for fold in range(FOLDS):
        part = LogisticRegressionModel.load(f"{path}/fold-{fold}").transform(rows.where(F.col("fold") == fold))
        scored = part if scored is None else scored.unionByName(part)
    return scored.select("order_id", "product_id", "user_id", "orders_before", "times_bought", "bought",
                         vector_to_array("probability")[1].alias("probability"))


def predict_reorders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chance that each user's latest order holds each product the user bought before."""
    inp = jobs.Inputs(spark, data_dir)
    candidates = materialize(reorder_candidates(inp.lines, inp.orders), "reorder-candidates")
    path = jobs._out(spark, out_dir, "reorder_models")
    fit_reorder_models(candidates, path)
    return score_reorders(candidates, path)
