"""Runnable jobs: each takes a session and the folder of exported tables.

Every job reads the raw exports, builds what it needs through the clean tables
(materialised once per run in the shared work folder) and returns its result
as a DataFrame. Jobs that persist something (clean tables, models, indexes,
edges) write it under ``out_dir`` when given, else under a fresh folder in the
session's work folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import factors as fx
from basketry.operators.approx import approx_neighbor_index, approx_top_dot
from basketry.operators.pairwise import pairwise_top_k
from basketry.operators.similarity import neighbor_index, unit_vectors
from basketry.operators.svd import reconstruct, svd_table, truncated_svd
from basketry.operators.text_model import dense_term_index, sparse_vectors, term_counts, tfidf
from basketry.plans import cascade, clean, prepare
from basketry.session import scratch_path
from basketry.sources.tables import Tables, materialize, write_table

HASH_BUCKETS = 20
NEIGHBORS_K = 10


class Inputs:
    """Raw exports of one folder and the clean tables derived from them, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.raw = Tables(spark, data_dir)

    @cached_property
    def orders_cleaned(self) -> clean.Cleaned:
        return clean.clean_orders(self.raw.basket_orders, self.raw.users)

    @cached_property
    def orders(self) -> DataFrame:
        return materialize(self.orders_cleaned.accepted, "orders")

    @cached_property
    def lines_cleaned(self) -> clean.Cleaned:
        return clean.clean_order_products(self.raw.order_products, self.orders, self.raw.products)

    @cached_property
    def lines(self) -> DataFrame:
        return materialize(self.lines_cleaned.accepted, "order-products")

    @cached_property
    def bought_once(self) -> DataFrame:
        """The weighted lines for a job that reads them once: only what it needs of them is computed."""
        bought = clean.clean_order_products(self.raw.order_products, self.orders, self.raw.products, with_buyer=True)
        return prepare.interaction_weights(materialize(bought.accepted, "bought-lines"))

    @cached_property
    def products_cleaned(self) -> clean.Cleaned:
        return clean.clean_products(self.raw.products, self.raw.aisles, self.raw.departments)

    @cached_property
    def product_dim(self) -> DataFrame:
        return materialize(self.products_cleaned.accepted, "products")

    @cached_property
    def texts_cleaned(self) -> clean.Cleaned:
        return clean.clean_product_text(self.raw.product_text, self.raw.products)

    @cached_property
    def texts(self) -> DataFrame:
        return materialize(self.texts_cleaned.accepted, "product-text")

    @cached_property
    def user_products(self) -> DataFrame:
        return materialize(prepare.user_products(self.lines, self.orders), "user-products")

    @cached_property
    def requests(self) -> DataFrame:
        return clean.valid_requests(self.raw.requests)

    @cached_property
    def first_cart(self) -> DataFrame:
        return prepare.first_cart_position(self.lines)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else scratch_path(spark, name)


def _write_cleaned(spark, cleaned: clean.Cleaned, out_dir, name) -> DataFrame:
    """Write accepted and quarantined rows in one pass, as ``status=clean`` and
    ``status=quarantine`` partitions of one table; return the clean rows.

    Both halves come from the same judged rows, so writing them together lets
    Spark run the cleaning plan (and its shuffles) once.
    """
    path = _out(spark, out_dir, name)
    both = (cleaned.accepted.withColumn("status", F.lit("clean"))
            .unionByName(cleaned.quarantine.withColumn("status", F.lit("quarantine")), allowMissingColumns=True))
    write_table(both, path, partition_by=["status"])
    # Read from the root with the known schema: without accepted rows there is no clean partition.
    return (spark.read.schema(both.schema).parquet(path).where(F.col("status") == "clean")
            .select(*cleaned.accepted.columns))


# ---------------------------------------------------------------- loading


def load_basket_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean orders table (validated, repeats merged); rejects go to a quarantine."""
    return _write_cleaned(spark, Inputs(spark, data_dir).orders_cleaned, out_dir, "orders")


def load_order_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean basket lines: one per (order, product); lines pointing nowhere quarantined."""
    return _write_cleaned(spark, Inputs(spark, data_dir).lines_cleaned, out_dir, "order_products")


def load_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The product dimension with aisle and department names; dangling ids reported."""
    return _write_cleaned(spark, Inputs(spark, data_dir).products_cleaned, out_dir, "products")


def load_product_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean product texts: trimmed, non-empty, known products, exact repeats once."""
    return _write_cleaned(spark, Inputs(spark, data_dir).texts_cleaned, out_dir, "product_text")


def validate_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each request's mode, or the reason for which it is written to the quarantine table."""
    inp = Inputs(spark, data_dir)
    quarantine_requests(inp, out_dir)
    return clean.validate_requests(inp.raw.requests).select(
        "request_id", "mode", "valid", "reason")


# ---------------------------------------------------------------- training inputs


def build_user_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weighted basket lines with their buyer: the factor model's training table."""
    inp = Inputs(spark, data_dir)
    path = _out(spark, out_dir, "user_products")
    write_table(prepare.user_products(inp.lines, inp.orders), path)
    return spark.read.parquet(path)


def first_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's cart position in its lowest-id order."""
    return Inputs(spark, data_dir).first_cart


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-number feature vector of every clean order."""
    return prepare.order_features(Inputs(spark, data_dir).orders)


def _svd(inp: Inputs):
    feats = prepare.order_features(inp.orders)
    return feats, truncated_svd(feats, "features", 4, rank=3, rcond=1e-9)


def order_feature_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-3 SVD of the uncentred order feature matrix: singular values and V."""
    _, (values, v) = _svd(Inputs(spark, data_dir))
    return svd_table(spark, values, v)


def denoised_features(inp: Inputs) -> DataFrame:
    feats, (_, v) = _svd(inp)
    return feats.select("order_id", reconstruct("features", v).alias("features"))


def order_features_denoised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's features projected onto the top three singular directions."""
    return denoised_features(Inputs(spark, data_dir))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: baskets, distinct users and reorders over the clean lines."""
    return prepare.product_popularity(Inputs(spark, data_dir).bought_once)


def product_popularity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: exact baskets and reorders, sketched distinct users."""
    return prepare.product_popularity(Inputs(spark, data_dir).bought_once, approximate=True)


def user_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten most often bought products with the vote percentage."""
    inp = Inputs(spark, data_dir)
    return prepare.user_frequent_products(inp.bought_once, inp.orders, n=10)


def order_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: gap-free order numbering and at most one held-out last order."""
    return prepare.order_sequence_audit(Inputs(spark, data_dir).orders)


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket lines whose reordered flag disagrees with the user's history."""
    inp = Inputs(spark, data_dir)
    return prepare.reorder_flag_audit(inp.lines, inp.orders)


def catalog_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, aisle and department of each product as one text."""
    return prepare.catalog_product_text(Inputs(spark, data_dir).product_dim)


def purchase_graph_vertices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Departments, aisles, products, users and orders as collection/key vertices."""
    inp = Inputs(spark, data_dir)
    path = _out(spark, out_dir, "vertices")
    write_table(prepare.graph_vertices(inp.raw.departments, inp.raw.aisles, inp.product_dim,
                                       inp.raw.users, inp.orders), path)
    return spark.read.parquet(path)


def purchase_graph_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each clean basket line as an order -> product edge."""
    path = _out(spark, out_dir, "edges")
    write_table(prepare.graph_edges(Inputs(spark, data_dir).lines), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- text model


def product_tfidf_table(inp: Inputs, num_buckets: int | None = HASH_BUCKETS) -> DataFrame:
    counts = term_counts(inp.texts, "product_id", num_buckets=num_buckets)
    n_docs = inp.texts.select("product_id").distinct().count()
    return tfidf(counts, n_docs)


def product_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed 20-bucket TF-IDF vectors of the described products."""
    w = product_tfidf_table(Inputs(spark, data_dir))
    return w.select(F.col("id").alias("product_id"), F.col("term").alias("bucket"), "tf", "weight")


def _index(vectors: DataFrame, id_name: str, **kw) -> DataFrame:
    return neighbor_index(vectors, NEIGHBORS_K, **kw).withColumnRenamed("id", id_name)


def _save_index(spark, index: DataFrame, out_dir, name) -> DataFrame:
    path = _out(spark, out_dir, name)
    write_table(index, path)
    return spark.read.parquet(path)


def hashed_product_index(inp: Inputs) -> DataFrame:
    vecs = sparse_vectors(product_tfidf_table(inp, HASH_BUCKETS), None)
    return neighbor_index(vecs, NEIGHBORS_K, dense_dims=HASH_BUCKETS)


def term_vectors(weights: DataFrame, n_docs: int) -> DataFrame:
    return sparse_vectors(weights, dense_term_index(weights, n_docs))


def product_neighbors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten most similar products by hashed TF-IDF cosine; the index is saved."""
    idx = hashed_product_index(Inputs(spark, data_dir)).withColumnRenamed("id", "product_id")
    return _save_index(spark, idx, out_dir, "product_neighbors")


def product_neighbors_by_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar products by whole-token TF-IDF cosine."""
    inp = Inputs(spark, data_dir)
    n_docs = inp.texts.select("product_id").distinct().count()
    weights = materialize(tfidf(term_counts(inp.texts, "product_id"), n_docs), "product-term-weights")
    return _index(term_vectors(weights, n_docs), "product_id", dense_dims=1024)


# ---------------------------------------------------------------- order index


def raw_order_index(inp: Inputs, only: DataFrame | None = None, k: int = NEIGHBORS_K) -> DataFrame:
    feats = prepare.order_features(inp.orders)
    return neighbor_index(feats.select(F.col("order_id").alias("id"), F.col("features").alias("vec")), k,
                          only=only)


def denoised_order_index(inp: Inputs, only: DataFrame | None = None, k: int = NEIGHBORS_K) -> DataFrame:
    feats = denoised_features(inp)
    return neighbor_index(feats.select(F.col("order_id").alias("id"), F.col("features").alias("vec")), k,
                          only=only)


def seed_neighbors(inp: Inputs, raw: bool = False) -> DataFrame:
    """The order neighbours stage 1 reads: ranks 1..fanout of the requests' seed orders only.

    Seeds are compared with every order, so their lists equal those of the full
    index; orders that no request uses are never ranked.
    """
    seeds = materialize(cascade.seed_orders(inp.requests, inp.orders), "seeds")
    only = seeds.select(F.col("order_id").alias("id"))
    build = raw_order_index if raw else denoised_order_index
    return build(inp, only=only, k=cascade.ORDER_FANOUT)


def order_neighbors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten most similar orders by cosine of SVD-denoised features; the index is saved."""
    idx = denoised_order_index(Inputs(spark, data_dir)).withColumnRenamed("id", "order_id")
    return _save_index(spark, idx, out_dir, "order_neighbors")


def order_neighbors_raw(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten most similar orders by cosine of raw features; the index is saved."""
    idx = raw_order_index(Inputs(spark, data_dir)).withColumnRenamed("id", "order_id")
    return _save_index(spark, idx, out_dir, "order_neighbors_raw")


# ---------------------------------------------------------------- shared documents and vectors


def document_weights(spark: SparkSession, data_dir: str):
    docs = Tables(spark, data_dir).documents.dropDuplicates()
    n_docs = docs.select("doc_id").distinct().count()
    return tfidf(term_counts(docs, "doc_id"), n_docs), n_docs


def document_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-token TF-IDF of the shared documents table."""
    w, _ = document_weights(spark, data_dir)
    return w.select(F.col("id").alias("doc_id"), "term", "tf", "weight")


def document_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar documents by whole-token TF-IDF cosine."""
    w, n_docs = document_weights(spark, data_dir)
    w = materialize(w, "document-term-weights")
    vecs = materialize(term_vectors(w, n_docs), "document-vectors")
    return _index(vecs, "doc_id", dense_dims=1024)


def embedding_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable embeddings: complete, finite, nonzero and of the table's most common length."""
    emb = Tables(spark, data_dir).embeddings
    ok = (emb.where(F.col("embedding").isNotNull())
          .where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)))
          .where(F.exists("embedding", lambda x: x != 0))
          .withColumn("_len", F.size("embedding")))
    mode = (emb.where(F.col("embedding").isNotNull()).groupBy(F.size("embedding").alias("_len")).count()
            .orderBy(F.desc("count"), F.desc("_len")).limit(1).select("_len"))
    return ok.join(F.broadcast(mode), "_len").select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vec"))


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar embeddings by cosine."""
    return _index(embedding_vectors(spark, data_dir), "vec_id")


# ---------------------------------------------------------------- approximate indexes


def _approx(units: DataFrame, id_name: str) -> DataFrame:
    return approx_neighbor_index(units, NEIGHBORS_K).select(
        F.col("key").alias(id_name), "rank", F.col("nkey").alias("neighbor_id"), "similarity")


def approx_order_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten nearest orders by denoised-feature cosine (sorted signatures)."""
    feats = denoised_features(Inputs(spark, data_dir))
    # Many orders have equal features, so only the different ones are searched.
    return _index(feats.select(F.col("order_id").alias("id"), F.col("features").alias("vec")), "order_id",
                  search=lambda units: approx_neighbor_index(units, NEIGHBORS_K))


def approx_embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten nearest embeddings by cosine (sorted signatures)."""
    units = unit_vectors(embedding_vectors(spark, data_dir))
    return _approx(materialize(units.withColumnRenamed("id", "key"), "embedding-units"), "vec_id")


def approx_product_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten nearest products by whole-token TF-IDF cosine (sorted signatures)."""
    inp = Inputs(spark, data_dir)
    n_docs = inp.texts.select("product_id").distinct().count()
    weights = tfidf(term_counts(inp.texts, "product_id"), n_docs)
    vecs = (weights.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("e"))
            .select("id", F.array().cast("array<int>").alias("didx"), F.array().cast("array<double>").alias("dval"),
                    F.col("e.term").alias("terms"), F.col("e.weight").alias("tval")))
    units = unit_vectors(vecs).select(F.col("id").alias("key"), "terms", "tval")
    return _approx(materialize(units, "product-units"), "product_id")


# ---------------------------------------------------------------- factors


def fixed_factors(inp: Inputs) -> DataFrame:
    return fx.formula_factors(inp.user_products)


def top_products_per_order_fixed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products per order by dot product of the formula stand-in factors."""
    factors = materialize(fixed_factors(Inputs(spark, data_dir)), "fixed-factors")
    out = fx.top_products(factors, NEIGHBORS_K)
    return out.withColumn("score", F.col("score").cast("bigint"))


def approx_top_products_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top ten products per order by stand-in factor dot product.

    Factors that the signature search leaves with fewer than ten products (or
    fewer than the catalogue, if smaller) are completed by the exact kernel, so
    every order lists the full count.
    """
    k = NEIGHBORS_K

    def search(orders: DataFrame, products: DataFrame) -> DataFrame:
        approx = materialize(approx_top_dot(orders, products, k), "approx-top-products")
        n_products = products.count()
        enough = approx.groupBy("key").count().where(F.col("count") >= min(k, n_products)).select("key")
        short = orders.join(enough, "key", "left_anti")
        rest = pairwise_top_k(short, products.withColumn("tie", F.col("key")), k, metric="dot", right_rows=n_products)
        return approx.join(enough, "key").select("key", "nkey", "score").unionByName(rest.select("key", "nkey", "score"))

    factors = materialize(fixed_factors(Inputs(spark, data_dir)), "fixed-factors")
    out = fx.top_dot(fx.nonzero_order_factors(factors), fx.product_vectors(factors), k, search)
    return out.select(F.col("key").alias("order_id"), "rank", F.col("nkey").alias("product_id"),
                      F.col("score").cast("bigint").alias("score"))


def trained_factors(inp: Inputs, out_dir: str | None = None) -> DataFrame:
    factors = fx.fit_als(inp.user_products.select("order_id", "product_id", "weight"))
    path = _out(inp.spark, out_dir, "als_factors")
    write_table(factors, path)
    return inp.spark.read.parquet(path)


def fit_als(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Implicit ALS (order as user, product as item); the factors are saved."""
    return trained_factors(Inputs(spark, data_dir), out_dir)


def top_products_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products per order by trained factor dot product."""
    inp = Inputs(spark, data_dir)
    return fx.top_products(trained_factors(inp), NEIGHBORS_K)


# ---------------------------------------------------------------- recommender


class Models:
    """The fitted pieces the cascade reads."""

    def __init__(self, order_index: DataFrame, product_index: DataFrame, factors: DataFrame,
                 first_cart: DataFrame):
        self.order_index = order_index
        self.product_index = product_index
        self.factors = factors
        self.first_cart = first_cart


def build_models(inp: Inputs, factors: DataFrame | None = None, raw_orders: bool = False,
                 out_dir: str | None = None) -> Models:
    spark = inp.spark
    oidx = raw_order_index(inp) if raw_orders else denoised_order_index(inp)
    oidx = _save_index(spark, oidx, out_dir, "order_index")
    pidx = _save_index(spark, hashed_product_index(inp), out_dir, "product_index")
    fc = _save_index(spark, inp.first_cart, out_dir, "first_cart")
    if factors is None:
        factors = trained_factors(inp, out_dir)
    return Models(oidx, pidx, factors, fc)


def load_models(spark: SparkSession, path: str) -> Models:
    """Reload the models that ``fit_models`` (or ``build_models`` with ``out_dir``) saved."""
    return Models(order_index=spark.read.parquet(f"{path}/order_index"),
                  product_index=spark.read.parquet(f"{path}/product_index"),
                  factors=spark.read.parquet(f"{path}/als_factors"),
                  first_cart=spark.read.parquet(f"{path}/first_cart"))


def recommend_with_saved_models(spark: SparkSession, data_dir: str, models_dir: str) -> DataFrame:
    """The cascade for the folder's requests, against models saved by an earlier run."""
    inp = Inputs(spark, data_dir)
    return run_cascade(inp, load_models(spark, models_dir))["final"]


@dataclass
class Batch:
    """What the cascade reads besides the models: valid requests and the clean tables."""

    requests: DataFrame
    orders: DataFrame
    product_dim: DataFrame


def stage_one(inp: Inputs | Batch, models: Models, settings: cascade.Settings = cascade.Settings()) -> DataFrame:
    return cascade.similar_orders(inp.requests, inp.orders, models.order_index, settings.similar_orders,
                                  settings.max_seeds, settings.order_fanout)


def stage_two(inp: Inputs | Batch, models: Models, stage1: DataFrame,
              settings: cascade.Settings = cascade.Settings()) -> DataFrame:
    """Products voted by the similar orders; each order ranks only as many as its own requests want."""
    wanted = stage1.join(inp.requests.select("request_id", F.col("total").alias("want")), "request_id")
    most = inp.requests.agg(F.max("total")).first()[0] or 1
    top = fx.top_products(models.factors, int(most), orders=wanted.select("order_id", "want"))
    return cascade.basket_candidates(stage1, inp.requests, top, models.first_cart, settings.pool_factor,
                                     settings.candidate_factor)


def stage_three(inp: Inputs | Batch, models: Models, stage2: DataFrame,
                settings: cascade.Settings = cascade.Settings()) -> DataFrame:
    final = cascade.content_rerank(stage2, models.product_index, settings.product_fanout)
    named = cascade.with_product_names(final, inp.product_dim)
    return cascade.display_order(named).select(
        "request_id", "rank", "product_id", "votes", "rec_percent", "display_order", "product_name",
        "department", "aisle")


def run_cascade(inp: Inputs | Batch, models: Models,
                settings: cascade.Settings = cascade.Settings()) -> dict[str, DataFrame]:
    s1 = materialize(stage_one(inp, models, settings), "stage1")
    s2 = materialize(stage_two(inp, models, s1, settings), "stage2")
    s3 = stage_three(inp, models, s2, settings)
    return {"similar_orders": s1, "basket_candidates": s2, "final": s3}


def recommend_requests(requests: DataFrame, orders: DataFrame, product_dim: DataFrame, models: Models, path: str,
                       settings: cascade.Settings = cascade.Settings()) -> DataFrame:
    """Answer a caller's own requests with models fitted earlier, and write the lists to ``path``.

    ``requests`` has (request_id, total, user_id, order_dow, order_hour_of_day); invalid ones
    get no rows. ``orders`` and ``product_dim`` are clean tables. A request's rows do not
    depend on the requests beside it.
    """
    batch = Batch(materialize(clean.valid_requests(requests), "requests"), orders, product_dim)
    write_table(run_cascade(batch, models, settings)["final"], path)
    return requests.sparkSession.read.parquet(path)


def open_order_requests(orders: DataFrame, total: int = 25) -> DataFrame:
    """One request per open order: its user, and its weekday and hour if both are known."""
    timed = F.col("order_dow").isNotNull() & F.col("order_hour_of_day").isNotNull()
    return orders.where(F.col("eval_set") == "test").select(
        F.col("order_id").alias("request_id"), F.lit(total).alias("total"), "user_id",
        F.when(timed, F.col("order_dow")).alias("order_dow"),
        F.when(timed, F.col("order_hour_of_day")).alias("order_hour_of_day"))


def recommend_open_orders(spark: SparkSession, data_dir: str, models_dir: str | None = None, out_dir: str | None = None,
                          total: int = 25, settings: cascade.Settings = cascade.Settings()) -> DataFrame:
    """Recommend products for every order whose lines are not known yet, from saved models.

    ``models_dir`` is a folder that ``build_models`` or ``fit_models`` wrote. Without one, the
    indexes and the formula stand-in factors are saved first, then loaded like any other.
    """
    inp = Inputs(spark, data_dir)
    if models_dir is None:
        models_dir = scratch_path(spark, "models")
        write_table(fixed_factors(inp), f"{models_dir}/als_factors")
        build_models(inp, factors=spark.read.parquet(f"{models_dir}/als_factors"), out_dir=models_dir)
    final = recommend_requests(open_order_requests(inp.orders, total), inp.orders, inp.product_dim,
                               load_models(spark, models_dir), _out(spark, out_dir, "open_order_products"), settings)
    return final.withColumnRenamed("request_id", "order_id")


def similar_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 on the denoised order index: up to 25 voted orders per request."""
    inp = Inputs(spark, data_dir)
    return cascade.similar_orders(inp.requests, inp.orders, seed_neighbors(inp))


def similar_orders_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 on the raw order index: no model fit needed."""
    inp = Inputs(spark, data_dir)
    return cascade.similar_orders(inp.requests, inp.orders, seed_neighbors(inp, raw=True))


def matching_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order matching each valid request by user or by weekday and hour."""
    inp = Inputs(spark, data_dir)
    return cascade.matching_orders(inp.requests, inp.orders)


def _fixed_models(inp: Inputs) -> Models:
    """Stand-in factors, and the order neighbours of this run's seed orders only."""
    return Models(order_index=materialize(seed_neighbors(inp), "seed-neighbors"),
                  product_index=materialize(hashed_product_index(inp), "product-index"),
                  factors=materialize(fixed_factors(inp), "fixed-factors"),
                  first_cart=materialize(inp.first_cart, "first-cart"))


def basket_candidates_fixed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2 with the formula stand-in factors: up to 4·total products per request."""
    inp = Inputs(spark, data_dir)
    models = _fixed_models(inp)
    s1 = materialize(stage_one(inp, models), "stage1")
    s2 = stage_two(inp, models, s1)
    return cascade.with_product_names(s2, inp.product_dim).select(
        "request_id", "rank", "product_id", "votes", "rec_percent", "product_name", "department", "aisle")


def quarantine_requests(inp: Inputs, out_dir: str | None = None) -> str:
    """Write the invalid requests with their reason; returns the path written."""
    path = _out(inp.spark, out_dir, "request_quarantine")
    invalid = clean.validate_requests(inp.raw.requests).where(~F.col("valid"))
    write_table(invalid.select("request_id", "total", "user_id", "order_dow", "order_hour_of_day", "reason"), path)
    return path


def recommend_fixed_factors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole cascade with the formula stand-in factors; invalid requests are listed
    with their reason in a quarantine table."""
    inp = Inputs(spark, data_dir)
    quarantine_requests(inp, out_dir)
    return run_cascade(inp, _fixed_models(inp))["final"]


def recommend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole cascade with the trained factor model.

    Order neighbours are ranked only for this run's seed orders; ``fit_models``
    and ``train_and_recommend`` build and save the full index for reuse. Invalid
    requests are listed with their reason in a quarantine table.
    """
    inp = Inputs(spark, data_dir)
    quarantine_requests(inp, out_dir)
    models = Models(order_index=materialize(seed_neighbors(inp), "seed-neighbors"),
                    product_index=materialize(hashed_product_index(inp), "product-index"),
                    factors=trained_factors(inp),
                    first_cart=materialize(inp.first_cart, "first-cart"))
    return run_cascade(inp, models)["final"]


def purchase_history_of(inp: Inputs) -> DataFrame:
    req = inp.requests.where(F.col("user_id").isNotNull()).select("request_id", "user_id")
    lines = req.join(inp.user_products.select("user_id", "order_id", "product_id"), "user_id")
    return cascade.with_product_names(lines, inp.product_dim).select(
        "request_id", "order_id", "product_id", "product_name", "department", "aisle")


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past product line of each request's user, with names."""
    return purchase_history_of(Inputs(spark, data_dir))


def rec_edges(final: DataFrame, requests: DataFrame) -> DataFrame:
    """One product -> user edge per final recommendation of a request that names a user."""
    req = requests.where(F.col("user_id").isNotNull()).select(
        "request_id", "user_id", "order_dow", "order_hour_of_day")
    return final.join(req, "request_id").select(
        "request_id",
        F.concat(F.lit("products/"), F.col("product_id").cast("string")).alias("src"),
        F.concat(F.lit("users/"), F.col("user_id").cast("string")).alias("dst"),
        F.concat(F.col("rec_percent").cast("string"), F.lit("%")).alias("freq"),
        "order_dow", "order_hour_of_day")


def rec_products(final: DataFrame, product_dim: DataFrame) -> DataFrame:
    ids = final.select("product_id").distinct()
    return product_dim.join(ids, "product_id", "left_semi").select(
        "product_id", "product_name", "aisle_id", "department_id")


def export_rec_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue rows of every recommended product (stand-in factors)."""
    inp = Inputs(spark, data_dir)
    final = run_cascade(inp, _fixed_models(inp))["final"]
    path = _out(spark, out_dir, "rec_products")
    write_table(rec_products(final, inp.product_dim), path)
    return spark.read.parquet(path)


def report_tables(inp: Inputs, models: Models) -> dict[str, DataFrame]:
    out = run_cascade(inp, models)
    s2 = cascade.with_product_names(out["basket_candidates"], inp.product_dim)
    return {
        "history": purchase_history_of(inp),
        "similar_orders": out["similar_orders"],
        "basket_candidates": s2.select("request_id", "rank", "product_id", "votes", "rec_percent",
                                       "product_name", "department", "aisle"),
        "final": out["final"],
    }


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four report lists of every request, stacked with a ``section`` column."""
    inp = Inputs(spark, data_dir)
    return stack_report(report_tables(inp, build_models(inp)))


def stack_report(tables: dict[str, DataFrame]) -> DataFrame:
    cols = {
        "history": ["request_id", F.lit(None).cast("int").alias("rank"), F.col("order_id").alias("item_id"),
                    "product_id", F.lit(None).cast("bigint").alias("votes"),
                    F.lit(None).cast("int").alias("rec_percent"), "product_name", "department", "aisle"],
        "similar_orders": ["request_id", "rank", F.col("order_id").alias("item_id"),
                           F.lit(None).cast("bigint").alias("product_id"), "votes", "rec_percent",
                           F.lit(None).cast("string").alias("product_name"),
                           F.lit(None).cast("string").alias("department"),
                           F.lit(None).cast("string").alias("aisle")],
        "basket_candidates": ["request_id", "rank", F.col("product_id").alias("item_id"), "product_id",
                              "votes", "rec_percent", "product_name", "department", "aisle"],
        "final": ["request_id", F.col("display_order").alias("rank"), F.col("product_id").alias("item_id"),
                  "product_id", "votes", "rec_percent", "product_name", "department", "aisle"],
    }
    out = None
    for section, select in cols.items():
        part = tables[section].select(F.lit(section).alias("section"), *select)
        out = part if out is None else out.unionByName(part)
    return out


def fit_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and save both indexes, the factor model and first cart positions.

    Returns a summary: one row per saved model with its path and row count.
    """
    inp = Inputs(spark, data_dir)
    base = out_dir or scratch_path(spark, "models")
    models = build_models(inp, out_dir=base)
    rows = [("order_index", f"{base}/order_index"), ("product_index", f"{base}/product_index"),
            ("first_cart", f"{base}/first_cart"), ("als_factors", f"{base}/als_factors")]
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("model"), F.lit(p).alias("path"), "rows") for name, p in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    del models
    return out


def train_and_recommend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load, train and save, recommend for every request, write report and edges.

    Returns the final recommendation lists.
    """
    inp = Inputs(spark, data_dir)
    base = out_dir or scratch_path(spark, "run")
    quarantine_requests(inp, base)
    models = build_models(inp, out_dir=base)
    tables = report_tables(inp, models)
    write_table(stack_report(tables), f"{base}/report")
    write_table(rec_edges(tables["final"], inp.requests), f"{base}/rec_edges")
    write_table(rec_products(tables["final"], inp.product_dim), f"{base}/rec_products")
    return spark.read.parquet(f"{base}/report").where(F.col("section") == "final")



# ---------------------------------------------------------------- evaluation


def holdout_split(inp: Inputs) -> tuple[Inputs, DataFrame]:
    """Training inputs restricted to prior orders, and the held-out train orders.

    Every model fitted from the returned inputs sees only prior orders and their
    lines, so the held-out baskets never leak into training.
    """
    held = inp.orders.where(F.col("eval_set") == "train")
    train = Inputs(inp.spark, inp.raw.data_dir)
    train.__dict__["orders"] = materialize(inp.orders.where(F.col("eval_set") == "prior"), "prior-orders")
    train.__dict__["product_dim"] = inp.product_dim
    train.__dict__["texts"] = inp.texts
    return train, held


def holdout_requests(held: DataFrame, total: int) -> DataFrame:
    """A request for ``total`` products for every user with a held-out order, numbered by user."""
    return held.select(
        F.col("user_id").alias("request_id"), F.lit(total).alias("total"), "user_id",
        F.lit(None).cast("double").alias("order_dow"), F.lit(None).cast("double").alias("order_hour_of_day"),
        F.lit("user").alias("mode")).distinct()


def holdout_scores(final: DataFrame, held: DataFrame, lines: DataFrame) -> DataFrame:
    """Per held-out order: recommended, relevant and hit counts with precision and recall."""
    truth = lines.join(held.select("order_id", "user_id"), "order_id").select("user_id", "order_id", "product_id")
    recs = final.select(F.col("request_id").alias("user_id"), "product_id").distinct()
    n_rec = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("recommended"))
    n_rel = truth.groupBy("user_id", "order_id").agg(F.count(F.lit(1)).alias("relevant"))
    n_hit = (truth.join(recs, ["user_id", "product_id"]).groupBy("user_id", "order_id")
             .agg(F.count(F.lit(1)).alias("hits")))
    return (n_rel.join(n_rec, "user_id", "left").join(n_hit, ["user_id", "order_id"], "left")
            .fillna(0, ["recommended", "hits"])
            .select("user_id", F.col("order_id").alias("held_out_order_id"), "recommended", "relevant", "hits",
                    F.when(F.col("recommended") > 0, F.col("hits") / F.col("recommended")).otherwise(0.0)
                    .alias("precision"),
                    (F.col("hits") / F.col("relevant")).alias("recall")))


def recommendation_holdout_eval(spark: SparkSession, data_dir: str, total: int = 25) -> DataFrame:
    """Recommend ``total`` products to every user with a held-out order, using models trained
    on prior orders only, and score them against that order's basket."""
    inp = Inputs(spark, data_dir)
    train, held = holdout_split(inp)
    train.__dict__["requests"] = holdout_requests(held, total)
    final = run_cascade(train, build_models(train))["final"]
    return holdout_scores(final, held, inp.lines)
