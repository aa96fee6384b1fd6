"""Runnable jobs over a folder of corpus tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.bpe_transducer import encode_documents
from basketry.llm.byte_shards import shard_by_bytes
from basketry.llm.decontaminate import find_leaks
from basketry.llm.html_blocks import extract_text
from basketry.llm.html_blocks import train as train_labeller
from basketry.llm.id_planes import read_token_planes, write_token_planes
from basketry.llm.integer_kmeans import cluster_vectors
from basketry.llm.language_model import score_difference
from basketry.llm.license_scan import find_licenses
from basketry.llm.line_dedup import drop_repeated_lines
from basketry.llm.ngram_jaccard import jaccard_groups
from basketry.llm.pivot_search import top_k_by_inner_product
from basketry.llm.toxicity import fit_toxicity, score_toxicity
from basketry.llm.whitening import whiten
from basketry.session import scratch_path, table_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into eight contiguous shards of near-equal byte size."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return (shard_by_bytes(docs, shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest integer inner product.

    Components become floor(64 x); a vector that is null or holds a null or non-finite
    component takes no part. Components beyond 2^27 steps are held at that value, so that
    every score fits a long.
    """
    usable = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    steps = "transform(embedding, x -> cast(greatest(-134217728, least(134217728, floor(64 * cast(x as double)))) as int))"
    vectors = (spark.read.parquet(table_path(data_dir, "embeddings")).where(usable)
               .select(F.col("vec_id").alias("id"), (F.col("vec_id") % 20 == 0).alias("wanted"),
                       F.expr(steps).alias("vector")))
    return top_k_by_inner_product(vectors, k=20)


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def token_plane_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids as plane files and read every document back from them."""
    target = out_dir or scratch_path(spark, "token-planes")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    write_token_planes(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), target, end_id=2)
    return read_token_planes(spark, target)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85% of their four-word shingles."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return jaccard_groups(docs, width=4, similarity=(85, 100))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out of training."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    return score_toxicity(docs, fit_toxicity(docs, labels)).withColumn("held_out", held_out)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_leaks(spark.read.parquet(table_path(data_dir, "documents")),
                      spark.read.parquet(table_path(data_dir, "benchmark")))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(table_path(data_dir, "pages")), train_labeller())


def quality_by_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better a model of the documents labelled good predicts each document."""
    good = spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1").select("doc_id")
    return score_difference(spark.read.parquet(table_path(data_dir, "documents")), good)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice found in the documents."""
    return find_licenses(spark.read.parquet(table_path(data_dir, "documents")))


def usable_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings that are not null and hold no null or non-finite component."""
    usable = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return spark.read.parquet(table_path(data_dir, "embeddings")).where(usable)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings, in steps of 1/64, on their 16 strongest whitened components.

    `deviation` is null where it does not fit 64 bits.
    """
    steps = "transform(embedding, x -> floor(64 * cast(x as double)) + 1000000)"
    vectors = usable_embeddings(spark, data_dir).select(F.col("vec_id").alias("id"), F.expr(steps).alias("vector"))
    return (whiten(vectors, components=16).withColumnRenamed("id", "vec_id")
            .withColumn("deviation", F.expr("try_cast(deviation as long)")))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings of 64 components, in steps of 1/256, in 40 clusters after five rounds of k-means."""
    steps = "transform(embedding, x -> floor(256 * cast(x as double)))"
    vectors = (usable_embeddings(spark, data_dir).where("size(embedding) = 64")
               .select(F.col("vec_id").alias("id"), F.expr(steps).alias("vector")))
    return cluster_vectors(vectors, clusters=40, rounds=5, seed="2").withColumnRenamed("id", "vec_id")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after lines of 40 characters or more found in five documents are dropped."""
    docs = drop_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")), min_chars=40, min_docs=5)
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
