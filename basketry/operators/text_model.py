"""TF-IDF over tokenised text, as hashed buckets or as whole tokens.

weight = tf * ln((D + 1) / (df + 1)), where D is the number of documents and
df the number of documents using the term (after hashing, for buckets). A term
used by every document weighs 0 but keeps its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.text import term_bucket, tokens


def term_counts(docs: DataFrame, id_col: str, text_col: str = "text",
                num_buckets: int | None = None) -> DataFrame:
    """(id, term, tf): token counts per document; all texts of one id count together.

    With ``num_buckets`` the term is the hashed bucket (int), else the token itself.
    """
    tok = docs.select(F.col(id_col).alias("id"), F.explode(tokens(F.col(text_col))).alias("token"))
    term = term_bucket(F.col("token"), num_buckets) if num_buckets else F.col("token")
    return tok.groupBy("id", term.alias("term")).agg(F.count(F.lit(1)).alias("tf"))


def tfidf(counts: DataFrame, num_docs: int) -> DataFrame:
    """(id, term, tf, df, weight) from term counts and the number of documents.

    Document frequencies are a grouped count joined back on the term, so a term
    found in almost every document is split across tasks by adaptive skew
    handling instead of landing in one window partition.
    """
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return counts.join(df, "term").withColumn(
        "weight", F.col("tf").cast("double")
        * F.log((F.lit(float(num_docs)) + 1.0) / (F.col("df").cast("double") + 1.0)))


def dense_term_index(weights: DataFrame, num_docs: int, max_dense: int = 1024,
                     min_share: float = 0.005) -> DataFrame:
    """Small integer indexes for the most widely used terms (term, didx).

    Terms used by at least ``min_share`` of the documents (at most ``max_dense``
    of them) are scored by matrix product; the long tail is scored by a join.
    Only the top terms are ranked, so the numbering touches at most
    ``max_dense`` rows.
    """
    floor = max(2, int(num_docs * min_share))
    top = (weights.select("term", "df").distinct().where(F.col("df") >= floor)
           .orderBy(F.desc("df"), F.asc("term")).limit(max_dense))
    return top.withColumn("didx", (F.row_number().over(
        Window.orderBy(F.desc("df"), F.asc("term"))) - 1).cast("int")).select("term", "didx")


def sparse_vectors(weights: DataFrame, dense_index: DataFrame | None) -> DataFrame:
    """Per document: (id, didx, dval, terms, tval), entries sorted for stable grouping."""
    if dense_index is None:
        return (weights.groupBy("id").agg(F.array_sort(F.collect_list(
            F.struct(F.col("term").cast("int").alias("i"), F.col("weight").alias("w")))).alias("e"))
            .select("id", F.col("e.i").alias("didx"), F.col("e.w").alias("dval")))
    tagged = weights.join(F.broadcast(dense_index), "term", "left")
    return (
        tagged.groupBy("id").agg(
            F.array_sort(F.collect_list(F.when(F.col("didx").isNotNull(), F.struct(
                F.col("didx").alias("i"), F.col("weight").alias("w"))))).alias("d"),
            F.array_sort(F.collect_list(F.when(F.col("didx").isNull(), F.struct(
                F.col("term").cast("string").alias("t"), F.col("weight").alias("w"))))).alias("r"))
        .select("id", F.col("d.i").alias("didx"), F.col("d.w").alias("dval"),
                F.col("r.t").alias("terms"), F.col("r.w").alias("tval"))
    )
