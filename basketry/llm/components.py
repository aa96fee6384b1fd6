"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every linked id, from links with columns a and b.

    Alternates two rewrites until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. Both are a grouped minimum, which
    combines before the shuffle, and a join back, which Spark splits for a busy node.
    Self-links and repeated links are allowed. Returns id and component.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(edges.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a"))
                                                        .otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
                            .distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
