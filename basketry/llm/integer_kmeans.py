"""Clustering of integer vectors around centroids, in exact integer arithmetic.

The centroids are a literal in the plan: every row computes its squared distances to all of
them with array functions and takes the least (distance, number) pair. A round returns one
row of column sums per cluster to the driver, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.tables import materialize


def nearest_centroid(vector: str, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid by squared Euclidean distance; ties to the smaller number."""
    # One SQL text: thousands of single literals would take seconds to build.
    literal = F.expr("array({})".format(", ".join("array({})".format(", ".join(f"{v}L" for v in c)) for c in centroids)))

    def distance(centroid: Column) -> Column:
        squares = F.zip_with(vector, centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.transform(literal, lambda centroid, number: F.struct(
        distance(centroid).alias("distance"), number.alias("cluster"))))


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: str) -> DataFrame:
    """Group equally long integer vectors, given as (id long, vector array<long>), by k-means.

    The first centroids are the vectors whose SHA-256 of "seed:id" is smallest. Each round
    assigns every vector and moves each centroid to the mean of its vectors, rounded down; a
    centroid without vectors stays. Then all vectors are assigned once more.

    Returns id, cluster, distance (squared), cluster_inertia and inertia (distances summed over
    the cluster and over all) and centroid_sha256, the digest of the centroid's comma-separated
    components. Rows may repeat ids or vectors; each is returned. With fewer rows than
    `clusters` every row starts a cluster; an empty table gives an empty result. Sums and
    distances beyond 64 bits stop the job with an overflow error (under Spark's ANSI mode, the
    default) rather than give a wrong cluster. Other columns are ignored.
    """
    points = materialize(vectors.select("id", "vector"), "integer-vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = [row.vector for row in points.orderBy(hashed, "vector").limit(clusters).collect()]
    if not centroids:
        return points.select("id", *[F.lit(0).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))])
    dims = range(len(centroids[0]))
    for _ in range(rounds):
        sums = (points.select("vector", nearest_centroid("vector", centroids)["cluster"].alias("cluster"))
                .groupBy("cluster").agg(F.count("*").alias("size"), *[F.sum(F.col("vector")[i]).alias(f"sum_{i}") for i in dims]))
        for row in sums.collect():
            centroids[row.cluster] = [row[f"sum_{i}"] // row["size"] for i in dims]

    assigned = materialize(points.select("id", nearest_centroid("vector", centroids).alias("nearest"))
                           .select("id", "nearest.cluster", "nearest.distance"), "nearest-centroids")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = points.sparkSession.createDataFrame(
        [(number, value, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
         for number, value in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return assigned.join(F.broadcast(about), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
