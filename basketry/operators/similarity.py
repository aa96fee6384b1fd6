"""Exact k-nearest-neighbour indexes by cosine similarity.

Rows with identical vectors are collapsed to one group first (keyed by the
group's smallest id), so the all-pairs work is quadratic in *distinct* vectors
only. Order features take few distinct values, so this is what keeps the order
index affordable as orders grow. For each group the ``k + 1`` best groups by
(rounded cosine desc, smallest member id asc) are enough to rank any member:
every member of a group outside that list is beaten by the smallest members of
``k + 1`` listed groups, at most one of which is the row itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.pairwise import ROUND_SCALE, _vector_columns, pairwise_top_k
from basketry.sources.tables import materialize


def _sum_squares(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def unit_vectors(df: DataFrame) -> DataFrame:
    """Scale each vector to unit length; rows with a zero or empty vector are dropped."""
    vcols = _vector_columns(df)
    if vcols == ["vec"]:
        norm2 = _sum_squares(F.col("vec"))
    else:
        norm2 = _sum_squares(F.col("dval"))
        if "tval" in vcols:
            norm2 = norm2 + _sum_squares(F.col("tval"))
    out = df.withColumn("_norm", F.sqrt(norm2)).where(F.col("_norm") > 0)
    for c in vcols:
        if c in ("vec", "dval", "tval"):
            out = out.withColumn(c, F.transform(c, lambda x: x.cast("double") / F.col("_norm")))
    return out.drop("_norm")


def neighbor_index(vectors: DataFrame, k: int = 10, dense_dims: int | None = None,
                   block_rows: int | None = None, right_block_rows: int | None = None,
                   only: DataFrame | None = None,
                   search: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Top-``k`` cosine neighbours of every row of (id, vector columns).

    Returns (id, rank, neighbor_id, similarity): ranked by cosine rounded to 9
    decimals descending, then neighbor_id; only positive rounded cosines; never
    the row itself; rows with a zero vector have no neighbours and are nobody's
    neighbour. Identical vectors have similarity exactly 1.

    ``only`` (a frame with an ``id`` column) limits the rows whose neighbours are
    computed; they are still compared with every row, so their lists are the
    same as in the full index, at a fraction of the cost.

    ``search`` replaces the exact comparison of the different vectors: from unit vectors
    (key, vector columns) it finds near ones as (key, nkey, similarity), never the row itself.
    """
    vcols = _vector_columns(vectors)
    rows = vectors.select("id", *vcols).withColumn("vh", F.xxhash64(*vcols))
    groups = materialize(rows.groupBy("vh", *vcols).agg(F.min("id").alias("gid")), "vector-groups")
    # Join on the 64-bit vector hash; full equality of the vectors is the residual
    # condition, so rows are never sorted by their (possibly long) arrays.
    g = groups.select(F.col("vh").alias("g_vh"), *[F.col(c).alias(f"g_{c}") for c in vcols], "gid")
    cond = [rows.vh == g.g_vh] + [rows[c] == g[f"g_{c}"] for c in vcols]
    members = rows.join(g, cond).select("id", "gid")
    grp = materialize(unit_vectors(groups).select(F.col("gid").alias("key"), *vcols), "unit-groups")
    n_groups = grp.count()
    left, n_left, asked = grp, n_groups, members
    if only is not None:
        asked = materialize(members.join(only.select("id").distinct(), "id", "left_semi"), "asked-rows")
        left = grp.join(asked.select(F.col("gid").alias("key")).distinct(), "key", "left_semi")
        n_left = None
    if search:
        own = left.select("key", F.col("key").alias("nkey"), F.lit(1.0).alias("similarity"))
        best = (search(grp).select("key", "nkey", "similarity").unionByName(own).withColumnRenamed("similarity", "score")
                .withColumn("skey", F.floor(F.col("score") * ROUND_SCALE + 0.5)).where("skey > 0"))
    else:
        best = pairwise_top_k(left, grp.withColumn("tie", F.col("key")), k + 1, metric="cosine",
                              dense_dims=dense_dims, block_rows=block_rows,
                              right_block_rows=right_block_rows, left_rows=n_left, right_rows=n_groups)
    lowest = (members.withColumn("_r", F.row_number().over(Window.partitionBy("gid").orderBy("id")))
              .where(F.col("_r") <= k + 1).select(F.col("gid").alias("nkey"), F.col("id").alias("nid")))
    cands = (
        best.join(lowest, "nkey")
        .select(F.col("key").alias("gid"), "nid", "skey",
                F.when(F.col("key") == F.col("nkey"), F.lit(1.0)).otherwise(F.col("score")).alias("sim"))
        .withColumn("_r", F.row_number().over(
            Window.partitionBy("gid").orderBy(F.desc("skey"), F.asc("nid"))))
        .where(F.col("_r") <= k + 1)
        .groupBy("gid")
        .agg(F.array_sort(F.collect_list(F.struct("_r", "nid", "sim"))).alias("cands"))
    )
    return (
        asked.join(cands, "gid")
        .select("id", F.posexplode(F.slice(
            F.filter("cands", lambda c: c["nid"] != F.col("id")), 1, k)).alias("pos", "c"))
        .select("id", (F.col("pos") + 1).cast("int").alias("rank"),
                F.col("c.nid").alias("neighbor_id"), F.col("c.sim").alias("similarity"))
    )
