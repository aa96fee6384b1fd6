"""Group vectors into segments around their means, until the grouping has settled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.tables import materialize

SETTLED = 0.99
CLEARLY_NEARER = 1e-9
# Shares are summed in steps of 2^-40, as whole numbers, so that means do not depend on row order.
STEP = float(1 << 40)


def _distances(means: list[list[float]]) -> Column:
    """Distances from the row's vector to every mean, in order."""
    # One SQL text builds faster than hundreds of single literals.
    literal = F.expr("array({})".format(", ".join("array({})".format(", ".join(f"{v!r}D" for v in mean)) for mean in means)))
    return F.transform(literal, lambda mean: F.sqrt(F.aggregate(
        F.zip_with("vector", mean, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, square: total + square)))


def _means(rows: DataFrame, dims: int) -> dict[int, tuple[int, list[float]]]:
    """(rows, mean vector) of each segment."""
    sums = rows.groupBy("segment").agg(F.sum("times").alias("rows"), *[
        F.sum(F.round(F.col("vector")[i] * STEP).cast("decimal(38,0)") * F.col("times")).alias(f"d{i}") for i in range(dims)])
    return {r.segment: (r.rows, [float(r[f"d{i}"] / r.rows) / STEP for i in range(dims)]) for r in sums.collect()}


def segment_vectors(vectors: DataFrame, segments: int) -> tuple[DataFrame, list[list[float]]]:
    """Split (id, vector array<double>) into ``segments`` groups with near vectors.

    Returns the rows as (id, segment, distance to the segment's mean) and the means, numbered
    from 1 by falling size. Rows move to a clearly nearer mean until at most one in a hundred
    would still do so. No segment is empty: one that loses all its rows restarts at the vector
    farthest from its own mean. With fewer distinct vectors than segments each distinct vector
    is one. Only sizes and means reach the driver.
    """
    vectors = materialize(vectors.select("id", "vector"), "vectors-to-segment")
    distinct = materialize(vectors.groupBy("vector").agg(F.count("*").alias("times")), "distinct-vectors")
    # Start at vectors far from each other: each next one is farthest from those chosen.
    first = distinct.orderBy(F.desc("times"), "vector").first()
    if first is None:
        return vectors.select("id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")), []
    means, dims = [list(first.vector)], len(first.vector)
    while len(means) < segments:
        far = distinct.withColumn("far", F.array_min(_distances(means))).orderBy(F.desc("far"), "vector").first()
        if far.far == 0:
            break
        means.append(list(far.vector))

    total, moved, placed = vectors.count(), None, distinct.withColumn("segment", F.lit(-1))
    while True:
        nearest = F.array_position("all", F.array_min("all")).cast("int") - 1
        own = F.get("all", F.col("segment"))
        moves = (F.col("segment") < 0) | (own > F.array_min("all") + CLEARLY_NEARER)
        tried = materialize(placed.withColumn("all", _distances(means)).withColumn("moves", moves)
                            .withColumn("next", F.when(moves, nearest).otherwise(F.col("segment")))
                            .withColumn("apart", F.get("all", F.col("next"))).drop("all"), "segments")
        moved = tried.where("moves").agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
        if moved <= (1 - SETTLED) * total:
            break
        placed = tried.select("vector", "times", F.col("next").alias("segment"))
        found = _means(placed, dims)
        empty = [s for s in range(len(means)) if s not in found]
        if empty:
            far = tried.orderBy(F.desc("apart"), "vector").limit(len(empty)).collect()
            restart = {s: list(row.vector) for s, row in zip(empty, far)}
            means = [restart.get(s) or found[s][1] for s in range(len(means))]
            placed = placed.withColumn("segment", F.lit(-1))
        else:
            means = [found[s][1] for s in range(len(means))]

    sizes = _means(placed, dims)
    order = sorted(sizes, key=lambda s: (-sizes[s][0], s))
    number = F.array_position(F.array(*[F.lit(s) for s in order]), F.col("segment")).cast("int")
    final = placed.select("vector", number.alias("segment"), F.get(_distances(means), F.col("segment")).alias("distance"))
    return vectors.join(final, "vector").select("id", "segment", "distance"), [means[s] for s in order]
