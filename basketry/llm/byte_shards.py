"""Contiguous, byte-balanced shards of a document table.

Rows are laid out by id. Each range partition adds up its own bytes, a prefix sum over
those totals (one row per partition) places every partition on one global byte axis, and
the axis is cut at equal targets. A row belongs to the shard that holds its middle byte,
so shard sizes differ by at most one document on either side of a cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.tables import materialize


def shard_by_bytes(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row to one of `shards` contiguous shards of near-equal byte size.

    Returns id, size (UTF-8 bytes of the text plus 1; a null text has none), text_crc32
    (0 for a null or empty text), shard and slot, the row's gapless position in its shard.
    Rows with equal ids keep neighbouring places, ordered by checksum and size; an empty
    table gives an empty result. Other columns of the input are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = ["id", "text_crc32", "size"]
    sized = docs.select(F.col(id_col).alias("id"), (F.octet_length(text).cast("long") + 1).alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(sized.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()),
                         "byte-ranges")

    # One row per partition, so the ordered windows below run over a few hundred rows.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"))

    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = materialize(
        ranged.withColumn("upto", F.sum("size").over(inside)).withColumn("nth", F.count("*").over(inside))
        .join(F.broadcast(totals), "part")
        .select("id", "size", "text_crc32", (F.col("rows_before") + F.col("nth")).alias("place"),
                F.expr(f"cast((2 * (bytes_before + upto) - size) * {int(shards)} div (2 * all_bytes) as int)")
                .alias("shard")),
        "byte-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return (placed.join(F.broadcast(first), "shard")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("place") - F.col("first_place")).alias("slot")))
