"""Training the factor model keeps the shuffled factors of one iteration on disk, not of all."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.operators.factors import fit_als


def shuffle_files(spark) -> dict[str, int]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    found = [files.apply(i) for i in range(files.size())]
    return {f.getName(): f.length() for f in found if f.getName().startswith("shuffle_")}


def test_order_factors_of_past_iterations_are_deleted(spark):
    orders, rank = 20_000, 10
    lines = spark.range(3 * orders).select(F.expr("id div 3").alias("order_id"), F.expr("id % 31").alias("product_id"),
                                           F.lit(1.0).alias("weight"))
    before = shuffle_files(spark)
    fit_als(lines, rank=rank, max_iter=6, blocks=4)
    left = sum(size for name, size in shuffle_files(spark).items() if name not in before)
    assert left < 2 * orders * rank * 4
