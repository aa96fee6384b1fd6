"""Typed readers and writers for the collections.

The store exports each collection as one table. Readers always apply the declared
schema, so a file with a drifted type fails loudly instead of being re-inferred.
Parquet is the default; JSON-lines and CSV exports read with the same schemas.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.session import scratch_path
from basketry.sources.schemas import TABLES


def load_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               path: str | None = None) -> DataFrame:
    """Read one collection with its declared schema (parquet, json or csv)."""
    schema = TABLES[name]
    location = path or os.path.join(data_dir, f"{name}.{ 'parquet' if fmt == 'parquet' else fmt}")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = (reader.option("header", "true").option("multiLine", "true").option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    return reader.format(fmt).load(location)


class Tables:
    """Lazy access to the raw collections of one export folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return load_table(self.spark, self.data_dir, name, self.fmt)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet; ``overwrite`` replaces any earlier version."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate to the shared work folder and read it back.

    This cuts the lineage, so a lost executor re-reads the table instead of
    recomputing the whole plan, and lets several consumers share one result.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
