"""Read the named Parquet tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (schema from the Parquet footer)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
