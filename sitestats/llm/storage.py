"""Reading input tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitestats.session import stored

__all__ = ["read_table", "stored"]


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)
