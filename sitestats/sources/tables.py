"""Reading tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sitestats.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    return _exists(spark, table_path(tables_dir, name))


def read_facts(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Scan a stored fact table (``hits`` or ``custom_events``).

    Stored tables are partitioned by ``day``.  Files written before
    ``last_active_at`` existed read that column as NULL because the schema is
    declared.  A missing custom-events table reads as empty, so exports and
    reports over a store without events still answer.
    """
    schema = schemas.HITS_STORED if table == "hits" else schemas.CUSTOM_EVENTS_STORED
    if table == "custom_events" and not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    if "://" not in path:
        return os.path.exists(path)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
