"""Small file operations in any store that Spark can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it knows it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it is missing."""
    system, where = _at(spark, folder)
    return sorted(status.getPath().getName() for status in system.listStatus(where)) if system.exists(where) else []


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    system, where = _at(spark, path)
    return system.getContentSummary(where).getLength() if system.exists(where) else 0


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file."""
    system, where = _at(spark, path)
    stream = system.open(where)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``path`` as a whole or not at all; False if another writer was first.

    The text goes to a file of its own, which then takes the final name.
    Readers never see a half-written file.
    """
    system, where = _at(spark, path)
    folder, name = path.rsplit("/", 1)
    draft = _at(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")[1]
    stream = system.create(draft, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not system.exists(where) and system.rename(draft, where):
        return True
    system.delete(draft, False)
    return False
