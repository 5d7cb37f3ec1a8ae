"""Helpers that look for raw client data in everything a job writes."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq


@contextmanager
def stored_under(spark, folder: Path):
    """Send checkpoints and outputs to ``folder``, uncompressed."""
    context = spark.sparkContext
    before = context.getCheckpointDir()
    context.setCheckpointDir(str(folder))
    spark.conf.set("spark.sitestats.workDir", str(folder))
    spark.conf.set("spark.sql.parquet.compression.codec", "uncompressed")
    try:
        yield
    finally:
        spark.conf.unset("spark.sitestats.workDir")
        spark.conf.unset("spark.sql.parquet.compression.codec")
        if before:
            context.setCheckpointDir(before.removeprefix("file:"))


def raw_values_in(folder: Path, tables_dir: str) -> set[bytes]:
    """Addresses and user agents of the request log that turn up in the files of ``folder``."""
    log = pq.read_table(f"{tables_dir}/request_log.parquet", columns=["ip", "user_agent"]).to_pydict()
    # Long enough not to turn up in other values by chance.
    raw = {value.encode() for column in log.values() for value in column if value and len(value) >= 11}
    contents = (path.read_bytes() for path in folder.rglob("*") if path.is_file())
    return {value for content in contents for value in raw if value in content}
