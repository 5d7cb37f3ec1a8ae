"""Spark session helpers: UTC clock, shared work folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on.  Times are UTC instants and day buckets are
#: UTC dates, so the session zone is pinned; AQE re-plans shuffles at runtime.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "sitestats", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the analytics jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if master and master.startswith("local"):
        # Local mode runs every task inside the driver JVM.
        builder = builder.config("spark.driver.memory", "8g")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; day buckets and text dates depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system.  Only when it is
    unset (a local run or a test) do we create a private folder and register it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not (sc.master == "local" or sc.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="sitestats-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint root.

    ``spark.sitestats.workDir`` overrides the location.  Each call returns a
    new folder, so reruns never collide with earlier output.
    """
    base = spark.conf.get("spark.sitestats.workDir", None) or checkpoint_root(spark).rstrip("/") + "/sitestats"
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, *by: str) -> DataFrame:
    """Write ``df`` once to the shared work folder, in one folder per value of ``by``, and read it back.

    Later steps then start from files every executor can read, so losing an
    executor never repeats the work before this point.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used where a plan would otherwise be evaluated twice with results that must
    agree (range partition bounds are sampled per execution), and to keep an
    expensive prefix from being recomputed after executor loss.  The rows are
    persisted while the checkpoint is written, so the plan runs once rather
    than once for the job and again for the checkpoint files.
    """
    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
