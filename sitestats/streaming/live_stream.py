"""Sliding live-visitor counts over the pageview table read as a stream.

Windows are 5 minutes long and start every 30 seconds; a window counts the
distinct visitors with an activity instant (created_at, or last_active_at
when set) at or after its start and before its end.  A row whose created_at
is more than 10 minutes earlier than the greatest created_at of the rows
before it (in id order) is late and ignored; the running maximum is carried
between micro-batches.

Each micro-batch emits its distinct (window, visitor) pairs to a per-batch
folder (overwritten on replay, so a restart neither loses nor repeats a
batch).  A pair table is small, and it makes the count exact: a visitor seen
in several batches is counted once per window.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestats.operators.ordering import running_max_before
from sitestats.sources import schemas
from sitestats.sources.store import _exists
from sitestats.streaming.ingest_stream import read_marker, write_marker

WINDOW_SECONDS = 300
SLIDE_SECONDS = 30
LATENESS = dt.timedelta(minutes=10)


def window_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (window_start, visitor_hash) for every window holding an instant of a row."""
    instants = rows.select("visitor_hash", F.explode(F.array("created_at", "last_active_at")).alias("t")) \
        .where(F.col("t").isNotNull())
    secs = F.unix_micros("t") / F.lit(1_000_000)
    last_start = F.floor(secs / SLIDE_SECONDS) * SLIDE_SECONDS
    per = WINDOW_SECONDS // SLIDE_SECONDS
    starts = F.transform(F.sequence(F.lit(0), F.lit(per - 1)), lambda k: last_start - k * SLIDE_SECONDS)
    return (instants.select("visitor_hash", F.explode(starts).alias("s"))
            .select(F.timestamp_seconds(F.col("s")).alias("window_start"), "visitor_hash").distinct())


class LiveProcessor:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _meta_path(self, batch_id: int) -> str:
        return f"{self.root}/state/v={batch_id}"

    def _carried(self, batch_id: int):
        for b in range(batch_id - 1, -1, -1):
            path = self._meta_path(b)
            if _exists(self.spark, path + "/_SUCCESS"):
                value = read_marker(self.spark, path)["max_created"]
                return dt.datetime.fromisoformat(value) if value else None
        return None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        carried = self._carried(batch_id)
        flagged = running_max_before(batch, "id", "created_at", "_before", carried)
        lateness = int(LATENESS.total_seconds())
        on_time = flagged.where(F.col("_before").isNull()
                                | (F.col("created_at") >= F.col("_before") - F.expr(f"INTERVAL {lateness} SECONDS")))
        window_pairs(on_time).write.mode("overwrite").parquet(f"{self.root}/out/pairs/b={batch_id}")
        batch_max = batch.agg(F.max("created_at")).collect()[0][0]
        if batch_max is not None and batch_max.tzinfo is None:
            batch_max = batch_max.replace(tzinfo=dt.timezone.utc)
        seen = max([t for t in (carried, batch_max) if t is not None], default=None)
        write_marker(self.spark, self._meta_path(batch_id), {"max_created": seen.isoformat() if seen else None})

    def result(self) -> DataFrame:
        path = f"{self.root}/out/pairs"
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], "window_start timestamp, window_end timestamp, visitors long")
        pairs = self.spark.read.parquet(path).drop("b")
        return (pairs.groupBy("window_start").agg(F.countDistinct("visitor_hash").alias("visitors"))
                .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS"))
                        .alias("window_end"), "visitors"))


def run_live_stream(spark: SparkSession, landing_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the pageviews in ``landing_dir`` and return the per-window visitor counts."""
    processor = LiveProcessor(spark, root)
    reader = spark.readStream.schema(schemas.HITS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(landing_dir).withWatermark("created_at", "10 minutes").writeStream.foreachBatch(processor)
             .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return processor.result()
