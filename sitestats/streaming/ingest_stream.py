"""Continuous ingest of the request log with Structured Streaming.

The log is read as a file stream (a landing folder of Parquet files, read in
arrival order) and every micro-batch is handed to :class:`IngestProcessor`
through ``foreachBatch``.  Per batch:

1. Lateness: a row whose ts is more than the allowed lateness earlier than
   the greatest ts of all rows before it (in request_id order) is ignored
   entirely.  The running maximum is carried between batches.
2. Buffering: requests are decoded, gated and pseudonymised at once, so no raw
   address or user agent is ever stored.  Then they wait until the watermark
   (greatest ts seen minus the lateness) passes them, so that every row they
   depend on has arrived, and are processed in time order.
3. The batch operators run on the released rows with carried state: the
   last accepted time per (bucket, client key) for the throttle, and the
   latest pageview per (visitor, site, page, day) for beacons of open days.
4. Outputs lie by day and batch id, and state is versioned by batch id, so a
   batch replayed after a failure produces the same files.
5. Once the watermark has passed a day, no pageview, event or beacon of it can
   follow.  Its pageviews, with the beacon times that came later, and its events
   then enter the store, and the state records how far the store reaches.

Progress lives in the stream's checkpoint; state and outputs live under the
processor's root folder.  ``finish`` releases whatever the watermark still
holds once the input has ended.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType, TimestampType

from sitestats.functions.numeric import utc_day
from sitestats.operators import beacons as beacon_ops
from sitestats.operators.decode import decode_requests
from sitestats.operators.ordering import running_max_before
from sitestats.operators.throttle import PASS_THROUGH, throttle, throttle_state
from sitestats.plans import ingest
from sitestats.sources import files, schemas
from sitestats.sources.store import Store, _exists, append_facts, stored_days

#: Rows more than this much earlier than the latest seen are ignored.
ALLOWED_LATENESS = dt.timedelta(hours=1)
#: Number of the batch that releases what is still buffered once the input has ended.
CLOSING_BATCH = 2**31 - 1
_FAR_FUTURE = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
UPDATES = StructType([StructField("hit_id", LongType()), StructField("time_on_page", LongType()),
                      StructField("last_active_at", TimestampType())])


class IngestProcessor:
    """Micro-batch processor for pageview and event ingest (use with ``foreachBatch``)."""

    def __init__(self, spark: SparkSession, root: str, salts: DataFrame, geo_ranges: DataFrame,
                 domains: DataFrame, lateness: dt.timedelta = ALLOWED_LATENESS, store: Store | None = None):
        """``store`` takes every finished day; without one, callers fetch the rows of each batch."""
        self.spark = spark
        self.store = store
        self.root = root.rstrip("/")
        self.salts, self.geo, self.domains = salts, geo_ranges, domains
        self.lateness = lateness

    # ---- versioned state -------------------------------------------------
    def _path(self, *parts) -> str:
        return "/".join([self.root, *map(str, parts)])

    def _last_version(self, before: int = CLOSING_BATCH) -> int | None:
        """The latest complete state of the batches below ``before``."""
        path = self._path("state")
        versions = sorted((int(name[2:]) for name in files.names(self.spark, path) if name.startswith("v=")), reverse=True)
        return next((v for v in versions if v < before and _exists(self.spark, f"{path}/v={v}/_meta/_SUCCESS")), None)

    def _meta(self, version: int | None) -> dict:
        if version is None:
            return {"max_ts": None, "stored_before": None}
        return read_marker(self.spark, self._path("state", f"v={version}", "_meta"))

    def _state(self, version: int | None, name: str, schema) -> DataFrame:
        if version is None or not _exists(self.spark, self._path("state", f"v={version}", name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path("state", f"v={version}", name))

    # ---- one micro-batch -------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)

    def process(self, batch: DataFrame | None, batch_id: int, complete_until: dt.datetime | None = None) -> None:
        """Ingest one batch.  All rows before ``complete_until`` have arrived; without it, the lateness decides."""
        spark = self.spark
        prev = self._last_version(before=batch_id)
        meta = self._meta(prev)
        carried_max = dt.datetime.fromisoformat(meta["max_ts"]) if meta["max_ts"] else None

        requests, batch_max = self._on_time(batch, carried_max, complete_until is not None)
        fresh = ingest.prepared(requests, with_beacons=True, identify=(self.salts, self.geo))
        # Decoded once; every branch below reads these files.
        fresh = _materialise(fresh, self._path("work", f"b={batch_id}", "requests"))
        buffer = self._state(prev, "buffer", fresh.schema)
        pending = buffer.unionByName(fresh.join(buffer.select("request_id"), "request_id", "left_anti"))
        seen_max = max([t for t in (carried_max, batch_max) if t is not None], default=None)
        watermark = complete_until or (seen_max - self.lateness if seen_max else None)
        if watermark is None:
            ready = pending.where(F.lit(False))
        else:
            ready = pending.where(F.col("ts") < F.lit(watermark))
        held = pending.where(F.col("ts") >= F.lit(watermark)) if watermark is not None else pending

        throttle_prev = self._state(prev, "throttle", "bucket string, client_key string, last_accepted timestamp")
        open_hits = self._state(prev, "open_hits",
                                "visitor_hash string, site string, page_path string, ts timestamp, request_id long")
        accepted = throttle(ready.where(~F.col(PASS_THROUGH)), state=throttle_prev)
        accepted = _materialise(accepted, self._path("work", f"b={batch_id}", "accepted"))

        hits = ingest.pageviews_before_beacons(accepted, self.salts, self.geo, self.domains)
        self._write_out(hits, "hits", "ts", batch_id)
        hits = self._read_out("hits", F.col("b") == batch_id)

        beacons = ingest.valid_beacons(ready, self.domains)
        match_hits = open_hits.unionByName(hits.select(*open_hits.columns))
        # A beacon belongs to a pageview of its own day.
        self._write_out(beacon_ops.beacon_updates(match_hits, beacons), "updates", "last_active_at", batch_id)

        events = ingest.ingest_events(ready, self.salts, self.geo, self.domains, accepted=accepted)
        self._write_out(events, "events", "created_at", batch_id)

        # Next state: buffer, throttle clocks, latest pageview per open match key.
        version = self._path("state", f"v={batch_id}")
        held.write.mode("overwrite").parquet(f"{version}/buffer")
        keep_from = (watermark - dt.timedelta(seconds=2)) if watermark not in (None, _FAR_FUTURE) else None
        clocks = throttle_state(accepted, throttle_prev)
        if keep_from is not None:
            clocks = clocks.where(F.col("last_accepted") >= F.lit(keep_from))
        clocks.write.mode("overwrite").parquet(f"{version}/throttle")
        key = ["visitor_hash", "site", "page_path", "_day"]
        latest = (match_hits.withColumn("_day", utc_day(F.col("ts")))
                  .withColumn("_r", F.row_number().over(Window.partitionBy(*key)
                                                        .orderBy(F.col("ts").desc(), F.col("request_id").desc())))
                  .where(F.col("_r") == 1))
        if watermark not in (None, _FAR_FUTURE):
            latest = latest.where(F.col("_day") >= F.lit(watermark.date()))
        latest.drop("_day", "_r").write.mode("overwrite").parquet(f"{version}/open_hits")
        stored_before = meta["stored_before"]
        if self.store and watermark not in (None, _FAR_FUTURE):
            self._store_days(stored_before, watermark.date(), batch_id)
            stored_before = watermark.date().isoformat()
        write_marker(spark, f"{version}/_meta", {
            "max_ts": seen_max.isoformat() if seen_max else None, "after": prev, "stored_before": stored_before})

    def _store_days(self, first: str | None, end: dt.date, batch_id: int) -> None:
        """Add the days from ``first`` up to, not including, ``end`` to the store."""
        chosen = (F.col("b") <= batch_id) & (F.col("day") < F.lit(end))
        if first:
            chosen &= F.col("day") >= F.lit(dt.date.fromisoformat(first))
        for table, rows in (("hits", self._timed_hits(chosen)), ("custom_events", self._read_out("events", chosen).drop("b"))):
            # Days found there are left by an attempt that failed before its state was complete.
            again = [day.isoformat() for day in stored_days(self.spark, self.store.path(table))
                     if day < end and (not first or day.isoformat() >= first)]
            if again or not self.store.manifest(self.spark).version:
                self.store.record(self.spark, revised={table: again})
            append_facts(rows, self.store.path(table))

    def _on_time(self, batch: DataFrame | None, carried_max, complete: bool = False):
        """Decoded rows of ``batch`` that are not late, and the batch's greatest ts.  In a complete batch none is."""
        if batch is None:
            return self.spark.createDataFrame([], schemas.REQUESTS), None
        on_time = batch
        if not complete:
            # Only ids and times are sorted and checkpointed.
            flagged = running_max_before(batch.select("request_id", "ts"), "request_id", "ts", "_before", carried_max)
            lateness_s = int(self.lateness.total_seconds())
            late = flagged.where(F.col("ts") < F.col("_before") - F.expr(f"INTERVAL {lateness_s} SECONDS"))
            on_time = batch.join(late.select("request_id"), "request_id", "left_anti")
        batch_max = batch.agg(F.max("ts")).collect()[0][0]
        if batch_max is not None and batch_max.tzinfo is None:
            batch_max = batch_max.replace(tzinfo=dt.timezone.utc)
        return decode_requests(on_time), batch_max

    # ---- results ---------------------------------------------------------
    def finish(self) -> None:
        """Release everything still buffered (the input has ended).

        The released rows form a closing batch beside the numbered ones.  The
        numbered state stays as it is, so a later run with more input goes on
        from there and closes again.
        """
        self.process(None, CLOSING_BATCH, complete_until=_FAR_FUTURE)

    def _write_out(self, rows: DataFrame, name: str, time: str, batch_id: int) -> None:
        """Write one batch's rows by day; a replayed batch replaces its own files."""
        (rows.withColumn("day", utc_day(F.col(time))).withColumn("b", F.lit(batch_id)).hint("rebalance", "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "b")
         .parquet(self._path("out", name)))

    def _read_out(self, name: str, chosen: Column) -> DataFrame:
        """Rows of the ``chosen`` days (``day``) and batches (``b``)."""
        schema = {"hits": ingest.PAGEVIEWS, "updates": UPDATES, "events": schemas.CUSTOM_EVENTS_STORED}[name]
        path = self._path("out", name)
        partitioned = StructType([*(f for f in schema if f.name != "day"), StructField("day", DateType()),
                                  StructField("b", IntegerType())])
        # A batch without rows writes no folder.
        rows = (self.spark.read.schema(partitioned).parquet(path) if _exists(self.spark, path)
                else self.spark.createDataFrame([], partitioned))
        return rows.where(chosen)

    def _timed_hits(self, chosen: Column) -> DataFrame:
        """Pageviews of the chosen days and batches with their latest beacon update."""
        pageviews = self._read_out("hits", chosen).drop("b", "day")
        return ingest._as_hits(pageviews.join(
            self._latest_updates(chosen), F.col("request_id") == F.col("hit_id"), "left"))

    def _latest_updates(self, chosen: Column) -> DataFrame:
        return self._read_out("updates", chosen).groupBy("hit_id").agg(
            F.max_by(F.struct("time_on_page", "last_active_at"), "b").alias("last")).select("hit_id", "last.*")

    def _complete(self) -> tuple[Column, Column]:
        """Conditions for the batches that count, and for the days that are not in the store yet."""
        last = self._last_version()
        counts = F.col("b") <= (-1 if last is None else last)
        if _exists(self.spark, self._path("state", f"v={CLOSING_BATCH}", "_meta", "_SUCCESS")):
            # A closing batch counts only while no other came after it.
            if self._meta(CLOSING_BATCH)["after"] == last:
                counts |= F.col("b") == CLOSING_BATCH
        before = self._meta(last)["stored_before"]
        return counts, F.col("day") >= F.lit(dt.date.fromisoformat(before)) if before else F.lit(True)

    def updates(self) -> DataFrame:
        """Latest time-on-page update per pageview."""
        return self._latest_updates(self._complete()[0])

    def batch_hits(self, batch_id: int) -> DataFrame:
        """Pageview rows released by one batch, with the beacon updates of that batch.

        For day-by-day batches every beacon belongs to a pageview of its own
        day, so these rows are final for that day.
        """
        return self._timed_hits(F.col("b") == batch_id)

    def hits(self) -> DataFrame:
        """All pageviews: stored days, and the days still open with their beacon times so far."""
        counts, still_open = self._complete()
        return self._with_stored("hits", self._timed_hits(counts & still_open), ~still_open)

    def events(self) -> DataFrame:
        """All custom events, of stored and of open days."""
        counts, still_open = self._complete()
        return self._with_stored("custom_events", self._read_out("events", counts & still_open).drop("b"), ~still_open)

    def stored_rows(self) -> DataFrame:
        """Pageviews and custom events in one table, told apart by ``kind``."""
        shared = ("site", "visitor_hash", "page_path")
        none = F.lit(None)
        hits = self.hits().select(
            "id", F.lit("hit").alias("kind"), *shared, none.cast("string").alias("name"), "country_code",
            "time_on_page", "last_active_at", "created_at", "day")
        return hits.unionByName(self.events().select(
            "id", F.lit("event").alias("kind"), *shared, "name", "country_code", none.cast("long").alias("time_on_page"),
            none.cast("timestamp").alias("last_active_at"), "created_at", "day"))

    def _with_stored(self, table: str, rows: DataFrame, finished: Column) -> DataFrame:
        return self.store.read(self.spark, table).where(finished).unionByName(rows) if self.store else rows


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, so later branches reuse it without recomputing."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_marker(spark: SparkSession, path: str, values: dict) -> None:
    """Commit a small JSON record; its ``_SUCCESS`` file marks the version complete."""
    spark.createDataFrame([(json.dumps(values),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_marker(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).collect()[0][0])


def run_ingest_stream(spark: SparkSession, landing_dir: str, root: str, salts: DataFrame,
                      geo_ranges: DataFrame, domains: DataFrame, files_per_batch: int | None = None,
                      input_ended: bool = True) -> IngestProcessor:
    """Ingest every file in ``landing_dir`` as a stream; returns the processor for its results.

    ``root`` holds the stream checkpoint, the processor state and the store
    of finished days (``<root>/store``); rerunning with the same root resumes
    from saved progress.  Without ``files_per_batch``, a run takes all new files at once.
    With ``input_ended`` the rows still held by the watermark are released
    at the end (no more input will come); otherwise they stay buffered in
    the saved state for the next run.
    """
    processor = IngestProcessor(spark, root, salts, geo_ranges, domains, store=Store(f"{root.rstrip('/')}/store"))
    reader = spark.readStream.schema(schemas.REQUEST_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(landing_dir).writeStream.foreachBatch(processor)
             .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if input_ended:
        processor.finish()
    return processor
