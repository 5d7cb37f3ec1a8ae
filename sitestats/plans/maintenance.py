"""Maintenance: roll expired days into summaries, enforce retention, rotate salts.

The order is fixed: summaries for expired (date, site) pairs are computed
and committed first, then the store's manifest moves its cutoff, and only then
may files go.  Readers follow the manifest, so no traffic is ever lost from or
counted twice in long-range reports, wherever a run stops.  Every step is
idempotent: a rerun adds no summary and ends no further day.

A run works on any store with a manifest, also one that an earlier process
made.  It deletes day partitions only in stores that it made itself; in others
the expired partitions stay on disk, invisible to readers, and
:func:`expired_partitions` lists them for whoever is in charge of the storage.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestats.operators import rollup
from sitestats.operators.scope import Scope
from sitestats.session import cut_lineage
from sitestats.sources import schemas
from sitestats.sources.store import FACTS, Store, append_summaries, drop_days_before, stored_days

UTC = dt.timezone.utc

#: When storage is over budget, raw rows are kept only this many days.
BUDGET_RETENTION_DAYS = 30


def update_summaries(spark: SparkSession, store: Store, as_of: dt.datetime, retention_days: int) -> DataFrame:
    """Append summaries for expired (date, site) pairs that have none; return the new rows.

    Existing rows are never revised.  The new rows are materialised before
    they are appended, so the append does not re-read its own output.
    """
    cutoff = rollup.retention_cutoff(as_of, retention_days)
    hits = store.read(spark, "hits")
    summaries = store.read(spark, "daily_summaries")
    new_rows = cut_lineage(rollup.missing_summaries(hits, summaries, cutoff))
    append_summaries(new_rows, store.path("daily_summaries"))
    return new_rows


def apply_retention(spark: SparkSession, store: Store, as_of: dt.datetime, retention_days: int) -> dt.date:
    """End all days before the cutoff and return the cutoff in force.

    Call only after :func:`update_summaries` has committed for the same
    cutoff.  A later cutoff that an earlier run recorded stays in force.
    """
    cutoff = store.record(spark, raw_from=rollup.retention_cutoff(as_of, retention_days),
                          size_bytes=store.manifest(spark).size_bytes).cutoff
    if store.made_here:
        for table in FACTS:
            drop_days_before(spark, store.path(table), cutoff)
    return cutoff


def expired_partitions(spark: SparkSession, store: Store) -> list[str]:
    """Day folders that no reader sees any more and that may be deleted."""
    cutoff = store.manifest(spark).cutoff
    return [store.path(f"{table}/day={day}") for table in FACTS for day in stored_days(spark, store.path(table))
            if cutoff is not None and day < cutoff]


def remaining_rows(spark: SparkSession, store: Store) -> DataFrame:
    """(table_name, day, rows) of the pageview and event partitions left."""
    parts = [store.read(spark, t).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "day", "rows") for t in FACTS]
    return parts[0].unionByName(parts[1])


def daily_cleanup(spark: SparkSession, store: Store, as_of: dt.datetime, retention_days: int,
                  max_size_mb: float | None = None, size_mb: float | None = None) -> DataFrame:
    """The once-a-day run: summarise expired days, then apply retention.

    The store is measured first (``size_mb`` replaces the measurement).  Over
    budget, retention tightens to 30 days, and summaries are written for
    those days before they end.  Returns the summary rows added.
    """
    size = store.size(spark) if size_mb is None else int(size_mb * 1e6)
    days = retention_days
    if max_size_mb is not None and size > max_size_mb * 1e6:
        days = min(retention_days, BUDGET_RETENTION_DAYS)
    store.record(spark, size_bytes=size)
    added = update_summaries(spark, store, as_of, days)
    apply_retention(spark, store, as_of, days)
    return added


def history(spark: SparkSession, store: Store, scope: Scope) -> DataFrame:
    """Traffic of every day of ``scope``: summaries before the store's own cutoff, raw rows from it on.

    ``events`` counts the custom events that are still stored.
    """
    cutoff = store.manifest(spark).cutoff or scope.date_from
    return rollup.daily_history(store.read(spark, "hits"), store.read(spark, "custom_events"),
                                store.read(spark, "daily_summaries"), scope, cutoff)


def rotate_salts(spark: SparkSession, store: Store, as_of: dt.datetime) -> DataFrame:
    """Keep exactly one salt, for the day of ``as_of``.

    An existing salt for that day is kept, and if it is the only one, nothing
    is written.  Otherwise 32 bytes from the operating system's secure random
    source are drawn on the driver (never inside a query plan, which could be
    re-evaluated).  The new table is written before it is returned, so ingest
    always sees a persisted salt; earlier days' salts are gone, so their visitor
    hashes cannot be linked.
    """
    today = as_of.astimezone(UTC).date()
    known = store.read(spark, "salts")
    current = known.where(F.col("day") == F.lit(today)).limit(1).collect()
    if current and known.where(F.col("day").isNull() | (F.col("day") != F.lit(today))).isEmpty():
        return known.limit(1)
    salt = current[0]["salt"] if current else secrets.token_hex(32)
    table = spark.createDataFrame([(today, salt)], schemas.SALTS)
    # The old salts were read into driver memory above (at most one row), and
    # the new table comes from that value, so overwriting does not read itself.
    table.write.mode("overwrite").parquet(store.path("salts"))
    return store.read(spark, "salts")
