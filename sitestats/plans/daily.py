"""Ingest run as one batch per arrival day, carrying state between runs.

Each day's rows are processed once all of them have arrived, so nothing is
held back and nothing is late; the throttle clocks and the latest pageview
per beacon match key carry over to the next day, so a slot taken just
before midnight still blocks a request just after it.  Outputs and state
are versioned by day index: rerunning a day's batch overwrites exactly that
day's files and gives the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestats.functions.numeric import utc_day
from sitestats.sources.store import Store, overwrite_days
from sitestats.streaming.ingest_stream import IngestProcessor

#: Daily batches are complete when they run, so no row is ever treated as late.
NO_LATENESS_LIMIT = dt.timedelta(days=36500)


def arrival_days(log: DataFrame) -> list[dt.date]:
    """The UTC days present in the log (one small row per day reaches the driver)."""
    return sorted(r[0] for r in log.select(utc_day(F.col("ts")).alias("d")).distinct().collect())


def ingest_day(processor: IngestProcessor, log: DataFrame, day: dt.date, index: int, store: Store) -> None:
    """Run (or rerun) the batch of one arrival day and store its pageviews.

    The day's rows, with their beacon updates merged in, replace exactly that
    day's partition of the store, so a rerun leaves the store unchanged.
    """
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    processor.process(log.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))), index, complete_until=end)
    overwrite_days(processor.batch_hits(index), store.path("hits"))


def ingest_daily(spark: SparkSession, log: DataFrame, root: str, salts: DataFrame, geo_ranges: DataFrame,
                 domains: DataFrame, store: Store) -> IngestProcessor:
    """Ingest ``log`` day by day in date order into ``store``; returns the processor."""
    processor = IngestProcessor(spark, root, salts, geo_ranges, domains, lateness=NO_LATENESS_LIMIT)
    for index, day in enumerate(arrival_days(log)):
        ingest_day(processor, log, day, index, store)
    return processor
