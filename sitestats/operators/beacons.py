"""Matching time-on-page beacons to the pageviews they belong to.

A beacon belongs to the latest pageview with the same visitor hash, site and
page on the same UTC day that precedes it in (ts, request_id) order.  Each
matched pageview takes the seconds of its last beacon (beacons overwrite,
never add) and that beacon's time as last activity.

This is a backward as-of join, evaluated so that no single match key has to
fit in one task:

1. Pageviews and beacons are stacked and range-partitioned on (key, ts,
   request_id), so a key with very many rows (a shared proxy's visitor hash
   on a popular page) spreads over several partitions in time order.
2. An Arrow pass walks each sorted partition and tags every beacon with the
   latest pageview before it in that partition (the owner).
3. Beacons at the head of a partition whose key started in an earlier
   partition have no owner yet; one summary row per partition gives the
   carried owner (the last pageview of that key so far), which is joined
   back from a broadcast table of at most one row per partition.
4. An aggregate by owner picks the last beacon.  Every task first reduces its
   own beacons to one per pageview, so a pageview with very many of them is
   shared work too.  No pair of rows is ever enumerated.

Only the columns of the match are sorted; the others are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitestats.functions.numeric import to_second, utc_day
from sitestats.session import cut_lineage, stored

MATCH_KEY = ["visitor_hash", "site", "page_path", "_day"]


def _tag_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    prev_key = None
    last_hit = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        cols = [batch.column(c).to_pylist() for c in MATCH_KEY]
        hit_ids = batch.column("_hit_id").to_pylist()
        owners = [None] * batch.num_rows
        for i in range(batch.num_rows):
            key = (cols[0][i], cols[1][i], cols[2][i], cols[3][i])
            if key != prev_key:
                prev_key, last_hit = key, None
            if hit_ids[i] is not None:
                last_hit = hit_ids[i]
            owners[i] = last_hit
        yield (batch.append_column("_owner", pa.array(owners, pa.int64()))
               .append_column("_part", pa.array([part] * batch.num_rows, pa.int32())))


def _carried_owners(tagged: DataFrame) -> DataFrame:
    """(partition, key, owner) for partitions whose first key continues from an earlier one."""
    key = F.struct(*MATCH_KEY)
    last_hit = F.when(F.col("_hit_id").isNotNull(), F.struct(*MATCH_KEY, "ts", "request_id", "_hit_id"))
    rows = (tagged.groupBy("_part")
            .agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"), F.max(last_hit).alias("last_hit"))
            .collect())
    carried, running = [], {}
    previous = None
    for r in sorted(rows, key=lambda r: r["_part"]):
        first_key, last_key = tuple(r["first_key"]), tuple(r["last_key"])
        hit = r["last_hit"]
        inherited = running.get(first_key) if previous == first_key else None
        if inherited is not None:
            carried.append((r["_part"], *first_key, inherited))
        # The owner carried out of this partition for its last key.
        own = hit["_hit_id"] if hit is not None and tuple(hit[c] for c in MATCH_KEY) == last_key else None
        if own is None and first_key == last_key:
            own = inherited
        running = {last_key: own}
        previous = last_key
    schema = T.StructType([T.StructField("_part", T.IntegerType())]
                          + [tagged.schema[c] for c in MATCH_KEY]
                          + [T.StructField("_carried", T.LongType())])
    return tagged.sparkSession.createDataFrame(carried, schema)


def _owned(hits: DataFrame, beacons: DataFrame) -> DataFrame:
    """Pageviews and beacons in one table, each beacon with the pageview it belongs to (``_owner``)."""
    hit_rows = hits.select(
        "visitor_hash", "site", "page_path", utc_day(F.col("ts")).alias("_day"), "ts", "request_id",
        F.col("request_id").alias("_hit_id"), F.lit(None).cast("long").alias("_seconds"))
    beacon_rows = beacons.where(F.col("visitor_hash").isNotNull()).select(
        "visitor_hash", "site", F.col("page").alias("page_path"), utc_day(F.col("ts")).alias("_day"), "ts",
        "request_id", F.lit(None).cast("long").alias("_hit_id"), F.col("seconds").cast("long").alias("_seconds"))
    order = [*MATCH_KEY, "ts", "request_id"]
    # Range bounds are sampled in a pass of their own, which then reads files instead of decoding again.
    ordered = stored(hit_rows.unionByName(beacon_rows), "beacon-match").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = T.StructType(ordered.schema.fields + [T.StructField("_owner", T.LongType()),
                                                   T.StructField("_part", T.IntegerType())])
    tagged = cut_lineage(ordered.mapInArrow(_tag_owners, schema))
    carried = _carried_owners(tagged)
    joined = tagged.join(F.broadcast(carried), ["_part", *MATCH_KEY], "left")
    return joined.withColumn("_owner", F.coalesce("_owner", "_carried")).drop("_carried", "_part")


def beacon_updates(hits: DataFrame, beacons: DataFrame) -> DataFrame:
    """(hit_id, time_on_page, last_active_at) for every pageview matched by a beacon.

    ``hits`` needs visitor_hash, site, page_path, ts and request_id;
    ``beacons`` needs visitor_hash, site, page, seconds, ts and request_id.
    Beacons whose visitor hash is NULL (no salt for their day) never match.
    """
    matched = _owned(hits, beacons).where(F.col("_owner").isNotNull() & F.col("_seconds").isNotNull())
    last = matched.groupBy(F.col("_owner").alias("hit_id")).agg(F.max(F.struct("ts", "request_id", "_seconds")).alias("last"))
    return last.select("hit_id", F.col("last._seconds").alias("time_on_page"), to_second(F.col("last.ts")).alias("last_active_at"))


def beacon_matches(hits: DataFrame, beacons: DataFrame) -> DataFrame:
    """``site``, ``ts`` and ``matched`` of every beacon: whether it belongs to a pageview."""
    owned = _owned(hits, beacons)
    return owned.where(F.col("_hit_id").isNull()).select("site", "ts", F.col("_owner").isNotNull().alias("matched"))


def with_beacons(hits: DataFrame, beacons: DataFrame) -> DataFrame:
    """Pageview rows with ``time_on_page`` and ``last_active_at`` from their last beacon."""
    return hits.join(beacon_updates(hits, beacons), F.col("request_id") == F.col("hit_id"), "left").drop("hit_id")
