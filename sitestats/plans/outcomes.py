"""What became of every tracking request: stored, or the first reason why not.

The steps are those of ingest, but each leaves its verdict in a column instead
of dropping rows, so the counts add up to all requests.  Only the columns that
later steps need travel through the shuffles, never an address or user agent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitestats.functions.numeric import utc_day
from sitestats.operators import enrich, gates, joins
from sitestats.operators.beacons import beacon_matches
from sitestats.operators.throttle import PASS_THROUGH, THROTTLE_SECONDS, throttle

#: Bucket of rows that the throttle passes on; it sorts before all routes.
_UNTHROTTLED = ""


def request_outcomes(requests: DataFrame, salts: DataFrame, domains: DataFrame, respect_dnt: bool = True,
                     seconds: float = THROTTLE_SECONDS) -> DataFrame:
    """Number of requests per UTC day, site, kind and outcome."""
    beacon = F.col("kind") == "beacon"
    gate = F.when(beacon & ~F.col("method").eqNullSafe("POST"), "wrong_method") \
        .when(~F.coalesce(gates.verified(), F.lit(False)), "unverified") \
        .when(beacon & ~F.col("seconds").between(gates.MIN_BEACON_SECONDS, gates.MAX_BEACON_SECONDS), "bad_time") \
        .when(~beacon & ~gates.not_bot(), "bot") \
        .when(~beacon & ~gates.not_opted_out(respect_dnt), "opted_out")
    page = F.when(beacon, F.col("page")).otherwise(enrich.page_fields()["page_path"])
    rows = gates.beacon_fields(enrich.with_client_key(enrich.with_site(requests)))
    rows = joins.with_visitor_hash(rows, salts).select(
        "request_id", "ts", "kind", "site", "client_key", "visitor_hash", page.alias("page"), "seconds", gate.alias("gate"),
        ((F.col("kind") == "event") & ~gates.valid_event_name()).alias("bad_name"))
    free = beacon | F.col("gate").isNotNull()
    bucketed = rows.withColumn("bucket", F.when(free, _UNTHROTTLED).otherwise(F.col("kind"))).withColumn(PASS_THROUGH, free)
    judged = joins.with_allowed(throttle(bucketed, seconds, flag="accepted"), domains).withColumn(
        "outcome", F.coalesce("gate", F.when(~F.col("accepted"), "throttled").when(~F.col("allowed"), "site_not_allowed")
                              .when(F.col("bad_name"), "bad_name").when(F.col("visitor_hash").isNull(), "no_salt")))
    passed = F.col("outcome").isNull()
    views = judged.where(passed & (F.col("kind") == "hit")).withColumnRenamed("page", "page_path")
    matches = beacon_matches(views, judged.where(passed & beacon)).select(
        "ts", "site", F.lit("beacon").alias("kind"), F.when(F.col("matched"), "stored").otherwise("unmatched").alias("outcome"))
    others = judged.where(~(passed & beacon)).select("ts", "site", "kind", F.coalesce("outcome", F.lit("stored")).alias("outcome"))
    return others.unionByName(matches).groupBy(utc_day(F.col("ts")).alias("day"), "site", "kind", "outcome").agg(
        F.count(F.lit(1)).alias("requests"))
