"""Turning the raw tracking log into decoded requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitestats.functions.text import has_param, query_string, with_query_map

#: Route keys in the order they are tested.
ROUTES = ("hit", "beacon", "event")

REQUEST_COLUMNS = ("request_id", "ts", "kind", "method", "ip", "user_agent", "dnt", "gpc", "host",
                   "request_uri", "referer", "params")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer partitions.

    Decoding is CPU-heavy per row; a log that arrives as a handful of large
    files would otherwise decode in a handful of tasks.  A large log already
    has many more splits than cores, and is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def decode_requests(log: DataFrame) -> DataFrame:
    """One decoded request per tracking call, with its route and parameters.

    The route is 'hit' if the query string has the key ``hit``, else 'beacon',
    else 'event'; other requests are dropped.  Hits and events take their
    parameters from the query, beacons from the form body.

    The collector redelivers some requests; copies share ``request_id`` and
    are collapsed here.  The de-duplicating aggregate also fences the decoded
    map: later filters on parameters are evaluated on the aggregate's output
    instead of being pushed down and re-decoding the query for every
    reference.  Downstream branches (pageviews, beacons, events) read the
    same exchange, which Spark reuses.
    """
    with_query = with_query_map(spread(log), query_string(F.col("request_uri")), "_query")
    query = F.col("_query")
    kind = F.when(has_param(query, "hit"), F.lit("hit")) \
        .when(has_param(query, "beacon"), F.lit("beacon")) \
        .when(has_param(query, "event"), F.lit("event"))
    routed = with_query.withColumn("kind", kind)
    with_body = with_query_map(routed, F.when(F.col("kind") == "beacon", F.coalesce(F.col("body"), F.lit(""))),
                               "_body")
    params = F.when(F.col("kind") == "beacon", F.col("_body")).otherwise(query)
    decoded = with_body.withColumn("params", params).select(*REQUEST_COLUMNS)
    # Filter after the aggregate: a filter below it would be pushed into the
    # scan and rebuild the parameter map for every reference.
    return decoded.dropDuplicates(["request_id"]).where(F.col("kind").isNotNull())
