"""Ingest pipelines: decoded requests in, pageview and custom-event rows out.

Order matters and follows the tracker: verification, bot and opt-out gates,
then the throttle, then the site allow-list (and for events the name
check).  A request rejected after the throttle still used its slot.  Then
pseudonymisation (daily salt), enrichment, country and, for pageviews, the
time on page from beacons.

Shuffles: one by (bucket, client key) for the throttle, and for pageviews
one by (visitor, site, page, day) for the beacon match.  Everything else is
narrow or a broadcast of a small, size-checked dimension (salts, IPv4 bins,
allowed sites).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from sitestats.functions.numeric import to_second, utc_day
from sitestats.operators import beacons as beacon_ops
from sitestats.operators import enrich, gates, joins
from sitestats.operators.throttle import PASS_THROUGH, THROTTLE_SECONDS, throttle
from sitestats.session import stored
from sitestats.sources.schemas import CUSTOM_EVENTS_STORED, HITS_STORED

#: Pageviews before their beacons are known, with the request's id and exact time.
PAGEVIEWS = StructType([StructField("request_id", LongType()), StructField("ts", TimestampType()), *(
    f for f in HITS_STORED if f.name not in ("id", "created_at", "day", "time_on_page", "last_active_at"))])


def gated(requests: DataFrame, respect_dnt: bool = True) -> DataFrame:
    """Requests passing the verification, bot and opt-out gates."""
    return requests.where(gates.verified() & gates.not_bot() & gates.not_opted_out(respect_dnt))


def keyed(requests: DataFrame) -> DataFrame:
    """Add the throttle bucket (the route), the client key and the cleaned site."""
    return (enrich.with_client_key(enrich.with_site(requests))
            .withColumn("bucket", F.col("kind")))


def pseudonymised(rows: DataFrame, salts: DataFrame, geo_ranges: DataFrame | None) -> DataFrame:
    """Replace the raw address and user agent by what is derived from them.

    Adds the visitor hash, the country (unless ``geo_ranges`` is None) and the
    agent classes.  Rows that went through here before are returned as they are.
    """
    if "user_agent" not in rows.columns:
        return rows
    hashed = joins.with_country(joins.with_visitor_hash(rows, salts), geo_ranges)
    return hashed.select("*", *[col.alias(name) for name, col in enrich.agent_fields(True).items()]).drop(
        "ip", "user_agent")


def prepared(requests: DataFrame, kinds=("hit", "event"), respect_dnt: bool = True, with_beacons: bool = False,
             identify: tuple[DataFrame, DataFrame | None] | None = None) -> DataFrame:
    """Gated requests with site, bucket and client key, ready for the throttle.

    ``with_beacons`` adds every beacon, marked to pass the throttle untouched.
    With ``identify`` (salts and country ranges) no raw address or user agent is left.
    """
    tracked = gated(requests.where(F.col("kind").isin(list(kinds))), respect_dnt) \
        .withColumn(PASS_THROUGH, F.lit(False))
    if with_beacons:
        tracked = tracked.unionByName(requests.where(F.col("kind") == "beacon").withColumn(PASS_THROUGH, F.lit(True)))
    rows = keyed(tracked)
    return pseudonymised(rows, *identify) if identify else rows


def throttled(requests: DataFrame, kinds=("hit", "event"), respect_dnt: bool = True,
              seconds: float = THROTTLE_SECONDS, state: DataFrame | None = None,
              with_beacons: bool = False, identify: tuple[DataFrame, DataFrame | None] | None = None) -> DataFrame:
    """Gated hit and event requests accepted by the throttle (site, bucket and client key added).

    Site and name checks come after the throttle, so a request they reject
    still used its slot.  ``with_beacons`` also passes every beacon through
    the same shuffle, untouched (bucket 'beacon'), so pageview ingest decodes
    and shuffles the log once for both branches.

    The rows are written before the throttle, which reads them twice to spread
    them, and again by it.  With ``identify`` (salts and country ranges) they are
    pseudonymised first, so no raw address or user agent reaches a disk.
    """
    rows = stored(prepared(requests, kinds, respect_dnt, with_beacons, identify), "requests")
    return throttle(rows, seconds, state)


def throttled_ids(requests: DataFrame, respect_dnt: bool = True, seconds: float = THROTTLE_SECONDS) -> DataFrame:
    """Id, bucket and client key of the hit and event requests that the throttle accepts.

    Only these columns and the time are shuffled and checkpointed, so no address reaches a disk.
    """
    tracked = gated(requests.where(F.col("kind").isin("hit", "event")), respect_dnt)
    rows = keyed(tracked).select("request_id", "bucket", "client_key", "ts")
    return throttle(stored(rows, "request-times"), seconds).drop("ts")


def valid_beacons(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """Verified POST beacons for an allowed site with 1 to 3600 seconds.

    No bot, opt-out or throttle gate applies; the site comes from the body
    only.
    """
    candidates = gates.beacon_fields(enrich.with_site(requests.where(F.col("kind") == "beacon")))
    passing = candidates.where(gates.beacon_gate())
    return joins.keep_allowed(passing, domains)


def _hit_columns(rows: DataFrame) -> DataFrame:
    fields = {**enrich.page_fields(), **enrich.utm_fields()}
    return rows.select("*", *[col.alias(name) for name, col in fields.items()])


def pageviews_before_beacons(accepted: DataFrame, salts: DataFrame, geo_ranges: DataFrame | None,
                             domains: DataFrame) -> DataFrame:
    """Accepted hit requests for allowed sites as pageview rows (time on page not yet set)."""
    rows = joins.keep_allowed(accepted.where(F.col("bucket") == "hit"), domains)
    rows = pseudonymised(rows, salts, geo_ranges).where(F.col("visitor_hash").isNotNull())
    rows = enrich.with_referrer_domain(_hit_columns(rows))
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in PAGEVIEWS))


def _as_hits(rows: DataFrame) -> DataFrame:
    out = (rows.withColumn("id", F.col("request_id"))
           .withColumn("created_at", to_second(F.col("ts")))
           .withColumn("day", utc_day(F.col("ts"))))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HITS_STORED.fields])


def ingest_hits(requests: DataFrame, salts: DataFrame, geo_ranges: DataFrame | None, domains: DataFrame,
                respect_dnt: bool = True, seconds: float = THROTTLE_SECONDS,
                accepted: DataFrame | None = None) -> DataFrame:
    """Pageview rows of the hits table, with time on page from beacons.

    ``requests`` are decoded requests (copies may still be present; the
    throttle pass drops them).  ``accepted`` may pass an already throttled
    frame to share one throttle pass with event ingest.
    """
    if accepted is None:
        # Pageviews and beacons both leave the throttle pass, whose output is
        # checkpointed: the two branches share one decode and one shuffle, and
        # the decode lineage is cut should executors be lost.
        accepted = throttled(requests, ("hit",), respect_dnt, seconds, with_beacons=True, identify=(salts, geo_ranges))
    before = stored(pageviews_before_beacons(accepted, salts, geo_ranges, domains), "pageviews")
    beacon_rows = pseudonymised(valid_beacons(accepted, domains), salts, geo_ranges)
    with_time = beacon_ops.with_beacons(before, beacon_rows)
    return _as_hits(with_time)


def ingest_events(requests: DataFrame, salts: DataFrame, geo_ranges: DataFrame | None, domains: DataFrame,
                  respect_dnt: bool = True, seconds: float = THROTTLE_SECONDS,
                  accepted: DataFrame | None = None) -> DataFrame:
    """Custom-event rows: own throttle bucket, allow-list, name check, payload cleaning."""
    if accepted is None:
        accepted = throttled(requests, ("event",), respect_dnt, seconds, identify=(salts, geo_ranges))
    rows = accepted.where((F.col("bucket") == "event") & gates.valid_event_name())
    rows = joins.keep_allowed(rows, domains)
    rows = pseudonymised(rows, salts, geo_ranges).where(F.col("visitor_hash").isNotNull())
    fields = {"name": gates.event_name(), **enrich.event_payload()}
    rows = rows.select("*", *[col.alias(name) for name, col in fields.items()])
    out = (rows.withColumn("id", F.col("request_id"))
           .withColumn("created_at", to_second(F.col("ts")))
           .withColumn("day", utc_day(F.col("ts"))))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CUSTOM_EVENTS_STORED.fields])
