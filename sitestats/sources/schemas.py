"""Declared schemas of every table the engine reads or writes.

Tables are always read with these schemas, never inferred, so a missing
optional column (older stored data) reads as NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Raw tracking log: one row per HTTP request received by the collector.
REQUEST_LOG = _struct(
    ("request_id", _L), ("ts", T.TimestampType()), ("method", _S), ("ip", _S),
    ("user_agent", _S), ("dnt", _S), ("gpc", _S), ("host", _S),
    ("request_uri", _S), ("referer", _S), ("body", _S),
)

#: Decoded tracking calls (route and parameter map); output of decode_requests.
REQUESTS = _struct(
    ("request_id", _L), ("ts", T.TimestampType()), ("kind", _S), ("method", _S),
    ("ip", _S), ("user_agent", _S), ("dnt", _S), ("gpc", _S), ("host", _S),
    ("request_uri", _S), ("referer", _S), ("params", T.MapType(_S, _S, True)),
)

_HIT_COLUMNS = (
    ("id", _L), ("site", _S), ("visitor_hash", _S), ("page_path", _S),
    ("referrer_url", _S), ("referrer_domain", _S), ("utm_source", _S),
    ("utm_medium", _S), ("utm_campaign", _S), ("utm_term", _S), ("utm_content", _S),
    ("country_code", _S), ("device_type", _S), ("browser", _S), ("browser_ver", _S),
    ("os", _S), ("os_ver", _S), ("screen_res", _S), ("language", _S),
    ("time_on_page", _L), ("last_active_at", T.TimestampType()),
    ("created_at", T.TimestampType()),
)

#: Stored pageviews.  ``day`` (UTC date of created_at) is the partition column.
HITS = _struct(*_HIT_COLUMNS)
HITS_STORED = _struct(*_HIT_COLUMNS, ("day", T.DateType()))

_EVENT_COLUMNS = (
    ("id", _L), ("site", _S), ("visitor_hash", _S), ("name", _S), ("value", _S),
    ("props", _S), ("page_path", _S), ("country_code", _S), ("device_type", _S),
    ("browser", _S), ("os", _S), ("created_at", T.TimestampType()),
)

#: Stored custom events, partitioned by ``day`` like pageviews.
CUSTOM_EVENTS = _struct(*_EVENT_COLUMNS)
CUSTOM_EVENTS_STORED = _struct(*_EVENT_COLUMNS, ("day", T.DateType()))

#: A ranked (value, visitors) list kept in a daily summary.
RANKED_VALUES = T.ArrayType(_struct(("value", _S), ("visitors", _L)), True)
#: Ranked campaign triples kept in a daily summary.
RANKED_UTM = T.ArrayType(
    _struct(("source", _S), ("medium", _S), ("campaign", _S), ("count", _L)), True)

#: Summary columns holding ranked values: column -> (source hits column, k).
SUMMARY_TOP_COLUMNS = (
    ("top_pages", "page_path", 50),
    ("top_referrers", "referrer_domain", 50),
    ("top_countries", "country_code", 50),
    ("devices", "device_type", 10),
    ("browsers", "browser", 20),
    ("operating_systems", "os", 20),
    ("screens", "screen_res", 20),
    ("languages", "language", 20),
)

#: One row per (date, site) of rolled-up traffic; written once, never revised.
DAILY_SUMMARIES = _struct(
    ("date", T.DateType()), ("site", _S), ("pageviews", _L), ("unique_visitors", _L),
    ("bounce_rate", T.DoubleType()), ("avg_time_on_page", T.DoubleType()),
    *[(name, RANKED_VALUES) for name, _, _ in SUMMARY_TOP_COLUMNS],
    ("utm_summary", RANKED_UTM),
)

#: IPv4 country ranges: a range starts at ip_from and ends where the next starts.
GEO_RANGES = _struct(("ip_from", _L), ("country_code", _S))
#: Daily visitor-hash salts.
SALTS = _struct(("day", T.DateType()), ("salt", _S))
#: Allow-list of tracked domains.
SITE_DOMAINS = _struct(("domain", _S))
#: Country display names.
COUNTRY_NAMES = _struct(("code", _S), ("name", _S))

TABLES = {
    "request_log": REQUEST_LOG,
    "skewed_log": REQUEST_LOG,
    "hits": HITS,
    "patchy_hits": HITS,
    "custom_events": CUSTOM_EVENTS,
    "daily_summaries": DAILY_SUMMARIES,
    "geo_ranges": GEO_RANGES,
    "salts": SALTS,
    "site_domains": SITE_DOMAINS,
    "country_names": COUNTRY_NAMES,
}
