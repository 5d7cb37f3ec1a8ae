"""Enrichment: columns added to whole request tables with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitestats.functions import agent, network
from sitestats.functions.payload import clean_props
from sitestats.functions.text import (
    MAX_EVENT_VALUE, MAX_LANGUAGE, MAX_PAGE_PATH, MAX_REFERRER, MAX_SCREEN_RES, MAX_UTM_FIELD,
    blank_to_null, cap, clean_site, has_param, param, percent_decode,
)

UTM_FIELDS = ("utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content")


def site_name() -> Column:
    """Cleaned site: hits and events use ``site`` if sent (even empty), else the Host
    header; beacons use only the body's ``site``."""
    params = F.col("params")
    raw = F.when(F.col("kind") == "beacon", F.coalesce(param(params, "site"), F.lit(""))) \
        .when(has_param(params, "site"), param(params, "site")) \
        .otherwise(F.coalesce(F.col("host"), F.lit("")))
    return clean_site(raw)


def with_site(requests: DataFrame) -> DataFrame:
    return requests.withColumn("site", site_name())


def with_client_key(requests: DataFrame) -> DataFrame:
    """Throttle key: SHA-256 of the normalised address (IPv6 cut to its /64)."""
    return requests.withColumn("client_key", network.client_key(F.col("ip")))


def page_fields() -> dict[str, Column]:
    """Page path, referrer URL, screen and language of a pageview request."""
    params = F.col("params")
    page = F.when(has_param(params, "page"), param(params, "page")).otherwise(F.col("request_uri"))
    ref = F.when(has_param(params, "ref"), param(params, "ref")).otherwise(F.col("referer"))
    return {
        "page_path": cap(page, MAX_PAGE_PATH),
        "referrer_url": blank_to_null(cap(ref, MAX_REFERRER)),
        "screen_res": blank_to_null(cap(param(params, "res"), MAX_SCREEN_RES)),
        "language": blank_to_null(cap(param(params, "lang"), MAX_LANGUAGE)),
    }


def utm_fields(from_page: bool = False) -> dict[str, Column]:
    """The five campaign parameters, 256 code points each; empty or '0' is NULL.

    With ``from_page`` a campaign parameter missing from the request is taken
    from the tracked page's own query string (as a browser script that copies
    them would send it); by default only explicit parameters count.
    """
    params = F.col("params")
    fields = {}
    for name in UTM_FIELDS:
        value = param(params, name)
        if from_page:
            page = F.coalesce(param(params, "page"), F.lit(""))
            raw = F.regexp_extract(page, rf"[?&]{name}=([^&#]*)", 1)
            in_page = F.when(page.rlike(rf"[?&]{name}="), percent_decode(raw))
            value = F.when(has_param(params, name), value).otherwise(in_page)
        fields[name] = blank_to_null(cap(value, MAX_UTM_FIELD))
    return fields


def agent_fields(with_versions: bool = True) -> dict[str, Column]:
    ua = F.col("user_agent")
    os_name = agent.operating_system(ua)
    fields = {"device_type": agent.device_type(ua), "browser": agent.browser(ua), "os": os_name}
    if with_versions:
        fields["browser_ver"] = agent.browser_version(ua)
        fields["os_ver"] = agent.os_version(ua, os_name)
    return fields


def event_payload() -> dict[str, Column]:
    """Event value and page (empty is NULL, capped) and props (valid JSON or NULL)."""
    params = F.col("params")
    value = param(params, "value")
    page = param(params, "page")
    return {
        "value": F.when(value != "", cap(value, MAX_EVENT_VALUE)),
        "props": clean_props(param(params, "p")),
        "page_path": F.when(page != "", cap(page, MAX_PAGE_PATH)),
    }


def with_referrer_domain(df: DataFrame) -> DataFrame:
    return df.withColumn("referrer_domain", network.referrer_domain(F.col("referrer_url")))
