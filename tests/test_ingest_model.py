"""Ingest jobs equal a row-by-row Python model over the whole request log."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from sitestats.plans import jobs

import ingest_model

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return folder, ingest_model.ingest(folder)


def _naive(ts):
    return None if ts is None else ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def test_decode_requests(spark, case):
    folder, (_, _, _, decoded) = case
    rows = jobs.decode_requests(spark, folder).select("request_id", "kind", "params").collect()
    got = {r.request_id: (r.kind, dict(r.params)) for r in rows}
    want = {k: (v["kind"], v["params"]) for k, v in decoded.items()}
    assert got == want


def test_throttle_requests(spark, case):
    folder, (_, _, accepted, _) = case
    got = {r.request_id for r in jobs.throttle_requests(spark, folder).collect()}
    assert got == accepted


HIT_COLUMNS = ["site", "visitor_hash", "page_path", "referrer_url", "referrer_domain", "utm_source", "utm_medium",
               "utm_campaign", "utm_term", "utm_content", "country_code", "device_type", "browser", "browser_ver",
               "os", "os_ver", "screen_res", "language", "time_on_page", "last_active_at", "created_at", "day"]


def test_ingest_hits(spark, case):
    folder, (hits, _, _, _) = case
    rows = jobs.ingest_hits(spark, folder).collect()
    got = {r.id: tuple(_naive(r[c]) if isinstance(r[c], dt.datetime) else r[c] for c in HIT_COLUMNS) for r in rows}
    want = {k: tuple(_naive(v[c]) if isinstance(v[c], dt.datetime) else v[c] for c in HIT_COLUMNS)
            for k, v in hits.items()}
    assert len(got) == len(want)
    mismatched = [(k, got.get(k), want[k]) for k in want if got.get(k) != want[k]]
    assert not mismatched, mismatched[:3]


EVENT_COLUMNS = ["site", "visitor_hash", "name", "value", "page_path", "country_code", "device_type", "browser",
                 "os", "created_at", "day"]


def _props(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    if not isinstance(value, (dict, list)) or len(text.encode()) > 1024:
        return None
    compact = json.dumps(value, separators=(",", ":"), ensure_ascii=True).replace("/", "\\/")
    return value if len(compact.encode()) <= 1024 else None


def test_ingest_events(spark, case):
    folder, (_, events, _, _) = case
    rows = jobs.ingest_events(spark, folder).collect()
    got = {r.id: tuple(_naive(r[c]) if isinstance(r[c], dt.datetime) else r[c] for c in EVENT_COLUMNS)
           + (None if r.props is None else json.loads(r.props),) for r in rows}
    want = {k: tuple(_naive(v[c]) if isinstance(v[c], dt.datetime) else v[c] for c in EVENT_COLUMNS)
            + (_props(v["props"]),) for k, v in events.items()}
    mismatched = [(k, got.get(k), want[k]) for k in want if got.get(k) != want[k]]
    assert len(got) == len(want)
    assert not mismatched, mismatched[:3]
