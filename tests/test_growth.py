"""Work that must not grow faster than the tables."""

from __future__ import annotations

import datetime as dt

from sitestats.functions import agent
from sitestats.operators import beacons, journeys
from sitestats.plans import ingest
from sitestats.sources import schemas
from sitestats.streaming import ingest_stream

NOON = dt.datetime(2026, 7, 1, 12, tzinfo=dt.timezone.utc)


def counted(df):
    """``df`` and a counter of the rows that were computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen


def test_requests_are_prepared_once(spark):
    # Invented requests of invented clients.
    made = {"kind": "hit", "method": "GET", "user_agent": "Mozilla/5.0 Firefox/128.0", "host": "a.example",
            "request_uri": "/t.php?hit&_v=1", "params": {"hit": "", "_v": "1"}}
    rows = [{**made, "request_id": i, "ts": NOON, "ip": f"192.0.2.{i}"} for i in range(40)]
    requests, seen = counted(spark.createDataFrame(
        [tuple(row.get(name) for name in schemas.REQUESTS.names) for row in rows], schemas.REQUESTS))
    assert ingest.throttled(requests, ("hit",)).count() == 40
    assert seen.value == 40


def test_beacons_are_computed_once_for_the_match(spark):
    hits = spark.createDataFrame([("v", "a.example", "/", NOON, 1)],
                                 "visitor_hash string, site string, page_path string, ts timestamp, request_id long")
    sent, seen = counted(spark.createDataFrame(
        [("v", "a.example", "/", i, NOON + dt.timedelta(seconds=i), 1 + i) for i in range(1, 31)],
        "visitor_hash string, site string, page string, seconds long, ts timestamp, request_id long"))
    assert [row.time_on_page for row in beacons.beacon_updates(hits, sent).collect()] == [30]
    assert seen.value == 30


def test_page_flows_use_more_tasks_for_more_pageviews(spark, monkeypatch):
    monkeypatch.setattr(journeys, "TASK_ROWS", 10)
    hits = spark.range(200).selectExpr("id", "'a.example' as site", "string(id) as visitor_hash", "'/' as page_path",
                                       "timestamp '2026-07-01' as created_at")
    flows = journeys.page_flows(hits)
    assert ", 21), REPARTITION_BY_NUM" in flows._jdf.queryExecution().executedPlan().toString()
    assert {(row.from_page, row.to_page, row.moves) for row in flows.collect()} == {(None, "/", 200), ("/", None, 200)}


def test_every_agent_pattern_has_an_opening():
    patterns = [rule[1] for rule in (*agent.DEVICE_RULES, *agent.BROWSER_RULES, *agent.OS_RULES, *agent.OS_VERSION_PATTERNS)]
    assert all(text for pattern in (*patterns, *agent.BROWSER_VERSION_PATTERNS) for text in agent.openings(pattern))
    assert agent.openings(r"Edg(?:e|A)?/([0-9]+)") == ["edg"]
    assert agent.openings(r"(?:MSIE |rv:)([0-9]+)") == ["msie ", "rv:"]


def test_complete_batches_are_not_searched_for_late_rows(spark, monkeypatch):
    monkeypatch.setattr(ingest_stream, "running_max_before", None)
    # Invented requests; the second came before the first.
    made = {"method": "GET", "request_uri": "/t.php?hit&_v=1"}
    rows = [{**made, "request_id": i, "ts": NOON - dt.timedelta(hours=3 * i)} for i in range(2)]
    log = spark.createDataFrame([tuple(row.get(name) for name in schemas.REQUEST_LOG.names) for row in rows], schemas.REQUEST_LOG)
    requests, _ = ingest_stream.IngestProcessor(spark, "unused", None, None, None)._on_time(log, None, complete=True)
    assert sorted(row.request_id for row in requests.select("request_id").collect()) == [0, 1]
