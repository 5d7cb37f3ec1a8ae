"""Every request has one outcome, and the weekly report counts what ingest stores."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import run_sql
from sitestats.functions.numeric import utc_day
from sitestats.plans import jobs
from sitestats.plans.outcomes import request_outcomes


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_outcomes_add_up_to_all_requests_and_to_what_is_stored(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = jobs.request_outcomes(spark, folder).collect()
    assert len({tuple(row)[:4] for row in rows}) == len(rows)
    requests = jobs.decode_requests(spark, folder).groupBy(utc_day(F.col("ts")).alias("day"), "kind").count().collect()
    totals = Counter()
    for row in rows:
        totals[row.day, row.kind] += row.requests
    assert totals == {(r.day, r.kind): r["count"] for r in requests}
    for kind, job in (("hit", jobs.ingest_hits), ("event", jobs.ingest_events)):
        stored = {(r.day, r.site): r["count"] for r in job(spark, folder).groupBy("day", "site").count().collect()}
        assert {(r.day, r.site): r.requests for r in rows if (r.kind, r.outcome) == (kind, "stored")} == stored


def test_each_reason(spark):
    # Made-up requests, one for each outcome.
    browser, flag = "Browser Windows NT 6.3", {"_v": "1", "site": "a.test", "page": "/"}
    cases = [
        ("hit", "stored", {}, {}), ("hit", "throttled", {}, {}), ("hit", "unverified", {"_v": "0"}, {}),
        ("hit", "bot", {}, {"user_agent": None}), ("hit", "opted_out", {}, {"gpc": "1"}),
        ("hit", "site_not_allowed", {"site": "b.test"}, {"ip": "192.0.2.9"}), ("hit", "no_salt", {}, {"ts": "2026-07-03 10:00:00"}),
        ("event", "bad_name", {"name": "no name"}, {}), ("event", "stored", {"name": "sale"}, {"ip": "192.0.2.8"}),
        ("beacon", "wrong_method", {"time": "5"}, {"method": "GET"}), ("beacon", "bad_time", {"time": "0"}, {}),
        ("beacon", "unmatched", {"time": "5", "page": "/else"}, {}), ("beacon", "stored", {"time": "5"}, {}),
        ("beacon", "stored", {"time": "9"}, {})]
    rows = []
    for i, (kind, _, params, fields) in enumerate(cases):
        row = {"request_id": i, "ts": f"2026-07-01 10:00:00.{i:02}", "kind": kind, "method": "POST", "ip": "192.0.2.7",
               "user_agent": browser, "dnt": None, "gpc": None, "host": "", "request_uri": "/", "referer": None} | fields
        rows.append((*row.values(), flag | params))
    names = "request_id long, ts string, kind string, method string, ip string, user_agent string, dnt string, gpc string, " \
            "host string, request_uri string, referer string, params map<string,string>"
    requests = spark.createDataFrame(rows, names).withColumn("ts", F.col("ts").cast("timestamp"))
    salts = spark.sql("SELECT DATE '2026-07-01' AS day, 'salt' AS salt")
    domains = spark.createDataFrame([("a.test",)], "domain string")
    found = Counter({(r.kind, r.outcome): r.requests for r in request_outcomes(requests, salts, domains)
                     .groupBy("kind", "outcome").agg(F.sum("requests").alias("requests")).collect()})
    assert found == Counter((kind, outcome) for kind, outcome, _, _ in cases)


def test_week_over_week(spark, sf0001):
    rows = {r.site: r for r in jobs.week_over_week(spark, sf0001).collect()}
    assert all(None not in tuple(row)[:7] for row in rows.values())
    _, before = run_sql(sf0001, """SELECT site, count(*), count(DISTINCT visitor_hash) FROM hits
        WHERE created_at >= TIMESTAMP '2026-06-24' AND created_at < TIMESTAMP '2026-07-01' GROUP BY site""")
    assert {s: (r.prev_pageviews, r.prev_visitors) for s, r in rows.items() if r.prev_pageviews} == {s: (n, v) for s, n, v in before}
    ingested = jobs.ingest_hits(spark, sf0001).groupBy("site").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("visitor_hash").alias("v")).collect()
    assert {s: (r.pageviews, r.visitors) for s, r in rows.items() if r.pageviews} == {r.site: (r.n, r.v) for r in ingested}
    for row in rows.values():
        change = (row.pageviews - row.prev_pageviews) / row.prev_pageviews if row.prev_pageviews else None
        assert row.pageviews_change == change
