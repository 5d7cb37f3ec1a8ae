"""Small hand-built cases for each rule: classification, cleaning, lookups, throttle, beacons."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitestats.functions import agent, network
from sitestats.functions.payload import compact_json
from sitestats.functions.text import MAX_PAGE_PATH, cap, clean_site, with_query_map
from sitestats.operators import beacons, joins, reports, rollup, throttle
from sitestats.operators.ordering import check_page
from sitestats.operators.scope import Scope, parse_sites

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 7, 1, 12, 0, tzinfo=UTC)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


# The user agents, names and texts below are invented for these tests.
PHONE = "Mozilla/5.0 (Linux; Android 9; Fernglas 3) Chrome/71.5 Mobile Safari/537.36"


def test_every_bot_token_counts_in_any_case(spark):
    made_up = [f"Harvester ({token.upper()}) 1.0" for token in agent.BOT_TOKENS]
    assert all(one_col(spark, [*made_up, "", None], agent.is_bot))
    # A dot in a token is a dot, a blank is not empty, and 'java' needs its slash.
    assert not any(one_col(spark, [PHONE, " ", "archive-org reader", "JavaFX shop kiosk"], agent.is_bot))


def test_user_agents_labelled_by_hand(spark):
    labelled = {
        PHONE: ("mobile", "Chrome", "Android", "71.5", "9"),
        PHONE.replace("Mobile ", ""): ("tablet", "Chrome", "Android", "71.5", "9"),
        "Kassenterminal Windows NT 6.3 Edg/90.1 Chrome/90.1": ("desktop", "Edge", "Windows", "90.1", "6.3"),
        "Lesegeraet FreeBSD Firefox/60.2": ("desktop", "Firefox", "FreeBSD", "60.2", None),
        "Kiosk without any known part": ("desktop", "Other", "Other", None, None),
    }
    ua = F.col("ua")
    rows = spark.createDataFrame([(text,) for text in labelled], "ua string").select(
        "ua", agent.device_type(ua), agent.browser(ua), agent.operating_system(ua),
        agent.browser_version(ua), agent.os_version(ua)).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == labelled


def test_event_names(spark):
    from sitestats.operators.gates import EVENT_NAME_REGEX
    names = {"Kauf_7": True, "_": True, "z" * 64: True, "z" * 65: False, "": False, "Kauf 7": False,
             "kauf-7": False, "käufe": False, "kauf\n": False}
    assert one_col(spark, list(names), lambda c: c.rlike(EVENT_NAME_REGEX)) == list(names.values())


def test_beacon_time_with_leading_zeros(spark):
    from sitestats.operators.gates import beacon_seconds
    times = {"0000000000042": 42, "000": 0, "-07": -7, "9" * 30: 999999999999, " 5s": 5, "none": 0}
    df = spark.createDataFrame([({"time": time},) for time in times], "params map<string,string>")
    assert [row[0] for row in df.select(beacon_seconds()).collect()] == list(times.values())


def test_broken_escapes_stay_as_sent(spark):
    from sitestats.functions.text import percent_decode
    texts = {"%+5": "%+5", "%EF%BF%BD%FF": "%EF%BF%BD%FF", "%EF%BF%BD": "\ufffd", "a%2Bb+c": "a+b c", "50%": "50%"}
    assert one_col(spark, list(texts), percent_decode) == list(texts.values())


def test_numbers_beyond_json_are_refused():
    assert compact_json('{"sum": 1e999}') is None


def test_allow_list_filled_after_it_was_empty(spark, tmp_path):
    path = str(tmp_path / "domains")
    sites = spark.createDataFrame([("shop.test",), ("other.test",)], "site string")
    for listed, kept in (([], 2), ([("shop.test",)], 1)):
        spark.createDataFrame(listed, "domain string").write.mode("overwrite").parquet(path)
        assert joins.allowed_sites(sites, spark.read.parquet(path)).count() == kept


def test_events_of_a_store_without_the_table(spark, tmp_path):
    from sitestats.plans import jobs
    assert jobs.event_values_by_name(spark, str(tmp_path)).count() == 0


def test_site_cleaning(spark):
    got = one_col(spark, ["Example.COM", "example<script>.com", "example.com:8080", " a.b ", "Kelvin.example"],
                  clean_site)
    assert got == ["example.com", "examplescript.com", "example.com8080", "a.b", "elvin.example"]
    assert parse_sites(" A.example ,a.example,, b.example") == ("a.example", "b.example")


def test_caps_count_code_points(spark):
    assert one_col(spark, ["/straße/𝟙𝟚𝟛", "/kurz", None], lambda c: cap(c, 10)) == ["/straße/𝟙𝟚", "/kurz", None]
    assert one_col(spark, ["ß𝟙" * 1500], lambda c: F.length(cap(c, MAX_PAGE_PATH))) == [MAX_PAGE_PATH]


def test_client_key_normalisation(spark):
    got = one_col(spark, ["::ffff:192.168.1.1", "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "::1", "not-an-ip",
                          "fe80::1%eth0", None], network.normalized_ip)
    assert got == ["192.168.1.1", "2001:db8:85a3::", "::", "not-an-ip", "fe80::1%eth0", ""]


def test_referrer_domain(spark):
    domains = {"http://www.Wiese.test:81/a?b": "wiese.test", "//tal.wiese.test": "tal.wiese.test",
               "ftp://ich@wiese.test/#x": "wiese.test", "wiese.test/a": None, "": None, None: None}
    assert one_col(spark, list(domains), network.referrer_domain) == list(domains.values())


def test_query_decoding(spark):
    df = spark.createDataFrame([("a=1&b=x%20y&a=2&c&=z&d=100%&e=caf%C3%A9&f=%FF&g=a+b",)], "q string")
    got = with_query_map(df, F.col("q"), "m").select("m").collect()[0][0]
    assert got == {"a": "2", "b": "x y", "c": "", "d": "100%", "e": "café", "f": "%FF", "g": "a b"}


def test_props():
    assert compact_json('{"a": "x/y", "b": "é"}') == '{"a":"x\\/y","b":"\\u00e9"}'
    assert compact_json("[1, 2]") == "[1,2]"
    for bad in ['"text"', "42", "null", "{broken", '{"a":1} trailing', '{"v": "' + "x" * 1100 + '"}']:
        assert compact_json(bad) is None


def test_allow_list(spark):
    domains = spark.createDataFrame([("Example.COM",), ("example.com",), ("other.test",), ("blog.example.com",)],
                                    "domain string")
    sites = spark.createDataFrame([(s,) for s in ["example.com", "blog.example.com", "badexample.com", "",
                                                  "a.b.other.test", "other.test.evil"]], "site string")
    kept = [r.site for r in joins.allowed_sites(sites, domains).collect()]
    assert sorted(kept) == ["a.b.other.test", "blog.example.com", "example.com"]
    empty = spark.createDataFrame([], "domain string")
    assert joins.allowed_sites(sites, empty).count() == 6


def test_country_ranges(spark):
    geo = spark.createDataFrame([(0, "-"), (100, "us"), (200, "DE"), (70000, "FR")], "ip_from long, country_code string")
    ips = ["0.0.0.99", "0.0.0.100", "0.0.0.199", "0.0.0.200", "0.1.17.112", "::ffff:0.0.0.150", "2001:db8::1",
           "300.1.1.1", "junk", None, "0.0.0.0150", "00.0.0.150", "0.0.0.150\n", "0.0.0.150 ", "0.0.0"]
    df = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "i int, ip string")
    got = {r.i: r.country_code for r in joins.with_country(df, geo).collect()}
    assert [got[i] for i in range(len(ips))] == [
        None, "US", "US", "DE", "FR", "US", None, None, None, None, None, None, None, None, None]


def _model_throttle(rows):
    last, kept = {}, set()
    for key, ts, rid in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if key not in last or ts - last[key] >= 1_000_000:
            last[key] = ts
            kept.add(rid)
    return kept


def _throttle_frame(spark, rows):
    data = [("hit", key, T0 + dt.timedelta(microseconds=ts), rid) for key, ts, rid in rows]
    return spark.createDataFrame(data, "bucket string, client_key string, ts timestamp, request_id long")


def test_throttle_keeps_slot_of_rejected(spark):
    rows = [("k", int(s * 1_000_000), i) for i, s in enumerate([0, 0.6, 1.2, 1.5, 2.2])]
    kept = {r.request_id for r in throttle.throttle(_throttle_frame(spark, rows)).collect()}
    assert kept == {0, 2, 4}


def test_throttle_matches_sequential_model(spark):
    rng = random.Random(7)
    rows, rid = [], 0
    for key in ["hot"] * 3000 + [f"k{i}" for i in range(300)]:
        rows.append((key, rng.randrange(0, 600_000_000 if key == "hot" else 5_000_000), rid))
        rid += 1
    rows += rows[:50]  # redelivered copies
    got = {r.request_id for r in throttle.throttle(_throttle_frame(spark, rows)).collect()}
    assert got == _model_throttle(rows[:-50])


def test_throttle_key_that_never_pauses(spark):
    # One client every 0.5 s: it spans several range partitions and the
    # accepted chain never rejoins a fresh start, so carries must propagate.
    rows = [("steady", i * 500_000, i) for i in range(4000)]
    rows += [(f"c{i % 40}", (i * 7919) % 30_000_000, 10_000 + i) for i in range(800)]
    got = {r.request_id for r in throttle.throttle(_throttle_frame(spark, rows)).collect()}
    assert got == _model_throttle(rows)


def test_throttle_over_many_partitions_takes_a_fixed_number_of_passes(spark, monkeypatch):
    # One client without a pause over 50 partitions, its gaps chosen so that chains hardly ever meet.
    rng = random.Random(11)
    rows, at = [], 0
    for i in range(6000):
        at += rng.choice([330_000, 470_000, 999_999, 1_000_000])
        rows.append(("proxy", at, i))
    passes = []
    settle = throttle.cut_lineage
    monkeypatch.setattr(throttle, "cut_lineage", lambda df: passes.append(df) or settle(df))
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        frame = _throttle_frame(spark, rows + rows[100:200]).repartition(7)
        kept = throttle.throttle(frame)
        assert {r.request_id for r in kept.collect()} == _model_throttle(rows)
        late = spark.createDataFrame([("hit", "proxy", T0 + dt.timedelta(seconds=900))],
                                     "bucket string, client_key string, last_accepted timestamp")
        after = {r.request_id for r in throttle.throttle(frame, state=late).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(passes) == 2
    assert after == _model_throttle([row for row in rows if row[1] >= 901_000_000])


def test_exit_times_match_a_sequential_pass():
    rng = random.Random(5)
    for _ in range(300):
        times = np.array(sorted(rng.randrange(0, 60) for _ in range(rng.randint(1, 40))))
        thresholds, exits = throttle.exit_map(times, 10)
        for entry in range(int(times[0]) - 12, int(times[0]) + 1):
            last = entry
            for time in times:
                last = int(time) if time - last >= 10 else last
            at = np.searchsorted(thresholds, entry + 10)
            assert (exits[at] if at < len(exits) else entry) == last


def test_beacons_overwrite(spark):
    def at(s):
        return T0 + dt.timedelta(seconds=s)
    hits = spark.createDataFrame([("v", "s", "/", at(0), 1), ("v", "s", "/", at(100), 2)],
                                 "visitor_hash string, site string, page_path string, ts timestamp, request_id long")
    bcn = spark.createDataFrame([("v", "s", "/", 7, at(50), 10), ("v", "s", "/", 9, at(120), 11),
                                 ("v", "s", "/", 4, at(130), 12), ("v", "s", "/other", 5, at(140), 13)],
                                "visitor_hash string, site string, page string, seconds long, ts timestamp, "
                                "request_id long")
    got = {r.hit_id: r.time_on_page for r in beacons.beacon_updates(hits, bcn).collect()}
    assert got == {1: 7, 2: 4}
    full = {r.request_id: r.time_on_page for r in beacons.with_beacons(hits, bcn).collect()}
    assert full == {1: 7, 2: 4}


def test_tiered_summary(spark):
    summaries = spark.createDataFrame(
        [(dt.date(2026, 3, 1), "s", 10, 5, 0.2, 30.0), (dt.date(2026, 3, 2), "s", 20, 10, 0.6, None)],
        "date date, site string, pageviews long, unique_visitors long, bounce_rate double, avg_time_on_page double")
    recent = T0
    hits = spark.createDataFrame(
        [("a", "s", recent, 10), ("a", "s", recent, 20), ("b", "s", recent, 15), ("b", "s", recent, None)],
        "visitor_hash string, site string, created_at timestamp, time_on_page long")
    out = rollup.summary_tiered(hits, summaries, Scope(dt.date(2026, 3, 1), dt.date(2026, 7, 1)),
                                dt.datetime(2026, 7, 2, tzinfo=UTC), 30).collect()[0]
    assert (out.pageviews, out.uniques, out.bounce_rate, out.avg_time, out.approximate) == (34, 17, 0.4, 15.0, True)


def test_rollup_figures(spark):
    day = T0
    hits = spark.createDataFrame(
        [("a", "s", day, 20), ("a", "s", day, 40), ("b", "s", day, None), ("c", "s", day, None)],
        "visitor_hash string, site string, created_at timestamp, time_on_page long")
    r = rollup.daily_rollup(hits).collect()[0]
    assert (r.pageviews, r.unique_visitors, r.bounce_rate, r.avg_time_on_page) == (4, 3, 0.6667, 30.0)


def test_paging_and_names():
    assert check_page(900, 0) == (500, 0)
    with pytest.raises(ValueError):
        check_page(-1, 0)
    with pytest.raises(ValueError):
        reports.check_event_name("bad name")
    with pytest.raises(ValueError):
        Scope(dt.date(2026, 2, 1), dt.date(2026, 1, 1))


def test_live_boundaries(spark):
    now = T0
    rows = [("a", now - dt.timedelta(seconds=300), None), ("b", now - dt.timedelta(seconds=301), None),
            ("c", now - dt.timedelta(seconds=600), now - dt.timedelta(seconds=300)),
            ("d", now - dt.timedelta(seconds=600), now - dt.timedelta(seconds=400)),
            ("e", now + dt.timedelta(seconds=1), None)]
    hits = spark.createDataFrame(rows, "visitor_hash string, created_at timestamp, last_active_at timestamp")
    assert reports.live_visitors(hits, now, 5).collect()[0][0] == 2


def test_beacons_for_a_key_spanning_partitions(spark):
    # One visitor on one page with thousands of pageviews and beacons: the
    # key spans several range partitions, so owners must carry across them.
    rng = random.Random(11)
    hits, bcns = [], []
    for i in range(3000):
        key = "hot" if i % 10 else f"v{i % 7}"
        hits.append((key, "s", "/", T0 + dt.timedelta(milliseconds=rng.randrange(0, 3_600_000)), i))
    for j in range(3000):
        key = "hot" if j % 10 else f"v{j % 7}"
        bcns.append((key, "s", "/", rng.randrange(1, 100),
                     T0 + dt.timedelta(milliseconds=rng.randrange(0, 3_600_000)), 100_000 + j))
    schema_h = "visitor_hash string, site string, page_path string, ts timestamp, request_id long"
    schema_b = "visitor_hash string, site string, page string, seconds long, ts timestamp, request_id long"
    got = {r.hit_id: r.time_on_page for r in
           beacons.beacon_updates(spark.createDataFrame(hits, schema_h), spark.createDataFrame(bcns, schema_b))
           .collect()}
    want = {}
    for key, site, page, seconds, ts, rid in sorted(bcns, key=lambda b: (b[4], b[5])):
        before = [h for h in hits if (h[0], h[1], h[2]) == (key, site, page) and (h[3], h[4]) < (ts, rid)]
        if before:
            want[max(before, key=lambda h: (h[3], h[4]))[4]] = seconds
    assert got == want


def test_utm_fields_from_page_option(spark):
    from sitestats.operators import enrich
    df = spark.createDataFrame(
        [({"page": "/p?utm_source=News%20letter&utm_medium=email", "utm_medium": "cpc"},),
         ({"page": "/plain"},)], "params map<string,string>")
    explicit = df.select(*[c.alias(n) for n, c in enrich.utm_fields().items()]).collect()
    assert [tuple(r) for r in explicit] == [(None, "cpc", None, None, None), (None,) * 5]
    copied = df.select(*[c.alias(n) for n, c in enrich.utm_fields(from_page=True).items()]).collect()
    assert [tuple(r) for r in copied] == [("News letter", "cpc", None, None, None), (None,) * 5]


def test_headline_picks_raw_or_tiered(spark):
    hits = spark.createDataFrame([("a", "s", T0, 10)],
                                 "visitor_hash string, site string, created_at timestamp, time_on_page long")
    summaries = spark.createDataFrame(
        [(dt.date(2026, 5, 1), "s", 8, 4, 0.5, 20.0)],
        "date date, site string, pageviews long, unique_visitors long, bounce_rate double, avg_time_on_page double")
    as_of = dt.datetime(2026, 7, 2, tzinfo=UTC)
    recent = rollup.headline(hits, summaries, Scope(dt.date(2026, 6, 30), dt.date(2026, 7, 1)), as_of, 30).collect()[0]
    assert (recent.pageviews, recent.approximate) == (1, False)
    long = rollup.headline(hits, summaries, Scope(dt.date(2026, 4, 1), dt.date(2026, 7, 1)), as_of, 30).collect()[0]
    assert (long.pageviews, long.uniques, long.approximate) == (9, 5, True)
