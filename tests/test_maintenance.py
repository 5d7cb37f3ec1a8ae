"""Maintenance runs of a store: summaries, retention, budget, salts and what later runs remember."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitestats.operators import rollup
from sitestats.operators.scope import Scope
from sitestats.plans import jobs, maintenance
from sitestats.session import work_dir
from sitestats.sources import store as stores
from sitestats.sources.store import Store, import_tables
from sitestats.sources.tables import read_table

AS_OF = jobs.MAINTENANCE_AS_OF


@pytest.fixture()
def store(spark, sf0001):
    return import_tables(spark, sf0001, Store.create(work_dir(spark, "maintenance-test")))


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_summary_rows_equal_the_separate_reports(spark, sf0001):
    hits = read_table(spark, sf0001, "hits")
    rows = {(r.date, r.site): r for r in rollup.summary_rows(hits).collect()}
    figures = rollup.daily_rollup(hits).collect()
    assert len(rows) == len(figures)
    tops, campaigns = {}, {}
    for r in sorted(rollup.daily_top_values(hits).collect(), key=lambda r: r.rank):
        tops.setdefault((r.date, r.site, r.dimension), []).append((r.value, r.visitors))
    for r in sorted(rollup.daily_top_utm(hits).collect(), key=lambda r: r.rank):
        campaigns.setdefault((r.date, r.site), []).append((r.source, r.medium, r.campaign, r["count"]))
    for figure in figures:
        row = rows[figure.date, figure.site]
        assert tuple(row)[:6] == tuple(figure)
        for name, column, _ in stores.schemas.SUMMARY_TOP_COLUMNS:
            assert [tuple(v) for v in row[name]] == tops.get((row.date, row.site, column), [])
        assert [tuple(v) for v in row.utm_summary] == campaigns.get((row.date, row.site), [])


def test_cleanup_loses_no_pageview_and_a_rerun_changes_nothing(spark, store):
    known = store.read(spark, "daily_summaries").select("date", "site").collect()
    hits = store.read(spark, "hits").groupBy(F.col("day").alias("date"), "site").count().collect()
    added = maintenance.daily_cleanup(spark, store, AS_OF, 90).collect()
    assert store.read(spark, "daily_summaries").count() == len(known) + len(added)
    known = {tuple(row) for row in known}
    assert {(r.date, r.site): r.pageviews for r in added} == {
        (r.date, r.site): r["count"] for r in hits if r.date < dt.date(2026, 4, 2) and (r.date, r.site) not in known}
    assert store.read(spark, "hits").agg(F.min("day")).first()[0] >= dt.date(2026, 4, 2)
    state = [_rows(store.read(spark, name)) for name in ("hits", "custom_events", "daily_summaries")]
    assert maintenance.daily_cleanup(spark, store, AS_OF, 90).count() == 0
    assert [_rows(store.read(spark, name)) for name in ("hits", "custom_events", "daily_summaries")] == state
    assert not maintenance.expired_partitions(spark, store)


def test_a_later_process_goes_on_from_the_files(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "_CREATED_ROOTS", set())          # as in a process that did not make the store
    size = store.size(spark)
    again = Store.open(spark, store.root)
    maintenance.daily_cleanup(spark, again, AS_OF, 90, max_size_mb=size / 2e6)
    manifest = Store.open(spark, store.root).manifest(spark)
    assert manifest.cutoff == dt.date(2026, 6, 1) and manifest.size_bytes == size and again.size(spark) < size
    # The expired days are out of every reader's sight, but another process's files are not deleted.
    assert again.read(spark, "hits").agg(F.min("day")).first()[0] >= dt.date(2026, 6, 1)
    assert maintenance.expired_partitions(spark, again)
    # Later runs within budget do not bring days back.
    maintenance.daily_cleanup(spark, again, AS_OF, 90)
    assert again.manifest(spark).cutoff == dt.date(2026, 6, 1)
    sources = {r.date: r.source for r in maintenance.history(spark, again, Scope(dt.date(2026, 5, 31), dt.date(2026, 6, 1))).collect()}
    assert list(sources.values()) == ["summary", "raw"]
    with pytest.raises(PermissionError):
        stores.drop_days_before(spark, store.path("hits"), dt.date(2027, 1, 1))


def test_folders_without_a_manifest_are_refused(spark, tmp_path):
    with pytest.raises(PermissionError):
        Store.open(spark, str(tmp_path))


def test_two_runs_cannot_write_the_same_version(spark, store, monkeypatch):
    stale = store.manifest(spark)
    store.record(spark)
    monkeypatch.setattr(Store, "manifest", lambda self, spark: stale)
    with pytest.raises(RuntimeError):
        store.record(spark)


def test_retention_and_budget_jobs(spark, sf0001):
    left = jobs.apply_retention(spark, sf0001).collect()
    assert min(r.day for r in left) >= dt.date(2026, 4, 2)
    hits = read_table(spark, sf0001, "hits")
    assert sum(r.rows for r in left if r.table_name == "hits") == hits.where("created_at >= '2026-04-02'").count()
    added = jobs.shrink_to_budget(spark, sf0001)
    expected = rollup.missing_summaries(hits, read_table(spark, sf0001, "daily_summaries"), dt.date(2026, 6, 1))
    assert _rows(added) == _rows(expected)


def test_salts_rotate_once_a_day(spark, sf0001):
    store = Store.create(work_dir(spark, "salt-test"))
    read_table(spark, sf0001, "salts").write.parquet(store.path("salts"))
    today = dt.datetime(2026, 7, 7, 9, tzinfo=dt.timezone.utc)
    known = {r.day: r.salt for r in store.read(spark, "salts").collect()}
    kept = maintenance.rotate_salts(spark, store, today).collect()
    assert [tuple(r) for r in kept] == [(today.date(), known[today.date()])]
    assert maintenance.rotate_salts(spark, store, today).collect() == kept
    fresh = maintenance.rotate_salts(spark, store, today + dt.timedelta(days=1)).collect()
    assert len(fresh) == 1 and fresh[0].salt not in known.values()
