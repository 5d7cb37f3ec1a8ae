"""Day-by-day ingest equals one run over the whole log, and rerunning a day changes nothing."""

from __future__ import annotations

from disk import raw_values_in, stored_under

from sitestats.plans import daily, jobs
from sitestats.session import work_dir
from sitestats.sources.store import Store
from sitestats.sources.tables import read_table


def test_daily_batches_equal_single_run_and_rerun_is_idempotent(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "request_log")
    dims = [read_table(spark, sf0001, n) for n in ("salts", "geo_ranges", "site_domains")]
    root = work_dir(spark, "daily-test")
    store = Store.create(root + "/store")
    with stored_under(spark, tmp_path):
        processor = daily.ingest_daily(spark, log, str(tmp_path / "state"), *dims, store)
    stored = {r.id: r for r in store.read(spark, "hits").collect()}
    assert not raw_values_in(tmp_path, sf0001)
    single = {r.id: r for r in jobs.ingest_hits(spark, sf0001).collect()}
    assert stored == single
    days = daily.arrival_days(log)
    daily.ingest_day(processor, log, days[2], 2, store)
    assert {r.id: r for r in store.read(spark, "hits").collect()} == stored
