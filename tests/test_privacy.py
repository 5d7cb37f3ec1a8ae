"""Batch ingest leaves no raw address or user agent behind."""

from __future__ import annotations

from disk import raw_values_in, stored_under

from sitestats.plans import jobs


def test_no_raw_address_or_agent_on_disk(spark, sf0001, tmp_path):
    with stored_under(spark, tmp_path):
        assert jobs.ingest_hits(spark, sf0001).count() and jobs.ingest_events(spark, sf0001).count()
    assert list(tmp_path.rglob("rdd-*"))  # the throttle's checkpoint is among the files
    assert not raw_values_in(tmp_path, sf0001)
