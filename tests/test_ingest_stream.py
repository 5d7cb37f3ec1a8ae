"""Stream ingest over two arrivals: stored by day, equal to batch ingest, and without raw client data."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from disk import raw_values_in, stored_under

from sitestats.operators.decode import decode_requests
from sitestats.plans import ingest
from sitestats.sources.store import Store, stored_days
from sitestats.sources.tables import read_table
from sitestats.streaming.ingest_stream import run_ingest_stream


def rows_of(table):
    return sorted(map(str, table.collect()))


def test_finished_days_enter_the_store_once(spark, sf0001, tmp_path):
    dims = [read_table(spark, sf0001, name) for name in ("salts", "geo_ranges", "site_domains")]
    log = pq.read_table(f"{sf0001}/request_log.parquet").sort_by("request_id")
    times = log.column("ts").to_pandas()
    on_time = log.filter((~(times < times.cummax().shift(1) - dt.timedelta(hours=1))).to_numpy())
    pq.write_table(on_time, tmp_path / "on-time.parquet")
    landing, root = tmp_path / "landing", tmp_path / "run"
    landing.mkdir()
    half = log.num_rows // 2
    with stored_under(spark, root):
        for part, rows in enumerate((log.slice(0, half), log.slice(half))):
            pq.write_table(rows, landing / f"part-{part}.parquet")
            processor = run_ingest_stream(spark, str(landing), str(root), *dims, input_ended=part == 1)
        assert not raw_values_in(root, sf0001)

        requests = decode_requests(spark.read.schema(read_table(spark, sf0001, "request_log").schema).parquet(
            str(tmp_path / "on-time.parquet")))
        expected = rows_of(ingest.ingest_hits(requests, *dims))
        assert rows_of(processor.hits()) == expected
        assert rows_of(processor.events()) == rows_of(ingest.ingest_events(requests, *dims))

        end = (times.max() - dt.timedelta(hours=1)).date()
        store = Store.open(spark, f"{root}/store")
        days = stored_days(spark, store.path("hits"))
        assert days and max(days) == end - dt.timedelta(days=1)
        finished = rows_of(store.read(spark, "hits"))
        assert set(finished) < set(expected)

        # A batch that failed after it had stored its days stores them again.
        processor._store_days(None, end, 1)
        assert rows_of(store.read(spark, "hits")) == finished
