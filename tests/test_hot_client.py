"""The throttle over a whole log in which one client never pauses, against a sequential pass."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitestats.operators.decode import decode_requests
from sitestats.plans import ingest, jobs
from sitestats.sources.tables import read_table


@pytest.mark.parametrize("size", ["sf0001", "sf001"])
def test_throttle_of_a_client_that_never_pauses(spark, request, size):
    folder = request.getfixturevalue(size)
    requests = decode_requests(read_table(spark, folder, "skewed_log")).where(F.col("kind") != "beacon")
    rows = ingest.keyed(ingest.gated(requests)).select(
        "bucket", "client_key", F.unix_micros("ts").alias("at"), "request_id").collect()
    last, accepted = {}, set()
    for bucket, client, at, request_id in sorted(rows, key=tuple):
        if at - last.get((bucket, client), float("-inf")) >= 1_000_000:
            last[bucket, client] = at
            accepted.add(request_id)
    assert {row.request_id for row in jobs.throttle_hot_key(spark, folder).collect()} == accepted
