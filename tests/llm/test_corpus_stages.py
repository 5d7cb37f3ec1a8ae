"""Stages of the corpus pipeline over rows without an id and rows that repeat one."""

from __future__ import annotations

import corpus_pipeline


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, "a"), (2, long + " end", "a"), (3, "same row", "b"), (3, "same row", "b"),
            (4, "second version", "c"), (4, "first version", "d"), (None, long, "e"), (None, long, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").select(docs.columns).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [rows[0], rows[2], (4, "first version", "d"), rows[6], rows[7]], key=str)
