"""Helpers to run reference SQL in DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("request_log", "hits", "patchy_hits", "custom_events", "daily_summaries", "geo_ranges",
          "salts", "site_domains", "country_names")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same(spark_result, sql_result):
    s_cols, s_rows = spark_result
    d_cols, d_rows = sql_result
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    assert len(s_sorted) == len(d_sorted), (len(s_sorted), len(d_sorted))
    for a, b in zip(s_sorted, d_sorted):
        assert a == b, (a, b)
