"""Reading JSON logs with damaged lines, and merging database dumps into a store."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sitestats.plans.imports import import_dump, stored_rows
from sitestats.session import use_utc
from sitestats.sources.json_log import keep_unreadable, read_json_log
from sitestats.sources.store import Store

# Requests and damage below are made up for these tests.
GOOD = {"request_id": 1, "ts": "2026-07-01T10:00:00.123456Z", "method": "GET", "request_uri": "/?hit=1"}


def test_damaged_lines_are_kept_apart(spark, tmp_path):
    use_utc(spark)
    whole = json.dumps(GOOD)
    readable = [
        whole, whole,
        json.dumps(GOOD | {"request_id": 2, "user_agent": 'a "quoted"\nname {é}', "later_field": {"a": [1]}}, ensure_ascii=False),
        "  " + json.dumps(GOOD | {"request_id": 3, "ts": "2026-07-01T12:00:00+02:00"}) + "\t",
    ]
    unreadable = [
        whole[:-1], whole + "}", whole + " x", f"{whole} {whole}", f"{whole},{whole}", f"[{whole}]", whole + ',"end":1} {',
        "", "null", "7", "{}", "no json", "{'request_id': 1}",
        *(json.dumps({key: value for key, value in GOOD.items() if key != missing}) for missing in GOOD),
        json.dumps(GOOD | {"ts": "soon"}), json.dumps(GOOD | {"ts": "2026-02-30T10:00:00Z"}), json.dumps(GOOD | {"ts": 5}),
        json.dumps(GOOD | {"request_id": "one"}), json.dumps(GOOD | {"request_id": 1.5}), json.dumps(GOOD | {"method": None}),
    ]
    log = tmp_path / "log"
    log.mkdir()
    (log / "part.json").write_text("\n".join([*readable, *unreadable]) + "\n", encoding="utf-8")

    rows = sorted(read_json_log(spark, str(log)).collect(), key=lambda row: row["request_id"])
    counts = keep_unreadable(spark, str(log), str(tmp_path / "apart"))

    assert [row["request_id"] for row in rows] == [1, 1, 2, 3]
    assert rows[2]["user_agent"] == 'a "quoted"\nname {é}'
    assert rows[2]["ts"].microsecond == 123456
    assert rows[3]["ts"] - rows[2]["ts"] == dt.timedelta(microseconds=-123456)
    assert counts == {"readable": len(readable), "unreadable": len(unreadable)}
    assert json.loads((tmp_path / "apart" / "counts.json").read_text()) == counts
    kept = [row["value"] for row in spark.read.text(str(tmp_path / "apart" / "lines"), lineSep="\n").collect()]
    assert sorted(kept) == sorted(unreadable)


def _dump(spark, folder, rows, columns):
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/hits.parquet")
    return str(folder)


def test_later_dumps_win_and_repeats_change_nothing(spark, tmp_path):
    use_utc(spark)
    noon = int(dt.datetime(2026, 3, 14, 12, tzinfo=dt.timezone.utc).timestamp())
    day = 86_400
    old = "id long, site string, visitor_hash string, created_at long"
    new = old + ", time_on_page long"
    first = _dump(spark, tmp_path / "1", [(1, "a.example", "v", noon - day), (2, "a.example", "v", noon)], old)
    second = _dump(spark, tmp_path / "2", [(2, "a.example", "v", noon, 20), (3, "a.example", "v", noon, 30)], new)
    third = _dump(spark, tmp_path / "3", [(3, "a.example", "v", noon, 33), (4, "a.example", "v", noon + day, 40)], new)
    root = str(tmp_path / "store")
    Store.create(root).record(spark)

    def run(*dumps):
        for number, folder in dumps:
            import_dump(spark, Store.open(spark, root), folder, number)
        rows = stored_rows(spark, Store.open(spark, root)).collect()
        assert all(row["kind"] == "hit" and row["last_active_at"] is None for row in rows)
        return sorted((row["id"], row["time_on_page"], row["day"].isoformat()) for row in rows if row["time_on_page"]), len(rows)

    assert run((1, first)) == ([], 2)
    everything = ([(2, 20, "2026-03-14"), (3, 33, "2026-03-14"), (4, 40, "2026-03-15")], 4)
    assert run((2, second), (3, third)) == everything
    files = sum(1 for _ in (tmp_path / "store" / "hits").rglob("*.parquet"))
    assert run((2, second), (1, first), (3, third)) == everything
    assert sum(1 for _ in (tmp_path / "store" / "hits").rglob("*.parquet")) == files


@pytest.mark.parametrize("row", [(None, "a.example", "v", 0), (1, "a.example", "v", None)])
def test_dumps_with_unusable_rows_are_refused(spark, tmp_path, row):
    folder = _dump(spark, tmp_path / "1", [row], "id long, site string, visitor_hash string, created_at long")
    store = Store.create(str(tmp_path / "store"))
    with pytest.raises(ValueError, match="without id or time"):
        import_dump(spark, store, folder, 1)
    assert not store.exists(spark, "hits")
