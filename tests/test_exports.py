"""Exports write one ordered CSV with fixed headers, and JSON rows read back equal."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

from sitestats.operators import export, reports
from sitestats.plans import jobs
from sitestats.sources.tables import read_table


def _one_csv(folder: str) -> list[list[str]]:
    files = glob.glob(os.path.join(folder, "*.csv"))
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as handle:
        return list(csv.reader(handle))


def test_pages_csv_round_trip(spark, sf001):
    rows = export.export_pages(read_table(spark, sf001, "hits"), jobs.REPORT_SCOPE)
    out = os.path.join(tempfile.mkdtemp(prefix="run-export-"), "pages")
    export.write_csv(rows, export.PAGES_HEADERS, out)
    lines = _one_csv(out)
    assert lines[0] == ["Page", "Pageviews", "Unique Visitors"]
    expected = [[r.page, str(r.pageviews), str(r.unique_visitors)] for r in rows.orderBy("position").collect()]
    assert lines[1:] == expected


def test_events_csv_keeps_text_and_nulls(spark, sf001):
    rows = export.export_events(read_table(spark, sf001, "custom_events"), jobs.REPORT_SCOPE)
    out = os.path.join(tempfile.mkdtemp(prefix="run-export-"), "events")
    export.write_csv(rows, export.EVENT_HEADERS, out)
    lines = _one_csv(out)
    assert lines[0] == ["Date", "Name", "Value", "Props", "Visitor Hash", "Page", "Country", "Device", "Browser", "OS"]
    expected = [["" if v is None else str(v) for v in r[1:]] for r in rows.orderBy("position").collect()]
    assert lines[1:] == expected


def test_report_json_reads_back(spark, sf001):
    report = reports.all_breakdowns(read_table(spark, sf001, "hits"), jobs.REPORT_SCOPE)
    out = os.path.join(tempfile.mkdtemp(prefix="run-json-"), "report")
    export.write_report_json(report, out)
    back = spark.read.schema(report.schema).json(out)
    assert sorted(back.collect()) == sorted(report.collect())
    first = open(glob.glob(os.path.join(out, "*.json"))[0], encoding="utf-8").readline()
    assert '"value":' in first and '"rank":' in first
