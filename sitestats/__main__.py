"""Run one job from the command line.

    python -m sitestats list
    python -m sitestats top_pages /data/tables                 # print the first rows
    python -m sitestats top_pages /data/tables --out /data/out  # write Parquet
    python -m sitestats site_report /data/tables --from 2026-05-01 --to 2026-05-31 --sites shop.example --limit 20
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from sitestats.plans import jobs
from sitestats.session import build_session


def available() -> list[str]:
    """Public job functions of the catalogue: those taking (spark, tables_dir) first."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main() -> None:
    parser = argparse.ArgumentParser(prog="sitestats", description="Run a sitestats job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    scope = parser.add_argument_group("site_report", "without dates: the last eight days; without sites: all")
    scope.add_argument("--from", dest="date_from", help="first day, YYYY-MM-DD")
    scope.add_argument("--to", dest="date_to", help="last day, YYYY-MM-DD")
    scope.add_argument("--sites", help="comma-separated site names")
    scope.add_argument("--limit", default="50", help="rows per ranked table, at most 500")
    args = parser.parse_args()
    if args.job == "list":
        print("\n".join(available()))
        return
    if args.job not in available() or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; known jobs: {', '.join(available())}")
    spark = build_session(f"sitestats-{args.job}", master=args.master)
    chosen = {}
    if args.job == "site_report":
        chosen = {"date_from": args.date_from, "date_to": args.date_to, "sites": args.sites, "limit": args.limit,
                  "as_of": dt.datetime.now(dt.timezone.utc)}
    result = getattr(jobs, args.job)(spark, args.tables_dir, **chosen)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
