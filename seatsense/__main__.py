"""Command line: ``python -m seatsense <command> ...`` (or the same through ``spark-submit``).

Commands:

* ``daily-snapshot SOURCE FOLDER [--as-of TS]`` - publish the report snapshot of the day of ``--as-of``
  (default: now) under FOLDER; a rerun on the same day replaces that day only.
* ``report-file SOURCE PATH [--as-of TS]`` - write the report as one JSON file at PATH and print the
  summary sentence.
* ``backfill SOURCE FOLDER START END [--at HH:MM]`` - rebuild the snapshots of START..END.
* ``job NAME SOURCE [--rows N]`` - run any job of :mod:`seatsense.plans.jobs` and print its rows.

SOURCE is a folder of Parquet tables (``reservation_slots.parquet``, ``reservations.parquet``, ...).
The session comes from ``SparkSession.builder.getOrCreate()``, so master and resources are whatever the
launcher configures.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from seatsense.plans import jobs, snapshots


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="seatsense", description="Booking and customer reports on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily-snapshot", help="publish the dated report snapshot")
    d.add_argument("source")
    d.add_argument("folder")
    d.add_argument("--as-of", type=dt.datetime.fromisoformat, default=None)
    f = sub.add_parser("report-file", help="write the report as one JSON file")
    f.add_argument("source")
    f.add_argument("path")
    f.add_argument("--as-of", type=dt.datetime.fromisoformat, default=None)
    b = sub.add_parser("backfill", help="rebuild past snapshots")
    b.add_argument("source")
    b.add_argument("folder")
    b.add_argument("start", type=dt.date.fromisoformat)
    b.add_argument("end", type=dt.date.fromisoformat)
    b.add_argument("--at", type=dt.time.fromisoformat, default=dt.time(0, 0))
    j = sub.add_parser("job", help="run one job and print its rows")
    j.add_argument("name")
    j.add_argument("source")
    j.add_argument("--rows", type=int, default=50)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"seatsense-{args.command}").getOrCreate()
    if args.command == "daily-snapshot":
        as_of = args.as_of or dt.datetime.now().replace(microsecond=0)
        row = snapshots.daily_analysis_snapshot(spark, args.source, as_of, args.folder).first()
        print(f"published {row['run_date']} under {args.folder}")
    elif args.command == "report-file":
        as_of = args.as_of or dt.datetime.now().replace(microsecond=0)
        print(snapshots.local_report_file(spark, args.source, as_of, args.path).first()["insight"])
    elif args.command == "backfill":
        n = snapshots.snapshot_history_backfill(spark, args.source, args.start, args.end, args.folder,
                                                args.at).count()
        print(f"rebuilt {n} snapshots under {args.folder}")
    else:
        fn = getattr(jobs, f"{args.name}_job", None)
        if fn is None:
            print(f"unknown job {args.name!r}", file=sys.stderr)
            return 2
        fn(spark, args.source).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
