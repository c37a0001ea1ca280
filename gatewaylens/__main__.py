"""Command line: ``python -m gatewaylens <command> ...``, or on a cluster
``spark-submit --py-files gatewaylens.zip gatewaylens/__main__.py <command> ...``.

Commands:

* ``ingest``  load archive lines (Parquet, archive layout) into a lake: one day
  (``--day``), the latest day (``--latest``) or every day (default);
  ``--strict`` fails a day with rejected lines.
* ``fetch``   fetch days from the extract service into a lake and load them.
* ``stream``  run the incremental ingest over a landing folder once
  (``--available-now``, the scheduled mode) or continuously.
* ``report``  write the reports for a range and source selection as Parquet
  folders under ``--out``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

if __package__ in (None, ""):
    # Run as a file (spark-submit .../gatewaylens/__main__.py): make the
    # package importable from the folder that holds it.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from gatewaylens.session import build_session


def _days(text: str) -> list[str]:
    return [d.strip() for d in text.split(",") if d.strip()]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gatewaylens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="load archive lines into the lake")
    ingest.add_argument("--lines", required=True, help="Parquet archive lines (line_id, file_path, run_id, value)")
    ingest.add_argument("--lake", required=True, help="lake root (raw, rejects, clean)")
    ingest.add_argument("--rules", help="Parquet source_rules table (default rules when absent)")
    which = ingest.add_mutually_exclusive_group()
    which.add_argument("--day", help="one ingest day, YYYY-MM-DD")
    which.add_argument("--latest", action="store_true", help="the latest folder day")
    ingest.add_argument("--strict", action="store_true", help="fail a day with rejected lines")

    fetch = sub.add_parser("fetch", help="fetch days from the extract service and load them")
    fetch.add_argument("--url", required=True, help="URL template with {date}")
    fetch.add_argument("--days", required=True, help="comma-separated days, YYYY-MM-DD")
    fetch.add_argument("--lake", required=True)
    fetch.add_argument("--rules")

    stream = sub.add_parser("stream", help="incremental ingest from a landing folder")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--lake", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--rules")
    stream.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
    stream.add_argument("--every", default="1 minute", help="trigger interval when running continuously")
    stream.add_argument("--max-files-per-trigger", type=int, default=None)

    report = sub.add_parser("report", help="write the usage reports as Parquet")
    report.add_argument("--clean", required=True, help="clean table (partitioned folder or Parquet file)")
    report.add_argument("--out", required=True, help="output folder, one subfolder per report")
    report.add_argument("--start", help="first ingest day (default: open)")
    report.add_argument("--end", help="last ingest day (default: open)")
    report.add_argument("--sources", default=None,
                        help="comma-separated sources; empty string keeps all (default: all but SafeMind)")
    return parser


def _rules(spark, path):
    from gatewaylens.operators.clean import load_source_rules
    from gatewaylens.schemas import SOURCE_RULES_SCHEMA

    if not path:
        return load_source_rules(None)
    return load_source_rules(spark.read.schema(SOURCE_RULES_SCHEMA).parquet(path))


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"gatewaylens-{args.command}")
    from gatewaylens.sources.lake import Lake

    if args.command == "ingest":
        from gatewaylens.plans import ingest as ig
        from gatewaylens.schemas import LINE_SCHEMA

        lines = spark.read.schema(LINE_SCHEMA).parquet(args.lines)
        lake = Lake(args.lake)
        rules = _rules(spark, args.rules)
        if args.day or args.latest:
            day = dt.date.fromisoformat(args.day) if args.day else None
            rows = ig.daily_ingest(lines, lake, day, rules, strict=args.strict)
        elif args.strict:
            rows = ig.load_days(lines, lake, rules, strict=True)
        else:
            rows = ig.backfill_ingest(lines, lake, rules)
        print(f"loaded {rows.count()} clean rows into {lake.clean}")
    elif args.command == "fetch":
        from gatewaylens.plans import ingest as ig
        from gatewaylens.sources.http_extract import read_extract

        lake = Lake(args.lake)
        days = _days(args.days)
        rows = ig.fetch_days(lambda days: read_extract(spark, args.url, days), days, lake, _rules(spark, args.rules))
        print(f"loaded {rows.count()} clean rows into {lake.clean}")
    elif args.command == "stream":
        from gatewaylens.streaming.incremental import run_incremental_ingest, start_incremental_ingest

        lake = Lake(args.lake)
        rules = _rules(spark, args.rules)
        if args.available_now:
            run_incremental_ingest(spark, args.landing, lake, args.checkpoint, rules, args.max_files_per_trigger)
        else:
            query = start_incremental_ingest(spark, args.landing, lake, args.checkpoint, rules,
                                             args.max_files_per_trigger, available_now=False,
                                             processing_time=args.every)
            query.awaitTermination()
    elif args.command == "report":
        from gatewaylens.plans.dashboard import dashboard_reports
        from gatewaylens.schemas import DEFAULT_SOURCES
        from gatewaylens.sources.lake import read_clean

        sources = DEFAULT_SOURCES if args.sources is None else _days(args.sources)
        clean = read_clean(spark, args.clean, args.start, args.end)
        for name, df in dashboard_reports(clean, None, None, sources).items():
            df.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{name}")
        print(f"wrote reports to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
