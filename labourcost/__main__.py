"""Command line: run a payroll job or write a report.

    python -m labourcost full-refresh --data DIR --target PATH [--strict]
    python -m labourcost upsert --employee-files GLOB --timesheet-files GLOB --target PATH --quarantine PATH
    python -m labourcost incremental-refresh --data DIR --target PATH --since 2021-09-01T00:00:00
    python -m labourcost staging-load --employee-files GLOB --timesheet-files GLOB --staging DIR
    python -m labourcost report NAME --data DIR --output PATH

``--data`` is a folder holding the staged tables as Parquet (employees,
timesheets, ...).  Reports are written as Parquet.  Spark settings come from
``spark-submit`` or the environment as usual.
"""

import argparse
import datetime
import sys

from labourcost import runs
from labourcost.plans import jobs
from labourcost.session import build_session
from labourcost.sources import export_files, tables


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="labourcost")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("full-refresh")
    p.add_argument("--data", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--table")
    p.add_argument("--strict", action="store_true")

    p = sub.add_parser("upsert")
    p.add_argument("--employee-files", required=True)
    p.add_argument("--timesheet-files", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--quarantine")

    p = sub.add_parser("incremental-refresh")
    p.add_argument("--data", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--since", required=True, type=datetime.datetime.fromisoformat)

    p = sub.add_parser("staging-load")
    p.add_argument("--employee-files", required=True)
    p.add_argument("--timesheet-files", required=True)
    p.add_argument("--staging", required=True)

    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--data", required=True)
    p.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = build_session()

    if args.command == "full-refresh":
        jobs.full_refresh(
            spark,
            tables.employees(spark, args.data),
            tables.timesheets(spark, args.data),
            args.target,
            table_name=args.table,
            strict=args.strict,
        )
    elif args.command == "upsert":
        jobs.upsert_from_exports(
            spark,
            export_files.read_export_lines(spark, args.employee_files),
            export_files.read_export_lines(spark, args.timesheet_files),
            args.target,
            quarantine_location=args.quarantine,
        )
    elif args.command == "incremental-refresh":
        jobs.incremental_refresh(
            spark, tables.employees(spark, args.data), tables.timesheets(spark, args.data), args.target, args.since
        )
    elif args.command == "staging-load":
        jobs.staging_load(
            spark,
            export_files.read_export_lines(spark, args.employee_files),
            export_files.read_export_lines(spark, args.timesheet_files),
            f"{args.staging}/employees",
            f"{args.staging}/timesheets",
            f"{args.staging}/quarantine",
        )
    elif args.command == "report":
        report = getattr(runs, args.name, None)
        if report is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name!r}")
        report(spark, args.data).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
