"""Command line for the report jobs.

    python -m linetally sales-by-city <in> <out>
    python -m linetally sales-by-city-year <in> <out> <year>
    python -m linetally logs-analyser <in> <out> <ip>
    python -m linetally requests-by-ip <in> <out>

On a cluster, ship the package and submit this file with the same arguments:
`spark-submit --py-files linetally.zip linetally/__main__.py sales-by-city <in> <out>`.

Validated variants take `--quarantine <folder>` and skip unreadable lines
instead of failing. `<in>` is a text file, folder or glob; with
`--line-table` it is a parquet table of (path, line_no, line) rows; `sales-history` and
`sales-cube` read the point-of-sale export there. Stream jobs read what has arrived in `<in>` since
their last run, bring the table `<out>` up to date and stop. A failed
job prints the reason and exits with status 1; no report lines are written.
"""

from __future__ import annotations

import argparse
import sys

from linetally.plans import jobs
from linetally.session import build_session

JOBS = (
    "sales-by-city",
    "sales-by-city-year",
    "logs-analyser",
    "requests-by-ip",
    "sales-by-city-validated",
    "sales-by-city-year-validated",
    "logs-analyser-validated",
    "sales-by-city-and-year",
    "load-sales",
    "load-access-log",
    "replay-sales-runs",
    "replay-log-runs",
    "top-products",
    "reconcile-sales",
    "sales-history",
    "sales-cube",
    "client-summaries",
    "stream-requests-by-ip",
    "stream-sales-by-city",
)
NEEDS_ARG = {"sales-by-city-year", "logs-analyser", "sales-by-city-year-validated", "logs-analyser-validated"}
NEEDS_QUARANTINE = {
    "sales-by-city-and-year",
    "sales-by-city-validated",
    "sales-by-city-year-validated",
    "logs-analyser-validated",
    "top-products",
    "reconcile-sales",
    "stream-sales-by-city",
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="linetally", description="Sales and access-log report jobs.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("input", help="text file, folder or glob (or a line table with --line-table)")
    parser.add_argument("output", help="report folder (or typed table for the load jobs); must not exist")
    parser.add_argument("arg", nargs="?", help="year for the year reports, client address for the log reports")
    parser.add_argument("--quarantine", help="table for skipped lines (validated and all-years jobs)")
    parser.add_argument("--line-table", action="store_true", help="read <in> as a parquet line table")
    parser.add_argument("--runs", help="parquet table of recorded runs (replay jobs)")
    parser.add_argument("--records", help="parquet table of the point-of-sale export (reconcile-sales)")
    parser.add_argument("--checkpoint", help="folder in which a stream job remembers what it has read")
    parser.add_argument("--compact-every", type=int, help="compact the table after so many batches (stream-requests-by-ip)")
    parser.add_argument("--outcomes", help="table for each replayed run's outcome (replay jobs)")
    parser.add_argument(
        "--status-index", type=int, default=5, help="0-based token of the request part holding the status (log jobs)"
    )
    args = parser.parse_args(argv)
    if args.status_index < 0:
        parser.error("--status-index must be 0 or more")
    if args.job.startswith("replay-") and not (args.runs and args.outcomes):
        parser.error(f"{args.job} needs --runs and --outcomes; the runs' output folders are made below <out>")
    if args.job.startswith("stream-") and not args.checkpoint:
        parser.error(f"{args.job} needs --checkpoint")
    if args.compact_every is not None and args.compact_every < 1:
        parser.error("--compact-every must be 1 or more")
    if args.job == "reconcile-sales" and not args.records:
        parser.error("reconcile-sales needs --records")
    if args.job in NEEDS_ARG and args.arg is None:
        parser.error(f"{args.job} needs a third argument")
    if args.job in NEEDS_QUARANTINE and not args.quarantine:
        parser.error(f"{args.job} needs --quarantine")
    if args.job in {"sales-by-city-year", "sales-by-city-year-validated"}:
        try:
            args.arg = int(args.arg.strip())
        except ValueError:
            parser.error(f"year must be an integer, got {args.arg!r}")
    return args


def run(args: argparse.Namespace) -> None:
    spark = build_session(f"linetally {args.job}")
    source = jobs.JobInput(args.input, line_table=args.line_table)
    job, out, arg, quarantine = args.job, args.output, args.arg, args.quarantine
    if job == "sales-by-city":
        jobs.run_sales_by_city(spark, source, out)
    elif job == "sales-by-city-year":
        jobs.run_sales_by_city_for_year(spark, source, out, arg)
    elif job == "logs-analyser":
        jobs.run_request_report(spark, source, out, arg, args.status_index)
    elif job == "requests-by-ip":
        jobs.run_requests_by_ip(spark, source, out, args.status_index)
    elif job == "sales-by-city-validated":
        jobs.run_sales_by_city_validated(spark, source, out, quarantine)
    elif job == "sales-by-city-year-validated":
        jobs.run_sales_by_city_for_year_validated(spark, source, out, quarantine, arg)
    elif job == "logs-analyser-validated":
        jobs.run_request_report_validated(spark, source, out, quarantine, arg, args.status_index)
    elif job == "sales-by-city-and-year":
        jobs.run_sales_by_city_and_year(spark, source, out, quarantine)
    elif job == "replay-sales-runs":
        jobs.run_sales_run_replay(spark, args.runs, source, args.outcomes, out)
    elif job == "replay-log-runs":
        jobs.run_log_run_replay(spark, args.runs, source, args.outcomes, out)
    elif job == "load-sales":
        jobs.run_load_sales_table(spark, source, out)
    elif job == "load-access-log":
        jobs.run_load_access_log_table(spark, source, out)
    elif job == "top-products":
        jobs.run_top_products(spark, source, out, quarantine)
    elif job == "reconcile-sales":
        jobs.run_reconcile_sales(spark, source, args.records, out, quarantine)
    elif job == "sales-history":
        jobs.run_sales_history(spark, args.input, out)
    elif job == "sales-cube":
        jobs.run_sales_cube(spark, args.input, out)
    elif job == "client-summaries":
        jobs.run_client_summaries(spark, source, out)
    elif job == "stream-requests-by-ip":
        jobs.run_requests_by_ip_stream(spark, source, out, args.checkpoint, args.compact_every)
    elif job == "stream-sales-by-city":
        jobs.run_sales_by_city_stream(spark, source, out, args.checkpoint, quarantine)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    try:
        run(args)
    except Exception as error:
        print(f"linetally {args.job} failed: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
