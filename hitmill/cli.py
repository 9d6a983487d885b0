"""Command-line interface."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from hitmill.loads.ingest import ingest_requests
from hitmill.plans.catalog import discover_queries
from hitmill.reports.figures import write_report_tables
from hitmill.reports.jobs import run_reports
from hitmill.reports.merging import merge_url_reports
from hitmill.reports.refresh import refresh_ip_report
from hitmill.session import build_session
from hitmill.sources.log_files import read_logs
from hitmill.sources.parsing import COMMON_LAYOUT, KEY_VALUE_LAYOUT
from hitmill.sources.tables import read_access_log

_LAYOUTS = {"common": COMMON_LAYOUT, "pairs": KEY_VALUE_LAYOUT}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(args) or 0
    except (AnalysisException, OSError, ValueError) as error:
        print(f"hitmill: {error}", file=sys.stderr)
        return 1


def _reports(args: argparse.Namespace) -> int:
    """Write the status, client, URL and latency reports for a log."""
    output_dirs = args.status_out, args.ip_out, args.url_out, args.latency_out
    outcomes = run_reports(
        _session(args),
        args.log,
        *output_dirs,
        resume=args.resume,
        layout=_LAYOUTS[args.layout],
    )
    for report, outcome in outcomes.items():
        print(
            f"{report}: {outcome.state}"
            + (f" ({outcome.error})" if outcome.error else "")
        )
    return 0 if all(outcomes.values()) else 1


def _tables(args: argparse.Namespace) -> None:
    """Write the metrics of the four reports as one Parquet table."""
    write_report_tables(_session(args), args.log, args.out, _LAYOUTS[args.layout])


def _refresh(args: argparse.Namespace) -> None:
    """Incrementally update an existing client report from a new log."""
    lines = read_logs(_session(args), args.log)
    changes = refresh_ip_report(
        lines, args.report, args.delivery, _LAYOUTS[args.layout]
    )
    for action, client_count in sorted(changes.groupBy("action").count().collect()):
        print(f"{action}: {client_count}")


def _merge(args: argparse.Namespace) -> None:
    """Merge existing URL reports into a new one."""
    merge_url_reports(_session(args), args.reports, args.out)


def _ingest(args: argparse.Namespace) -> None:
    """Load a data directory's raw access log into a typed table and a quarantine table."""
    lines = read_access_log(_session(args), args.data_dir)
    ingest_requests(lines, args.table, args.quarantine, _LAYOUTS[args.layout])


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query)}")


def _query(args: argparse.Namespace) -> None:
    """Run a named query on the tables in a data directory."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(f"there is no query {args.name!r}; see 'hitmill list'")
    result = queries[args.name](_session(args), args.data_dir)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=60)


def _session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hitmill", description="Access-log analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for positional in positionals:
            command.add_argument(positional)
        return command

    reports = add_command(
        "reports", _reports, "log", "status_out", "ip_out", "url_out", "latency_out"
    )
    reports.add_argument(
        "--resume", action="store_true", help="write only what is not finished"
    )
    tables = add_command("tables", _tables, "log", "out")
    refresh = add_command("refresh", _refresh, "log", "report", "delivery")
    ingest = add_command("ingest", _ingest, "data_dir", "table", "quarantine")
    for command in (reports, tables, refresh, ingest):
        command.add_argument(
            "--layout", choices=_LAYOUTS, default="common", help="line layout"
        )
    add_command("merge", _merge, "out").add_argument("reports", nargs="+")
    add_command("list", _list)
    output = add_command(
        "query", _query, "name", "data_dir"
    ).add_mutually_exclusive_group()
    output.add_argument(
        "--out", help="store the result as Parquet instead of showing its start"
    )
    output.add_argument("--explain", action="store_true", help="show the plan instead")
    return parser
