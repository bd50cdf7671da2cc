"""CLI commands: `epipanel report`, `profile`, `land`, `land-copies`, `query` and `list`."""

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from epipanel.functions.parsing import ISO_DATE
from epipanel.operators.checks import Limits
from epipanel.operators.metrics import MetricRules
from epipanel.plans.landing import PLAIN_TABLES, land_copies, land_table
from epipanel.plans.profile import run_profile
from epipanel.plans.report import ReportSettings, get_current_version_path, run_report
from epipanel.queries.index import all_queries
from epipanel.session import build_session
from epipanel.sources.csv_files import NoUsableCopyError
from epipanel.sources.tables import read_table, save

FAILED_TO_RUN, FAILED_CHECK = 1, 3

# Query-specific parameters, mapped to the CLI flags that set them.
_QUERY_FLAGS = {
    "limits": "--today",
    "compared": "--compare",
    "through": "--through",
    "list_id": "--list-id",
}
_SOURCE_HELP = "the feed: a file, or a folder of files with one header"
_DATA_HELP = "the folder with the landed tables"
_LOCATION_HELP = "a location to keep; repeat it for more (default: all)"
_TODAY_HELP = (
    "the day that the date check takes for today, as yyyy-MM-dd (default: the clock's)"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("epipanel").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    try:
        return options.run(options) or 0
    except (AnalysisException, NoUsableCopyError, OSError, ValueError) as error:
        print(f"epipanel: {error}", file=sys.stderr)
        return FAILED_TO_RUN


def _run_report(options: argparse.Namespace) -> int:
    settings = ReportSettings(
        locations=options.location,
        compared=options.compare,
        limits=options.limits or Limits(),
        rules=MetricRules(measure=options.measure),
        date_format=options.date_format,
        keep_time=options.keep_time,
        csv_copies=not options.no_csv,
    )
    spark = _get_session(options)
    path = run_report(
        spark, options.source, options.output, settings, run_id=options.run_id
    )
    print(version_path := get_current_version_path(spark, path))
    failed_checks = read_table(spark, f"{version_path}/checks").filter("NOT passed")
    return FAILED_CHECK if options.strict and not failed_checks.isEmpty() else 0


def _run_profile(options: argparse.Namespace) -> None:
    profile = run_profile(
        _get_session(options), options.source, options.output, options.location
    )
    profile.show(truncate=False, vertical=True)


def _run_land(options: argparse.Namespace) -> None:
    land_table(_get_session(options), options.source, options.data, options.table)


def _run_land_copies(options: argparse.Namespace) -> None:
    land_copies(
        _get_session(options),
        {name: paths for name, *paths in options.feed},
        options.data,
    )


def _run_query(options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    query_params = inspect.signature(query).parameters
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    if unsupported := [
        flag
        for name, flag in _QUERY_FLAGS.items()
        if name in provided.keys() - query_params
    ]:
        raise ValueError(f"{options.name} does not take {', '.join(unsupported)}")
    provided.setdefault("limits", Limits())
    kwargs = {name: provided[name] for name in provided.keys() & query_params}
    result = query(_get_session(options), options.data, **kwargs)
    if options.output:
        result = save(result, f"{options.output}/result")
    result.show(options.show)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "epipanel", description="Daily epidemic figures on Spark."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="log only warnings and errors"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    _add_report_arguments(
        commands.add_parser("report", help="write the checked report of a CSV feed")
    )
    _add_profile_arguments(
        commands.add_parser("profile", help="profile and sample a CSV feed")
    )
    _add_land_arguments(
        commands.add_parser("land", help="store a CSV feed as a landed table")
    )
    _add_land_copies_arguments(
        commands.add_parser("land-copies", help="land the copies of many feeds")
    )
    _add_query_arguments(
        commands.add_parser("query", help="run a ready-made query on landed tables")
    )
    commands.add_parser("list", help="name the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _add_report_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_report)
    add_arg = parser.add_argument
    add_arg("source", nargs="+", help="the feed, or copies of it to try in this order")
    add_arg("--output", required=True, help="the report's folder")
    add_arg("--location", action="append", help=_LOCATION_HELP)
    add_arg(
        "--compare",
        action="append",
        help="a column of the wide tables (default: --location)",
    )
    add_arg("--measure", default="new_cases", help="the daily count to report on")
    add_arg("--date-format", default=ISO_DATE, help="such as dd/MM/yyyy")
    add_arg(
        "--today", dest="limits", type=_parse_limits, metavar="DAY", help=_TODAY_HELP
    )
    add_arg(
        "--keep-time", action="store_true", help="keep several readings of a day apart"
    )
    add_arg("--run-id", help="give a stopped run's name again to resume it")
    add_arg("--no-csv", action="store_true", help="write no CSV copies")
    add_arg(
        "--strict",
        action="store_true",
        help=f"exit with {FAILED_CHECK} if a check failed",
    )


def _add_profile_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_profile)
    add_arg = parser.add_argument
    add_arg("source", help=_SOURCE_HELP)
    add_arg("--output", required=True, help="the folder to write to")
    add_arg("--location", action="append", help=_LOCATION_HELP)


def _add_land_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_land)
    add_arg = parser.add_argument
    add_arg("table", choices=PLAIN_TABLES, help="the table to replace")
    add_arg("source", help=_SOURCE_HELP)
    add_arg("--data", required=True, help=_DATA_HELP)


def _add_land_copies_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_land_copies)
    add_arg = parser.add_argument
    add_arg(
        "--feed",
        nargs="+",
        action="append",
        required=True,
        help="a name, then its copies",
    )
    add_arg("--data", required=True, help=_DATA_HELP)


def _add_query_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_query)
    add_arg = parser.add_argument
    add_arg("name", choices=all_queries(), metavar="name", help="see `epipanel list`")
    add_arg("--data", required=True, help=_DATA_HELP)
    add_arg("--output", help="a folder for the query's tables and its `result`")
    add_arg("--show", type=int, default=20, help="the number of rows to print")
    add_arg(
        "--today", dest="limits", type=_parse_limits, metavar="DAY", help=_TODAY_HELP
    )
    add_arg(
        "--compare", dest="compared", action="append", help="a location of a wide table"
    )
    add_arg(
        "--through",
        type=dt.date.fromisoformat,
        help="the last day of history or of training",
    )
    add_arg("--list-id", type=int, help="the watchlist to lay out as a wide table")


def _parse_limits(today: str) -> Limits:
    return Limits(today=dt.date.fromisoformat(today))
