"""Argument parsing and validation for the CLI commands."""

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from rainledger.cli import commands
from rainledger.functions.clock import Period, now_ms
from rainledger.jobs.setup import DEFAULT_NAMES
from rainledger.operators.snapshots import RETENTION_DAYS
from rainledger.plans import all_queries
from rainledger.sources.endpoint import MAX_CONNECTIONS
from rainledger.sources.pulls import FIRST_OFFSET, MAX_PAGE_LIMIT

# Read the token from the environment, since arguments are visible in process lists and job logs.
TOKEN_ENV_VAR = "RAINLEDGER_TOKEN"

_NAME_VALUE_KWARGS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}
_URL_HELP = f"the service to ask, with its token in {TOKEN_ENV_VAR}"


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse and validate command-line arguments before a Spark session is started."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "url", None):
        options.token = os.environ.get(TOKEN_ENV_VAR, "").strip()
        if not options.token:
            parser.error(f"--url needs the service's token in {TOKEN_ENV_VAR}")
        if "dataset" in options and not (options.dataset and options.days):
            parser.error("--url needs --dataset and --days")
    if (
        options.command is commands.stream
        and options.kind == "responses"
        and not options.pulls
    ):
        parser.error("the stream of responses needs --pulls")
    if options.command is commands.query:
        options.param = [
            (name, _parse_query_argument(parser, options.name, name, raw_value))
            for name, raw_value in options.param
        ]
    return options


def _parse_query_argument(
    parser: ArgumentParser, query_name: str, param_name: str, raw_value: str
) -> object:
    """Convert a string to the parameter's annotated type in the query function."""
    _, _, *query_params = inspect.signature(
        all_queries()[query_name]
    ).parameters.values()
    param_types = {parameter.name: parameter.annotation for parameter in query_params}
    if param_name not in param_types:
        parser.error(
            f"{query_name} takes {', '.join(param_types) or 'no parameters'}, not {param_name}"
        )
    try:
        return getattr(
            param_types[param_name], "fromisoformat", param_types[param_name]
        )(raw_value)
    except ValueError as error:
        parser.error(f"{param_name}: {error}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rainledger",
        description="Ingest, count and maintain rain-gauge observations. @FILE reads options from a file.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )

    def add_command(
        name: str, command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in (*option_groups, _add_session_arguments):
            add_options(subparser)
        return subparser

    add_command(
        "run",
        commands.run,
        _add_lake_arguments,
        _add_source_arguments,
        _requests,
        _add_stats_arguments,
        _add_retention_arguments,
    )
    add_command(
        "import", commands.import_data, _add_lake_arguments, _add_data_arguments
    )
    add_command("append", commands.append, _add_lake_arguments, _add_data_arguments)
    add_command("merge", commands.merge, _add_lake_arguments, _add_stats_arguments)
    add_command("merge-daily", commands.merge_daily, _add_lake_arguments)
    add_command("upsert", commands.upsert, _add_lake_arguments, _add_data_arguments)
    add_command(
        "maintain", commands.maintain, _add_lake_arguments, _add_retention_arguments
    )
    add_command("check", commands.check, _add_lake_arguments, _add_stats_arguments)
    add_command("repair", commands.repair, _add_lake_arguments, _add_stats_arguments)
    add_command("history", commands.history, _add_lake_arguments)

    setup = add_command("setup", commands.setup, _add_lake_arguments)
    setup.add_argument(
        "--register",
        action="store_true",
        help="keep the tables readable by name in Spark's catalog",
    )

    ingest = add_command(
        "ingest", commands.ingest, _add_lake_arguments, _add_source_arguments, _requests
    )
    ingest.add_argument(
        "--steps",
        type=int,
        default=1,
        help="publish many runs in this many parts, oldest first",
    )

    refetch = add_command("refetch", commands.refetch, _add_lake_arguments, _requests)
    refetch.add_argument("--url", required=True, help=_URL_HELP)
    refetch.add_argument(
        "--by-day",
        action="store_true",
        help="pull each day by itself, so that one can fail alone",
    )

    derive = add_command("derive", commands.derive, _add_lake_arguments)
    derive.add_argument("table", choices=commands.DERIVED_TABLES)

    retract = add_command(
        "retract", commands.retract, _add_lake_arguments, _add_stats_arguments
    )
    retract.add_argument(
        "days",
        type=Period.fromisoformat,
        metavar="FIRST[/LAST]",
        help="when the runs were stamped",
    )

    export = add_command("export", commands.export, _add_lake_arguments)
    export.add_argument("consumer", help="the name under which its mark is kept")
    export.add_argument("folder")

    stream = add_command("stream", commands.stream, _add_lake_arguments)
    stream.add_argument("kind", choices=commands.STREAMS)
    stream.add_argument("inbox", help="the folder in which Parquet files arrive")
    stream.add_argument(
        "--pulls",
        metavar="FOLDER",
        help="holds api_pulls.parquet, for the stream of responses",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval", help="keep running with a batch this often, such as '5 minutes'"
    )

    sql = add_command("sql", commands.sql, _add_lake_arguments, _add_output_arguments)
    sql.add_argument("statement", help="may name parameters as :NAME")
    sql.add_argument(
        "--version", type=int, help="read the tables as they were; default: the latest"
    )

    query = add_command(
        "query", commands.query, _add_data_arguments, _add_output_arguments
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def _add_session_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--local-cores",
        type=int,
        metavar="N",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument("--conf", **_NAME_VALUE_KWARGS, help="a setting of Spark")
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )


def _add_lake_arguments(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "where the tables are, and what they and the jobs are called"
    )
    group.add_argument("--warehouse", required=True, metavar="FOLDER")
    for field_name, default_name in asdict(DEFAULT_NAMES).items():
        group.add_argument(
            f"--{field_name.replace('_', '-')}",
            default=default_name,
            metavar="NAME",
            help="default: %(default)s",
        )


def _add_source_arguments(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("what to ingest")
    source_group = group.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--url", help=_URL_HELP)
    source_group.add_argument(
        "--logged",
        metavar="FOLDER",
        help="holds api_pulls.parquet and api_responses.parquet",
    )
    group.add_argument("--dataset", action="append", help="may be given several times")
    group.add_argument("--days", type=Period.fromisoformat, metavar="FIRST[/LAST]")
    group.add_argument("--first-offset", type=int, default=FIRST_OFFSET)


def _requests(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("how the service is asked")
    group.add_argument("--page-limit", type=int, default=MAX_PAGE_LIMIT)
    group.add_argument(
        "--connections",
        type=int,
        default=MAX_CONNECTIONS,
        help="requests in flight; default: %(default)s",
    )
    group.add_argument("--retry-pause", type=float, default=0, metavar="SECONDS")
    group.add_argument(
        "--stamp-ms",
        type=int,
        default=now_ms(),
        help="repeat a run's stamp to resume it; default: now",
    )


def _add_stats_arguments(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("how stations are counted")
    group.add_argument(
        "--null-is-station",
        action="store_true",
        help="keep one row for all rows without a station",
    )
    group.add_argument(
        "--share-decimals",
        type=int,
        metavar="N",
        help="round the missing share; default: exact",
    )


def _add_retention_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--retention-days",
        type=float,
        default=RETENTION_DAYS,
        help="default: %(default)s",
    )


def _add_data_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds each <table>.parquet, or is a lake",
    )


def _add_output_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--param", **_NAME_VALUE_KWARGS, help="a parameter of the query"
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows as Parquet instead of showing the first",
    )
