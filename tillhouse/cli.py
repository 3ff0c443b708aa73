"""Command-line interface for streaming jobs, batch loads, reports and models."""

from __future__ import annotations

import argparse
import inspect
import signal
from collections.abc import Callable, Sequence
from datetime import date, datetime
from threading import Thread
from types import ModuleType, NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import catalogue, demand, propensity, recommendations, segments
from tillhouse.plans import layers, loads, replays
from tillhouse.reports import audits, buyers, journeys, sales, search, sketches, traffic
from tillhouse.session import build_session
from tillhouse.sources.jdbc import Database
from tillhouse.streaming import warehouse
from tillhouse.streaming.layout import Layout
from tillhouse.streaming.runtime import Mode, Settings

# Maps each command to its help text and the modules whose (spark, data_dir) functions it exposes.
_BATCH_COMMANDS = {
    "layer": ("compute a warehouse layer from stored history", [layers]),
    "load": ("build or maintain a table from stored history", [loads]),
    "replay": ("run streaming jobs over stored history to its end", [replays]),
    "report": (
        "analyse stored history",
        [audits, buyers, journeys, sales, search, sketches, traffic],
    ),
    "model": (
        "learn from stored history and score it",
        [catalogue, demand, propensity, recommendations, segments],
    ),
}
_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _named_location(text: str) -> tuple[str, str]:
    name, separator, location = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=LOCATION, not {text!r}")
    return name, location


def _add_run_command(subparsers) -> None:
    help_lines = [
        f"  {name:18}{_get_doc_summary(job.flows)}"
        for name, job in warehouse.JOBS.items()
    ]
    help_lines += [
        f"  {name:18}{', '.join(job.name for job in jobs)}"
        for name, jobs in warehouse.JOB_GROUPS.items()
    ]
    parser = subparsers.add_parser(
        "run",
        help="start or resume streaming jobs",
        epilog="\n".join(["jobs and groups of jobs:", *help_lines]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    defaults, add = Settings(), parser.add_argument
    add(
        "jobs",
        nargs="+",
        metavar="JOB",
        choices=[*warehouse.JOBS, *warehouse.JOB_GROUPS],
    )
    add(
        "--input",
        action="append",
        default=[],
        type=_named_location,
        metavar="NAME=LOCATION",
        help="a topic or table that lies outside the output folder; may be repeated",
    )
    add("--output", required=True, help="folder for topics, tables and quarantine")
    add("--checkpoint", required=True, help="folder for input positions and state")
    add("--mode", type=Mode, choices=list(Mode), default=defaults.mode)
    add(
        "--disorder",
        help="how far a row may lag, such as '3 seconds'; default: the job's own",
    )
    add(
        "--max-lead-ms",
        type=int,
        default=defaults.max_lead_ms,
        help="lead over the clock allowed",
    )
    add(
        "--drop-late",
        dest="keep_late",
        action="store_false",
        help="do not quarantine late rows",
    )
    add(
        "--wait-for-all",
        action="store_true",
        help="product statistics wait for every input",
    )
    add(
        "--batch-bytes",
        type=int,
        help="size of a final run's batches; measures the disorder",
    )
    add(
        "--batch-limit",
        type=int,
        help="most files or broker records per input and batch",
    )
    add("--interval", default=defaults.interval, help="time between live batches")
    add(
        "--as-of", type=datetime.fromisoformat, help="moment for ages and report stamps"
    )
    add(
        "--join-spread",
        type=int,
        default=defaults.join_spread,
        help="tasks per order in joins",
    )
    add(
        "--hot-order-lines",
        type=int,
        default=defaults.hot_order_lines,
        help="lines per join task",
    )
    add(
        "--hold-ms",
        type=int,
        default=defaults.hold_ms,
        help="time to gather a device's events",
    )
    add("--amount", choices=[defaults.amount, "total_amount"], default=defaults.amount)
    add(
        "--database",
        type=Database,
        metavar="JDBC_URL",
        help="also keep the summaries here",
    )
    add(
        "--dimension-database",
        type=Database,
        metavar="JDBC_URL",
        help="take dimensions from here",
    )
    add("--echo", action="store_true", help="also print summary rows")
    parser.set_defaults(execute=_run_jobs)


def _run_jobs(spark: SparkSession, options: dict) -> None:
    jobs = warehouse.select_jobs(options.pop("jobs"))
    layout = Layout(
        options.pop("output"),
        options.pop("checkpoint"),
        dict(options.pop("input")),
        options.pop("database"),
        options.pop("dimension_database"),
    )
    settings = Settings(**options)
    if settings.mode is Mode.LIVE:
        _stop_on_signal(spark)
    warehouse.run_jobs(spark, jobs, layout, settings)


def _stop_on_signal(spark: SparkSession) -> None:
    """Register SIGINT and SIGTERM handlers that gracefully stop the active streaming queries."""

    def stop_queries() -> None:
        for query in spark.streams.active:
            query.stop()

    # The handler interrupts a call into Spark, so further calls must run on a separate thread.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: Thread(target=stop_queries).start())


def discover_plans(module: ModuleType) -> list[Callable[..., DataFrame]]:
    """Find public functions defined in `module` that map (spark, data_dir) to a DataFrame."""
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation == "DataFrame"
    ]


def _add_plan_command(subparsers, plan: Callable[..., DataFrame]) -> None:
    """Add a subcommand for `plan`, with an option for each parameter after (spark, data_dir)."""
    parser = subparsers.add_parser(
        plan.__name__, help=_get_doc_summary(plan), description=inspect.getdoc(plan)
    )
    parser.add_argument("data_dir", help="folder with the stored tables")
    for parameter in list(inspect.signature(plan, eval_str=True).parameters.values())[
        2:
    ]:
        arg_types = get_args(parameter.annotation) or [parameter.annotation]
        (arg_type,) = set(arg_types) - {NoneType}
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_CONVERTERS.get(arg_type, arg_type),
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
        )
    parser.add_argument(
        "--save", help="new folder for the result; without it some rows are shown"
    )
    parser.set_defaults(execute=_run_plan, plan=plan)


def _run_plan(spark: SparkSession, options: dict) -> None:
    plan = options.pop("plan")
    output_path = options.pop("save")
    result_df = plan(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="tillhouse")
    subparsers = parser.add_subparsers(required=True)
    _add_run_command(subparsers)
    for name, (help_text, modules) in _BATCH_COMMANDS.items():
        command_parser = subparsers.add_parser(name, help=help_text)
        plan_subparsers = command_parser.add_subparsers(required=True, metavar="NAME")
        for module in modules:
            for plan in discover_plans(module):
                _add_plan_command(plan_subparsers, plan)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    options.pop("execute")(build_session(), options)
