"""Command-line interface. See `python -m floorcast --help`."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import date
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from floorcast.dashboard import Dashboard
from floorcast.functions.dates import PERIOD_UNITS
from floorcast.modeling.boosting import Family, override_family_ranges
from floorcast.modeling.budget import (
    BRIEF_BUDGET,
    FULL_BUDGET,
    QUICK_BUDGET,
    STAGED_BUDGET,
    Budget,
)
from floorcast.plans.daily import STAGES, run_daily
from floorcast.queries.directory import QUERIES
from floorcast.queries.inputs import RUN_DATE
from floorcast.reports.exploration import MEASURES
from floorcast.session import build_session
from floorcast.sources.landing import Landing
from floorcast.storage.warehouse import KEY_BUCKETS, Warehouse
from floorcast.streaming.launch import STREAM_NAMES, launch_stream

_BUDGETS = {
    "full": FULL_BUDGET,
    "staged": STAGED_BUDGET,
    "brief": BRIEF_BUDGET,
    "quick": QUICK_BUDGET,
}
_BUDGET_OPTIONS = [field.name for field in fields(Budget)]
_VIEWS = {
    name: view for name, view in getmembers(Dashboard, isfunction) if name[0] != "_"
}

# Options forwarded to the selected job or report as keyword arguments of the same name.
_FORWARDED_OPTIONS = (
    "codes",
    "readable",
    "count",
    "x",
    "y",
    "size",
    "columns",
    "units",
)
_FORWARDED_OPTIONS += ("retrain_after", "families", "cutoffs", "run_dates")


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _collect_job_arguments(job: Callable, options: argparse.Namespace) -> dict:
    """Return the supplied options as keyword arguments for `job`, exiting if any is unsupported."""
    kwargs = {name: getattr(options, name, None) for name in _FORWARDED_OPTIONS}
    kwargs = {name: value for name, value in kwargs.items() if value is not None}
    if unsupported := kwargs.keys() - signature(job).parameters.keys():
        raise SystemExit(f"{job.__name__} takes no {', '.join(sorted(unsupported))}")
    return kwargs


def _resolve_budget(job: Callable, options: argparse.Namespace) -> Budget:
    """Return the selected search budget, or the job's default, with per-field overrides applied."""
    budget_options = {name: getattr(options, name) for name in _BUDGET_OPTIONS}
    overrides = {
        name: value for name, value in budget_options.items() if value is not None
    }
    return replace(
        options.budget or signature(job).parameters["budget"].default, **overrides
    )


def _families(text: str) -> tuple[Family, ...]:
    return override_family_ranges(json.loads(text))


def _open_writable_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    return Warehouse(spark, options.warehouse, key_buckets=options.key_buckets)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run stages of the daily job."""
    landing = Landing(spark, options.landing)
    warehouse = _open_writable_warehouse(spark, options)
    train_kwargs = {
        "budget": _resolve_budget(run_daily, options),
        **_collect_job_arguments(run_daily, options),
    }
    executed_stages = run_daily(
        landing, warehouse, options.run_date, options.stages or STAGES, **train_kwargs
    )
    print("ran:", ", ".join(executed_stages))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream incoming files into the warehouse tables."""
    landing = Landing(spark, options.landing)
    warehouse = _open_writable_warehouse(spark, options)
    launch_stream(
        options.name, landing, warehouse, options.run_date, options.interval
    ).awaitTermination()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report on the warehouse tables."""
    dashboard = Dashboard(Warehouse(spark, options.warehouse).snapshot())
    view = _VIEWS[options.name]
    _write_or_show(view(dashboard, **_collect_job_arguments(view, options)), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    snapshot = Warehouse(spark, options.warehouse).snapshot()
    _write_or_show(snapshot.sql(options.text, **dict(options.param)), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a single job or report directly on the landing tables."""
    query = QUERIES[options.name]
    parameters = signature(query).parameters
    kwargs = {"run_date": options.run_date} if "run_date" in parameters else {}
    if "budget" in parameters:
        kwargs["budget"] = _resolve_budget(query, options)
    _write_or_show(
        query(
            spark, options.landing, **kwargs, **_collect_job_arguments(query, options)
        ),
        options,
    )


def _build_option_parser(flag: str, **kwargs) -> argparse.ArgumentParser:
    """Build a parent parser with a single option that subcommands can share."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(flag, **kwargs)
    return parser


def _add_choices(
    parser: argparse.ArgumentParser, choices: Mapping[str, Callable]
) -> None:
    parser.add_argument(
        "name", choices=choices, metavar="name", help="one of those listed below"
    )
    parser.epilog = "\n".join(
        f"{name}\n    {choice.__doc__}" for name, choice in choices.items()
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="floorcast", description="IPO auction forecasts."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    landing = _build_option_parser(
        "--landing", required=True, help="folder of the landed tables"
    )
    warehouse = _build_option_parser(
        "--warehouse", required=True, help="folder of stored tables and models"
    )
    buckets = _build_option_parser(
        "--key-buckets", type=int, default=KEY_BUCKETS, help="of a new warehouse"
    )
    run_date = _build_option_parser(
        "--run-date", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )
    output = _build_option_parser(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
    codes = _build_option_parser(
        "--code", dest="codes", action="append", help="a security; may be repeated"
    )

    training = argparse.ArgumentParser(add_help=False)
    for name, budget in _BUDGETS.items():
        training.add_argument(
            f"--{name}",
            action="store_const",
            dest="budget",
            const=budget,
            help="search budget",
        )
    for name in _BUDGET_OPTIONS:
        training.add_argument(
            f"--{name.replace('_', '-')}", type=int, help="overrides the budget"
        )
    training.add_argument(
        "--retrain-after", type=int, help="completed auctions between trainings"
    )
    training.add_argument(
        "--families",
        type=_families,
        help='ranges to search, as {"long_run": {"depth": [4, 6]}}',
    )

    run = add_command("run", _run, landing, warehouse, buckets, run_date, training)
    run.add_argument(
        "stages", nargs="*", metavar="stage", help=f"{', '.join(STAGES)}; default all"
    )

    stream = add_command("stream", _stream, landing, warehouse, buckets, run_date)
    stream.add_argument("name", choices=STREAM_NAMES)
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )

    report = add_command("report", _report, warehouse, output, codes)
    report.add_argument(
        "--readable", action="store_const", const=True, help="spell names out"
    )
    report.add_argument("--count", type=int, help="how many leading features")
    for axis in ("x", "y", "size"):
        report.add_argument(
            f"--{axis}", choices=MEASURES, metavar="COLUMN", help="of a chart"
        )
    report.add_argument("--columns", nargs="+", choices=MEASURES, metavar="COLUMN")
    report.add_argument(
        "--units", nargs="+", choices=PERIOD_UNITS, help="the periods of a trend"
    )
    _add_choices(report, _VIEWS)

    sql = add_command("sql", _sql, warehouse, output)
    sql.add_argument("text", help="SQL, which may hold :name markers")
    sql.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    query = add_command("query", _query, landing, output, codes, training)
    query.add_argument(
        "--run-date", type=date.fromisoformat, default=RUN_DATE, help="%(default)s"
    )
    for flag in ("--cutoffs", "--run-dates"):
        query.add_argument(flag, nargs="+", type=date.fromisoformat, help="of a replay")
    _add_choices(query, QUERIES)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("floorcast").setLevel(logging.INFO)
    options.action(build_session(options.master), options)
