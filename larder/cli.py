"""Run a job or a query from the command line: ``python -m larder --help``."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.errors import LarderError
from larder.plans import (
    archive,
    backtest,
    deliveries,
    demand,
    features,
    forecasting,
    incremental,
    ingestion,
    intake,
    nightly,
    ordering,
    outside_forecasts,
    reports,
    site_runs,
)
from larder.session import build_session
from larder.settings import PolicyMode, Settings
from larder.sources.feeds import Period
from larder.storage.store import Store
from larder.streaming import accuracy, feeds, sales, stock
from larder.streaming.runner import Pace

logger = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

_MODULES = (
    nightly,
    site_runs,
    intake,
    deliveries,
    ingestion,
    demand,
    features,
    forecasting,
    outside_forecasts,
    ordering,
    backtest,
    reports,
    incremental,
    archive,
    sales,
    stock,
    feeds,
    accuracy,
)

# Error messages for jobs whose empty result should be reported to the scheduler as a failure.
_EMPTY_MEANS = {
    nightly.replenishment_job: "no model was trained, so there are no orders",
    forecasting.forecast_training_job: "no model was trained",
    forecasting.next_day_forecast_job: "no model was trained",
    ordering.policy_order_job: "there are no orders",
}


def discover_jobs() -> dict[str, Job]:
    """Find the public plan and streaming functions that take ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return 0 on success and 1 on failure; invalid arguments exit with code 2."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(arguments.log_level)
    try:
        options = _build_job_options(arguments)
    except (LarderError, OSError, ValueError) as error:
        parser.error(str(error))
    try:
        _run_job(build_session(arguments.master), arguments, options)
    except LarderError as error:
        logger.error("%s", error)
        return 1
    return 0


def _run_job(
    spark: SparkSession, arguments: argparse.Namespace, options: dict[str, object]
) -> None:
    result_df = arguments.job(spark, arguments.input, **options)
    if "output_dir" not in options:
        with Store(spark, arguments.output).commit() as commit:
            commit.write(arguments.job.__name__, result_df)
    if arguments.job in _EMPTY_MEANS and result_df.isEmpty():
        raise LarderError(_EMPTY_MEANS[arguments.job])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="Forecast demand and order stock."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add the common options, plus job-specific options based on the job's signature."""
    job_params = inspect.signature(job).parameters
    add = subparser.add_argument
    add("--input", required=True, help="the folder of the input tables")
    add("--output", required=True, help="the folder in which each run adds its results")
    add("--master", help="the Spark master, unless spark-submit names it")
    add("--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"])
    if "settings" in job_params:
        add("--config", help="a TOML file of settings")
        add(
            "--set",
            action="append",
            default=[],
            metavar="SECTION.NAME=VALUE",
            help="one setting",
        )
        add(
            "--policy",
            choices=[str(mode) for mode in PolicyMode],
            help="the policy mode",
        )
    if "period" in job_params:
        add(
            "--start",
            required=True,
            type=datetime.date.fromisoformat,
            help="first day of sales",
        )
        add(
            "--end",
            required=True,
            type=datetime.date.fromisoformat,
            help="last day of sales",
        )
    if "pace" in job_params:
        add(
            "--files-per-batch",
            type=int,
            help="the most files per table in one micro-batch",
        )
        add(
            "--interval",
            help="keep running, with a batch this often, such as '5 minutes'",
        )
    if "export" in job_params:
        add(
            "--export", required=True, help="a CSV file of the sales before the cutover"
        )
        add(
            "--cutover",
            required=True,
            type=datetime.date.fromisoformat,
            help="the day after it",
        )
    if "model_dir" in job_params:
        add(
            "--model",
            required=True,
            help="the output folder of a job that trained a model",
        )


def _build_job_options(arguments: argparse.Namespace) -> dict[str, object]:
    job_params = inspect.signature(arguments.job).parameters
    builders = {
        "output_dir": lambda: arguments.output,
        "settings": lambda: _resolve_settings(
            job_params["settings"].default, arguments
        ),
        "period": lambda: Period(arguments.start, arguments.end),
        "pace": lambda: Pace(arguments.files_per_batch, arguments.interval),
        "export": lambda: arguments.export,
        "cutover": lambda: arguments.cutover,
        "model_dir": lambda: arguments.model,
    }
    return {name: build() for name, build in builders.items() if name in job_params}


def _resolve_settings(defaults: Settings, arguments: argparse.Namespace) -> Settings:
    """Override the job's defaults with the config file, then each ``--set``, then ``--policy``."""
    settings = defaults.with_file(arguments.config) if arguments.config else defaults
    for assignment in arguments.set:
        key, _, raw_value = assignment.partition("=")
        section, _, name = key.partition(".")
        settings = settings.override({section: {name: _parse_value(raw_value)}})
    if arguments.policy:
        settings = settings.override({"policy": {"mode": arguments.policy}})
    return settings


def _parse_value(text: str) -> object:
    """Parse a JSON value such as a number, boolean or list, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
