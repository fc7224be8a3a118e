"""Command-line interface: ``python -m tillcast JOB DATA_DIR [options]``.

Every public function ``job(spark, data_dir, *, ...)`` under ``plans`` and ``streaming`` is exposed
as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tillcast import plans, streaming
from tillcast.session import create_session

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: job
        for module in modules
        for name, job in find_module_jobs(module).items()
    }


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        for parameter in _get_job_options(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to", metavar="PATH", help="write the result as new Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="Spark setting",
        )
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    is_boolean = value_type is bool
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if is_boolean
        else {"type": value_type}
    )
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    jobs = jobs or find_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)

    spark = create_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result = job(spark, args.data_dir, **options)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show()
