"""Command-line interface: `python -m variantlake <job> <data_dir> [options]`."""

import argparse
import dataclasses
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from variantlake import plans, streaming
from variantlake.session import get_session
from variantlake.sources.outputs import Table
from variantlake.sources.scratch import cleaning_up
from variantlake.sources.tables import DataDir

_CONVERTERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are (spark, data_dir), keyed by name.

    Searches the modules in `plans` and `streaming` by default.
    """
    modules = modules or [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.name != "spark"
    ]


def _add_options(
    parser: argparse.ArgumentParser, function: Callable, prefix: str = ""
) -> None:
    """Add a CLI argument for each scalar parameter and for each field of a dataclass parameter."""
    for param in _get_job_parameters(function):
        arg_type, *_ = get_args(param.annotation) or [param.annotation]
        if param.default is param.empty:
            parser.add_argument(param.name, type=_CONVERTERS[arg_type])
        elif dataclasses.is_dataclass(arg_type):
            _add_options(parser, arg_type, f"{param.name}_")
        elif arg_type in _CONVERTERS:
            flag = f"--{prefix}{param.name}".replace("_", "-")
            parser.add_argument(
                flag,
                type=_CONVERTERS[arg_type],
                default=param.default,
                help="default: %(default)s",
            )


def _build_kwargs(function: Callable, args: dict, prefix: str = "") -> dict:
    kwargs = {}
    for param in _get_job_parameters(function):
        if dataclasses.is_dataclass(param.annotation):
            kwargs[param.name] = param.annotation(
                **_build_kwargs(param.annotation, args, f"{param.name}_")
            )
        elif prefix + param.name in args:
            kwargs[param.name] = args[prefix + param.name]
    return kwargs


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    parser = argparse.ArgumentParser(
        prog="variantlake", description="Run one of the library's Spark jobs."
    )
    commands = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs(*modules).items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.add_argument(
            "--report",
            help="write the job's result as a table there, instead of showing its start",
        )
        if inspect.signature(job).parameters["data_dir"].annotation == DataDir:
            command.add_argument(
                "--after",
                action="append",
                help="also see what an earlier job stored in this folder",
            )
        command.set_defaults(job=job, after=None)
        _add_options(command, job)
    args = parser.parse_args(argv)
    if args.after:
        if getattr(args, "out_dir", None) in args.after:
            parser.error(
                "--after must not name the job's own --out-dir, which it continues anyway"
            )
        args.data_dir = [args.data_dir, *args.after]

    spark = get_session()
    with cleaning_up(spark):
        result = args.job(spark, **_build_kwargs(args.job, vars(args)))
        if args.report:
            Table(spark, args.report).replace(result)
        else:
            result.show()
