"""Command-line interface. Exposes each job in :mod:`jobaugur.plans` as a command, with its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from jobaugur.errors import JobError
from jobaugur.plans import (
    audits,
    delivery,
    evaluation,
    experiments,
    features,
    live,
    maintenance,
    preparation,
    renewal,
    run,
    stages,
    storage,
    studies,
    training,
)
from jobaugur.reporting import log
from jobaugur.session import get_or_create_session
from jobaugur.settings import DEFAULT_RULES, load_rules
from jobaugur.sources.csv import write_csv
from jobaugur.sources.tables import write_table

_JOB_MODULES = (
    run,
    stages,
    maintenance,
    features,
    audits,
    studies,
    preparation,
    training,
    renewal,
    experiments,
    evaluation,
    delivery,
    storage,
    live,
)


def commands() -> dict[str, Callable[..., DataFrame]]:
    """Map command names to jobs: the public functions in the job modules that take a ``spark`` parameter."""
    return {
        name.replace("_", "-"): job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(job).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="jobaugur", description="Predict batch job failures from early telemetry."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in commands().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in inspect.signature(job, eval_str=True).parameters.values():
            if parameter.name not in ("spark", "rules"):
                _add_argument(subparser, parameter)
        subparser.add_argument(
            "--rules",
            metavar="FILE",
            help="a TOML file with rules that differ from the defaults",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="store the result: as CSV if PATH ends .csv, else Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="result rows to print (default: 20)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    command, rules_file, output_path, show_rows = (
        args.pop(name) for name in ("command", "rules", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    job_kwargs = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in args.items()
    }
    try:
        rules = load_rules(rules_file) if rules_file else DEFAULT_RULES
        spark = get_or_create_session(f"jobaugur {command}")
        result_df = commands()[command](spark, **job_kwargs, rules=rules)
        if output_path and output_path.endswith(".csv"):
            write_csv(result_df, output_path)
        elif output_path:
            write_table(result_df, output_path)
        elif show_rows:
            result_df.show(show_rows, truncate=False)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    flag = "--" + parameter.name.replace("_", "-")
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    options = {
        "default": parameter.default,
        "help": None if parameter.default is None else "default: %(default)s",
    }
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.name == "strict":
        # Calling scripts only see the exit status, so a failed check fails the command unless --no-strict is passed.
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=True,
            help="default: strict",
        )
    elif arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif get_origin(arg_type) is tuple:
        parser.add_argument(flag, nargs="+", type=get_args(arg_type)[0], **options)
    else:
        parser.add_argument(flag, type=arg_type, **options)
