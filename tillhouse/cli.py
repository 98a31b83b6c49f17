"""Command-line interface: ``python -m tillhouse JOB LOCATION``. A job's keyword-only parameters become its options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from tillhouse.jobs import JOBS
from tillhouse.plans.loading.initialize import create_tables
from tillhouse.plans.loading.purge import unused_folders
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    option_type = option.annotation
    if get_origin(option_type) is UnionType:
        (option_type,) = set(get_args(option_type)) - {NoneType}
    if option.name == "target":
        target_group = parser.add_mutually_exclusive_group()
        target_group.add_argument(
            flag,
            help="keep the changes in this folder; by default the job is a trial run",
        )
        target_group.add_argument(
            "--in-place",
            action="store_true",
            help="change the warehouse at LOCATION itself",
        )
    elif option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(option_type) is Sequence:
        parser.add_argument(
            flag, nargs="+", type=get_args(option_type)[0], default=option.default
        )
    else:
        help_text = None if option.default is None else "default: %(default)s"
        converter = (
            option_type.fromisoformat if issubclass(option_type, date) else option_type
        )
        parser.add_argument(
            flag, type=converter, default=option.default, help=help_text
        )


def _add_command(subparsers, func: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(func)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        func.__name__, help=summary, description=description
    )
    subparser.add_argument("location", help="the folder of the warehouse")
    return subparser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Load, check and report on a retail warehouse."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    parser.set_defaults(in_place=False)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    _add_command(subparsers, create_tables)
    _add_command(subparsers, unused_folders)
    for job in JOBS.values():
        subparser = _add_command(subparsers, job)
        for option in _get_job_options(job):
            _add_option(subparser, option)
        subparser.add_argument(
            "--output",
            help="write the result to this new folder instead of showing its start",
        )
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "orc", "csv", "json")
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or save its result."""
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    if args.job == create_tables.__name__:
        create_tables(Warehouse(spark, args.location))
        return
    if args.job == unused_folders.__name__:
        print(*unused_folders(Warehouse(spark, args.location)), sep="\n")
        return

    job = JOBS[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if args.in_place:
        options["target"] = args.location
    result_df = job(spark, args.location, **options)
    if args.output:
        result_df.write.save(args.output, args.format, header=True)
    else:
        result_df.show(50, truncate=False)
