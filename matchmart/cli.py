"""Command-line interface: `python -m matchmart <job> <data_dir> [options]`. Options are specific to each job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from matchmart.catalog import Job, get_jobs
from matchmart.session import build_session, materialize
from matchmart.sources.tables import store


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
        return
    parser.add_argument(
        flag,
        default=default,
        nargs="*" if isinstance(default, tuple) else None,
        type=int if isinstance(default, int) else str,
        help="default: %(default)s" if default else None,
    )


def build_job_parser(
    program: str, program_description: str, jobs: Iterable[Job]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword arguments as options."""
    parser = argparse.ArgumentParser(prog=program, description=program_description)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save-to", help="store the returned rows as a table at this path"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a session setting",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def run_job(args: argparse.Namespace, spark: SparkSession | None = None) -> int:
    """Run the selected job and show its first rows. Return exit code 1 if it ran tests and any of them failed."""
    options = dict(vars(args))
    job = options.pop("job")
    save_to = options.pop("save_to")
    settings = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result_df = job(spark or build_session(settings=settings), **options)
    result_df = store(result_df, save_to) if save_to else materialize(result_df)
    result_df.show(truncate=40)
    print(f"{result_df.count()} rows")
    return int(
        "passed" in result_df.columns and not result_df.filter("NOT passed").isEmpty()
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one of the football jobs."""
    parser = build_job_parser(
        "matchmart", "Football match analytics on Spark.", get_jobs().values()
    )
    return run_job(parser.parse_args(argv), spark)
