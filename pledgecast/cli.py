"""Command-line interface: ``pledgecast JOB PATH... [OPTION...]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

import pledgecast
from pledgecast.jobs import JOBS, run_job
from pledgecast.jobs.reports import render_report, collect_rows
from pledgecast.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job.

    A job's paths become positional arguments and its keyword-only parameters become options.
    """
    parser = argparse.ArgumentParser(prog="pledgecast", description=pledgecast.__doc__)
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page during the job"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and print its report."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    spark = build_session(f"pledgecast {name}", options.pop("ui"))
    result = run_job(spark, name, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        print(
            render_report(
                {name: collect_rows(result)}
                if isinstance(result, DataFrame)
                else result
            )
        )


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name)
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    else:
        is_multi_value = isinstance(default, tuple)
        parser.add_argument(
            flag,
            type=type(default[0] if is_multi_value else default),
            nargs="+" if is_multi_value else None,
            default=default,
            help="default: %(default)s",
        )
