"""Command-line interface with one subcommand per job."""

import argparse
import logging
import signal
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import SparkSession

from ordertide.cli import answers, feeds, learning, options, upkeep
from ordertide.session import build_session
from ordertide.sources.scratch import short_lived_scratch
from ordertide.streaming.progress import ProgressLogListener


def main() -> None:
    """Run the job named on the command line. Ctrl-C or SIGTERM stops a running stream gracefully."""
    arguments = build_parser().parse_args()
    if arguments.job is _list:
        _list()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ordertide").setLevel(logging.INFO)
    spark = build_session(arguments.master, dict(arguments.conf))
    spark.streams.addListener(ProgressLogListener())
    # Override Spark's signal handler, which would also cancel the in-flight micro-batch.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    with spark, suppress(KeyboardInterrupt):
        _run(spark, arguments)


def run(spark: SparkSession, command_line: Sequence[str]) -> None:
    """Run a CLI command in an existing session, e.g. from a notebook or scheduler."""
    _run(spark, build_parser().parse_args(command_line))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="ordertide", description="Order-stream analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--conf",
        help="a Spark setting, NAME=VALUE",
        type=options.setting,
        action="append",
        default=[],
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for command in (
        *feeds.COMMANDS,
        *upkeep.COMMANDS,
        *learning.COMMANDS,
        *answers.COMMANDS,
    ):
        summary = command.job.__doc__
        subparser = subparsers.add_parser(
            command.job.__name__.replace("_", "-"), help=summary, description=summary
        )
        for option in command.options:
            subparser.add_argument(option.name, **option.settings)
        subparser.set_defaults(job=command.job)
    subparsers.add_parser("list", help=_list.__doc__).set_defaults(job=_list)
    return parser


def _list(*_: object) -> None:
    """Describe every live table, report and named query."""
    print(answers.format_catalog())


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    with short_lived_scratch(spark):
        arguments.job(spark, arguments)
