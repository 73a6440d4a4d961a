"""The `landfall` command line. Each command is a function whose parameters are named like its options."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from inspect import getdoc

from pyspark.sql import SparkSession

from landfall.cli import plan_commands, source_commands, student_commands, zone_commands
from landfall.session import build_session
from landfall.workspace import scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    with scratch_scope():
        return command(spark or build_session(master), **options) or 0


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(
        prog="landfall",
        description="Hourly CSV snapshots of relational tables, on Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable) -> ArgumentParser:
        description = getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        return subparser

    for module in (source_commands, zone_commands, student_commands, plan_commands):
        module.declare(add)
    return parser
