"""Commands that list and run the built-in plans."""

import inspect
from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall.cli.options import write_or_show, add_output_option
from landfall.plans import (
    csv_sinks,
    database,
    estimates,
    extracts,
    history,
    loads,
    runs,
    streams,
    zone,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        runs,
        database,
        extracts,
        csv_sinks,
        loads,
        history,
        zone,
        streams,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def declare(add_command: Callable[[Callable], ArgumentParser]) -> None:
    """Register this module's commands and their options."""
    parser = add_output_option(add_command(plan))
    parser.add_argument(
        "name", choices=PLANS, metavar="name", help="one of those that `plans` lists"
    )
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    add_command(plans)


def plan(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run a built-in plan on a folder of Parquet tables."""
    write_or_show(PLANS[name](spark, data_dir), output)


def plans(_spark: SparkSession) -> None:
    """List the built-in plans."""
    for name, function in PLANS.items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
