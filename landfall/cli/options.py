"""Options shared by several commands."""

from argparse import ArgumentParser

from pyspark.sql import DataFrame


def add_trigger_option(parser: ArgumentParser) -> ArgumentParser:
    """Add the `--every` option, which sets the streaming trigger interval."""
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; by default catch up once",
    )
    return parser


def add_output_option(parser: ArgumentParser) -> ArgumentParser:
    """Add the `--output` option used by `write_or_show`."""
    parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; by default it is previewed",
    )
    return parser


def write_or_show(df: DataFrame, output: str | None) -> None:
    """Write `df` as Parquet to a new folder, or show its first rows if no output path is given."""
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)
