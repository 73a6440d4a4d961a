"""`python -m landfall.llm QUERY DATA_DIR` runs one of the built-in corpus queries."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc

from pyspark.sql import SparkSession

from landfall.cli.options import write_or_show, add_output_option
from landfall.llm import queries
from landfall.session import build_session
from landfall.workspace import scratch_scope

QUERIES = (
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.language_model_scores,
    queries.bpe_digests,
    queries.token_file_index,
    queries.packed_sequences,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query and show or write its result."""
    parser = ArgumentParser(
        prog="python -m landfall.llm",
        description="Prepare a text corpus for training, on Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__,
            help=getdoc(query).splitlines()[0],
            description=getdoc(query),
        )
        add_output_option(command).add_argument(
            "data_dir", help="folder with one <table>.parquet per table"
        )
        command.set_defaults(query=query)
    options = parser.parse_args(argv)
    with scratch_scope():
        write_or_show(
            options.query(spark or build_session(options.master), options.data_dir),
            options.output,
        )


if __name__ == "__main__":
    main()
