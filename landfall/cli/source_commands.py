"""Commands that read from or write to the source database."""

from argparse import ArgumentParser
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from landfall.college import SOURCE_TABLES
from landfall.functions.text import fold_name
from landfall.jobs.config import read_job_file, read_yaml
from landfall.jobs.increments import IncrementalExtract
from landfall.jobs.recovery import recover_database
from landfall.jobs.snapshot import SnapshotJob, as_extract_log, report, summarize
from landfall.operators import projection
from landfall.sources import files
from landfall.sources.database import Database
from landfall.sources.dialects import LANDING_DIALECT, LOSSLESS_DIALECT
from landfall.sources.extracts import DatabaseSource, StoredSource, Stretch
from landfall.sources.frozen import frozen
from landfall.sources.jdbc import replace_tables
from landfall.sources.landing import DEFAULT_PREFIX, LandingZone
from landfall.sources.tables import VersionedTable, read_parquet_table

_CONNECTION_HELP = "JSON or YAML file with the connection details"
_SOURCE_DIR_HELP = "folder with one <table>.parquet per table"


def declare(add_command: Callable[[Callable], ArgumentParser]) -> None:
    """Register this module's commands and their options."""
    parser = _add_job_options(add_command(snapshot))
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="names the hour folder; by default now",
    )
    parser.add_argument(
        "--run-id", help="makes the run restartable: the same id resumes it"
    )
    parser.add_argument("--single-file", action="store_true", help="one file per table")
    parser.add_argument(
        "--lossless",
        action="store_true",
        help="keep outer white space and microseconds",
    )
    parser.add_argument(
        "--apply-schema",
        action="store_true",
        help="use the contracts' declared names and types",
    )
    parser.add_argument(
        "--log",
        help="Parquet folder to which the run appends one row per attempted table",
    )

    parser = _add_job_options(add_command(increment))
    parser.add_argument("--table", required=True)
    parser.add_argument(
        "--cursor",
        required=True,
        help="the timestamp column that grows as rows are added",
    )
    parser.add_argument("--until", type=datetime.fromisoformat, required=True)
    parser.add_argument(
        "--overlap-hours",
        type=float,
        default=12,
        help="how long after its cursor a row may commit",
    )

    _add_job_options(add_command(preview))

    parser = add_command(load)
    parser.add_argument("source_dir", help=_SOURCE_DIR_HELP)
    parser.add_argument("--connection", required=True, help=_CONNECTION_HELP)
    parser.add_argument(
        "--all-constraints",
        action="store_true",
        help="also enforce text limits and foreign keys",
    )

    parser = add_command(recover)
    parser.add_argument("root", help="root of the file store")
    parser.add_argument(
        "quarantine", help="folder for one table of refused rows per source table"
    )
    parser.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="the snapshot job's Landing_Prefix"
    )
    parser.add_argument("--connection", required=True, help=_CONNECTION_HELP)


def snapshot(
    spark: SparkSession,
    run_time: datetime | None,
    run_id: str | None,
    single_file: bool,
    lossless: bool,
    apply_schema: bool,
    log: str | None,
    **job_options,
) -> int:
    """Write a snapshot of each active table in a job to its UTC hour folder.

    If a table fails, the remaining tables are still processed and the exit status is 1.
    """
    with _open_job(spark, **job_options) as job:
        zone = replace(
            job.zone,
            dialect=LOSSLESS_DIALECT if lossless else LANDING_DIALECT,
            single_file=single_file,
        )
        outcomes = replace(job, zone=zone, apply_schema=apply_schema).run(
            run_time, run_id
        )
    if log:
        as_extract_log(report(spark, outcomes), _get_site_name(zone)).write.mode(
            "append"
        ).parquet(log)
    summarize(report(spark, outcomes)).show()
    return int(any(outcome.status == "failed" for outcome in outcomes))


def increment(
    spark: SparkSession,
    table: str,
    cursor: str,
    until: datetime,
    overlap_hours: float,
    **job_options,
) -> None:
    """Extract the rows added to an append-only table since the previous run into increments/SITE/."""
    with _open_job(spark, **job_options) as job:

        def extract_range(cursor_range: Stretch) -> DataFrame:
            return replace(
                job, source=replace(job.source, stretch=cursor_range)
            ).extract(table)

        zone = replace(job.zone, prefix=f"increments/{_get_site_name(job.zone)}/")
        extract = IncrementalExtract(
            zone, table, fold_name(cursor), timedelta(hours=overlap_hours)
        )
        print(extract.run(extract_range, until) or "nothing to land")


def preview(spark: SparkSession, **job_options) -> None:
    """Show five rows, the row count and the column names of each active table's extract without writing it."""
    with _open_job(spark, **job_options) as job:
        for table in job.config.active_tables:
            df = job.extract(table)
            projection.audit({table: df}).show(truncate=False)
            projection.preview(df).show(truncate=False)


def load(
    spark: SparkSession, source_dir: str, connection: str, all_constraints: bool
) -> None:
    """Drop, recreate and load the college group's source tables in a database."""
    table_dfs = {
        spec.name: read_parquet_table(spark, source_dir, fold_name(spec.name))
        for spec in SOURCE_TABLES
    }
    replace_tables(
        Database.from_secret(spark, read_yaml(spark, connection)),
        SOURCE_TABLES,
        table_dfs,
        all_constraints,
    )


def recover(
    spark: SparkSession, root: str, quarantine: str, prefix: str, connection: str
) -> None:
    """Rebuild the college group's database, with its constraints, from each table's latest complete snapshot."""
    database = Database.from_secret(spark, read_yaml(spark, connection))
    quarantines = {
        spec.name: VersionedTable(spark, files.join(quarantine, spec.name))
        for spec in SOURCE_TABLES
    }
    recover_database(
        LandingZone(spark, root, prefix), SOURCE_TABLES, database, quarantines
    )


def _add_job_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("config", help="the job's YAML file")
    parser.add_argument(
        "--root", help="root of the file store; by default the job's bucket"
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--connection", help=_CONNECTION_HELP)
    source_group.add_argument(
        "--source-dir", help=f"{_SOURCE_DIR_HELP}, in place of a database"
    )
    parser.add_argument(
        "--consistent",
        action="store_true",
        help="read all active tables as of one instant",
    )
    return parser


@contextmanager
def _open_job(
    spark: SparkSession,
    config: str,
    root: str | None,
    connection: str | None,
    source_dir: str | None,
    consistent: bool,
) -> Iterator[SnapshotJob]:
    job_file = read_job_file(spark, config, root)
    zone = LandingZone(spark, job_file.root, job_file.landing_prefix)
    if source_dir:
        table_names = [entry.name for entry in job_file.config.tables]
        yield SnapshotJob(
            job_file.config, StoredSource(spark, source_dir, table_names), zone
        )
        return
    live_db = Database.from_secret(spark, read_yaml(spark, connection))
    with (
        frozen(live_db, job_file.config.active_tables, job_file.ranges)
        if consistent
        else nullcontext(live_db)
    ) as db:
        yield SnapshotJob(
            job_file.config,
            DatabaseSource(db, job_file.ranges, job_file.allow_expressions),
            zone,
        )


def _get_site_name(zone: LandingZone) -> str:
    return PurePosixPath(zone.prefix).name
