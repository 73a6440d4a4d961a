"""Commands that operate on the files under a landing root."""

from argparse import ArgumentParser
from collections.abc import Callable, Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from landfall.cli.options import write_or_show, add_output_option, add_trigger_option
from landfall.college import INTEGER_COLUMNS, SOURCE_TABLES
from landfall.functions.clock import utc_time
from landfall.functions.text import fold_name
from landfall.jobs.config import read_contract
from landfall.jobs.export import export_objects
from landfall.jobs.splitting import split_snapshot
from landfall.jobs.zone_upkeep import CompactedTable, restore_table, retention_decisions
from landfall.models.trends import growth_forecast
from landfall.operators import catalogue, file_checks
from landfall.operators.data_files import (
    filter_data_files,
    well_formed_records,
    malformed_records,
    read_by_position,
)
from landfall.sources import files
from landfall.sources.landing import DEFAULT_PREFIX, LandingZone
from landfall.sources.objects import (
    SITES_PREFIX,
    stream_objects,
    walk_objects,
    walk_zone,
)
from landfall.sources.tables import VersionedTable, read_parquet_table
from landfall.spec import TableSpec
from landfall.streaming.arrivals import IngestStream
from landfall.streaming.overdue import OverdueAlertStream

# Each report takes the zone's data files and a reference timestamp.
REPORTS: dict[str, Callable[[DataFrame, datetime], DataFrame]] = {
    "inventory": lambda snapshots, _: catalogue.inventory(snapshots),
    "missing-hours": catalogue.missing_hours,
    "lag": lambda snapshots, _: catalogue.delivery_lag(snapshots),
    "volume": lambda snapshots, _: catalogue.volume_alerts(snapshots),
    "unchanged": lambda snapshots, _: catalogue.unchanged_snapshots(snapshots),
    "growth": growth_forecast,
    "headers": lambda snapshots, _: catalogue.header_periods(snapshots),
    "malformed": lambda snapshots, _: malformed_records(snapshots, INTEGER_COLUMNS),
    "draft-contracts": lambda snapshots, _: file_checks.infer_contracts(snapshots),
}


def declare(add_command: Callable[[Callable], ArgumentParser]) -> None:
    """Register this module's commands and their options."""
    parser = _add_target_option(add_command(export))
    parser.set_defaults(prefix="landing/")
    parser.add_argument(
        "--verify",
        action="store_true",
        help="compare the content of files that look up to date too",
    )

    parser = add_command(split)
    parser.add_argument("file", help="a snapshot in one file")
    parser.add_argument("target", help="root of the file store that gets the parts")
    parser.add_argument("--table", required=True)
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        required=True,
        help="names the hour folder",
    )
    parser.add_argument("--prefix", default=DEFAULT_PREFIX)
    parser.add_argument(
        "--records",
        type=int,
        default=LandingZone.max_file_records,
        help="the records in each part",
    )

    parser = _add_table_options(add_output_option(_add_root_option(add_command(scan))))
    parser.add_argument(
        "--period",
        help="YYYY, YYYY/MM, YYYY/MM/DD or YYYY/MM/DD/HH; by default all time",
    )
    parser.add_argument(
        "--by-position",
        action="store_true",
        help="lay the declared schema over the fields in order",
    )

    parser = add_output_option(_add_root_option(add_command(audit)))
    parser.add_argument("report", choices=[*REPORTS, "retention"])
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the report's horizon or cutoff; by default now",
    )

    parser = _add_table_options(_add_target_option(add_command(compact)))
    parser.add_argument(
        "--day",
        dest="days",
        action="append",
        metavar="YYYY/MM/DD",
        help="by default all days",
    )

    parser = _add_table_options(_add_target_option(add_command(restore)))
    parser.add_argument(
        "--source-dir", help="folder with the Parquet tables that foreign keys refer to"
    )

    add_trigger_option(_add_table_options(_add_target_option(add_command(ingest))))

    parser = add_trigger_option(_add_target_option(add_command(watch)))
    parser.add_argument(
        "--table",
        dest="tables",
        action="append",
        required=True,
        help="may be given several times",
    )
    parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="the first hour that is watched",
    )
    parser.add_argument("--grace-minutes", type=int, default=15)
    parser.add_argument(
        "--partitions", type=int, help="of the alert state, fixed by the first start"
    )


def export(
    spark: SparkSession, root: str, target: str, prefix: str, verify: bool
) -> int:
    """Copy everything under a prefix to another root, byte for byte. Rerunning resumes an incomplete copy."""
    num_written, conflicts = export_objects(
        walk_objects(spark, root, prefix), prefix, target, verify
    )
    print(
        f"{num_written} files written",
        *(f"left out, because it is also a folder: {path}" for path in conflicts),
        sep="\n",
    )
    return int(bool(conflicts))


def split(
    spark: SparkSession,
    file: str,
    target: str,
    table: str,
    run_time: datetime,
    prefix: str,
    records: int,
) -> None:
    """Split a single-file snapshot into part files with a record limit, preserving record boundaries and order."""
    split_snapshot(
        file,
        LandingZone(spark, target, prefix, max_file_records=records),
        table,
        run_time,
    )


def scan(
    spark: SparkSession,
    root: str,
    prefix: str,
    period: str | None,
    by_position: bool,
    output: str | None,
    **table,
) -> None:
    """Read a table's snapshots as one typed table, matching columns by header name by default."""
    spec, integer_columns = _resolve_table_spec(spark, **table)
    snapshots = filter_data_files(
        walk_zone(spark, root, prefix, [spec.name], period and [period]), prefix=prefix
    )
    if by_position:
        write_or_show(read_by_position(snapshots, spec.schema), output)
    else:
        write_or_show(
            well_formed_records(snapshots, spec.columns, integer_columns), output
        )


def audit(
    spark: SparkSession,
    root: str,
    prefix: str,
    report: str,
    at: datetime | None,
    output: str | None,
) -> None:
    """Report on a landing zone without changing it."""
    objects = walk_zone(spark, root, prefix)
    if report in REPORTS:
        write_or_show(
            REPORTS[report](filter_data_files(objects, prefix=prefix), utc_time(at)),
            output,
        )
    else:
        write_or_show(retention_decisions(objects, utc_time(at), prefix), output)


def compact(
    spark: SparkSession,
    root: str,
    prefix: str,
    target: str,
    days: list[str] | None,
    **table,
) -> None:
    """Compact a table's CSV snapshots into a typed Parquet table partitioned by day."""
    compacted = CompactedTable(
        *_resolve_table_spec(spark, **table), VersionedTable(spark, target)
    )
    compacted.compact(
        walk_zone(spark, root, prefix, [compacted.spec.name], days), days, prefix
    )


def restore(
    spark: SparkSession,
    root: str,
    prefix: str,
    target: str,
    source_dir: str | None,
    **table,
) -> None:
    """Rebuild a table from each site's latest snapshot as TARGET/table, with rejected records in TARGET/quarantine."""
    spec, integer_columns = _resolve_table_spec(spark, **table)
    if not spec.key:
        raise ValueError(f"restoring {spec.name} needs a PrimaryKey in its contract")
    if spec.foreign_keys and not source_dir:
        raise ValueError(
            f"{spec.name} has a foreign key, so restoring it needs --source-dir"
        )
    parent_names = [foreign_key.parent.name for foreign_key in spec.foreign_keys]
    parents = {
        name: read_parquet_table(spark, source_dir, fold_name(name))
        for name in parent_names
    }
    restored, quarantine = (
        VersionedTable(spark, files.join(target, name))
        for name in ("table", "quarantine")
    )
    objects = walk_zone(spark, root, prefix, [spec.name])
    if objects.isEmpty():
        raise FileNotFoundError(f"no snapshot of {spec.name} lies under {prefix}")
    restore_table(objects, spec, integer_columns, parents, restored, quarantine, prefix)


def ingest(
    spark: SparkSession, root: str, prefix: str, target: str, every: str | None, **table
) -> None:
    """Append records from a table's snapshot files to TARGET/records as they arrive, processing each file once."""
    spec, integer_columns = _resolve_table_spec(spark, **table)
    job = IngestStream(
        stream_objects(spark, root, prefix + spec.name),
        spec,
        integer_columns,
        target,
        prefix,
    )
    job.start(every).awaitTermination()


def watch(
    spark: SparkSession,
    root: str,
    prefix: str,
    target: str,
    tables: list[str],
    since: datetime,
    every: str | None,
    grace_minutes: int,
    partitions: int | None,
) -> None:
    """Log an event in TARGET/events when a site's hourly snapshot becomes overdue, and another when it arrives.

    Deadlines use wall-clock time if a trigger interval is set, and file modification times otherwise.
    """
    objects = stream_objects(spark, root, f"{prefix}{{{','.join(tables)}}}")
    grace = timedelta(minutes=grace_minutes)
    job = OverdueAlertStream(
        objects, tables, target, since, grace, wall_clock=bool(every), prefix=prefix
    )
    job.start(every, partitions).awaitTermination()


def _resolve_table_spec(
    spark: SparkSession, table: str, contract: str | None
) -> tuple[TableSpec, Collection[str]]:
    """Return the table spec and the columns in which a non-integer value makes a record malformed."""
    if contract and (active_contract := read_contract(spark, contract, table)):
        spec = active_contract.spec(table)
        return spec, spec.integer_columns
    built_in_specs = {spec.name: spec for spec in SOURCE_TABLES}
    if contract or table not in built_in_specs:
        raise LookupError(f"there is no contract for {table!r}")
    return built_in_specs[table], INTEGER_COLUMNS


def _add_root_option(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("root", help="root of the file store, above its landing folder")
    parser.add_argument(
        "--prefix",
        default=SITES_PREFIX,
        help="the job's Landing_Prefix; a star stands for every site",
    )
    return parser


def _add_target_option(parser: ArgumentParser) -> ArgumentParser:
    _add_root_option(parser).add_argument(
        "target", help="folder that the command writes to"
    )
    return parser


def _add_table_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--table", required=True)
    parser.add_argument(
        "--contract",
        help="the table's contract file; the college group's tables need none",
    )
    return parser
