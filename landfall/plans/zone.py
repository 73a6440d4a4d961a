"""Plans that read, audit and maintain a landing zone stored as the `landing_objects` table or as files."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from landfall.college import COURSE, INTEGER_COLUMNS, PROFESSOR, SOURCE_TABLES, STUDENT
from landfall.functions.clock import day_of_bucket
from landfall.jobs.export import compute_digests, export_objects
from landfall.jobs.zone_upkeep import CompactedTable, restore_table, apply_retention
from landfall.operators import catalogue, file_checks, reconciliation
from landfall.operators.data_files import (
    filter_data_files,
    well_formed_records,
    malformed_records,
    get_latest_snapshot_files,
    read_by_position,
)
from landfall.plans.inputs import (
    read_files_for_parsing,
    read_objects_for_parsing,
    create_scratch_table,
    read_stored_objects,
    read_student_parent_tables,
)
from landfall.sources.objects import walk_objects
from landfall.sources.tables import read_parquet_table
from landfall.workspace import run_concurrently, scratch_folder

PERIODS = ("2023", "2023/12", "2024/01/01", "2023/12/31/20")
COVERAGE_HORIZON = datetime(2024, 1, 1, 4)
RETENTION_CUTOFF = datetime(2024, 1, 1, 2)


def csv_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed student records, applying the declared schema by position."""
    return read_by_position(
        read_files_for_parsing(spark, data_dir, STUDENT.name), STUDENT.schema
    )


def landing_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed records from all student snapshots into one typed DataFrame, across contract versions."""
    return well_formed_records(
        read_files_for_parsing(spark, data_dir, STUDENT.name),
        STUDENT.columns,
        INTEGER_COLUMNS,
    )


def landing_period_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's landed professor data for a year, a month, a day and an hour."""
    files_df = read_files_for_parsing(spark, data_dir, PROFESSOR.name, periods=PERIODS)
    summary_df = catalogue.period_summary(
        files_df, PERIODS, PROFESSOR.key, INTEGER_COLUMNS
    )
    return summary_df.withColumnRenamed("n_keys", "n_professors")


def landing_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed records from all tables that have the wrong field count or an invalid integer."""
    malformed_df = malformed_records(
        read_files_for_parsing(spark, data_dir), INTEGER_COLUMNS
    )
    quarantine_table = create_scratch_table(spark, "quarantine")
    quarantine_table.replace(
        malformed_df.select("object_key", "record_no", "reason", "record_text")
    )
    return quarantine_table.read()


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each landed file's header with its table's contract."""
    files_df = filter_data_files(read_stored_objects(spark, data_dir))
    return file_checks.header_drift(
        files_df, read_parquet_table(spark, data_dir, "table_contracts")
    )


def landing_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files and fields that violate the active contract's nullability or type constraints."""
    contracts_df = read_parquet_table(spark, data_dir, "table_contracts")
    return file_checks.contract_violations(
        read_files_for_parsing(spark, data_dir), contracts_df
    )


def landing_infer_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a draft contract for each table using only its landed files."""
    return file_checks.infer_contracts(read_files_for_parsing(spark, data_dir))


def landing_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed student file for orphan records against its site's course file as of that time."""
    files_df = read_files_for_parsing(spark, data_dir, STUDENT.name, COURSE.name)
    student_files_df, course_files_df = (
        files_df.filter(col("table_name") == spec.name) for spec in (STUDENT, COURSE)
    )
    orphan_counts_df = file_checks.orphans_per_file(
        student_files_df, course_files_df, *STUDENT.foreign_keys, INTEGER_COLUMNS
    )
    return orphan_counts_df.withColumnsRenamed(
        {"parent_key": "course_key", "n_missing": "n_missing_courses"}
    )


def landing_row_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report not-null, max-length and duplicate-key violations for each landed student file."""
    return file_checks.violations_per_file(
        read_files_for_parsing(spark, data_dir, STUDENT.name), STUDENT, INTEGER_COLUMNS
    )


def landing_header_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which the header was unchanged, per site and table."""
    return catalogue.header_periods(
        filter_data_files(read_stored_objects(spark, data_dir))
    )


def landing_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file delivery lag per site and table."""
    return catalogue.delivery_lag(
        filter_data_files(read_stored_objects(spark, data_dir))
    )


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an inventory of the landing zone by site, table and hour."""
    inventory_table = create_scratch_table(spark, "inventory")
    inventory_table.replace(
        catalogue.inventory(read_files_for_parsing(spark, data_dir))
    )
    return inventory_table.read()


def landing_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly snapshots per site and table."""
    return catalogue.missing_hours(
        filter_data_files(read_stored_objects(spark, data_dir)), COVERAGE_HORIZON
    )


def landing_unchanged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify landed files whose content is unchanged from the previous file."""
    return catalogue.unchanged_snapshots(read_files_for_parsing(spark, data_dir))


def landing_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag landed files whose record count drops or spikes sharply relative to preceding files."""
    return catalogue.volume_alerts(read_files_for_parsing(spark, data_dir))


def landing_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each student's source row with the records in the sites' latest snapshots."""
    source_df = read_parquet_table(spark, data_dir, "student")
    return reconciliation.reconcile_rows(
        source_df, _read_latest_students(spark, data_dir), STUDENT.key
    )


def landing_site_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students that appear in the latest snapshots of multiple sites."""
    return reconciliation.find_cross_site_duplicates(
        _read_latest_students(spark, data_dir), STUDENT.key, STUDENT.attributes
    )


def extract_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged write and row counts with actual file and record counts per hourly partition."""
    return reconciliation.reconcile_counts(
        read_parquet_table(spark, data_dir, "extract_log"),
        read_files_for_parsing(spark, data_dir),
    )


def extract_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed extract attempts per site and table."""
    return reconciliation.failure_streaks(
        read_parquet_table(spark, data_dir, "extract_log")
    )


def landing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all objects under `landing/` to files twice, then return each exported file's size and digest."""
    objects_df = read_objects_for_parsing(spark, data_dir)
    target_dir = scratch_folder(spark, "export")
    export_objects(objects_df, "landing/", target_dir)
    export_objects(objects_df, "landing/", target_dir)
    return compute_digests(walk_objects(spark, target_dir)).withColumnRenamed(
        "object_key", "relative_path"
    )


def landing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention policy to a working copy of the landing zone and return the recorded decision per object."""
    decisions_table = create_scratch_table(spark, "decisions")
    working_copy = create_scratch_table(spark, "working-copy")
    apply_retention(
        read_stored_objects(spark, data_dir),
        RETENTION_CUTOFF,
        decisions_table,
        working_copy,
    )
    return decisions_table.read()


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the snapshots of all four source tables into typed tables and return daily statistics for each."""
    objects_df = read_objects_for_parsing(spark, data_dir)
    tables = [
        CompactedTable(spec, INTEGER_COLUMNS, create_scratch_table(spark, "compacted"))
        for spec in SOURCE_TABLES
    ]
    run_concurrently(spark, [partial(table.compact, objects_df) for table in tables])
    compacted_dfs = (
        table.rows().select(
            lit(table.spec.name).alias("table_name"),
            day_of_bucket(col("snapshot_hour")).alias("snapshot_day"),
            "object_key",
            col(table.spec.key).alias("id"),
            sum(col(name).isNull().cast("int") for name in table.spec.columns).alias(
                "nulls"
            ),
        )
        for table in tables
    )
    return (
        reduce(DataFrame.unionByName, compacted_dfs)
        .groupBy("table_name", "snapshot_day")
        .agg(
            count(lit(1)).alias("n_rows"),
            count_distinct("object_key").alias("n_source_files"),
            count_distinct("id").alias("n_ids"),
            F.sum("nulls").alias("n_null_values"),
        )
    )


def landing_restore_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the student table from each site's latest snapshot, enforcing the table's constraints."""
    target_table = create_scratch_table(spark, "student")
    quarantine_table = create_scratch_table(spark, "quarantine")
    objects_df = read_objects_for_parsing(spark, data_dir, [STUDENT.name])
    parent_tables = read_student_parent_tables(spark, data_dir)
    restore_table(
        objects_df,
        STUDENT,
        INTEGER_COLUMNS,
        parent_tables,
        target_table,
        quarantine_table,
    )
    return target_table.read()


def _read_latest_students(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_files_df = get_latest_snapshot_files(
        read_files_for_parsing(spark, data_dir, STUDENT.name)
    )
    return well_formed_records(latest_files_df, STUDENT.columns, INTEGER_COLUMNS)
