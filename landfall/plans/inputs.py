"""Shared input readers and scratch output helpers for the plans."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.college import COURSE, INTAKE, STUDENT, SUBMISSION_ORDER
from landfall.jobs.intake import Intake
from landfall.operators.data_files import filter_data_files
from landfall.operators.history import History
from landfall.sources import files
from landfall.sources.landing import LandingZone
from landfall.sources.objects import walk_zone
from landfall.sources.tables import VersionedTable, read_parquet_table
from landfall.workspace import scratch_folder, ensure_parallelism

# As-of timestamp of the source tables, in UTC.
RUN_TIME = datetime(2024, 1, 1, 14)


def student_history(spark: SparkSession, data_dir: str) -> History:
    """Read the historical full snapshots of the student table."""
    return History(read_parquet_table(spark, data_dir, "student_history"), STUDENT.key)


def read_student_parent_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Read the tables referenced by the student table's foreign keys."""
    return {COURSE.name: read_parquet_table(spark, data_dir, "course")}


def build_student_intake_rules(spark: SparkSession, data_dir: str) -> Intake:
    """Build the validation rules for submissions to the student table."""
    return Intake(
        STUDENT,
        read_student_parent_tables(spark, data_dir),
        INTAKE.key,
        SUBMISSION_ORDER,
    )


def read_stored_objects(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str] = (),
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """Read the files under `data_dir` if it is a landing zone root, otherwise its `landing_objects` table.

    For a landing zone root, pass `tables` or `periods` to restrict the file listing to the matching directories.
    """
    if _is_landing_root(spark, data_dir):
        return walk_zone(spark, data_dir, tables=tables, periods=periods)
    return read_parquet_table(spark, data_dir, "landing_objects")


def read_objects_for_parsing(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str] = (),
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """Return the result of `read_stored_objects`, partitioned across all cores to parse file contents in parallel."""
    objects_df = read_stored_objects(spark, data_dir, tables, periods)
    return (
        objects_df
        if _is_landing_root(spark, data_dir)
        else ensure_parallelism(objects_df, "object_key")
    )


def read_files_for_parsing(
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    periods: Sequence[str] | None = None
) -> DataFrame:
    """Read the data files of the given tables, or of all tables if none are given."""
    return filter_data_files(
        read_objects_for_parsing(spark, data_dir, tables, periods), *tables
    )


def create_scratch_table(spark: SparkSession, label: str) -> VersionedTable:
    """Return a handle to a new, unwritten table in a scratch directory."""
    return VersionedTable(spark, scratch_folder(spark, label))


def create_scratch_zone(spark: SparkSession, **settings) -> LandingZone:
    """Create a landing zone in an empty scratch directory."""
    return LandingZone(spark, scratch_folder(spark, "zone"), **settings)


def _is_landing_root(spark: SparkSession, data_dir: str) -> bool:
    return files.exists(spark, files.join(data_dir, "landing"))
