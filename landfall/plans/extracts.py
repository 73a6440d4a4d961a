"""Plans that transform and inspect extracts without writing to the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from landfall.college import INTAKE, PROFESSOR, STUDENT
from landfall.functions.clock import compact_stamp, hour_bucket
from landfall.functions.text import fold_case
from landfall.jobs.config import contracts_from_table
from landfall.operators.projection import (
    audit,
    conform,
    preview,
    project,
    project_as_cells,
)
from landfall.sources.tables import read_parquet_table

AUDITED_TABLES = (
    "student",
    "professor",
    "course",
    "dummy",
    "student_intake",
    "student_history",
)
DECLARED_STUDENT = "studentID bigint, firstname string, lastname string, address string, city string, state string, courseID bigint"


def column_list_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three student history columns using a column list with mixed case and extra whitespace."""
    return project(
        read_parquet_table(spark, data_dir, "student_history"),
        "City, studentID,COURSEID",
    )


def latest_contract_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project and unpivot the professor table using the active contract for each case variant of its name."""
    contracts_df = read_parquet_table(spark, data_dir, "table_contracts").filter(
        fold_case(col("table_name")) == "professor"
    )
    column_lists = {
        table: contract.column_list
        for table, contract in contracts_from_table(contracts_df).items()
    }
    return project_as_cells(
        read_parquet_table(spark, data_dir, "professor"), PROFESSOR.key, column_lists
    )


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the intake table to the declared student schema and flag failed casts."""
    intake_df = read_parquet_table(spark, data_dir, "student_intake")
    return conform(
        intake_df,
        STUDENT.columns,
        StructType.fromDDL(DECLARED_STUDENT),
        keep=[INTAKE.key],
    )


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and column names of each table."""
    return audit(
        {name: read_parquet_table(spark, data_dir, name) for name in AUDITED_TABLES}
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five students ordered by ID."""
    return preview(
        read_parquet_table(spark, data_dir, "student"), order_by=[STUDENT.key]
    )


def hour_bucket_and_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the hourly partition path and file timestamp from each submission time."""
    submitted_at = col("submitted_at")
    return read_parquet_table(spark, data_dir, "student_intake").select(
        INTAKE.key,
        hour_bucket(submitted_at).alias("hour_bucket"),
        compact_stamp(submitted_at).alias("compact_stamp"),
    )


def event_hour_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly partition path for each event."""
    return read_parquet_table(spark, data_dir, "events").select(
        "event_id", hour_bucket(col("ts")).alias("hour_bucket")
    )


def event_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event time as a 14-digit file timestamp."""
    return read_parquet_table(spark, data_dir, "events").select(
        "event_id", compact_stamp(col("ts")).alias("stamp")
    )
