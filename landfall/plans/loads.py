"""Plans that check the student table's constraints and enforce them when loading submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from landfall.college import COURSE, INTAKE, STUDENT
from landfall.jobs.history_upkeep import publish_valid_snapshots
from landfall.operators.constraints import (
    key_violations,
    length_violations,
    null_violations,
    find_orphans,
)
from landfall.plans.inputs import (
    create_scratch_table,
    build_student_intake_rules,
    read_student_parent_tables,
)
from landfall.sources.tables import read_parquet_table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submissions with a null in a required column."""
    return null_violations(
        _intake(spark, data_dir), STUDENT.required, [INTAKE.key, STUDENT.key]
    )


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted values that exceed their column's maximum length."""
    return length_violations(
        _intake(spark, data_dir), STUDENT.max_lengths, [INTAKE.key]
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null student IDs in the intake table."""
    return key_violations(
        _intake(spark, data_dir), [STUDENT.key], INTAKE.key, STUDENT.attributes
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student history rows that reference a nonexistent course."""
    history_df = read_parquet_table(spark, data_dir, "student_history").select(
        STUDENT.key, "landed_at", "courseid"
    )
    return find_orphans(
        history_df,
        read_parquet_table(spark, data_dir, "course"),
        {"courseid": COURSE.key},
    ).distinct()


def snapshot_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the student snapshots that satisfy all constraints, and report violations per snapshot."""
    history_df = read_parquet_table(spark, data_dir, "student_history")
    published_table = create_scratch_table(spark, "published")
    violations_table = create_scratch_table(spark, "offenders")
    return publish_valid_snapshots(
        history_df,
        STUDENT,
        read_student_parent_tables(spark, data_dir),
        published_table,
        violations_table,
    )


def intake_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid submissions, quarantine invalid ones, and return the status of each."""
    staging_table = create_scratch_table(spark, "staging")
    quarantine_table = create_scratch_table(spark, "quarantine")
    build_student_intake_rules(spark, data_dir).load_rows(
        _intake(spark, data_dir), staging_table, quarantine_table
    )
    accepted_df = staging_table.read().select(
        INTAKE.key, STUDENT.key, lit("accepted").alias("status")
    )
    quarantined_df = quarantine_table.read().select(
        INTAKE.key, STUDENT.key, lit("quarantined").alias("status"), "reasons"
    )
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)


def intake_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each batch as a whole, then count the staged rows per batch."""
    staging_table = create_scratch_table(spark, "staging")
    rejected_table = create_scratch_table(spark, "refused")
    rules = build_student_intake_rules(spark, data_dir)
    batch_results_df = rules.load_batches(
        _intake(spark, data_dir), "batch_id", staging_table, rejected_table
    )
    batch_counts_df = batch_results_df.join(
        staging_table.read().groupBy("batch_id").count(), "batch_id", "left"
    )
    return batch_counts_df.select(
        *batch_results_df.columns, coalesce("count", lit(0)).alias("n_stored")
    )


def intake_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each student's latest valid submission into a copy of the student table."""
    target_table = create_scratch_table(spark, "student")
    quarantine_table = create_scratch_table(spark, "quarantine")
    target_table.replace(read_parquet_table(spark, data_dir, "student"))
    return build_student_intake_rules(spark, data_dir).upsert(
        _intake(spark, data_dir), target_table, quarantine_table
    )


def _intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "student_intake")
