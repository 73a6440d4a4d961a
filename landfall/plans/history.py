"""Plans that query, clean and maintain the snapshot history of the student table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, replace

from landfall.college import INTAKE, STUDENT
from landfall.functions.clock import timestamp_ntz_literal
from landfall.jobs.history_upkeep import (
    snapshot_partition,
    erase_departed,
    merge_into_mirror,
)
from landfall.operators import history, profiles
from landfall.operators.identities import duplicate_groups
from landfall.plans.inputs import (
    RUN_TIME,
    create_scratch_table,
    create_scratch_zone,
    student_history,
)
from landfall.sources.dialects import LOSSLESS_DIALECT
from landfall.sources.landing import DELTA_PREFIX
from landfall.sources.tables import read_parquet_table

AS_OF_TIMESTAMPS = (
    datetime(2023, 12, 19),
    datetime(2023, 12, 23, 2, 30),
    datetime(2023, 12, 29, 2),
    RUN_TIME,
)
SECOND_MIRROR_RUN_FROM = datetime(2023, 12, 29)
REBUILD_TIMESTAMP = datetime(2023, 12, 29, 2)


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest student snapshot as of each timestamp in `AS_OF_TIMESTAMPS`."""
    return history.as_of(student_history(spark, data_dir), AS_OF_TIMESTAMPS)


def snapshot_drop_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to the latest snapshot per hour and write it partitioned by hour."""
    hourly_table = create_scratch_table(spark, "hourly-history")
    hour_partition = replace("snapshot_hour", lit("/")).cast("bigint")
    hourly_table.replace(
        history.latest_snapshot_per_hour(student_history(spark, data_dir)),
        hour_partition,
    )
    return hourly_table.read()


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive student snapshots."""
    return history.change_feed(student_history(spark, data_dir))


def snapshot_rebuild_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change feed, then rebuild a past state of the student table from the feed alone."""
    change_feed_table = create_scratch_table(spark, "changes")
    change_feed_table.replace(history.change_feed(student_history(spark, data_dir)))
    return history.rebuild_as_of(
        change_feed_table.read(), STUDENT.key, REBUILD_TIMESTAMP
    )


def student_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table with each student version and its validity period."""
    versions_table = create_scratch_table(spark, "versions")
    versions_table.replace(history.versions(student_history(spark, data_dir)))
    return versions_table.read()


def snapshot_merge_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge students into a mirror table in two runs; the second receives all snapshots but applies only new ones."""
    full_history = student_history(spark, data_dir)
    mirror_table = create_scratch_table(spark, "mirror")
    initial_load_df = full_history.rows.filter(
        col("landed_at") < timestamp_ntz_literal(SECOND_MIRROR_RUN_FROM)
    )
    merge_into_mirror(mirror_table, history.History(initial_load_df, full_history.key))
    merge_into_mirror(mirror_table, full_history)
    return mirror_table.read()


def snapshot_delta_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write student changes since the latest snapshot under a separate delta prefix, then read them back."""
    baseline_df = history.latest_snapshot(student_history(spark, data_dir))
    diff_df = history.diff_tables(
        baseline_df, read_parquet_table(spark, data_dir, "student"), STUDENT.key
    )
    changes_df = diff_df.filter(col("change_type").isNotNull())
    zone = create_scratch_zone(spark, prefix=DELTA_PREFIX, dialect=LOSSLESS_DIALECT)
    zone.land(changes_df, STUDENT.name, RUN_TIME)
    return zone.read(STUDENT.name, changes_df.schema).select(changes_df.columns)


def intake_point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the student record for each submission as of its submission time."""
    submissions_df = read_parquet_table(spark, data_dir, "student_intake").select(
        INTAKE.key, STUDENT.key, "submitted_at"
    )
    lookup_columns = ["address", "city", "courseid"]
    enriched_df = history.lookup_as_of(
        student_history(spark, data_dir),
        submissions_df.distinct(),
        "submitted_at",
        lookup_columns,
    )
    return enriched_df.drop("submitted_at")


def course_enrolment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students enrolled in, joining and leaving each course per snapshot."""
    enrolment_df = history.membership_counts(
        student_history(spark, data_dir), "courseid"
    )
    return enrolment_df.join(
        read_parquet_table(spark, data_dir, "course"), "courseid", "left"
    ).select(
        "landed_at",
        "courseid",
        "coursename",
        col("n_members").alias("n_students"),
        "n_joined",
        "n_left",
    )


def snapshot_erase_departed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the history by snapshot, purge students deleted from the source, and count retained and purged rows."""
    history_table = create_scratch_table(spark, "history")
    history_table.replace(
        read_parquet_table(spark, data_dir, "student_history"), snapshot_partition()
    )
    purged_counts_df = erase_departed(
        history_table, read_parquet_table(spark, data_dir, "student"), STUDENT.key
    ).counts
    retained_counts_df = (
        history_table.read().groupBy("landed_at").agg(count(lit(1)).alias("n_kept"))
    )
    return (
        retained_counts_df.join(purged_counts_df, "landed_at", "full")
        .fillna(0)
        .withColumnRenamed("n_keys_erased", "n_students_erased")
    )


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each student snapshot."""
    return profiles.column_profile(student_history(spark, data_dir))


def snapshot_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each student column between consecutive snapshots."""
    return profiles.distribution_drift(student_history(spark, data_dir))


def duplicate_student_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group student IDs that are transitively linked by a matching name and address anywhere in the history."""
    history_df = read_parquet_table(spark, data_dir, "student_history")
    return duplicate_groups(
        history_df, STUDENT.key, ["firstname", "lastname", "address"]
    )
