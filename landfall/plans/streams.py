"""Plans that replay stored tables through the streaming jobs in batches, restarting the job for each batch."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from landfall.college import EXTRACT_LOG, INTAKE, INTEGER_COLUMNS, PROFESSOR, STUDENT
from landfall.functions.clock import timestamp_ntz_literal
from landfall.plans.inputs import (
    RUN_TIME,
    read_objects_for_parsing,
    create_scratch_zone,
    read_stored_objects,
    build_student_intake_rules,
)
from landfall.sources.dialects import LOSSLESS_DIALECT
from landfall.sources.objects import get_declared_schema
from landfall.sources.tables import read_parquet_table
from landfall.streaming.arrivals import (
    IngestStream,
    LatestSnapshotStream,
    WriteMatchStream,
)
from landfall.streaming.overdue import OverdueAlertStream
from landfall.streaming.replay import Replay, run_replays
from landfall.streaming.submissions import (
    ConstraintMonitor,
    HourlyLandingStream,
    UpsertStream,
)
from landfall.workspace import scratch_folder

HOURLY_TABLES = (STUDENT.name, PROFESSOR.name)
HOURLY_SINCE = datetime(2023, 12, 31, 19)
ALERTS_RESTART_AT = datetime(2024, 1, 1)
_LISTING_SCHEMA = "object_key string, last_modified timestamp_ntz"


def stream_intake_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed submissions and return the latest valid submission for each student."""
    intake_replay = _intake(spark, data_dir)
    job = UpsertStream(
        intake_replay.stream,
        build_student_intake_rules(spark, data_dir),
        scratch_folder(spark, "upsert"),
    )
    run_replays(job.start, [intake_replay])
    return job.table.read().select(*STUDENT.columns, INTAKE.key, "submitted_at")


def stream_constraint_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of submissions that violate a constraint or arrive late."""
    intake_replay = _intake(spark, data_dir)
    job = ConstraintMonitor(
        intake_replay.stream,
        build_student_intake_rules(spark, data_dir),
        scratch_folder(spark, "monitor"),
    )
    run_replays(job.start, [intake_replay])
    return job.counts.read().withColumnRenamed("n_bad_value", "n_bad_course")


def stream_hourly_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land deduplicated submissions in hourly partitions by `received_at` and summarize each partition."""
    intake_replay = _intake(spark, data_dir)
    zone = create_scratch_zone(spark, dialect=LOSSLESS_DIALECT)
    work_dir = scratch_folder(spark, "landing")
    job = HourlyLandingStream(
        intake_replay.stream, INTAKE.key, "received_at", zone, INTAKE.name, work_dir
    )
    run_replays(job.start, [intake_replay])
    return (
        zone.read(INTAKE.name, INTAKE.schema)
        .groupBy("path_key")
        .agg(
            count(lit(1)).alias("n_records"),
            F.min(INTAKE.key).alias("min_intake_id"),
            F.max(INTAKE.key).alias("max_intake_id"),
            count_distinct(STUDENT.key).alias("n_students"),
        )
    )


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest student files as they arrive and return loaded and quarantined record counts per file."""
    objects_replay = _replay_table_objects(
        read_objects_for_parsing(spark, data_dir, [STUDENT.name]), STUDENT.name
    )
    job = IngestStream(
        objects_replay.stream, STUDENT, INTEGER_COLUMNS, scratch_folder(spark, "ingest")
    )
    run_replays(job.start, [objects_replay])
    return job.ingested_files().withColumnRenamed("n_keys", "n_students")


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest professor snapshot from a stream of out-of-order files."""
    objects_replay = _replay_table_objects(
        read_stored_objects(spark, data_dir, [PROFESSOR.name]), PROFESSOR.name
    )
    job = LatestSnapshotStream(
        objects_replay.stream,
        PROFESSOR,
        INTEGER_COLUMNS,
        scratch_folder(spark, "latest"),
    )
    run_replays(job.start, [objects_replay])
    return job.current()


def stream_extract_file_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged write to the files that arrived in its partition within five minutes of it."""
    log_replay = Replay(
        read_parquet_table(spark, data_dir, "extract_log"), EXTRACT_LOG.schema
    )
    listing_replay = Replay(_read_listing(spark, data_dir), _LISTING_SCHEMA)
    job = WriteMatchStream(
        log_replay.stream, listing_replay.stream, scratch_folder(spark, "match")
    )
    run_replays(job.start, [log_replay, listing_replay])
    return job.matches.read()


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for overdue student and professor snapshots, replaying files in `last_modified` order."""
    after_restart = (
        col("last_modified") >= timestamp_ntz_literal(ALERTS_RESTART_AT)
    ).cast("int")
    listing_replay = Replay(
        _read_listing(spark, data_dir), _LISTING_SCHEMA, delivery_no=after_restart
    )
    work_dir = scratch_folder(spark, "overdue")
    job = OverdueAlertStream(
        listing_replay.stream, HOURLY_TABLES, work_dir, HOURLY_SINCE, present=RUN_TIME
    )
    run_replays(
        partial(job.start, partitions=spark.sparkContext.defaultParallelism),
        [listing_replay],
    )
    return job.alerts()


def _intake(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(read_parquet_table(spark, data_dir, "student_intake"), INTAKE.schema)


def _replay_table_objects(objects_df: DataFrame, table: str) -> Replay:
    """Build a replay of the objects under a table's directories, since its job consumes only those."""
    return Replay(
        objects_df.filter(col("object_key").contains(f"/{table}/")),
        get_declared_schema(objects_df),
    )


def _read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_objects(spark, data_dir).select("object_key", "last_modified")
