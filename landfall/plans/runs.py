"""Snapshot runs driven by the control tables `table_list` and `table_contracts`."""

from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import datetime, time, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from landfall.college import INTAKE, SOURCE_TABLES
from landfall.functions.csv_text import extract_header
from landfall.jobs.config import JobConfig, configs_from_tables
from landfall.jobs.increments import IncrementalExtract
from landfall.jobs.snapshot import (
    REPORT_SCHEMA,
    SnapshotJob,
    report,
    require_success,
    summarize,
)
from landfall.operators.checksums import verify_copy
from landfall.operators.data_files import filter_data_files, folder_key, record_texts
from landfall.plans.inputs import RUN_TIME, create_scratch_zone
from landfall.sources.dialects import LOSSLESS_DIALECT
from landfall.sources.extracts import StoredSource
from landfall.sources.landing import INCREMENT_PREFIX, LandingZone, StagedWrite
from landfall.sources.objects import read_objects
from landfall.sources.pieces import pieces
from landfall.sources.tables import read_parquet_table
from landfall.workspace import run_concurrently, create_control_df

ALL_COLUMNS_CONFIG = JobConfig.of_columns(
    {spec.name: ",".join(spec.columns) for spec in SOURCE_TABLES}
)
NIGHTLY_RUNS = (
    datetime(2023, 12, 30),
    datetime(2023, 12, 31),
    datetime(2024, 1, 1),
    datetime(2024, 1, 2),
)


def snapshot_active_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `hourly` config and return the raw text of each landed record with its partition path and header."""
    job = _build_job(spark, data_dir, _load_config(spark, data_dir, "hourly"))
    job.run(RUN_TIME)
    chunks_df = pieces(
        filter_data_files(read_objects(spark, job.zone.root, job.zone.prefix))
    )
    enriched_df = chunks_df.withColumns(
        {"path_key": folder_key(), "header_line": extract_header(col("body"))}
    )
    return record_texts(enriched_df).select(
        "table_name", "path_key", "header_line", "record_text"
    )


def snapshot_isolate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `faulty` config and report each entry as landed, skipped, or failed with its error."""
    outcomes = _build_job(spark, data_dir, _load_config(spark, data_dir, "faulty")).run(
        RUN_TIME
    )
    return report(spark, outcomes).drop(
        "landed_by_attempt", "started_at", "finished_at"
    )


def snapshot_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each config in a separate landing zone and return its table counts by status and landed row count."""
    configs = _load_configs(spark, data_dir)
    runs = run_concurrently(
        spark,
        [
            partial(_build_job(spark, data_dir, config).run, RUN_TIME)
            for config in configs.values()
        ],
    )
    outcomes = [(name, *outcome) for name, run in zip(configs, runs) for outcome in run]
    return summarize(
        create_control_df(spark, outcomes, f"config_name string, {REPORT_SCHEMA}"),
        ["config_name"],
    )


def snapshot_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run during its second write, restart it twice in the next hour, and count landed records per table."""
    job = _build_job(spark, data_dir, ALL_COLUMNS_CONFIG)
    started_at = RUN_TIME + timedelta(minutes=59)
    with suppress(_SimulatedInterrupt):
        replace(
            job, zone=_InterruptingLandingZone(spark, job.zone.root), tables_at_once=1
        ).run(started_at, "drill")
    job.run(started_at + timedelta(minutes=5), "drill")
    outcomes = job.run(started_at + timedelta(minutes=10), "drill")
    count_dfs = (
        job.zone.read(spec.name, spec.schema).agg(
            lit(spec.name).alias("table_name"),
            coalesce(F.max("path_key"), lit(outcome.path_key)).alias("path_key"),
            count(lit(1)).alias("n_records"),
            count_distinct(spec.key).alias("n_ids"),
            lit(outcome.landed_by_attempt).cast("int").alias("landed_by_attempt"),
        )
        for spec, outcome in zip(SOURCE_TABLES, outcomes)
    )
    return reduce(DataFrame.unionByName, count_dfs)


def snapshot_verify_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four source tables, then compare checksums to report which columns are identical and which were trimmed."""
    job = _build_job(spark, data_dir, ALL_COLUMNS_CONFIG)
    require_success(job.run(RUN_TIME))
    verification_dfs = (
        verify_copy(
            job.extract(spec.name), job.zone.read(spec.name, spec.schema), spec.key
        ).select(lit(spec.name).alias("table_name"), "*")
        for spec in SOURCE_TABLES
    )
    return reduce(DataFrame.unionByName, verification_dfs)


def snapshot_incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four nightly incremental extracts and a catch-up at midnight after the last submission; summarize each partition."""
    zone = create_scratch_zone(spark, prefix=INCREMENT_PREFIX, dialect=LOSSLESS_DIALECT)
    submissions_df = read_parquet_table(spark, data_dir, "student_intake")
    last_received_at = submissions_df.agg(F.max("received_at")).first()[0] or RUN_TIME
    for run_time in (
        *NIGHTLY_RUNS,
        datetime.combine(last_received_at, time()) + timedelta(days=1),
    ):
        IncrementalExtract(zone, INTAKE.name, "received_at").run(
            lambda time_range: time_range.of(submissions_df), run_time
        )
    return (
        zone.read(INTAKE.name, INTAKE.schema)
        .groupBy("path_key")
        .agg(
            count(lit(1)).alias("n_records"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def _load_configs(spark: SparkSession, data_dir: str) -> dict[str, JobConfig]:
    return configs_from_tables(
        *(
            read_parquet_table(spark, data_dir, name)
            for name in ("table_list", "table_contracts")
        )
    )


def _load_config(spark: SparkSession, data_dir: str, name: str) -> JobConfig:
    return _load_configs(spark, data_dir).get(name, JobConfig.of_columns({}))


def _build_job(spark: SparkSession, data_dir: str, config: JobConfig) -> SnapshotJob:
    source = StoredSource(spark, data_dir, [spec.name for spec in SOURCE_TABLES])
    return SnapshotJob(config, source, create_scratch_zone(spark))


class _SimulatedInterrupt(BaseException):
    """Aborts the entire run, as a signal would, instead of failing a single table."""


@dataclass(frozen=True)
class _InterruptingLandingZone(LandingZone):
    """Interrupts the run after the second table's files are staged but before they are committed."""

    staged: list[StagedWrite] = field(default_factory=list)

    def stage(self, rows: DataFrame) -> StagedWrite:
        self.staged.append(super().stage(rows))
        if len(self.staged) == 2:
            raise _SimulatedInterrupt
        return self.staged[-1]
