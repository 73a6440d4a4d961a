"""Commands for student submissions and snapshot history. Their tables persist under TARGET between runs."""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import SparkSession

from landfall.cli.options import add_trigger_option
from landfall.college import INTAKE, STUDENT
from landfall.jobs.history_upkeep import (
    erase_departed,
    merge_into_mirror,
    publish_valid_snapshots,
)
from landfall.plans.inputs import (
    student_history,
    build_student_intake_rules,
    read_student_parent_tables,
)
from landfall.sources import files
from landfall.sources.dialects import LOSSLESS_DIALECT
from landfall.sources.landing import LandingZone
from landfall.sources.tables import VersionedTable, read_parquet_table
from landfall.streaming.submissions import (
    ConstraintMonitor,
    HourlyLandingStream,
    UpsertStream,
)


def declare(add_command: Callable[[Callable], ArgumentParser]) -> None:
    """Register this module's commands and their options."""
    _add_folder_options(add_command(stage)).add_argument(
        "--by-upload", action="store_true", help="accept or refuse uploads whole"
    )
    for command in (upsert, gate, erase, mirror):
        _add_folder_options(add_command(command))
    parser = add_trigger_option(_add_folder_options(add_command(follow)))
    parser.add_argument("job", choices=("upsert", "monitor", "land"))
    parser.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files of submissions arrive",
    )


def stage(spark: SparkSession, data_dir: str, target: str, by_upload: bool) -> None:
    """Load new submissions into TARGET/staging, or into TARGET/quarantine with their rejection reasons."""
    rules = build_student_intake_rules(spark, data_dir)
    submissions = read_parquet_table(spark, data_dir, "student_intake")
    staging, quarantine = _open_versioned_tables(spark, target, "staging", "quarantine")
    if by_upload:
        rules.load_batches(submissions, "batch_id", staging, quarantine).groupBy(
            "accepted"
        ).count().show()
    else:
        rules.load_rows(submissions, staging, quarantine)


def upsert(spark: SparkSession, data_dir: str, target: str) -> None:
    """Upsert the submissions into TARGET/student, which is initialized from the student table."""
    students, rejected = _open_versioned_tables(spark, target, "student", "rejected")
    if not students.exists:
        students.replace(read_parquet_table(spark, data_dir, "student"))
    submissions = read_parquet_table(spark, data_dir, "student_intake")
    build_student_intake_rules(spark, data_dir).upsert(
        submissions, students, rejected
    ).groupBy("action").count().show()


def gate(spark: SparkSession, data_dir: str, target: str) -> None:
    """Publish snapshots that pass all constraints to TARGET/published, and write invalid rows to TARGET/offenders."""
    snapshots = student_history(spark, data_dir).rows
    parents = read_student_parent_tables(spark, data_dir)
    results_df = publish_valid_snapshots(
        snapshots,
        STUDENT,
        parents,
        *_open_versioned_tables(spark, target, "published", "offenders")
    )
    results_df.orderBy("landed_at", ascending=False).show(truncate=False)


def erase(spark: SparkSession, data_dir: str, target: str) -> int:
    """Purge students who are no longer in the source from the tables written by `gate`.

    Superseded folders from earlier runs are listed, not deleted. The exit status is 1 until they are removed.
    """
    current_df = read_parquet_table(spark, data_dir, "student")
    pending_deletion = []
    for table in _open_versioned_tables(spark, target, "published", "offenders"):
        pending_deletion += erase_departed(
            table, current_df, STUDENT.key
        ).awaiting_deletion
    print(*pending_deletion, sep="\n")
    return int(bool(pending_deletion))


def mirror(spark: SparkSession, data_dir: str, target: str) -> None:
    """Merge unprocessed snapshots into TARGET/mirror, which holds one row per student."""
    merge_into_mirror(
        *_open_versioned_tables(spark, target, "mirror"),
        student_history(spark, data_dir)
    )


def follow(
    spark: SparkSession,
    data_dir: str,
    target: str,
    job: str,
    inbox: str,
    every: str | None,
) -> None:
    """Stream submissions into a keyed table, hourly violation counts, or hourly CSV folders."""
    submissions = spark.readStream.schema(INTAKE.schema).parquet(inbox)
    job_dir = files.join(target, job)
    if job == "land":
        zone = LandingZone(spark, target, dialect=LOSSLESS_DIALECT)
        stream = HourlyLandingStream(
            submissions, INTAKE.key, "received_at", zone, INTAKE.name, job_dir
        )
    else:
        stream_class = UpsertStream if job == "upsert" else ConstraintMonitor
        stream = stream_class(
            submissions, build_student_intake_rules(spark, data_dir), job_dir
        )
    stream.start(every).awaitTermination()


def _add_folder_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    parser.add_argument("target", help="folder that the command keeps its tables in")
    return parser


def _open_versioned_tables(
    spark: SparkSession, target: str, *names: str
) -> list[VersionedTable]:
    return [VersionedTable(spark, files.join(target, name)) for name in names]
