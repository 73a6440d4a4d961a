"""Tests for streaming jobs with late data, duplicate delivery and micro-batch replay after a crash."""

from datetime import timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from landfall.college import DUMMY, EXTRACT_LOG, INTAKE, INTEGER_COLUMNS
from landfall.functions.clock import format_hour_folder, utc_time
from landfall.sources.landing import LandingZone
from landfall.sources.objects import OBJECT_SCHEMA, stream_objects
from landfall.sources.parts import format_part_name
from landfall.streaming.arrivals import (
    IngestStream,
    LatestSnapshotStream,
    WriteMatchStream,
)
from landfall.streaming.overdue import OverdueAlertStream
from landfall.streaming.sinks import Ledger, MergeOnReadTable
from landfall.streaming.submissions import (
    ConstraintMonitor,
    HourlyLandingStream,
    UpsertStream,
)
from landfall.workspace import create_control_df
from tests.comparing import assert_rows
from tests.samples import (
    at,
    file_key,
    make_intake_rules,
    make_table_df,
    make_submission,
    write_files,
)

HEADER = "dummyid,dummyname\n"
NEWER = make_submission(1, 7, submitted_at=at(0.5))
INVALID = make_submission(2, 7, courseid="99")
MONTH_LATE_SUBMISSION = make_submission(
    3, 7, submitted_at=at(-50_000), received_at=at(-43_200)
)


class FakeStreamSource:
    """Parquet-backed streaming source that tests append rows to."""

    def __init__(self, spark, folder: Path, ddl: str):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._ddl = ddl
        self.stream = spark.readStream.schema(ddl).parquet(self._folder)

    def send(self, *rows: tuple) -> None:
        create_control_df(self._spark, rows, self._ddl).coalesce(1).write.mode(
            "append"
        ).parquet(self._folder)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def new_inbox(spark, tmp_path):
    source_ids = count()
    return lambda spec: FakeStreamSource(
        spark,
        tmp_path / f"inbox-{next(source_ids)}",
        make_table_df(spark, spec, []).schema.toDDL(),
    )


@pytest.fixture
def objects(spark, tmp_path) -> FakeStreamSource:
    return FakeStreamSource(spark, tmp_path / "objects", OBJECT_SCHEMA)


def run_to_completion(job) -> None:
    job.start().awaitTermination()


def crash_before_checkpoint_commit(job, folder: str) -> None:
    """Run the first micro-batch, then delete its checkpoint commit so that it is replayed on restart."""
    run_to_completion(job)
    for commit_file in Path(folder, "progress/commits").iterdir():
        commit_file.unlink()


def run_with_crash_and_restart(make_job, source: FakeStreamSource, folder: str):
    source.send(NEWER, INVALID, NEWER)
    crash_before_checkpoint_commit(make_job(), folder)
    source.send(MONTH_LATE_SUBMISSION, NEWER, INVALID)
    run_to_completion(job := make_job())
    return job


def test_upsert_does_not_overwrite_newer_submission(spark, new_inbox, folder):
    source = new_inbox(INTAKE)
    job = run_with_crash_and_restart(
        lambda: UpsertStream(source.stream, make_intake_rules(spark), folder),
        source,
        folder,
    )
    assert_rows(job.table.read(), [(*NEWER[:-1], 1)])
    assert_rows(job.quarantine.read(), [(*INVALID, "foreign_key")])


def test_constraint_monitor_counts_submissions_exactly_once(spark, new_inbox, folder):
    source = new_inbox(INTAKE)
    job = run_with_crash_and_restart(
        lambda: ConstraintMonitor(source.stream, make_intake_rules(spark), folder),
        source,
        folder,
    )
    assert_rows(
        job.counts.read(), [(at(0), 2, 0, 0, 1, 0), (at(-43_200), 1, 0, 0, 0, 1)]
    )


def test_rows_land_exactly_once_in_their_hourly_partition(new_inbox, zone, folder):
    source = new_inbox(INTAKE)
    job_args = (source.stream, "intake_id", "received_at", zone, "Intake", folder)
    run_with_crash_and_restart(lambda: HourlyLandingStream(*job_args), source, folder)
    landed_df = zone.read("Intake", INTAKE.schema).select("intake_id", "snapshot_hour")
    assert_rows(
        landed_df, [(1, "2024/01/01/14"), (2, "2024/01/01/14"), (3, "2023/12/02/14")]
    )


def test_landed_files_are_parsed_only_on_micro_batch_replay(new_inbox, zone, folder):
    source = new_inbox(INTAKE)
    job = HourlyLandingStream(
        source.stream, "intake_id", "received_at", zone, "Intake", folder
    )
    source.send(NEWER)
    with mock.patch.object(
        Ledger, "add_new", side_effect=OSError("stopped")
    ), pytest.raises(StreamingQueryException):
        run_to_completion(job)
    run_to_completion(job)
    source.send(NEWER, INVALID)
    with mock.patch.object(LandingZone, "read", side_effect=AssertionError("parsed")):
        run_to_completion(job)
    assert_rows(zone.read("Intake", INTAKE.schema).select("intake_id"), [[1], [2]])


def test_local_files_are_ingested_exactly_once(spark, tmp_path, folder):
    root = write_files(
        tmp_path / "store",
        {file_key(5, table="Dummy"): f"{HEADER}1,a\nshort\n", file_key(5): "x\n1\n"},
    )
    job = IngestStream(stream_objects(spark, root), DUMMY, INTEGER_COLUMNS, folder)
    crash_before_checkpoint_commit(job, folder)
    write_files(
        Path(root),
        {file_key(1, table="Dummy", day="2020/01/01"): "DummyName,dummyid\nb,2"},
    )
    run_to_completion(job)
    loaded_df = job.loaded().select("snapshot_hour", *DUMMY.columns)
    assert_rows(loaded_df, [("2024/01/01/05", 1, "a"), ("2020/01/01/01", 2, "b")])
    assert_rows(
        job.quarantined().select("record_no", "reason", "record_text"),
        [(2, "too_few_fields", "short")],
    )


def test_latest_snapshot_is_replaced_by_newer_empty_file_but_not_older_file(
    objects, folder
):
    job = LatestSnapshotStream(objects.stream, DUMMY, INTEGER_COLUMNS, folder)
    for site in ("north", "south"):
        objects.send(
            (file_key(5, site=site, table="Dummy"), at(0), f"{HEADER}1,{site}\n")
        )
    crash_before_checkpoint_commit(job, folder)
    older_key = file_key(4, site="north", table="Dummy")
    newer_key = file_key(6, site="south", table="Dummy")
    objects.send((older_key, at(9), f"{HEADER}2,older\n"), (newer_key, at(9), None))
    run_to_completion(job)
    assert_rows(job.current(), [("north", "2024/01/01/05", 1, 1, "north")])


def test_logged_writes_match_files_regardless_of_arrival_order(
    new_inbox, objects, folder
):
    def make_log_entry(log_id, hour):
        return (
            log_id,
            "north",
            "Student",
            at(0),
            at(0),
            1,
            file_key(hour).removesuffix("a.csv"),
            None,
        )

    log_source = new_inbox(EXTRACT_LOG)
    job = WriteMatchStream(log_source.stream, objects.stream, folder)
    log_source.send(make_log_entry(1, hour=1))
    objects.send((file_key(2), at(-5), None), (file_key(2, "b"), at(5.001), None))
    crash_before_checkpoint_commit(job, folder)
    assert_rows(job.matches.read().drop("path_key"), [(1, 0, None)])
    log_source.send(make_log_entry(2, hour=2), make_log_entry(1, hour=1))
    objects.send((file_key(1, "b"), at(-1), None), (file_key(1), at(1), None))
    run_to_completion(job)
    assert_rows(
        job.matches.read().drop("path_key"), [(1, 2, file_key(1)), (2, 1, file_key(2))]
    )


def test_overdue_alert_is_raised_then_cleared_by_late_file(objects, folder):
    job = OverdueAlertStream(
        objects.stream, ["Student"], folder, at(0), grace=timedelta(minutes=10)
    )
    objects.send(
        (file_key(14), at(5), None), (file_key(16, site="south"), at(131), None)
    )
    run_to_completion(job)
    assert_rows(
        job.alerts(), [("north", "Student", "2024/01/01/15", at(130), None, True)]
    )
    objects.send((file_key(15), at(130.5), None), (file_key(16), at(140), None))
    run_to_completion(job)
    assert_rows(
        job.alerts(), [("north", "Student", "2024/01/01/15", at(130), at(130.5), False)]
    )


def test_future_dated_files_and_isolated_old_run_do_not_raise_alerts(objects, folder):
    year_minutes = 366 * 24 * 60
    job = OverdueAlertStream(objects.stream, ["Student"], folder, at(0))
    future_dated_keys = [
        "other/readme.txt",
        file_key(14, "again"),
        file_key(14, table="Course", day="2025/01/01"),
    ]
    objects.send(
        (file_key(2, day="2023/12/20"), at(-18_000), None),
        *((key, at(year_minutes), None) for key in future_dated_keys),
    )
    objects.send((file_key(14, day="2124/01/01"), at(100 * year_minutes), None))
    objects.send(
        (file_key(14), at(5), None),
        (file_key(15), at(65), None),
        (file_key(16), at(125), None),
    )
    run_to_completion(job)
    assert_rows(job.alerts(), [])


def test_late_file_in_multi_hour_gap_clears_only_its_own_alert(objects, folder):
    job = OverdueAlertStream(objects.stream, ["Student"], folder, at(0))
    objects.send(
        (file_key(14), at(5), None), (file_key(19, site="south"), at(320), None)
    )
    for hours in ((16,), (16, 18)):
        run_to_completion(job)
        objects.send(
            *((file_key(hour, f"late-{len(hours)}"), at(330), None) for hour in hours)
        )
    run_to_completion(job)
    assert job.events().count() == 6
    assert_rows(
        job.alerts().filter("is_open").select("snapshot_hour"),
        [["2024/01/01/15"], ["2024/01/01/17"]],
    )


def test_snapshot_is_visible_only_after_all_parts_arrive(objects, folder):
    def make_part(part_no):
        return (
            file_key(6, format_part_name("w", part_no, 2)[:-4], table="Dummy"),
            at(9),
            f"{HEADER}{part_no},new\n",
        )

    snapshot_job = LatestSnapshotStream(
        objects.stream, DUMMY, INTEGER_COLUMNS, f"{folder}/served"
    )
    ingest_job = IngestStream(
        objects.stream, DUMMY, INTEGER_COLUMNS, f"{folder}/ingest"
    )
    objects.send((file_key(5, table="Dummy"), at(0), f"{HEADER}0,old\n"))
    for part_no, expected_current, expected_loaded in (
        (2, [0], [0]),
        (1, [1, 2], [0, 1, 2]),
    ):
        objects.send(make_part(part_no))
        run_to_completion(snapshot_job)
        run_to_completion(ingest_job)
        assert_rows(snapshot_job.current().select("dummyid"), zip(expected_current))
        assert_rows(ingest_job.loaded().select("dummyid"), zip(expected_loaded))


def test_wall_clock_mode_raises_alert_when_all_sites_are_idle(objects, folder):
    now = utc_time()
    missed_hour = now.replace(minute=0, second=0, microsecond=0) - timedelta(hours=1)
    grace_period = now + timedelta(seconds=8) - (missed_hour + timedelta(hours=1))
    objects.send(
        (
            f"landing/north/Student/{format_hour_folder(missed_hour - timedelta(hours=1))}/a.csv",
            now,
            None,
        )
    )
    job = OverdueAlertStream(
        objects.stream, ["Student"], folder, at(0), grace=grace_period, wall_clock=True
    )
    query = job.start(every="1 second")
    try:
        while job.alerts().filter("is_open").isEmpty():
            assert not query.awaitTermination(1) and utc_time() < now + timedelta(
                minutes=3
            )
    finally:
        query.stop()
    assert_rows(
        job.alerts().filter("is_open").select("snapshot_hour"),
        [[format_hour_folder(missed_hour)]],
    )


def test_merge_on_read_table_compacts_and_deletes_deltas(spark, folder):
    table = MergeOnReadTable(
        spark, folder, spark.range(0).schema, DataFrame.distinct, max_deltas=2
    )
    for batch_id in (0, 1, 1, 2, 3, 4, 5):
        table.add(spark.range(batch_id, batch_id + 2, 1, 1), batch_id)
    assert_rows(table.read(), [[n] for n in range(7)])
    assert len(list(Path(folder, "data").iterdir())) <= 4
