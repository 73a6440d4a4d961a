"""Tests for snapshot history operators and jobs, covering cases that the plans' reference SQL does not."""

import subprocess
import sys
from itertools import count
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, floor

from landfall import workspace
from landfall.college import COURSE, STUDENT
from landfall.jobs.history_upkeep import (
    snapshot_partition,
    erase_departed,
    merge_into_mirror,
    publish_valid_snapshots,
)
from landfall.operators.components import connected_components
from landfall.operators.history import History, change_feed, rebuild_as_of
from landfall.operators.unique_keys import minimal_unique_keys
from landfall.plans.inputs import student_history
from landfall.sources import files
from landfall.sources.tables import VersionedTable
from landfall.workspace import create_control_df
from tests.comparing import assert_rows
from tests.odd_tables import SNAPSHOT_TIMES
from tests.samples import COURSES, STUDENTS, at, make_table_df, stopping_at

SNAPSHOT_ROWS = [
    (1, "a", at(0)),
    (2, "b", at(0)),
    (2, "b", at(0)),
    (1, None, at(1)),
    (2, "b", at(2)),
    (3, "c", at(2)),
]


@pytest.fixture
def sightings(spark):
    return create_control_df(
        spark, SNAPSHOT_ROWS, "id bigint, name string, landed_at timestamp_ntz"
    )


def test_calendar_numbers_snapshots_across_days(spark, odd_dir):
    calendar = student_history(spark, odd_dir).calendar
    times = sorted(SNAPSHOT_TIMES)
    assert (calendar.size, calendar.earliest, calendar.latest) == (
        len(times),
        times[0],
        times[-1],
    )
    assert_rows(calendar.frame, zip(count(), times, [*times[1:], None]))


@pytest.mark.parametrize("minute", [-1, 1, 2.5])
def test_change_feed_replay_rebuilds_snapshot(sightings, minute):
    rebuilt_df = rebuild_as_of(change_feed(History(sightings, "id")), "id", at(minute))
    assert_rows(
        rebuilt_df.drop("changed_at"),
        {row[:2] for row in SNAPSHOT_ROWS if row[2] == at(int(minute))},
    )


def test_mirror_merge_is_idempotent_and_handles_out_of_order_snapshots(
    sightings, new_table
):
    full_history = History(sightings, "id")
    merge_into_mirror(
        new_table("mirror"), full_history.restricted_to(sightings.filter("id = 3"))
    )
    with stopping_at(files, "create_text"):
        merge_into_mirror(new_table("mirror"), full_history)
    assert_rows(new_table("mirror").read().select("id"), [[2], [3]])
    merge_into_mirror(new_table("mirror"), full_history)
    merge_into_mirror(new_table("mirror"), full_history)
    expected = [
        (1, None, at(0), at(1), 2, True),
        (2, "b", at(0), at(2), 2, False),
        (3, "c", at(2), at(2), 1, False),
    ]
    assert_rows(new_table("mirror").read(), expected)


@pytest.mark.parametrize(
    "stopped_before",
    [(files, "create_text"), (VersionedTable, "sweep")],
    ids=["commit", "sweep"],
)
def test_erasure_retry_after_crash_purges_deleted_rows_from_disk(
    spark, sightings, new_table, stopped_before
):
    table = new_table("history")
    current_df = spark.range(1, 2)
    table.replace(sightings, snapshot_partition())
    unaffected_files = table.read([str(at(1))]).inputFiles()
    with stopping_at(*stopped_before):
        erase_departed(table, current_df, "id")
    assert table.read().filter("id = 1").count() == 2

    assert erase_departed(table, current_df, "id").awaiting_deletion == []
    on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(Path(table.path, "data"))
    )
    assert_rows(on_disk_df, [row for row in SNAPSHOT_ROWS if row[0] == 1])
    assert (
        unaffected_files and table.read([str(at(1))]).inputFiles() == unaffected_files
    )


def test_erasure_in_another_process_reports_all_folders_pending_deletion(
    spark, sightings, tmp_path
):
    table = VersionedTable(spark, str(tmp_path / "history"))
    table.replace(sightings, snapshot_partition())
    erase_script = (
        "import sys; from landfall.jobs.history_upkeep import erase_departed;"
        "from landfall.session import build_session; from landfall.sources.tables import VersionedTable;"
        "spark = build_session('local[2]', {'spark.sql.shuffle.partitions': '2', 'spark.checkpoint.dir': sys.argv[2]});"
        "print(*erase_departed(VersionedTable(spark, sys.argv[1]), spark.range(1, 2), 'id').awaiting_deletion, sep='|')"
    )
    command = [sys.executable, "-c", erase_script, table.path, tmp_path / "scratch"]
    pending_dirs = (
        subprocess.check_output(
            command, cwd=Path(__file__).parents[1], text=True, timeout=600
        )
        .strip()
        .split("|")
    )

    assert_rows(table.read(), [row for row in SNAPSHOT_ROWS if row[0] == 1])
    retained_files = [
        str(path)
        for path in Path(table.path).rglob("*.parquet")
        if str(path.parent) not in pending_dirs
    ]
    assert len(pending_dirs) == 2
    assert_rows(spark.read.parquet(*retained_files), table.read().collect())


def test_publishes_only_fully_valid_snapshots_and_retracts_on_later_failure(
    spark, new_table, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_CONTROL_ROWS", 2)

    def validate_and_publish(rows):
        snapshots_df = make_table_df(spark, STUDENT, rows, ", landed_at timestamp_ntz")
        publish_valid_snapshots(
            snapshots_df,
            STUDENT,
            {"Course": make_table_df(spark, COURSE, COURSES)},
            published,
            violations,
        )

    published = new_table("published")
    violations = new_table("offenders")
    first, second, third = (
        [(*student, at(minute)) for student in STUDENTS] for minute in range(3)
    )
    validate_and_publish(
        [*first, *second, *third, (4, None, None, "", "", None, 99, at(2))]
    )
    assert_rows(published.read(), first + second)
    validate_and_publish([*second, second[0]])
    assert_rows(published.read(), first)
    expected = [(4, "not_null,foreign_key", None), (1, None, 2), (1, None, 2)]
    assert_rows(
        violations.read().select("studentid", "reasons", "key_copies"), expected
    )


def test_connected_components_match_reference_implementation(spark):
    rng = Random(0)
    chain = rng.sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(400, 450)), (7000, 7000)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(50)]
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    actual_df = connected_components(
        create_control_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows(
        actual_df,
        [
            (node, min(component))
            for node, component in components.items()
            if len(component) > 1
        ],
    )


def test_cross_partition_duplicate_disqualifies_candidate_key(spark):
    id_col = col("id")
    df = spark.range(0, 40, 1, 4).select(
        (id_col % 10).alias("seat"), floor(id_col / 10).alias("room"), id_col % 39
    )
    assert minimal_unique_keys(df.union(df).toDF("seat", "room", "badge")) == [
        ("seat", "room"),
        ("seat", "badge"),
        ("room", "badge"),
    ]
