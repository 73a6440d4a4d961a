"""Tests for compaction, retention and table restore. The malformed records here are synthetic."""

from datetime import datetime

from landfall import workspace
from landfall.college import DUMMY, INTEGER_COLUMNS
from landfall.jobs.zone_upkeep import (
    CompactedTable,
    restore_table,
    retention_decisions,
    apply_retention,
)
from landfall.sources import files
from landfall.sources.objects import OBJECT_SCHEMA
from tests.comparing import assert_rows
from tests.samples import file_key, make_objects_df, stopping_at

HEADER = "dummyid,dummyname\n"
CUTOFF = datetime(2024, 1, 2)
DAYS_AND_HOURS = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (2, 4)]


def dummy_file_key(hour, name="a", **kwargs):
    return file_key(hour, name, table="Dummy", **kwargs)


def test_recompacting_a_day_overwrites_its_data_and_quarantine(spark, new_table):
    table = CompactedTable(DUMMY, INTEGER_COLUMNS, new_table("dummy"))
    old_day_files = {dummy_file_key(9, day="2023/12/31"): f"{HEADER}1,kept\nshort\n"}
    new_day_files = {
        dummy_file_key(hour): f"{HEADER}2,first\nx,mistyped\n" for hour in range(20)
    }
    table.compact(make_objects_df(spark, old_day_files | new_day_files))
    assert len(table.rows(["2024/01/01"]).inputFiles()) == 1
    assert table.quarantined().count() == 21

    table.compact(
        make_objects_df(
            spark,
            dict.fromkeys([*old_day_files, dummy_file_key(1)], f"{HEADER}3,second\n"),
        ),
        ["2024/01/01"],
    )
    assert_rows(table.rows().select(DUMMY.columns), [(1, "kept"), (3, "second")])
    assert_rows(
        table.quarantined(),
        [("north", "2023/12/31/09", *old_day_files, 2, "too_few_fields", "short")],
    )


def test_interrupted_retention_resumes_from_recorded_decisions(spark, new_table):
    keys_to_keep = [
        dummy_file_key(2, "b"),
        dummy_file_key(0, day="2024/01/02"),
        dummy_file_key(1, site="south"),
        "landing/north/_SUCCESS",
    ]
    keys_to_delete = [
        dummy_file_key(1),
        dummy_file_key(2),
        "landing/north/_temporary/0/a.csv",
    ]
    decisions = new_table("decisions")
    working_copy = new_table("copy")
    with stopping_at(files, "create_text", call_no=2):
        apply_retention(
            make_objects_df(spark, dict.fromkeys(keys_to_delete + keys_to_keep)),
            CUTOFF,
            decisions,
            working_copy,
        )
    assert decisions.exists and not working_copy.exists

    apply_retention(
        make_objects_df(spark, dict.fromkeys(keys_to_delete + keys_to_keep)),
        CUTOFF,
        decisions,
        working_copy,
    )
    assert_rows(
        retention_decisions(working_copy.read(), CUTOFF).drop("reason"),
        [(key, "keep") for key in keys_to_keep],
    )


def test_subsequent_retention_rewrites_only_partitions_with_deleted_files(
    spark, new_table, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_CONTROL_ROWS", 2)
    object_rows = [
        (dummy_file_key(hour, day=f"2024/01/0{day}"), datetime(2024, 1, day, hour), "")
        for day, hour in DAYS_AND_HOURS
    ]
    objects_df = workspace.create_control_df(spark, object_rows, OBJECT_SCHEMA)
    working_copy = new_table("copy")
    apply_retention(objects_df, CUTOFF, new_table("decisions"), working_copy)
    first_day_files = working_copy.read(["2024-01-01"]).inputFiles()
    apply_retention(
        objects_df, datetime(2024, 1, 3), new_table("decisions"), working_copy
    )
    assert_rows(working_copy.read(), [object_rows[1], object_rows[-1]])
    assert working_copy.read(["2024-01-01"]).inputFiles() == first_day_files


def test_restore_quarantines_invalid_rows_and_preserves_table_if_interrupted(
    spark, new_table
):
    def restore(contents_by_key):
        restore_table(
            make_objects_df(spark, contents_by_key),
            DUMMY,
            INTEGER_COLUMNS,
            {},
            target,
            quarantine,
        )

    target = new_table("dummy")
    quarantine = new_table("quarantine")
    restore(
        {
            dummy_file_key(2): f"{HEADER}1,first\n1,last\n1,\n2,a,b\n",
            dummy_file_key(1): f"{HEADER}3,stored late\n",
        }
    )
    assert_rows(
        quarantine.read().drop("object_key"),
        [(3, "not_null", "1,"), (4, "too_many_fields", "2,a,b")],
    )
    with stopping_at(files, "create_text", call_no=2):
        restore({dummy_file_key(3): f"{HEADER}4,never published\n"})
    assert_rows(target.read(), [(1, "last", "north", "2024/01/01/02")])
