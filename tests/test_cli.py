"""End-to-end CLI tests, from database extraction to the landing zone and its downstream consumers."""

import json
import os
from datetime import UTC
from pathlib import Path

import pytest

from landfall.cli import main
from landfall.college import STUDENT
from landfall.plans import zone
from landfall.sources.tables import VersionedTable, read_parquet_table
from tests.comparing import assert_rows
from tests.samples import at, read_csv_files, file_key, write_files

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
DUMMY_FILES = {
    file_key(13, table="Dummy"): "dummyid,dummyname\n1,old\n",
    file_key(15, table="Dummy"): "dummyid,dummyname\n1,new\nx,mistyped\n",
}


@pytest.fixture
def landfall(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def store(tmp_path):
    """Create a root with the example job, its contracts and two snapshots, each modified five minutes into its hour."""
    examples = {
        str(path.relative_to(EXAMPLES_DIR)): path.read_text()
        for path in EXAMPLES_DIR.rglob("*.yaml")
    }
    root = Path(write_files(tmp_path / "store", examples | DUMMY_FILES))
    for key, minutes in zip(DUMMY_FILES, (-55, 65)):
        os.utime(root / key, (0, at(minutes).replace(tzinfo=UTC).timestamp()))
    return root


@pytest.mark.parametrize("layout", [[], ["--single-file"]], ids=["parts", "one-file"])
def test_load_snapshot_and_restore(
    spark, landfall, database, data_dir, store, tmp_path, layout
):
    connection_file = tmp_path / "connection.json"
    connection_file.write_text(
        json.dumps({"src_url": database.url, "schema": database.schema})
    )
    assert landfall("load", data_dir, "--connection", connection_file) == 0
    job_args = [store / "job.yaml", "--root", store, "--connection", connection_file]
    assert (
        landfall(
            "snapshot",
            *job_args,
            "--run-time",
            "2024-01-01T09:30-05:00",
            "--consistent",
            *layout,
        )
        == 0
    )
    folders = sorted(
        str(Path(path).parent) for path in read_csv_files(store, "landing/postgres")
    )
    assert set(folders) == {
        f"landing/postgres/{table}/2024/01/01/14" for table in ("Course", "Student")
    }
    assert len(folders) == 2 or not layout

    assert (
        landfall(
            "restore",
            store,
            tmp_path / "restored",
            "--table",
            "Student",
            "--source-dir",
            data_dir,
        )
        == 0
    )
    restored_df = VersionedTable(spark, str(tmp_path / "restored/table")).read()
    assert_rows(
        restored_df.select(STUDENT.key),
        read_parquet_table(spark, data_dir, "student").select(STUDENT.key).collect(),
    )


def test_failed_table_sets_exit_code_and_is_logged(spark, landfall, data_dir, store):
    (store / "contracts/Student.yaml").write_text("Student: []")
    job_args = [store / "job.yaml", "--root", store, "--source-dir", data_dir]
    assert (
        landfall(
            "snapshot",
            *job_args,
            "--apply-schema",
            "--log",
            store / "extract_log.parquet",
        )
        == 1
    )
    logged_df = zone.extract_count_reconciliation(spark, str(store)).filter(
        "n_writes > 0"
    )
    assert [
        (row.path_key.split("/")[2], row.status) for row in logged_df.collect()
    ] == [("Course", "ok")]
    assert_rows(
        zone.extract_failure_streaks(spark, str(store)).select("site", "table_name"),
        [("postgres", "Student")],
    )


def test_contract_file_defines_custom_table(spark, landfall, store, tmp_path):
    contract = (
        "Fee: [{Schema: 'FeeID INT NOT NULL, code VARCHAR(2)', PrimaryKey: FeeID}]"
    )
    write_files(
        store,
        {
            "Fee.yaml": contract,
            file_key(9, table="Fee"): "code,feeid\nok,1\ntoo long,2\nok,x\n",
        },
    )
    table_args = ["--table", "Fee", "--contract", store / "Fee.yaml"]
    landfall("restore", store, tmp_path / "restored", *table_args)
    assert_rows(
        VersionedTable(spark, str(tmp_path / "restored/table")).read(),
        [(1, "ok", "north", "2024/01/01/09")],
    )
    landfall(
        "scan", store, *table_args, "--period", "2024/01", "--output", tmp_path / "scan"
    )
    assert_rows(spark.read.parquet(str(tmp_path / "scan")).select("feeid"), [[1], [2]])


def test_split_scan_and_restore_with_custom_prefix(spark, landfall, store, tmp_path):
    table_args = ["--table", "Dummy", "--prefix", "backup/eu/db1/"]
    landfall(
        "split",
        store / max(DUMMY_FILES),
        tmp_path,
        *table_args,
        "--run-time",
        "2024-01-01T15:00",
        "--records",
        1,
    )
    assert len(read_csv_files(tmp_path, "backup/eu/db1/Dummy/2024/01/01/15")) == 2
    landfall("scan", tmp_path, *table_args, "--output", tmp_path / "scan")
    landfall("restore", tmp_path, tmp_path / "restored", *table_args)
    restored_df = VersionedTable(spark, str(tmp_path / "restored/table")).read()
    for df in (spark.read.parquet(str(tmp_path / "scan")), restored_df):
        assert_rows(df.select("site", "dummyname"), [("db1", "new")])


def test_preview_does_not_write_to_landing_zone(landfall, data_dir, store, capsys):
    assert (
        landfall(
            "preview", store / "job.yaml", "--root", store, "--source-dir", data_dir
        )
        == 0
    )
    assert "courseid,coursename,duration" in capsys.readouterr().out
    assert read_csv_files(store) == DUMMY_FILES


def test_incremental_extracts_are_written_separately_from_snapshots(
    landfall, data_dir, store
):
    job_args = [store / "job.yaml", "--root", store, "--source-dir", data_dir]
    landfall(
        "increment",
        *job_args,
        "--table",
        "Student_Intake",
        "--cursor",
        "received_at",
        "--until",
        "2024-01-02",
    )
    assert {str(Path(path).parent) for path in read_csv_files(store, "increments")} == {
        "increments/postgres/Student_Intake/2024/01/02/00"
    }
    assert read_csv_files(store) == DUMMY_FILES


def test_export_copies_arbitrary_bytes(landfall, store, tmp_path):
    (store / "landing/_blob").write_bytes(bytes(range(256)))
    landfall("export", store, tmp_path / "copy")
    assert (tmp_path / "copy/_blob").read_bytes() == bytes(range(256))
    assert {
        f"landing/{path}": body
        for path, body in read_csv_files(tmp_path / "copy", "").items()
    } == DUMMY_FILES


@pytest.mark.parametrize(
    ("report", "column", "expected"),
    [
        ("inventory", "n_records", [1, 2]),
        ("missing-hours", "first_hour", ["2024/01/01/14", "2024/01/01/16"]),
        ("lag", "max_lag_seconds", [300.0]),
        ("malformed", "record_text", ["x,mistyped"]),
        ("retention", "reason", ["expired", "daily"]),
    ],
)
def test_audit_reports_on_files_on_disk(
    spark, landfall, store, tmp_path, report, column, expected
):
    landfall(
        "audit",
        store,
        report,
        "--at",
        "2024-01-01T16:00",
        "--output",
        tmp_path / "report",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "report")).select(column), zip(expected)
    )


def test_compact_ingest_and_watch(spark, landfall, store, tmp_path):
    watch_args = ["--since", "2024-01-01", "--grace-minutes", 1, "--partitions", 2]
    for command, options in (
        ("compact", ["--day", "2024/01/01"]),
        ("ingest", []),
        ("watch", watch_args),
    ):
        landfall(command, store, tmp_path / command, "--table", "Dummy", *options)
    compacted_df = VersionedTable(spark, str(tmp_path / "compact")).read(["2024/01/01"])
    ingested_df = spark.read.parquet(str(tmp_path / "ingest/records")).filter(
        "outcome = 'loaded'"
    )
    for df in (compacted_df, ingested_df):
        assert_rows(df.select("dummyname"), [["old"], ["new"]])
    events_df = spark.read.parquet(str(tmp_path / "watch/events"))
    assert_rows(
        events_df.select("snapshot_hour", "event"), [("2024/01/01/14", "raised")]
    )


def test_student_commands_populate_output_tables(spark, landfall, odd_dir, tmp_path):
    def read_ids(*tables, column="studentid"):
        dfs = (
            VersionedTable(spark, str(tmp_path / table)).read().select(column)
            for table in tables
        )
        return {row[0] for df in dfs for row in df.collect()}

    submissions_df = read_parquet_table(spark, odd_dir, "student_intake")
    submissions_df.write.parquet(str(tmp_path / "inbox"))
    for command in ("stage", "upsert", "gate", "erase", "mirror"):
        assert landfall(command, odd_dir, tmp_path) == 0
    assert (
        landfall("follow", odd_dir, tmp_path, "upsert", "--inbox", tmp_path / "inbox")
        == 0
    )

    current_ids = {
        row.studentid for row in read_parquet_table(spark, odd_dir, "student").collect()
    }
    assert read_ids("staging", "quarantine", column="intake_id") == {
        row.intake_id for row in submissions_df.collect()
    }
    assert read_ids("student") == current_ids | read_ids("upsert/table")
    assert (
        set() < read_ids("published", "offenders") <= current_ids & read_ids("mirror")
    )


def test_list_and_run_plans(landfall, data_dir, capsys):
    landfall("plans")
    landfall("plan", "extract_audit", data_dir)
    stdout = capsys.readouterr().out
    assert (
        "snapshot_change_feed: The inserts" in stdout and "dummyid,dummyname" in stdout
    )
