"""Tests for versioned tables, scratch space and file-backed object stores."""

from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import col, udf

from landfall import workspace
from landfall.jobs.export import compute_digests, export_objects
from landfall.sources import files
from landfall.sources.objects import read_objects, walk_objects
from landfall.sources.task_folder import CHUNK_BYTES, TaskFolder
from tests.comparing import assert_rows, get_physical_plan
from tests.samples import (
    file_key,
    make_objects_df,
    session_settings,
    stopping_at,
    write_files,
)


def test_reads_are_snapshot_isolated_and_writes_are_atomic(spark, new_table):
    table = new_table("numbers")
    table.replace(spark.range(1), note={"step": 1})
    first_version_df = table.read()
    with stopping_at(files, "create_text"):
        table.replace(spark.range(5), note={"step": 2})
    assert new_table("numbers").note == {"step": 1}
    new_table("numbers").append(spark.range(1, 2))
    assert_rows(first_version_df, [[0]])
    assert_rows(table.read(), [[0], [1]])


def test_conflicting_write_fails_without_overwriting_concurrent_commit(
    spark, new_table, monkeypatch
):
    slow_writer = new_table("numbers")
    original_write = new_table("numbers")._write

    def write_with_concurrent_commit(*args):
        new_table("numbers").append(spark.range(1))
        return original_write(*args)

    monkeypatch.setattr(slow_writer, "_write", write_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.append(spark.range(5, 6))
    assert_rows(slow_writer.read(), [[0]])


def test_partitions_are_overwritten_independently(spark, new_table):
    table = new_table("parts")
    ddl = "part string, n int"
    table.replace(
        workspace.create_control_df(spark, [("a/1", 1), ("b: 2", 2), ("c", 3)], ddl),
        col("part"),
    )
    table.replace_partitions(
        workspace.create_control_df(spark, [("a/1", 10)], ddl),
        col("part"),
        emptied=["c"],
    )
    assert table.sweep() == []
    assert table.partitions == {"a/1", "b: 2"}
    assert_rows(table.read(), [("a/1", 10), ("b: 2", 2)])
    assert_rows(table.read(["b: 2"]), [("b: 2", 2)])
    assert len(list(Path(table.path).rglob("*.parquet"))) == 2


def test_cleanup_never_deletes_directories_from_other_runs(spark, new_table, tmp_path):
    table = new_table("numbers")
    other_run_dir = tmp_path / "numbers/data/write-of-another-run"
    table.replace(spark.range(1))
    other_run_dir.mkdir()
    assert table.sweep() == [str(other_run_dir)]
    for path in (
        str(other_run_dir),
        files.allocate_unique_folder(str(tmp_path), "own") + "/..",
    ):
        with pytest.raises(PermissionError):
            files.discard(spark, path)
    assert other_run_dir.exists()


def test_scratch_files_are_deleted_on_scope_exit(spark):
    outer_df = workspace.materialize(spark.range(1), "kept")
    with workspace.scratch_scope():
        path, *_ = workspace.materialize(spark.range(1), "passing").inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
    assert_rows(outer_df, [[0]])


def test_control_row_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_CONTROL_ROWS", 2)
    with pytest.raises(ValueError, match="more than 2 numbers"):
        workspace.collect_bounded(spark.range(3), "numbers")
    with pytest.raises(ValueError, match="more than 2 numbers"):
        workspace.broadcast_bounded(spark.range(3), "numbers")
    assert list(map(len, workspace.iter_row_batches(spark.range(0, 5, 1, 1)))) == [
        2,
        2,
        1,
    ]


def test_reads_local_files_as_objects(spark, tmp_path):
    visible_files = {
        file_key(1, site="s\u00fcd 100%"): "h\n1\n",
        "landing/top.txt": "x",
    }
    unlisted_files = {
        file_key(2): "",
        "landing/north/Student/2024/01/01/02/_temporary/0/task/part.csv": "h\n",
    }
    root = write_files(
        tmp_path, visible_files | unlisted_files | {"schema/Student.yaml": "elsewhere"}
    )
    full_listing_df = walk_objects(spark, root, "landing/")
    for listing_df, bodies in (
        (read_objects(spark, root, "landing/"), visible_files),
        (full_listing_df, visible_files | unlisted_files),
    ):
        assert_rows(
            compute_digests(listing_df),
            [
                (key, len(b), sha256(b.encode()).hexdigest())
                for key, b in bodies.items()
            ],
        )
    assert "Arrow" not in get_physical_plan(
        full_listing_df.select("object_key", "last_modified")
    )


def test_wrong_root_raises_instead_of_returning_empty_listing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        walk_objects(spark, str(tmp_path), "landing/")


def test_export_stays_within_target_and_repairs_files_on_rerun(spark, tmp_path):
    skipped_keys = [
        "landing/a/",
        "landing/../escape",
        "landing//x",
        "landing/./x",
        "Landing/x",
        "landings/x",
    ]
    expected_files = {"a/b.csv": "\u00e9\r\n", "a/_SUCCESS": None, "a/.hidden.gz": "x"}
    objects_df = make_objects_df(
        spark,
        dict.fromkeys(skipped_keys, "x")
        | {f"landing/{key}": body for key, body in expected_files.items()},
    )
    target = tmp_path / "target"
    assert export_objects(objects_df, "landing", str(target)) == (3, [])
    (target / "a/b.csv").write_bytes(b"c")
    assert export_objects(objects_df, "landing/", str(target)) == (1, [])
    (target / "a/.hidden.gz").write_bytes(b"y")
    assert export_objects(objects_df, "landing/", str(target), verify=True) == (1, [])
    actual_files = {
        str(path.relative_to(target)): path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert actual_files == {
        key: (body or "").encode() for key, body in expected_files.items()
    }


def test_export_continues_after_file_directory_conflict(spark, tmp_path):
    objects_df = make_objects_df(
        spark,
        {"landing/a/T": "clashes", "landing/a/T/2024/b.csv": "b", "landing/a/T2": "c"},
    )
    assert export_objects(objects_df, "landing/", str(tmp_path)) == (2, ["a/T"])
    assert (tmp_path / "a/T/2024/b.csv").read_text() == "b"


def test_exports_multi_chunk_file_in_full(spark, tmp_path):
    body = "0123456789\n" * (CHUNK_BYTES // 5)
    listing_df = read_objects(
        spark, write_files(tmp_path / "source", {"landing/large.csv": body})
    )
    assert export_objects(listing_df, "landing/", str(tmp_path / "target")).written == 1
    assert (tmp_path / "target/large.csv").read_text() == body


def test_tasks_inherit_s3_endpoint_and_credentials_from_session(spark):
    # The endpoint and credentials are fake; no connection is made.
    spark_conf = {
        "fs.s3a.endpoint": "store.example:9000",
        "fs.s3a.endpoint.region": "eu-west-1",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.access.key": "general-key",
        "fs.s3a.secret.key": "general-secret",
        "fs.s3a.bucket.college.access.key": "college-key",
    }
    with session_settings(spark, spark_conf):
        folder = TaskFolder.of(spark, "s3a://college/landing/")

    @udf("array<string>")
    def get_task_s3_config():
        _, (options,) = folder.system.__reduce__()
        return [
            folder.path("a"),
            *map(
                options.get, ("scheme", "endpoint_override", "access_key", "secret_key")
            ),
        ]

    expected = [
        "college/landing/a",
        "http",
        "store.example:9000",
        "college-key",
        "general-secret",
    ]
    assert spark.range(0, 1, 1, 1).select(get_task_s3_config()).first()[0] == expected
    assert "general-secret" not in repr(folder)
