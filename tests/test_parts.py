"""Tests for multi-part snapshots, file splitting and custom landing zone prefixes."""

import re
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from itertools import batched
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    spark_partition_id,
    timestamp_seconds,
    udf,
    when,
    xxhash64,
)

from landfall.college import DUMMY, INTEGER_COLUMNS, STUDENT
from landfall.functions.csv_text import ROW_PATTERN
from landfall.jobs.splitting import split_snapshot
from landfall.jobs.zone_upkeep import restore_table, retention_decisions
from landfall.operators import catalogue, file_checks
from landfall.operators.data_files import filter_data_files, well_formed_records
from landfall.sources import files
from landfall.sources.objects import OBJECT_SCHEMA, read_objects, walk_zone
from landfall.sources.pieces import split_at_record_boundaries, pieces
from landfall.workspace import create_control_df, materialize
from tests.comparing import assert_rows
from tests.samples import (
    EDGE_CASE_STRINGS,
    RUN_TIME,
    at,
    read_csv_files,
    file_key,
    make_table_df,
    session_settings,
    stopping_at,
    write_files,
)


def make_dummy_df(spark, num_rows: int, num_partitions: int = 4, name: str = "a"):
    return spark.range(0, num_rows, 1, num_partitions).select(
        col("id").alias("dummyid"), lit(name).alias("dummyname")
    )


def restored(zone, new_table):
    objects_df = walk_zone(zone.spark, zone.root, zone.prefix, ["Dummy"])
    target = new_table("restored")
    restore_table(
        objects_df,
        DUMMY,
        INTEGER_COLUMNS,
        {},
        target,
        new_table("quarantine"),
        zone.prefix,
    )
    return target.read().groupBy("dummyname").count()


@pytest.mark.parametrize(
    ("count", "tasks", "prefix"),
    [(1000, 4, "landing/"), (300_000, 1, "landing/postgres/"), (10, 3, "a.b/c/d/pg_")],
)
def test_restores_full_multipart_snapshot_under_any_prefix(
    spark, zone, new_table, count, tasks, prefix
):
    zone = replace(zone, prefix=prefix)
    zone.land(make_dummy_df(spark, 2000, name="older"), "Dummy", RUN_TIME)
    zone.land(make_dummy_df(spark, count, tasks), "Dummy", at(30))
    assert len(read_csv_files(zone.root, "")) > 5
    assert_rows(restored(zone, new_table), [("a", count)])


def test_partially_published_snapshot_is_not_visible(spark, zone, new_table):
    zone.land(make_dummy_df(spark, 10, name="older"), "Dummy", RUN_TIME)
    staged = zone.stage(make_dummy_df(spark, 1000))
    path_key = zone.hour_key("Dummy", RUN_TIME)
    with stopping_at(files, "move", call_no=4):
        zone.publish(staged.folder, path_key)
    assert len(read_csv_files(zone.root)) == 7
    assert zone.read("Dummy", DUMMY.schema).count() == 10
    assert (
        well_formed_records(
            filter_data_files(read_objects(spark, zone.root)), [], []
        ).count()
        == 10
    )
    assert_rows(restored(zone, new_table), [("older", 10)])

    zone.publish(staged.folder, path_key)
    assert zone.read("Dummy", DUMMY.schema).count() == 1010


def test_restore_without_snapshot_leaves_table_unchanged(spark, zone, new_table):
    zone.land(make_dummy_df(spark, 1, 1), "Other", RUN_TIME)
    new_table("restored").replace(make_dummy_df(spark, 3))
    with pytest.raises(FileNotFoundError, match="no complete snapshot"):
        restored(zone, new_table)
    assert new_table("restored").read().count() == 3


def test_audits_and_retention_group_part_files_by_write(spark, zone):
    for minutes, num_partitions in ((0, 2), (60, 4)):
        zone.land(
            make_dummy_df(spark, 100, num_partitions).withColumn(
                "dummyid", col("dummyid") % 99
            ),
            "Dummy",
            at(minutes),
        )
    objects_df = read_objects(spark, zone.root)
    reason_counts_df = (
        retention_decisions(objects_df, at(9000)).groupBy("reason").count()
    )
    assert_rows(reason_counts_df, [("expired", 2), ("daily", 4)])

    snapshots_df = pieces(filter_data_files(objects_df), piece_bytes=64)
    sizes = [
        sum(map(len, read_csv_files(zone.root, zone.hour_key("Dummy", at(n))).values()))
        for n in (0, 60)
    ]
    assert_rows(
        catalogue.inventory(snapshots_df).select("n_files", "n_records", "n_bytes"),
        [(1, 100, n) for n in sizes],
    )
    assert_rows(
        catalogue.unchanged_snapshots(snapshots_df).select("is_unchanged"),
        [[False], [True]],
    )
    violations_df = file_checks.violations_per_file(
        snapshots_df, DUMMY, INTEGER_COLUMNS
    )
    assert_rows(violations_df.select("n_records", "n_repeated_keys"), [(100, 1)] * 2)


@pytest.mark.parametrize(
    "hash_of", [xxhash64, length], ids=["distinct hashes", "equal hashes"]
)
def test_foreign_key_check_distinguishes_edge_case_snapshots(
    spark, monkeypatch, hash_of
):
    part_names = [f"w-part-0000000{n}-of-00000002" for n in (1, 2)]
    student_keys, course_keys = (
        [file_key(2, part_name, table=table) for part_name in part_names]
        for table in ("Student", "Course")
    )
    empty_course_key = file_key(5, table="Course")
    # Synthetic files, some of them deliberately malformed.
    object_rows = [
        (course_keys[0], at(0), "courseid\n1\n1\n"),
        (course_keys[1], at(2), "courseid,duration\n2,1\n3,x\n,1\n"),
        (file_key(2, "x", table="Course"), at(1), "courseid\n3\n"),
        (file_key(2, "y", table="Course"), None, "courseid\n1\n9\n"),
        (empty_course_key, at(3), None),
        (file_key(1), at(0), "courseid\n1\n1\n"),
        (student_keys[0], at(0), "studentid,courseid\n1,1\n2,3\n3,\nx,7\n4\n"),
        (student_keys[1], at(0), "courseid\n2\n03\n9\n"),
        *[(file_key(3), at(0), "courseid\n2\n9\n")] * 2,
        (file_key(4), None, None),
        (file_key(6), at(0), "courseid\n1\n"),
        (file_key(3, site="south"), at(0), "courseid\n2\n"),
        (None, at(0), "courseid\n2\n"),
    ]
    monkeypatch.setattr(F, "xxhash64", hash_of)

    def count_orphans(rows):
        table_dfs = (
            filter_data_files(create_control_df(spark, rows, OBJECT_SCHEMA), table)
            for table in ("Student", "Course")
        )
        return file_checks.orphans_per_file(
            *table_dfs, *STUDENT.foreign_keys, INTEGER_COLUMNS
        )

    expected = [
        (file_key(1), None, 2, 2, 1),
        (student_keys[0], course_keys[0], 5, 3, 2),
        (file_key(3), course_keys[0], 4, 2, 1),
        (file_key(4), course_keys[0], 0, 0, 0),
        (file_key(6), empty_course_key, 1, 1, 1),
        (file_key(3, site="south"), None, 1, 1, 1),
    ]
    assert_rows(count_orphans(object_rows), expected)
    assert_rows(count_orphans([]), [])


def test_backfill_file_count_is_independent_of_task_count(spark, zone):
    df = spark.range(0, 600, 1, 12)
    zone.land_by_hour(df, "Numbers", timestamp_seconds(col("id") % 3 * 3600), ["id"])
    assert len(read_csv_files(zone.root)) == 3


def test_listing_is_pruned_by_table_and_period(spark, tmp_path):
    expected_keys = [
        file_key(3),
        file_key(3, site="south"),
        file_key(9, day="2023/12/31"),
    ]
    excluded_keys = [
        file_key(4),
        file_key(3, table="Course"),
        file_key(3, day="2023/11/30"),
        "landing/notes.txt",
    ]
    root = write_files(tmp_path, dict.fromkeys(expected_keys + excluded_keys, "id\n"))
    listing_df = walk_zone(
        spark,
        root,
        tables=["Student"],
        periods=["2024/01/01/03", "2023/12", "2023/12/31", "1999"],
    )
    assert_rows(listing_df.select("object_key"), zip(expected_keys))


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.text('a,"\\\n\ré', max_size=40).map(str.encode), st.integers(1, 9))
def test_records_are_independent_of_chunk_boundaries(text, chunk_size):
    header, *records = re.findall(ROW_PATTERN.encode(), text) or [b""]
    actual = list(
        split_at_record_boundaries(
            text[start : start + chunk_size]
            for start in range(0, len(text), chunk_size)
        )
    )
    stops = [*(offset for offset, _ in actual[1:]), len(records)]
    assert actual[0][0] == 0
    assert actual == [
        (offset, b"\n".join([header, *records[offset:stop]]))
        for (offset, _), stop in zip(actual, stops)
    ]


def test_record_numbers_are_preserved_across_splits(spark, tmp_path):
    body = "dummyid,dummyname\n" + "".join(
        f'{n},"line\n\n{n}"\n\n' for n in range(1, 2001)
    )
    splits_df = pieces(
        filter_data_files(
            read_objects(spark, write_files(tmp_path, {file_key(1): body}))
        ),
        piece_bytes=1000,
    )
    assert splits_df.agg(F.max(length("body"))).first()[0] < 1100
    records_df = well_formed_records(splits_df, DUMMY.columns, INTEGER_COLUMNS).select(
        "record_no", *DUMMY.columns
    )
    assert_rows(records_df, [(n, n, f"line\n\n{n}") for n in range(1, 2001)])


def test_large_file_is_distributed_across_partitions(spark, tmp_path):
    body = "dummyid,dummyname\n" + "".join(f'{n},"line\n{n}"\n' for n in range(4000))
    splits_df = pieces(
        filter_data_files(
            read_objects(spark, write_files(tmp_path, {file_key(1): body}))
        ),
        piece_bytes=1000,
    )
    assert splits_df.select(spark_partition_id()).distinct().count() >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_malformed_file_records_are_independent_of_split_boundaries(spark, tmp_path):
    # Synthetic, deliberately malformed CSV content.
    rng = Random(0)
    tokens = ["a", ",", '"', "\\", "\n", "\r", "é", ',"', '"\n']
    texts = ["".join(rng.choices(tokens, k=400)) for _ in range(60)]
    texts += [
        "\n" * 200,
        "h" * 200,
        "\n" * 99 + "h" + "\n" * 99 + "1",
        'h\n"' + "long\n" * 99 + '"\n2' * 50,
    ]
    bodies = {f"{n}.csv": text for n, text in enumerate(texts)}
    splits = pieces(
        read_objects(spark, write_files(tmp_path, bodies)), piece_bytes=8
    ).collect()
    for key, text in bodies.items():
        header, *records = re.findall(ROW_PATTERN, text) or [""]
        actual = sorted(
            (split.records_before, split.body)
            for split in splits
            if split.object_key == key
        )
        starts = sorted({0, *(offset for offset, _ in actual if offset < len(records))})
        record_ranges = zip(starts, [*starts[1:], None])
        assert actual == [
            (start, "\n".join([header, *records[start:stop]]))
            for start, stop in record_ranges
        ]


def test_split_parts_concatenate_to_original_bytes(spark, zone, tmp_path):
    df = make_table_df(
        spark, DUMMY, list(enumerate([*EDGE_CASE_STRINGS[:-1], "many\n" * 900] * 5))
    )
    replace(zone, single_file=True).land(df, "Dummy", RUN_TIME)
    ((key, original),) = read_csv_files(zone.root).items()
    target = replace(zone, root=str(tmp_path / "split"), max_file_records=9)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        split_snapshot(f"{zone.root}/{key}", target, "Dummy", RUN_TIME)

    header = "dummyid,dummyname\n"
    parts = sorted(read_csv_files(target.root).items())
    assert all(
        body.startswith(header) and Path(path).parent == Path(key).parent
        for path, body in parts
    )
    assert header + "".join(body.removeprefix(header) for _, body in parts) == original
    record_counts_df = (
        target.read("Dummy", DUMMY.schema)
        .groupBy("file_name")
        .count()
        .orderBy("file_name")
    )
    assert [row["count"] for row in record_counts_df.collect()] == [*[9] * 12, 2]
    assert read_csv_files(zone.root) == {key: original}


@pytest.mark.parametrize(
    ("original", "parts"), [("\nid\n", ["id\n"]), ("id\n\n1\r\n\n2", ["id\n1\r\n2\n"])]
)
def test_split_accepts_externally_written_files(zone, tmp_path, original, parts):
    split_snapshot(
        write_files(tmp_path, {"any.csv": original}) + "/any.csv",
        zone,
        "Things",
        RUN_TIME,
    )
    assert list(read_csv_files(zone.root).values()) == parts


def test_unescaped_quote_does_not_merge_subsequent_records(zone, tmp_path):
    # The first record is synthetic and deliberately malformed.
    records = ['1,a 5" disk\n', '2,"b\n"\r\n', '3,""\n', "4,c\n"]
    path = (
        write_files(tmp_path, {"any.csv": "id,name\n" + "".join(records)}) + "/any.csv"
    )
    split_snapshot(path, replace(zone, max_file_records=1), "Things", RUN_TIME)
    assert [body for _, body in sorted(read_csv_files(zone.root).items())] == [
        f"id,name\n{record}" for record in records
    ]


@pytest.mark.parametrize(("block_bytes", "records"), [(13, 2), (150, 3), (150, 25)])
def test_split_is_independent_of_block_and_batch_boundaries(
    spark, zone, tmp_path, block_bytes, records
):
    # Synthetic records, including one value that is not valid UTF-8.
    values = [
        b"a",
        b'"\n\n\n"',
        b'"b\\"\n,\\\\"',
        b'""',
        b"\xff\xfe",
        b"c\\",
        b'"' + b"long\n" * 9 + b'"',
    ]
    rng = Random(records)
    header = b'id,"a name\n\nof three lines"\n'
    rows = [b"%d,%s\n" % (n, rng.choice(values)) for n in range(50)]
    (tmp_path / "any.csv").write_bytes(
        b"".join(b"\n" * rng.choice([0, 0, 1, 15]) + row for row in [header, *rows])
    )
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 4,
    }
    with session_settings(spark, spark_conf):
        split_snapshot(
            str(tmp_path / "any.csv"),
            replace(zone, max_file_records=records),
            "Things",
            RUN_TIME,
        )
    parts = [path.read_bytes() for path in sorted(Path(zone.root).rglob("*.csv"))]
    assert parts == [header + b"".join(part) for part in batched(rows, records)]


def test_split_has_low_write_amplification(spark, zone, tmp_path):
    def get_bytes_written() -> Counter:
        shuffle_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        sizes = Counter(written=sum(stats.getBytesWritten() for stats in fs_stats))
        for path in (
            path
            for folder in shuffle_dirs
            for path in Path(folder).rglob("shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    rng = Random(0)
    original = "id,name\n" + "".join(
        f'{n},"{rng.randbytes(100).hex()}\n"\n' for n in range(20_000)
    )
    path = write_files(tmp_path, {"any.csv": original}) + "/any.csv"
    baseline = get_bytes_written()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        split_snapshot(path, replace(zone, max_file_records=250), "Things", RUN_TIME)
    assert (
        len(original) < (get_bytes_written() - baseline).total() < 1.3 * len(original)
    )


def test_split_reads_input_file_only_twice(spark, zone, tmp_path):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    original = "id,name\n" + "".join(f"{n},{'a' * 200}\n" for n in range(40_000))
    path = write_files(tmp_path, {"any.csv": original}) + "/any.csv"
    baseline = get_bytes_read()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        split_snapshot(path, replace(zone, max_file_records=500), "Things", RUN_TIME)
    assert len(original) < get_bytes_read() - baseline < 2.5 * len(original)


@pytest.mark.parametrize(
    ("original", "parts"),
    # Synthetic files, some of them deliberately malformed.
    [
        (b"", []),
        (b"\n" * 30, []),
        (b"\n" * 30 + b"id\n1\n2\n3", [b"id\n1\n2\n", b"id\n3\n"]),
        (
            b'id,"never closed\n1,a\n\n2,b\n3,c\n',
            [b'id,"never closed\n1,a\n\n2,b\n3,c\n'],
        ),
        (
            b'a,b\n,\n,\n1,""\n1,""\na,b\n',
            [b"a,b\n,\n,\n", b'a,b\n1,""\n1,""\n', b"a,b\na,b\n"],
        ),
        (
            b"\xf0\n" + b"\xef\xbb\xbf1,\xf0\n" * 4,
            [b"\xf0\n" + b"\xef\xbb\xbf1,\xf0\n" * 2] * 2,
        ),
    ],
)
def test_split_preserves_edge_case_content_under_any_root(
    spark, zone, tmp_path, original, parts
):
    (tmp_path / "any.csv").write_bytes(original)
    target = replace(zone, root=str(tmp_path / "a [copy] {1}"), max_file_records=2)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8"}):
        split_snapshot(str(tmp_path / "any.csv"), target, "Things", RUN_TIME)
    assert [
        path.read_bytes() for path in sorted(Path(target.root).rglob("*.csv"))
    ] == parts
    assert not list(Path(target.root, "_staging").iterdir())


def test_staged_texts_preserve_parts_and_positions_on_task_retry(spark, zone):
    @udf("string")
    def fail_first_attempt(value):
        if value % 10 == 9 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return str(value)

    id_col = col("id")
    ids_df = spark.range(0, 40, 1, 4).filter(id_col >= 10)
    texts_df = ids_df.select(
        99 - id_col, when(id_col % 3 == 0, id_col), fail_first_attempt(id_col)
    )
    with session_settings(
        spark, {"spark.sql.execution.python.udf.maxRecordsPerBatch": "1"}
    ):
        with zone.staged_texts(texts_df) as (complete_parts, fragments_df):
            actual = {
                part: Path(path).read_text() for part, (path,) in complete_parts.items()
            }
            assert actual == {99 - n: f"{n}\n" for n in range(10, 40) if n % 3}
            assert_rows(fragments_df, [(99 - n, n, str(n)) for n in range(12, 40, 3)])


def test_split_handles_parallelism_increase_between_reads(
    spark, zone, tmp_path, monkeypatch
):
    def materialize_with_higher_parallelism(*args):
        spark.conf.set(parallelism_key, 7)
        return materialize(*args)

    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    records = [f"{n}\n" for n in range(200)]
    path = write_files(tmp_path, {"any.csv": "id\n" + "".join(records)}) + "/any.csv"
    monkeypatch.setattr(
        "landfall.jobs.splitting.materialize", materialize_with_higher_parallelism
    )
    with session_settings(
        spark, {parallelism_key: "2", "spark.sql.files.openCostInBytes": "1"}
    ):
        split_snapshot(path, replace(zone, max_file_records=10), "Things", RUN_TIME)
    parts = [body for _, body in sorted(read_csv_files(zone.root).items())]
    assert parts == ["id\n" + "".join(part) for part in batched(records, 10)]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
