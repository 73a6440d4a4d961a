"""Tests for writing snapshots to the landing zone and reading them back."""

import random
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, udf

from landfall.college import STUDENT
from landfall.operators.data_files import filter_data_files, read_by_name
from landfall.plans.inputs import create_scratch_zone
from landfall.sources import files
from landfall.sources.dialects import LOSSLESS_DIALECT
from landfall.sources.objects import read_objects
from landfall.workspace import create_control_df
from tests.comparing import assert_rows
from tests.samples import (
    EDGE_CASE_STRINGS,
    RUN_TIME,
    STUDENT_HEADER,
    STUDENTS,
    at,
    read_csv_files,
    make_table_df,
    write_files,
)

FOLDER = "landing/postgres/Student/2024/01/01/14/"
STRING_PAIR_SCHEMA = "first string, second string"
EDGE_CASE_CHARS = 'aN ,"\\\n\r\t#\u00e9\U00020bb7'


@pytest.fixture
def students(spark):
    return make_table_df(spark, STUDENT, STUDENTS)


def read_back(zone, df):
    zone.land(df, "Things", RUN_TIME)
    return zone.read("Things", df.schema).select(df.columns)


def test_csv_output_matches_expected_bytes(zone, students):
    result = zone.land(students.coalesce(1), "Student", RUN_TIME)
    ((path, body),) = read_csv_files(zone.root).items()
    assert (result.path_key, result.row_count) == (FOLDER, 3)
    assert path.startswith(FOLDER)
    assert body == (
        f"{STUDENT_HEADER}\n"
        '1,Ada,Q,"12, Mill Lane",Northby,Upper Vale,1\n'
        '2,Bo,R,"","",Lowmark,2\n'
        "3,Cy,,7 Quay,Eastwick,,2\n"
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_rerun_appends_and_preserves_existing_files(zone, students, single_file):
    zone = replace(zone, single_file=single_file)
    zone.land(students, "Student", RUN_TIME)
    files_before = read_csv_files(zone.root)
    zone.land(students, "Student", at(59))
    assert files_before.items() < read_csv_files(zone.root).items()
    assert_rows(
        zone.read("Student", STUDENT.schema).select(STUDENT.columns), STUDENTS * 2
    )


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize("tasks", [0, 3])
def test_empty_table_writes_header_only(spark, zone, single_file, tasks):
    empty_df = spark.range(0, tasks, 1, 3).filter("id < 0")
    assert (
        replace(zone, single_file=single_file)
        .land(empty_df, "Numbers", RUN_TIME)
        .row_count
        == 0
    )
    assert list(read_csv_files(zone.root).values()) == ["id\n"]


@pytest.mark.parametrize("store", ["mounted", "concatenating", "sequential"])
def test_single_file_mode_merges_part_files(spark, zone, monkeypatch, store):
    locate = files._locate
    if store != "mounted":
        monkeypatch.setattr(files, "is_mounted", lambda path: False)
    if store == "concatenating":
        monkeypatch.setattr(
            files,
            "_locate",
            lambda *args: (locate(*args)[0].getRawFileSystem(), locate(*args)[1]),
        )
    replace(zone, single_file=True, max_file_records=70).land(
        spark.range(0, 1000, 1, 5), "Numbers", RUN_TIME
    )
    (body,) = read_csv_files(zone.root, "").values()
    assert body.splitlines() == ["id", *map(str, range(1000))]


def test_retried_task_writes_rows_exactly_once(spark, zone):
    @udf("bigint")
    def fail_first_attempt(value):
        if value % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return value

    df = spark.range(0, 1000, 1, 2).select(fail_first_attempt("id").alias("id"))
    assert (
        replace(zone, max_file_records=100).land(df, "Numbers", RUN_TIME).row_count
        == 1000
    )
    assert_rows(
        zone.read("Numbers", df.schema).select("id"), [[n] for n in range(1000)]
    )


def test_backfill_uses_plain_hour_folders_and_limits_records_per_file(spark, zone):
    times = [datetime(2023, 12, 31, 23, 59, 59)] * 5 + [datetime(2024, 3, 10, 2)]
    df = create_control_df(
        spark, enumerate(times), "id bigint, seen timestamp_ntz"
    ).coalesce(1)
    replace(zone, max_file_records=2).land_by_hour(df, "Things", col("seen"), ["id"])
    record_counts = sorted(
        (str(Path(path).parent), body.count("\n") - 1)
        for path, body in read_csv_files(zone.root, "").items()
    )
    earlier_folder = "landing/postgres/Things/2023/12/31/23"
    later_folder = "landing/postgres/Things/2024/03/10/02"
    assert record_counts == [
        (earlier_folder, 1),
        (earlier_folder, 2),
        (earlier_folder, 2),
        (later_folder, 1),
    ]


def test_read_prunes_hour_folders_by_period_and_ignores_non_data_files(spark, zone):
    ignored_names = ["2024/01/b", "x/2024/01/01/00/c", "2024/01/01/00/_d"]
    names = ["2023/12/31/23/a", "2024/01/01/00/a", "2024/01/02/00/a", *ignored_names]
    write_files(
        Path(zone.root),
        {
            f"landing/postgres/Things/{name}.csv": f"id\n{n}\n"
            for n, name in enumerate(names)
        },
    )

    def read_ids(periods):
        return sorted(
            row.id
            for row in zone.read("Things", spark.range(0).schema, periods).collect()
        )

    assert read_ids(None) == [0, 1, 2]
    assert read_ids(["2024/01/01", "2024", "2024/01/01/00"]) == [1, 2]
    assert read_ids(["2023/12/31/23", "1999"]) == [0]
    assert read_ids([]) == []
    with pytest.raises(ValueError, match="period"):
        read_ids(["../2024"])


def test_read_fails_when_header_does_not_match_schema(zone, students):
    zone.land(
        students.select("studentid", "lastname", "firstname"), "Student", RUN_TIME
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        zone.read(
            "Student", students.select("studentid", "firstname", "lastname").schema
        ).collect()


def test_rejects_path_traversal_in_table_name(zone, students):
    with pytest.raises(ValueError, match="cannot name"):
        zone.land(students, "../elsewhere", RUN_TIME)


def test_lossless_dialect_round_trips_edge_case_strings(spark, zone):
    pairs = [
        (first, second) for first in EDGE_CASE_STRINGS for second in EDGE_CASE_STRINGS
    ]
    assert_rows(
        read_back(
            replace(zone, dialect=LOSSLESS_DIALECT),
            create_control_df(spark, pairs, STRING_PAIR_SCHEMA),
        ),
        pairs,
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    pairs=st.lists(
        st.tuples(*[st.none() | st.text(EDGE_CASE_CHARS) | st.text()] * 2),
        min_size=40,
        max_size=60,
    )
)
def test_lossless_dialect_round_trips_arbitrary_strings(spark, pairs):
    df = create_control_df(spark, pairs, STRING_PAIR_SCHEMA).coalesce(1)
    assert_rows(
        read_back(create_scratch_zone(spark, dialect=LOSSLESS_DIALECT), df), pairs
    )


def test_lossless_dialect_round_trips_typed_values(spark, zone):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    doubles = [
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        float("nan"),
        float("inf"),
        float("-inf"),
        None,
    ]
    rows = [
        (
            n,
            dst_gap_time,
            dst_gap_time.replace(tzinfo=UTC),
            date(1, 1, 1),
            Decimal("1.50"),
            True,
        )
        for n in doubles
    ]
    df = create_control_df(
        spark,
        rows,
        "n double, a timestamp_ntz, b timestamp, c date, d decimal(9,2), e boolean",
    )
    actual_df = read_back(replace(zone, dialect=LOSSLESS_DIALECT), df)
    assert sorted(map(repr, actual_df.collect())) == sorted(map(repr, df.collect()))


def test_lossless_dialect_rejects_row_that_serializes_to_empty_line(spark, zone):
    with pytest.raises(Exception, match="empty line"):
        replace(zone, dialect=LOSSLESS_DIALECT).land(
            create_control_df(spark, [[None]], "only string"), "Things", RUN_TIME
        )


def test_both_readers_round_trip_strings_except_surrounding_whitespace(spark, zone):
    rng = random.Random(0)
    strings = [
        *EDGE_CASE_STRINGS,
        *(
            "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(7)))
            for _ in range(3000)
        ),
    ]
    pairs = list(zip(strings, reversed(strings)))
    trimmed = [[value and value.strip(" \t\r\n") for value in pair] for pair in pairs]
    assert_rows(
        read_back(zone, create_control_df(spark, pairs, STRING_PAIR_SCHEMA)), trimmed
    )
    records_df = read_by_name(
        filter_data_files(read_objects(spark, zone.root)), ["first", "second"], []
    )
    assert_rows(records_df.select("first", "second"), trimmed)
