"""Tests for snapshot job configuration, failure handling and restarts."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from landfall.college import COURSE, STUDENT
from landfall.jobs.increments import IncrementalExtract
from landfall.operators.checksums import verify_copy
from landfall.operators.projection import project
from landfall.sources import files
from landfall.sources.landing import LandingZone
from landfall.workspace import create_control_df
from tests.comparing import assert_rows
from tests.samples import (
    COURSES,
    STUDENTS,
    at,
    read_csv_files,
    make_table_df,
    stopping_at,
)


class SpySource:
    """Test source that records extract requests. Serves the sample tables and one that fails on its last row."""

    def __init__(self, spark):
        failing_col = when(col("id") < 99, col("id")).otherwise(
            raise_error("disk on fire at hush-hush")
        )
        self.tables = {
            "Student": make_table_df(spark, STUDENT, STUDENTS),
            "Course": make_table_df(spark, COURSE, COURSES),
            "Burning": spark.range(0, 100, 1, 4).select(failing_col.alias("id")),
        }
        self.asked = []

    def extract(self, table, column_list):
        self.asked.append(table)
        return project(self.tables[table], column_list)

    def redact(self, text):
        return text.replace("hush-hush", "***")


@pytest.fixture
def source(spark):
    return SpySource(spark)


def list_landed_folders(zone):
    return {
        str(Path(path).parent.relative_to(zone.prefix))
        for path in read_csv_files(zone.root)
    }


@pytest.mark.parametrize(
    ("owner", "function", "call_no"),
    [(files, "create_text", 1), (LandingZone, "publish", 2)],
)
def test_incremental_extract_lands_rows_exactly_once_across_restarts(
    spark, zone, owner, function, call_no
):
    source_df = create_control_df(
        spark, [(n, at(30 * n)) for n in range(7)], "id bigint, added timestamp_ntz"
    )
    run_extract = partial(
        IncrementalExtract(zone, "Log", "added").run,
        lambda time_range: time_range.of(source_df),
    )
    assert run_extract(at(60)).row_count == 2
    with stopping_at(owner, function, call_no):
        run_extract(at(120))
    run_extract(at(180))
    assert run_extract(at(180)) is None
    assert_rows(
        zone.read("Log", source_df.schema).select("id"), [[n] for n in range(6)]
    )


def test_checksums_distinguish_trimming_from_corruption(spark):
    ddl = "id bigint, padded string, swapped string, emptied string"
    original_df = create_control_df(
        spark, [(1, " a", "x", None), (2, "b", "y", "z")], ddl
    )
    copy_df = create_control_df(spark, [(2, "b", "x", "z"), (1, "a", "y", "")], ddl)
    expected_statuses = {
        "id": "identical",
        "padded": "trimmed",
        "swapped": "different",
        "emptied": "different",
    }
    assert_rows(
        verify_copy(original_df, copy_df, "id"),
        [(name, 2, 2, status) for name, status in expected_statuses.items()],
    )
    assert_rows(
        verify_copy(original_df.select("id"), copy_df.union(copy_df), "id"),
        [("id", 2, 4, "different")],
    )
