"""Tests for column projection, schema conformance, audits and previews."""

import pytest
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from landfall.operators import projection
from landfall.workspace import create_control_df
from tests.comparing import assert_rows


@pytest.fixture
def rows(spark):
    return create_control_df(
        spark,
        [(2, " Mixed ", "7"), (-1, None, "7.0")],
        "ID int, `Full.Name` string, code string",
    )


def test_project_orders_and_lowercases_columns_without_changing_values(rows):
    projected_df = projection.project(rows, " full.NAME ,Id")
    assert projected_df.columns == ["full.name", "id"]
    assert_rows(projected_df, [(" Mixed ", 2), (None, -1)])


@pytest.mark.parametrize(
    ("column_list", "complaint"),
    [
        (None, "missing"),
        ("", "empty"),
        ("id,", "empty"),
        ("id,nope", "unknown"),
        ("id, ID", "more than once"),
    ],
)
def test_project_rejects_invalid_column_list(rows, column_list, complaint):
    with pytest.raises(ValueError, match=complaint):
        projection.project(rows, column_list)


def test_rejects_case_insensitive_column_name_collisions(rows):
    colliding_df = rows.toDF("id", "ID", "code")
    assert projection.project(colliding_df, "code").columns == ["code"]
    with pytest.raises(ValueError, match="more than once"):
        projection.project(colliding_df, "id")
    with pytest.raises(ValueError, match="more than once"):
        projection.lowercase_column_names(colliding_df)


def test_project_as_cells_skips_invalid_column_lists(rows):
    cells_df = projection.project_as_cells(
        rows, "ID", {"good": "CODE", "bad": "code,nope", "none": None}
    )
    assert_rows(cells_df, [("good", 2, 1, "code", "7"), ("good", -1, 1, "code", "7.0")])
    assert_rows(projection.project_as_cells(rows, "ID", {}), [])


def test_conform_flags_failed_casts(rows):
    target_schema = StructType.fromDDL("Number bigint, Name string")
    conformed_df = projection.conform(
        rows, ["code", "Full.Name"], target_schema, keep=["ID"]
    )
    assert conformed_df.columns == ["ID", "Number", "Name", "cast_failed"]
    assert_rows(conformed_df, [(2, 7, " Mixed ", False), (-1, None, None, True)])
    with pytest.raises(ValueError, match="cannot be paired"):
        projection.conform(rows, ["code"], target_schema)


def test_from_tuples_names_columns_by_position_and_widens_types(rows):
    tuples_df = rows.select(struct("ID", "code"))
    assert projection.from_tuples(tuples_df, ["a", "B"]).dtypes == [
        ("a", "bigint"),
        ("B", "string"),
    ]
    with pytest.raises(ValueError, match="cannot label"):
        projection.from_tuples(tuples_df, ["a"])


def test_audit_includes_empty_extracts(rows):
    audit_df = projection.audit({"full": rows, "empty": rows.select("ID").limit(0)})
    assert_rows(audit_df, [("full", 2, "id,full.name,code"), ("empty", 0, "id")])


def test_ordered_preview_returns_rows_with_smallest_keys(rows):
    assert_rows(projection.preview(rows, ["ID"], size=1), [(-1, None, "7.0")])
