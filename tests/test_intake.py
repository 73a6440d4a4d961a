"""Tests for the output tables and idempotency of intake loads."""

import pytest

from landfall.college import INTAKE, STUDENT
from tests.comparing import assert_rows
from tests.samples import (
    STUDENTS,
    at,
    make_intake_rules,
    make_table_df,
    make_submission,
)


@pytest.fixture
def rules(spark):
    return make_intake_rules(spark)


def test_each_submission_is_staged_or_quarantined_exactly_once(spark, rules, new_table):
    staging = new_table("staging")
    quarantine = new_table("quarantine")
    valid = make_submission(1, 7, courseid=" +02 ")
    invalid = make_submission(2, None, firstname="x" * 26, courseid="2.0")
    for _ in range(2):
        rules.load_rows(
            make_table_df(spark, INTAKE, [valid, invalid] * 2), staging, quarantine
        )
    assert_rows(staging.read(), [make_submission(1, 7, courseid=2)])
    assert_rows(quarantine.read(), [(*invalid, "not_null,max_length,type")])


def test_batch_load_is_all_or_nothing(spark, rules, new_table):
    staging = new_table("staging")
    rejected = new_table("refused")
    redelivered_batch = [
        make_submission(1, 7),
        make_submission(1, 7),
        make_submission(2, 8),
    ]
    duplicate_key_batch = [
        make_submission(3, 7, batch_id=2),
        make_submission(4, 7, batch_id=2),
    ]
    fk_violation_batch = [
        make_submission(5, 7, batch_id=3),
        make_submission(6, 8, batch_id=3, courseid="99"),
    ]
    submissions_df = make_table_df(
        spark, INTAKE, redelivered_batch + duplicate_key_batch + fk_violation_batch
    )
    for _ in range(2):
        rules.load_batches(submissions_df, "batch_id", staging, rejected)
    assert_rows(staging.read().select("intake_id"), [[1], [2]])
    assert_rows(
        rejected.read().select("intake_id", "reasons"),
        [(3, None), (4, None), (5, None), (6, "foreign_key")],
    )


def test_upsert_is_idempotent(spark, rules, new_table):
    target = new_table("student")
    quarantine = new_table("quarantine")
    target.replace(make_table_df(spark, STUDENT, STUDENTS))
    tied_and_undated = [
        make_submission(1, 1),
        make_submission(2, 1, city="Won"),
        make_submission(3, 1, submitted_at=None),
    ]
    latest_invalid = make_submission(4, 1, submitted_at=at(9), city=None)
    submissions_df = make_table_df(
        spark, INTAKE, [*tied_and_undated, latest_invalid, make_submission(5, 9)]
    )

    first_result = rules.upsert(submissions_df, target, quarantine).collect()
    changed = sorted(
        (row.studentid, row.lastname, row.city, row.action)
        for row in first_result
        if row.action != "unchanged"
    )
    assert changed == [(1, None, "Won", "updated"), (9, None, "Northby", "inserted")]
    assert_rows(
        rules.upsert(submissions_df, target, quarantine),
        [(*row[:-1], "unchanged") for row in first_result],
    )
    assert_rows(quarantine.read(), [(*latest_invalid, "not_null")])
