"""Test each built-in plan against its reference SQL query, or against its invariants if it has none."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from landfall.cli.plan_commands import PLANS
from landfall.jobs.export import export_objects
from landfall.plans import csv_sinks, csv_sinks_sql, runs, runs_sql
from landfall.plans.inputs import read_stored_objects
from tests.comparing import REFERENCE_QUERIES, assert_matches_sql, get_physical_plan

FILE_BACKED_QUERIES = (
    "csv_schema_scan",
    "landing_history_scan",
    "landing_period_scan",
    "landing_header_drift",
    "landing_contract_check",
    "landing_infer_contract",
    "stream_landing_ingest",
)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_plan_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    result_df = PLANS[name](spark, odd_dir)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_physical_plan(result_df).split()
    )
    assert_matches_sql(result_df, REFERENCE_QUERIES[name], odd_dir)


@pytest.mark.parametrize("name", FILE_BACKED_QUERIES)
def test_plan_matches_sql_on_exported_files(spark, odd_dir, tmp_path, name):
    export_objects(read_stored_objects(spark, odd_dir), "", str(tmp_path))
    (tmp_path / "table_contracts.parquet").symlink_to(
        Path(odd_dir, "table_contracts.parquet")
    )
    assert_matches_sql(
        PLANS[name](spark, str(tmp_path)), REFERENCE_QUERIES[name], odd_dir
    )


def test_every_plan_is_documented():
    plan_docs = (Path(__file__).parents[1] / "docs/plans.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \|", plan_docs, re.MULTILINE)) == set(PLANS)


def test_faulty_config_reports_outcome_for_every_entry(spark, data_dir):
    outcomes_df = runs.snapshot_isolate_failures(spark, data_dir)
    error_flags_df = outcomes_df.withColumn(
        "has_error", col("error_text").isNotNull()
    ).drop("error_text")
    assert_matches_sql(error_flags_df, runs_sql.FAULTY_OUTCOMES, data_dir)


def test_backfill_covers_every_hour_within_file_record_limit(spark, data_dir):
    folders_df = csv_sinks.hourly_landing(spark, data_dir)
    within_limit_df = folders_df.filter(
        col("max_file_records") <= csv_sinks.BACKFILL_FILE_RECORDS
    )
    assert_matches_sql(
        within_limit_df.drop("n_files", "max_file_records"),
        csv_sinks_sql.BACKFILL_FOLDER_COUNTS,
        data_dir,
    )
