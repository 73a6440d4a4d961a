"""Tests for physical plan properties that affect performance on large tables."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, sign, spark_partition_id

from landfall.cli.plan_commands import PLANS
from landfall.college import INTEGER_COLUMNS, STUDENT
from landfall.operators import catalogue
from landfall.operators.data_files import filter_data_files, read_by_name
from landfall.operators.groups import with_group_aggregate, with_lookup
from landfall.operators.timeline import RunningAggregate, Timeline
from landfall.plans import extracts, zone
from landfall.sources.tables import read_parquet_table
from landfall.workspace import materialize
from tests.comparing import REFERENCE_QUERIES, assert_matches_sql, get_physical_plan
from tests.samples import file_key, make_objects_df, session_settings


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing, which would mask data skew."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, spark_conf):
        yield


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", "".join(re.findall(r"ReadSchema: (\S+)", get_physical_plan(df)))
        )
    )


def get_sort_memory(df) -> int:
    def sum_sort_memory(node) -> int:
        node_memory = (
            node.metrics().apply("peakMemory").value()
            if node.nodeName() == "Sort"
            else 0
        )
        return node_memory + sum(
            sum_sort_memory(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_sort_memory(df._jdf.queryExecution().executedPlan())


def get_max_partition_fraction(df, computed_column: str) -> float:
    partition_sizes = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(count(computed_column))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("plan", "columns"),
    [
        (extracts.column_list_projection, {"city", "studentid", "courseid"}),
        (extracts.extract_audit, set()),
        (zone.landing_missing_hours, {"object_key"}),
        (zone.landing_delivery_lag, {"object_key", "last_modified"}),
    ],
)
def test_scans_prune_unused_columns(spark, data_dir, plan, columns):
    assert get_scanned_columns(plan(spark, data_dir)) == columns


def test_preview_avoids_full_sort(spark, data_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        extracts.preview_rows(spark, data_dir)
    )


def test_landed_files_are_parsed_in_jvm_without_shuffle(spark, data_dir):
    snapshots_df = filter_data_files(
        read_parquet_table(spark, data_dir, "landing_objects")
    )
    records_df = read_by_name(snapshots_df, STUDENT.columns, INTEGER_COLUMNS)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(records_df))


def test_parser_codegen_stays_below_jit_method_size_limit(spark, data_dir, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        zone.landing_history_scan(spark, data_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_small_file_size_does_not_trigger_broadcast_of_records(spark, data_dir):
    plan = get_physical_plan(zone.landing_foreign_key_check(spark, data_dir))
    assert re.findall(r"BroadcastHashJoin \[(\w+).*(Build\w+)", plan) == [
        ("site", "BuildRight")
    ]


def test_foreign_key_values_are_shuffled_without_object_keys(spark, data_dir):
    def get_shuffle_schemas(node) -> list[str]:
        node_schemas = (
            [node.schema().catalogString()] if node.nodeName() == "Exchange" else []
        )
        return node_schemas + [
            schema
            for n in range(node.children().size())
            for schema in get_shuffle_schemas(node.children().apply(n))
        ]

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = (
            zone.landing_foreign_key_check(spark, data_dir)
            ._jdf.queryExecution()
            .executedPlan()
        )
    value_schemas = [
        schema for schema in get_shuffle_schemas(plan) if "value:" in schema
    ]
    assert value_schemas
    assert not any("string" in schema for schema in value_schemas)


@pytest.mark.parametrize(
    "audit", [catalogue.unchanged_snapshots, catalogue.header_periods]
)
def test_snapshot_comparison_memory_does_not_grow_with_record_count(spark, audit):
    def measure_sort_memory(num_records: int) -> int:
        objects_df = make_objects_df(
            spark, {file_key(hour): "x" * 200 + "\n" for hour in range(24)}
        )
        materialized_df = materialize(
            objects_df.withColumn("body", repeat("body", num_records)), "objects"
        )
        with mock.patch.object(
            catalogue, "materialize", wraps=materialize
        ) as materialize_spy:
            audit(filter_data_files(materialized_df.coalesce(1)))
        return get_sort_memory(materialize_spy.call_args.args[0])

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert measure_sort_memory(16_000) <= measure_sort_memory(2)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_group_is_distributed_across_partitions(spark):
    id_col = col("id")
    skewed_df = spark.range(20_000).withColumn("group", sign(id_col + 1))
    assert (
        get_max_partition_fraction(
            with_group_aggregate(
                skewed_df, ["group"], F.sum, id_col, "total", salt_by="id"
            ),
            "total",
        )
        < 0.2
    )
    lookup_df = spark.range(3).select(
        id_col.cast("double").alias("group"), id_col.alias("fact")
    )
    assert (
        get_max_partition_fraction(
            with_lookup(skewed_df, lookup_df, ["group"], salt_by="id"), "fact"
        )
        < 0.2
    )

    timeline = (
        Timeline.of(skewed_df, ["group"], ["id"])
        .with_last_before("previous", id_col)
        .with_trailing("last", "id", 1)
    )
    result_df = timeline.with_running(
        to_go=RunningAggregate("sum", lit(1), backward=True)
    ).rows
    assert (
        result_df.groupBy("chunk").count().agg(F.max("count")).first()[0] < 0.2 * 20_000
    )
    assert (
        result_df.filter(
            "previous = id - 1 AND last = array(id - 1) AND to_go = 20000 - id"
        ).count()
        == 19_999
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "landing_unchanged_snapshots",
        "landing_volume_alerts",
        "landing_header_timeline",
        "extract_failure_streaks",
        "stream_extract_file_match",
        "duplicate_student_groups",
        "check_foreign_key",
        "intake_upsert",
        "intake_point_in_time_lookup",
    ],
)
def test_plan_matches_sql_when_groups_span_partitions(spark, odd_dir, name):
    assert_matches_sql(PLANS[name](spark, odd_dir), REFERENCE_QUERIES[name], odd_dir)
