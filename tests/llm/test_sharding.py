"""Tests for sharding with jump consistent hashing."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, least, lit

from landfall.llm.sharding import assign_shards, jump_hash, shard_for_key
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_published_algorithm(spark):
    rng = Random(0)
    shard_counts = (1, 2, 8, 9, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    actual_df = keys_df.select(
        "key", *(jump_hash(col("key"), count) for count in shard_counts)
    )
    assert_rows(
        actual_df,
        [
            (key, *(reference_jump_hash(key, count) for count in shard_counts))
            for key in keys
        ],
    )


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    rows = (
        spark.range(18_000)
        .select(shard_for_key(col("id"), 8), shard_for_key(col("id").cast("int"), 9))
        .collect()
    )
    assert all(after in (before, 8) for before, after in rows)
    assert all(
        1800 < size < 2200 for size in Counter(after for _, after in rows).values()
    )


def test_slots_are_contiguous_with_skewed_keys(spark):
    skewed_df = spark.range(0, 3000, 1, 5).select(
        col("id").alias("doc_id"), least("id", lit(2000)).alias("source")
    )
    assignments = assign_shards(skewed_df, 4, key_col="source").collect()
    for shard, size in Counter(row.shard for row in assignments).items():
        assert sorted(row.slot for row in assignments if row.shard == shard) == list(
            range(size)
        )
    assert len({row.shard for row in assignments if row.source == 2000}) == 1
    assert_rows(
        assign_shards(skewed_df.repartition(3), 4, key_col="source"), assignments
    )


def test_edge_case_rows_get_unique_shard_slots(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, 3)
    assert sorted(sharded_df.columns) == sorted(odd_docs.columns)
    assert_rows(
        sharded_df.select("doc_id", "text", "rank"),
        [(*row, "other") for row in EDGE_CASE_ROWS],
    )
    assert sharded_df.select("shard", "slot").distinct().count() == len(EDGE_CASE_ROWS)
    assert assign_shards(no_docs, 3).collect() == []


def test_plan_has_no_python_udfs(spark):
    plan = get_physical_plan(assign_shards(spark.range(9), 2, "id"))
    assert "Python" not in plan and "Arrow" not in plan


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), 0, "id")
