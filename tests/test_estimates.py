"""Tests that check sketches, samples and models against exact results and held-out data."""

from collections import Counter
from math import ceil, log2

import pytest
from pyspark.sql.functions import col, floor, least, lit, sqrt, when

from landfall.functions.clock import timestamp_ntz_literal
from landfall.models.anomalies import (
    UNSEEN_COUNT,
    AnomalyModel,
    Feature,
    with_anomaly_rank,
    text_shape,
)
from landfall.models.imputation import CommonestValueModel, accuracy
from landfall.operators import sketches
from landfall.operators.history import History
from landfall.operators.sampling import stratified_sample
from landfall.plans import estimates, estimates_sql
from landfall.plans.shared_sql import VALIDATED_INTAKE_CTES
from landfall.workspace import create_control_df
from tests.comparing import assert_matches_sql, assert_rows, connect_duckdb
from tests.samples import at


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def collect_estimated_and_exact(
    estimates_df, exact_sql, tables_dir
) -> tuple[dict, dict]:
    with connect_duckdb(tables_dir) as connection:
        results = estimates_df.collect(), connection.sql(exact_sql).fetchall()
    return tuple({tuple(row[:-1]): row[-1] for row in rows} for rows in results)


def test_distinct_counts_are_within_five_percent(spark, tables):
    df = estimates.approx_column_cardinality(spark, tables)
    estimated, exact = collect_estimated_and_exact(
        df, estimates_sql.EXACT_CARDINALITIES, tables
    )
    assert estimated == pytest.approx(exact, rel=0.05)


def test_heavy_hitters_are_complete_and_within_tolerance(spark, tables):
    df = estimates.approx_heavy_values(spark, tables)
    estimated, exact = collect_estimated_and_exact(
        df, estimates_sql.EXACT_VALUE_COUNTS, tables
    )
    n_rows = spark.read.parquet(f"{tables}/student_history.parquet").count()
    assert {
        value for value, count in exact.items() if count >= 0.01 * n_rows
    } <= estimated.keys()
    assert all(exact[value] >= 0.008 * n_rows for value in estimated)
    assert estimated == pytest.approx(
        {value: exact[value] for value in estimated}, abs=0.002 * n_rows
    )


def test_snapshot_overlap_is_within_tolerance(spark, tables):
    df = estimates.approx_snapshot_overlap(spark, tables)
    estimated, exact = collect_estimated_and_exact(
        df, estimates_sql.EXACT_SIMILARITIES, tables
    )
    assert estimated == pytest.approx(exact, abs=0.05)


def test_each_snapshot_pair_is_compared_once_across_blocks(spark):
    rows = [(key, at(minute)) for minute in range(7) for key in range(minute + 1)]
    history = History(
        create_control_df(spark, rows, "id bigint, landed_at timestamp_ntz"), "id"
    )
    expected = [
        (at(earlier), at(later), (earlier + 1) / (later + 1))
        for later in range(7)
        for earlier in range(later)
    ]
    assert_rows(sketches.estimate_snapshot_overlap(history, block_size=3), expected)


def test_saturated_sketches_stay_within_error_bounds(spark):
    id_col = col("id")
    value_col = (
        when(id_col % 100 == 0, "heavy")
        .when(id_col % 130 == 1, "light")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(0, 400_000, 1, 8).withColumn("value", value_col)
    (heavy_hitter,) = sketches.find_heavy_hitters(df, ["value"]).collect()
    assert heavy_hitter[1:] == ("heavy", pytest.approx(4000, abs=800))

    snapshots = [(id_col < 300_000, at(0)), (id_col >= 100_000, at(24 * 60))]
    first_df, second_df = (
        df.filter(predicate).withColumn("landed_at", timestamp_ntz_literal(time))
        for predicate, time in snapshots
    )
    history = History(first_df.union(second_df), "id")
    assert sketches.estimate_snapshot_overlap(
        history
    ).first().similarity == pytest.approx(0.5, abs=0.05)
    counts_df = sketches.estimate_distinct_counts(
        sketches.build_daily_distinct_sketches(history)
    )
    assert counts_df.filter("period = 'all' AND column_name = 'id'").first()[
        2
    ] == pytest.approx(400_000, rel=0.05)


@pytest.mark.parametrize("n_rows", [0, 3, 100_000])
def test_scan_bounds_are_existing_keys_and_partition_evenly(spark, n_rows):
    min_key = 2**62 + 1
    bounds = sorted(
        sketches.compute_scan_bounds(
            spark.range(min_key, min_key + 2 * n_rows, 2, 8), "id", 16
        ).collect()
    )
    assert len(bounds) == (16 if n_rows else 0)
    cumulative_rows = 0
    for range_no, upper_bound, size in bounds:
        cumulative_rows += size
        assert upper_bound == min_key + 2 * (cumulative_rows - 1)
        assert cumulative_rows == pytest.approx(
            n_rows * range_no / 16, abs=0.005 * n_rows + 1
        )
    assert cumulative_rows == n_rows


def test_stratified_sample_has_exact_sizes_and_ignores_input_order(spark):
    df = spark.range(30_000).withColumn("stratum", least(floor(sqrt("id")), lit(12)))
    sample = stratified_sample(df, "stratum", "id", one_in=10).collect()
    sizes = Counter(row.stratum for row in df.collect())
    assert Counter(row.stratum for row in sample) == {
        stratum: ceil(size / 10) for stratum, size in sizes.items()
    }
    assert sum(row.id < 15_000 for row in sample) / len(sample) == pytest.approx(
        0.5, abs=0.05
    )
    assert_rows(
        stratified_sample(df.repartition(3), "stratum", "id", one_in=10), sample
    )


def test_source_subset_preserves_referential_integrity(spark, odd_dir):
    sizes_sql = "SELECT courseid, (count(*) + 9) // 10 AS count FROM student JOIN course USING (courseid) GROUP BY ALL"
    assert_matches_sql(
        estimates.sample_source_subset(spark, odd_dir).groupBy("courseid").count(),
        sizes_sql,
        odd_dir,
    )


def test_imputation_breaks_ties_and_falls_back_to_global_mode(spark):
    ddl = "city string, state string"
    train_df = create_control_df(
        spark, [("a", "Y"), ("a", "X"), ("b", "Z"), ("b", "Z")], ddl
    )
    holdout_df = create_control_df(spark, [("a", "X"), ("unseen", "X")], ddl)
    predictions_df = CommonestValueModel.fit(train_df, ["city"], "state").predict(
        holdout_df, "guess"
    )
    assert_rows(predictions_df, [("a", "X", "X"), ("unseen", "X", "Z")])
    assert_rows(accuracy(predictions_df, "guess", "state"), [(2, 0.5)])


def test_injected_anomalies_outrank_held_out_normal_rows(spark):
    ddl = "id int, name string, city string, state string"
    normal_rows = [
        (n, f"Na{'m' * (n % 5)}e", f"city {n % 7}", f"state {n % 7 // 2}")
        for n in range(400)
    ]
    normal_rows[-1] = (399, "\u30e2\u30fc\u30ea", *normal_rows[-1][2:])
    anomalies = [
        (-1, "N4ME", "city 1", "state 0"),
        (-2, "Name", "city 1", "state 3"),
        (-3, None, "city 1", "state 3"),
    ]
    features = {
        "shape": Feature("name", text_shape(col("name"))),
        "same_shape": Feature("name", text_shape(col("name"))),
        "state": Feature("state", col("state"), given=col("city")),
    }
    model = AnomalyModel.fit(create_control_df(spark, normal_rows[:350], ddl), features)
    scores_df = with_anomaly_rank(
        model.score(
            create_control_df(spark, normal_rows[350:] + anomalies, ddl), ["id"]
        )
    )
    expected = [
        (-3, "shape", 1),
        (-1, "shape", 2),
        (-2, "state", 3),
        *((n, None, 4) for n in range(350, 400)),
    ]
    assert_rows(scores_df.select("id", "top_trait", "anomaly_rank"), expected)
    assert scores_df.filter("id = -1").first().score == pytest.approx(
        log2(350 / UNSEEN_COUNT), abs=0.01
    )


def test_all_and_only_valid_submissions_are_scored(spark, odd_dir):
    scored_df = (
        estimates.intake_anomaly_scores(spark, odd_dir)
        .filter("score >= 0")
        .select("intake_id")
    )
    assert_matches_sql(
        scored_df,
        f"WITH {VALIDATED_INTAKE_CTES} SELECT intake_id FROM judged WHERE reasons IS NULL",
        odd_dir,
    )
