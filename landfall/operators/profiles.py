"""Exact per-snapshot column statistics for detecting bad extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_get,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    get,
    lead,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from landfall.functions.text import cells
from landfall.operators.history import SNAPSHOTS_PER_BLOCK, History


def column_profile(history: History) -> DataFrame:
    """Compute null, empty and distinct counts, length range and the mode per `landed_at` and `column_name`."""
    text, n = col("value_text"), col("n")
    counts = _explode_snapshot_counts(_value_counts(history, history.columns)).filter(
        n > 0
    )
    most_frequent = F.min(
        when(text.isNotNull(), struct((-n).alias("negated_count"), text))
    )
    profile = counts.groupBy("snapshot_no", "column_name").agg(
        F.sum(n).alias("n_rows"),
        F.sum(when(text.isNull(), n).otherwise(0)).alias("n_null"),
        F.sum(when(text == "", n).otherwise(0)).alias("n_empty"),
        count(text).alias("n_distinct"),
        F.min(length(text)).cast("bigint").alias("min_length"),
        F.max(length(text)).cast("bigint").alias("max_length"),
        most_frequent["value_text"].alias("top_value"),
        (-most_frequent["negated_count"]).alias("top_count"),
    )
    timestamped = history.calendar.with_time(profile, col("snapshot_no"), "landed_at")
    return timestamped.select("landed_at", *profile.columns[1:])


def distribution_drift(history: History) -> DataFrame:
    """Measure each attribute's distribution drift between consecutive snapshots, and count new and lost values.

    `distance` is the total variation distance, computed as the total share gained by values whose share increased.
    Only integers are summed, so the result is independent of row order and exactly 0 for equal distributions.
    """
    n, n_before = col("n"), col("n_before")
    counts = _with_previous_counts(_value_counts(history, history.attributes))
    share_increased = n / col("size") > n_before / col("size_before")

    def sum_increased_shares(value_count: Column, size_col: str) -> Column:
        return F.sum(when(share_increased, value_count).otherwise(0)) / F.max(size_col)

    drift = (
        counts.join(history.calendar.as_lookup(_snapshot_sizes(history)), "snapshot_no")
        .groupBy("snapshot_no", "column_name")
        .agg(
            (
                sum_increased_shares(n, "size")
                - sum_increased_shares(n_before, "size_before")
            ).alias("distance"),
            count_if((n > 0) & (n_before == 0)).alias("n_new_values"),
            count_if((n == 0) & (n_before > 0)).alias("n_lost_values"),
        )
    )
    timestamped = history.calendar.with_time(drift, col("snapshot_no"), "landed_at")
    timestamped = history.calendar.with_time(
        timestamped, col("snapshot_no") - 1, "previous_landed_at"
    )
    return timestamped.select(
        "landed_at",
        "column_name",
        "previous_landed_at",
        "distance",
        "n_new_values",
        "n_lost_values",
    )


def _value_counts(history: History, columns: Sequence[str]) -> DataFrame:
    """Count keys per column, value and snapshot block, as a `counts` array with one element per snapshot."""
    values = history.presence(history.attributes).select(
        "block_start", "seen", cells(columns)
    )
    return values.groupBy("column_name", "value_text", "block_start").agg(
        _count_per_bit(history)
    )


def _snapshot_sizes(history: History) -> DataFrame:
    """Return the key count of each snapshot after the first (`size`) and of its predecessor (`size_before`)."""
    sizes = _explode_snapshot_counts(
        history.presence(history.attributes)
        .groupBy("block_start")
        .agg(_count_per_bit(history))
    )
    lagged = sizes.filter(col("n") > 0).withColumn("lag", explode(lit([0, 1])))
    size_at_lag = [F.max(when(col("lag") == lag, col("n"))) for lag in (0, 1)]
    paired = lagged.groupBy(col("snapshot_no") + col("lag")).agg(*size_at_lag)
    return paired.toDF("snapshot_no", "size", "size_before").dropna()


def _count_per_bit(history: History) -> Column:
    return array(*(F.sum(bit_get("seen", lit(bit))) for bit in history.bits)).alias(
        "counts"
    )


def _explode_snapshot_counts(blocks: DataFrame) -> DataFrame:
    """Explode each `counts` array into one row per `snapshot_no`, with its count as `n`."""
    exploded = blocks.select("*", posexplode("counts").alias("bit", "n"))
    return exploded.withColumn("snapshot_no", col("block_start") + col("bit"))


def _with_previous_counts(value_counts: DataFrame) -> DataFrame:
    """Return `n` and `n_before` per value and snapshot where either can be positive, across block boundaries."""
    value_window = Window.partitionBy("column_name", "value_text").orderBy(
        "block_start"
    )
    start = col("block_start")
    counts = col("counts")
    zero = lit(0).cast("bigint")
    previous_is_adjacent = (
        F.lag(start).over(value_window) == start - SNAPSHOTS_PER_BLOCK
    )
    next_is_adjacent = lead(start).over(value_window) == start + SNAPSHOTS_PER_BLOCK
    with_carryover = value_counts.withColumns(
        {
            "carried": when(
                previous_is_adjacent, F.lag(element_at(counts, -1)).over(value_window)
            ).otherwise(zero),
            "counts": when(next_is_adjacent, counts).otherwise(
                array_append(counts, zero)
            ),
        }
    )
    return _explode_snapshot_counts(with_carryover).withColumn(
        "n_before", coalesce(get(counts, col("bit") - 1), "carried")
    )
