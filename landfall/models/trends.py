"""Least-squares linear regressions per feed and per table, each fitted in a single aggregation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    format_string,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from landfall.functions.clock import (
    bucket_start,
    epoch_hours,
    epoch_micros,
    timestamp_ntz_literal,
)
from landfall.operators.data_files import FEED_KEYS, snapshot_sizes
from landfall.workspace import broadcast_bounded


def growth_forecast(
    files: DataFrame, target: datetime, min_hours: int = 3
) -> DataFrame:
    """Estimate each feed's growth in `rows_per_hour` and `forecast_rows` at the `target` hour from non-empty files."""
    # Measure hours relative to the target so that the intercept is the forecast.
    hour_offset = epoch_hours(bucket_start(col("snapshot_hour"))) - epoch_hours(
        timestamp_ntz_literal(target)
    )
    sizes_df = snapshot_sizes(files).select(
        *FEED_KEYS, hour_offset.alias("hours"), col("n_records").alias("records")
    )
    non_empty_hours = when(col("records") > 0, col("hours"))
    forecast_df = sizes_df.groupBy(*FEED_KEYS).agg(
        count_distinct(non_empty_hours).alias("n_hours"),
        count(non_empty_hours).alias("n_points"),
        regr_slope("records", non_empty_hours).alias("rows_per_hour"),
        regr_intercept("records", non_empty_hours).alias("forecast_rows"),
    )
    return forecast_df.filter(col("n_hours") >= min_hours).drop("n_hours")


def get_extract_durations(log_df: DataFrame) -> DataFrame:
    """Return the distinct successful extracts with a known row count and duration, with their `actual_seconds`."""
    started = col("started_at")
    finished = col("finished_at")
    valid_df = log_df.filter(
        col("path_key").isNotNull()
        & col("source_count").isNotNull()
        & (finished >= started)
    )
    seconds = (epoch_micros(finished) - epoch_micros(started)) / 1_000_000
    return valid_df.select(
        "log_id", "table_name", "source_count", started, seconds.alias("actual_seconds")
    ).distinct()


def fit_durations(extracts_df: DataFrame) -> DataFrame:
    """Fit `fixed_seconds` and `seconds_per_row` per table. Tables with a constant row count use their mean duration."""
    slope = coalesce(regr_slope("actual_seconds", "source_count"), lit(0.0))
    intercept = avg("actual_seconds") - slope * avg("source_count")
    return extracts_df.groupBy("table_name").agg(
        _round_coefficient(intercept).alias("fixed_seconds"),
        _round_coefficient(slope).alias("seconds_per_row"),
    )


def flag_slow(
    extracts_df: DataFrame, model_df: DataFrame, factor: float = 2.0
) -> DataFrame:
    """Flag extracts that took over `factor` times their `predicted_seconds`. Tables not in `model_df` are excluded."""
    predicted = greatest(
        col("fixed_seconds") + col("seconds_per_row") * col("source_count"), lit(0.0)
    )
    is_slow = col("actual_seconds") > predicted * factor
    joined_df = extracts_df.join(broadcast_bounded(model_df, "tables"), "table_name")
    return joined_df.select(
        "log_id",
        "actual_seconds",
        predicted.alias("predicted_seconds"),
        is_slow.alias("is_slow"),
    )


def _round_coefficient(coefficient: Column) -> Column:
    """Round to ten significant digits, since the trailing digits depend on the merge order of partial sums."""
    return format_string("%.9e", coefficient).cast("double")
