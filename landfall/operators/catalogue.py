"""Inventory, completeness and feed monitoring reports for a landing zone.

All functions take the output of `filter_data_files`. A multipart snapshot counts as one file, identified by the object
key of its first part.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lead,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from landfall.functions.clock import (
    HOUR_MICROS,
    bucket_start,
    epoch_hours,
    epoch_micros,
    from_epoch,
    hour_bucket,
    format_hour_folder,
    timestamp_ntz_literal,
)
from landfall.functions.csv_text import extract_header, drop_header, rows_of
from landfall.functions.text import fold_case
from landfall.operators.constraints import any_of
from landfall.operators.data_files import (
    FEED_KEYS,
    FILE_ORDER,
    in_period,
    is_first_of_snapshot,
    is_good,
    aggregate_by_snapshot,
    read_by_name,
    snapshot_sizes,
)
from landfall.operators.timeline import Timeline
from landfall.sources.pieces import read_first_pieces, pieces
from landfall.workspace import materialize


def inventory(files: DataFrame) -> DataFrame:
    """Count files, empty files, bytes and records per feed and hour. Multiple files indicate a rerun."""
    by_hour = snapshot_sizes(files).groupBy(*FEED_KEYS, "snapshot_hour")
    return by_hour.agg(
        count(lit(1)).alias("n_files"),
        count_if(col("n_records") == 0).alias("n_empty_files"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_records").alias("n_records"),
        F.max("last_modified").alias("last_modified"),
    )


def period_summary(
    files: DataFrame, periods: Sequence[str], key: str, integer_columns: Collection[str]
) -> DataFrame:
    """Count hours, files, records and keys per site and period (year, month, day or hour).

    `n_keys` counts distinct `key` values in well-formed records. Files outside all periods are never parsed, and files
    in overlapping periods are parsed only once.
    """
    period_filters = {period: in_period(period) for period in periods}
    records = read_by_name(
        files.filter(any_of(period_filters.values())),
        [key],
        integer_columns,
        keep_empty=True,
    )
    key_counts = records.groupBy(
        "site", "snapshot_hour", when(is_good(), col(key)).alias("good_key")
    ).agg(
        count_if(is_first_of_snapshot()).alias("files"),
        count("record_no").alias("records"),
    )
    matching_periods = array_compact(
        array(*(when(cond, period) for period, cond in period_filters.items()))
    )
    return (
        key_counts.withColumn("period", explode(matching_periods.cast("array<string>")))
        .groupBy("period", "site")
        .agg(
            count_distinct("snapshot_hour").alias("n_hours"),
            F.sum("files").alias("n_files"),
            F.sum("records").alias("n_records"),
            count_distinct("good_key").alias("n_keys"),
        )
    )


def missing_hours(files: DataFrame, horizon: datetime) -> DataFrame:
    """Find gaps of consecutive hours without a file, from each feed's first hour through the hour of `horizon`.

    `is_open` flags a gap that extends to the horizon, meaning the feed is stale. File contents are not read.
    """
    hour_no = col("hour_no")
    last_no = col("last_no")
    horizon_no = epoch_hours(timestamp_ntz_literal(horizon))
    covered_hours = (
        files.filter(col("snapshot_hour") <= format_hour_folder(horizon))
        .select(
            *FEED_KEYS, epoch_hours(bucket_start(col("snapshot_hour"))).alias("hour_no")
        )
        .distinct()
    )
    gap_end = coalesce(
        lead(hour_no).over(Window.partitionBy(*FEED_KEYS).orderBy(hour_no)) - 1,
        horizon_no,
    )
    gaps = covered_hours.withColumn("last_no", gap_end).filter(last_no > hour_no)
    return gaps.select(
        *FEED_KEYS,
        hour_bucket(from_epoch("HOUR", hour_no + 1)).alias("first_hour"),
        hour_bucket(from_epoch("HOUR", last_no)).alias("last_hour"),
        (last_no - hour_no).alias("n_hours"),
        (last_no == horizon_no).alias("is_open"),
    )


def unchanged_snapshots(files: DataFrame) -> DataFrame:
    """Flag files that duplicate the previous file in their feed (`previous_key`), ignoring record order.

    `same_since_key` identifies the first file in each run of identical files.

    Files are compared by header and the sums of two 64-bit record hashes, which are independent of how a snapshot is
    split into parts. Hashes are summed per piece during the scan, so only digests are sorted and shuffled.
    """
    body = col("body")
    hash_sums = {
        f"hash_sum_{seed}": _hash_sum(col("records"), seed) for seed in range(2)
    }
    parsed = pieces(files).withColumns(
        {"header_line": extract_header(body), "records": drop_header(rows_of(body))}
    )
    digest = struct(F.min("header_line"), *map(F.sum, hash_sums)).alias("digest")
    timeline = _feed_timeline(
        aggregate_by_snapshot(parsed.withColumns(hash_sums), digest)
    )
    is_unchanged = col("previous.digest").eqNullSafe(col("digest"))
    run_start_key = when(~is_unchanged, col("object_key"))
    with_previous = timeline.with_last_before(
        "previous", struct("object_key", "digest")
    )
    return with_previous.with_last_before("opened_by", run_start_key).rows.select(
        "object_key",
        col("previous.object_key").alias("previous_key"),
        is_unchanged.alias("is_unchanged"),
        coalesce(run_start_key, "opened_by").alias("same_since_key"),
    )


def volume_alerts(
    files: DataFrame, lookback: int = 5, min_files: int = 3, tolerance: float = 0.25
) -> DataFrame:
    """Classify each file's `n_records` as `low`, `high` or `normal` against the rolling median of preceding files."""
    n_records = col("n_records")
    baseline = col("baseline")
    timeline = _feed_timeline(snapshot_sizes(files))
    with_recent = timeline.with_trailing("recent", "n_records", lookback).rows
    status = (
        when(baseline.isNull(), "no_baseline")
        .when(n_records < baseline * (1 - tolerance), "low")
        .when(n_records > baseline * (1 + tolerance), "high")
        .otherwise("normal")
    )
    with_baseline = with_recent.withColumn(
        "baseline", when(F.size("recent") >= min_files, _median(col("recent")))
    )
    return with_baseline.select(
        "object_key", n_records, baseline, status.alias("status")
    )


def header_periods(files: DataFrame) -> DataFrame:
    """Group each feed's consecutive files by case-insensitive `header_line` to show when sites changed contracts.

    Files without a header are skipped. `first_key` identifies the first file in each run.
    """
    header_line = col("header_line")
    non_empty = read_first_pieces(files).filter(col("body").rlike("[^\n]"))
    headers = non_empty.withColumn(
        "header_line", fold_case(extract_header(col("body")))
    )
    timeline = _feed_timeline(
        aggregate_by_snapshot(headers, F.min(header_line).alias("header_line"))
    )
    run_start_key = when(~header_line.eqNullSafe(col("previous")), col("object_key"))
    with_runs = (
        timeline.with_last_before("previous", header_line)
        .with_last_before("opened_by", run_start_key)
        .rows
    )
    return with_runs.groupBy(
        *FEED_KEYS, coalesce(run_start_key, "opened_by").alias("first_key"), header_line
    ).agg(
        F.min("snapshot_hour").alias("first_hour"),
        F.max("snapshot_hour").alias("last_hour"),
        count(lit(1)).alias("n_files"),
    )


def delivery_lag(files: DataFrame) -> DataFrame:
    """Summarize each feed's lag from the start of the snapshot hour to delivery. File contents are not read.

    Only the earliest file per hour is used, so reruns do not inflate the lag. A lag of one hour or more counts as late.
    """
    lag = col("lag_micros")
    lag_micros = epoch_micros(col("last_modified")) - epoch_micros(
        bucket_start(col("snapshot_hour"))
    )
    hourly_lags = (
        aggregate_by_snapshot(files)
        .groupBy(*FEED_KEYS, "snapshot_hour")
        .agg(F.min(lag_micros).alias("lag_micros"))
    )
    return hourly_lags.groupBy(*FEED_KEYS).agg(
        count(lag).alias("n_hours"),
        count_if(lag >= HOUR_MICROS).alias("n_late_hours"),
        (avg(lag) / 1_000_000).alias("mean_lag_seconds"),
        (F.max(lag) / 1_000_000).alias("max_lag_seconds"),
    )


def _feed_timeline(snapshots: DataFrame) -> Timeline:
    """Materialize the snapshot metrics and build an ordered timeline per feed."""
    return Timeline.of(
        materialize(snapshots, "measured-snapshots"), FEED_KEYS, FILE_ORDER
    )


def _hash_sum(records: Column, seed: int) -> Column:
    zero = lit(0).cast("decimal(38)")
    return aggregate(
        records, zero, lambda acc, record: acc + xxhash64(lit(seed), record)
    )


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
