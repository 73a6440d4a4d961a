"""Reconciliation of landed data against the source and the run log.

`log` has one row per attempt to land a table, duplicated if it was redelivered: `log_id`, `site`, `table_name`,
`started_at`, `finished_at`, `source_count`, `error_text`, and a `path_key` if the write reported success.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from landfall.functions.clock import epoch_micros
from landfall.functions.text import as_landed
from landfall.operators.data_files import FEED_KEYS, folder_key, snapshot_sizes
from landfall.operators.timeline import RunningAggregate, Timeline
from landfall.sources.parts import part_no


def reconcile_rows(source_df: DataFrame, landed_df: DataFrame, key: str) -> DataFrame:
    """Count landed records and those matching the source row, with a `status`, per non-null key on either side.

    Both sides are unioned and aggregated by row content and then by key, so a hot key does not cause skew.
    """
    expected_cols = [
        as_landed(col(c.name)).alias(c.name) if c.dataType == StringType() else c.name
        for c in source_df.schema
    ]
    unioned = source_df.select(*expected_cols, lit(True).alias("is_source")).union(
        landed_df.filter(col(key).isNotNull()).select(*source_df.columns, lit(False))
    )
    record_counts = unioned.groupBy(source_df.columns).agg(
        count_if(~col("is_source")).alias("records"),
        bool_or("is_source").alias("is_source"),
    )
    n_landed = F.sum("records")
    n_agreeing = F.sum(when(col("is_source"), col("records")).otherwise(0))
    status = (
        when(n_landed == 0, "not_landed")
        .when(~bool_or("is_source"), "not_in_source")
        .when(n_landed > 1, "repeated")
        .when(n_agreeing == 1, "equal")
        .otherwise("different")
    )
    return record_counts.groupBy(key).agg(
        n_landed.alias("n_landed"),
        n_agreeing.alias("n_agreeing"),
        status.alias("status"),
    )


def find_cross_site_duplicates(
    landed_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Find non-null keys that appear in more than one `site`, although each row should belong to only one.

    Returns `n_sites`, the minimum and maximum site, and `n_variants`, which is 1 if all the records match.
    """
    return (
        landed_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count_distinct("site").alias("n_sites"),
            F.min("site").alias("first_site"),
            F.max("site").alias("last_site"),
            count_distinct(struct(*attributes)).alias("n_variants"),
        )
        .filter(col("n_sites") > 1)
    )


def reconcile_counts(log: DataFrame, files: DataFrame) -> DataFrame:
    """Compare logged write and row counts with the stored snapshot and record counts for each hourly folder."""
    writes = (
        log.filter(col("path_key").isNotNull())
        .select("log_id", "path_key", "source_count")
        .distinct()
    )
    landed_counts = snapshot_sizes(files).select(
        folder_key().alias("path_key"), col("n_records").alias("records")
    )
    totals = (
        writes.unionByName(landed_counts, allowMissingColumns=True)
        .groupBy("path_key")
        .agg(
            count("log_id").alias("n_writes"),
            coalesce(F.sum("source_count"), lit(0)).alias("logged_rows"),
            count("records").alias("n_files"),
            coalesce(F.sum("records"), lit(0)).alias("landed_rows"),
        )
    )
    status = (
        when(col("n_writes") > col("n_files"), "missing_file")
        .when(col("n_files") > col("n_writes"), "unlogged_file")
        .when(col("logged_rows") != col("landed_rows"), "count_mismatch")
        .otherwise("ok")
    )
    return totals.withColumn("status", status)


def failure_streaks(log: DataFrame) -> DataFrame:
    """Return each feed's streaks of consecutive failures, with the last error and the recovery time, if any.

    Grouping attempts by the last preceding success puts a streak in the same group as the success that ended it.
    """
    failed = col("failed")
    attempts = log.select(
        *FEED_KEYS,
        "started_at",
        "log_id",
        "error_text",
        col("path_key").isNull().alias("failed")
    )
    timeline = Timeline.of(attempts.distinct(), FEED_KEYS, ["started_at", "log_id"])
    failure = when(failed, struct("started_at", "log_id", "error_text"))
    return (
        timeline.with_last_before("last_success", when(~failed, col("log_id")))
        .rows.groupBy(*FEED_KEYS, "last_success")
        .agg(
            F.min(failure)["log_id"].alias("first_log_id"),
            count_if(failed).alias("n_failures"),
            F.min(failure)["started_at"].alias("first_failed_at"),
            F.max(failure)["started_at"].alias("last_failed_at"),
            F.max(failure)["error_text"].alias("last_error"),
            F.max(when(~failed, col("started_at"))).alias("recovered_at"),
        )
        .filter(col("n_failures") > 0)
        .drop("last_success")
    )


def write_events(log: DataFrame, files: DataFrame) -> DataFrame:
    """Union logged writes (with a `log_id`) and stored files (with an `object_key`) as `path_key` and `at` events.

    Either input may be a stream. Each snapshot is represented by its first part, which is published last.
    """
    successful = log.filter(
        col("path_key").isNotNull() & col("finished_at").isNotNull()
    )
    writes = successful.select("path_key", col("finished_at").alias("at"), "log_id")
    first_parts = files.filter(part_no() == 1)
    arrivals = first_parts.select(
        folder_key().alias("path_key"), col("last_modified").alias("at"), "object_key"
    )
    return writes.unionByName(arrivals, allowMissingColumns=True)


def match_writes(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """For each write, count the files in its folder within `tolerance` (`n_matches`) and find the nearest one.

    `events` must be deduplicated `write_events`. To avoid a range join, each write reads a running file count at both
    ends of its interval and checks only the previous and next file in time.
    """
    tolerance_micros = tolerance // timedelta(microseconds=1)
    event_time = col("at")
    side = col("side")
    is_file = col("object_key").isNotNull()
    # A file adds one point to its folder's timeline. A write adds three: interval start, write time and interval end.
    sides = when(is_file, lit([0])).otherwise(lit([-1, 0, 1]))
    points = events.withColumn("side", explode(sides)).withColumn(
        "at", epoch_micros(event_time) + side * tolerance_micros
    )

    def build_file_struct(offset: Column) -> Column:
        return when(is_file, struct(offset.alias("offset"), "object_key"))

    def match_neighbour(neighbour: Column, write_offset: Column) -> Column:
        distance = neighbour["offset"] - write_offset
        return when(
            distance <= tolerance_micros, neighbour.withField("offset", distance)
        )

    timeline = Timeline.of(
        points, ["path_key"], ["at", "side", "object_key", "log_id"]
    ).with_running(
        files=RunningAggregate("sum", is_file.cast("int")),
        earlier=RunningAggregate("min", build_file_struct(-event_time)),
        later=RunningAggregate("min", build_file_struct(event_time), backward=True),
    )
    nearest = least(
        match_neighbour(col("earlier"), -event_time),
        match_neighbour(col("later"), event_time),
    )["object_key"]
    return (
        timeline.rows.filter(~is_file)
        .groupBy("log_id", "path_key")
        .agg(
            F.sum(col("files") * side).alias("n_matches"),
            F.max(when(side == 0, nearest)).alias("object_key"),
        )
    )
