"""Per-group operations that remain parallel under heavy data skew.

A plain window processes each group in a single task. These functions either pre-aggregate before the shuffle, or split
groups into buckets and exchange one partial aggregate per bucket. Grouping columns must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from landfall.workspace import fits_broadcast

SALT_BUCKETS = 1024

_SALT_COLUMN = "_piece_of_group"


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`, with nulls sorting lowest. Each task shuffles only one row per key."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(rows.columns)


def with_group_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    value: Column,
    out_col: str,
    salt_by: str,
) -> DataFrame:
    """Add `out_col` with the result of applying `agg_func` (min, max or sum) to `value` over each row's group.

    `salt_by` is a column that varies within a group. It distributes the group across up to `SALT_BUCKETS` tasks.
    """
    salted = _with_salt(rows, salt_by)
    partial_aggs = salted.groupBy(*keys, _SALT_COLUMN).agg(
        agg_func(value).alias(out_col)
    )
    group_aggs = partial_aggs.withColumn(
        out_col, agg_func(out_col).over(Window.partitionBy(*keys))
    )
    return salted.join(group_aggs, [*keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def with_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left join `lookup`, which must have at most one row per key. Its columns are null for unmatched rows.

    Uses a plain join if Spark will broadcast `lookup` (salting is unnecessary) or `rows` is a stream (salting is
    unsupported). Otherwise, each lookup row is replicated to the salt buckets present for its key, from one copy for a
    rare key to `SALT_BUCKETS` for a hot key. The salted join reads `rows` twice.
    """
    if rows.isStreaming or fits_broadcast(lookup):
        return rows.join(lookup, list(keys), "left")
    salted = _with_salt(rows, salt_by)
    salted_lookup = (
        salted.select(*keys, _SALT_COLUMN).distinct().join(lookup, list(keys))
    )
    return salted.join(salted_lookup, [*keys, _SALT_COLUMN], "left").drop(_SALT_COLUMN)


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order: Sequence[str],
    value: Column,
    out_col: str,
) -> DataFrame:
    """Add `out_col` with each group's running total of `value`, excluding the current row.

    Rows are ordered by `bucket_col`, then `order`. `bucket_col` should split each group into moderately sized ranges,
    so only the per-bucket totals are combined in a single task.
    """
    totals = rows.groupBy(*keys, bucket_col).agg(F.sum(value).alias(out_col))
    offsets = totals.withColumn(
        out_col,
        F.sum(out_col).over(Window.partitionBy(*keys).orderBy(bucket_col))
        - col(out_col),
    )
    window = (
        Window.partitionBy(*keys, bucket_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.join(offsets, [*keys, bucket_col]).withColumn(
        out_col, col(out_col) + F.sum(value).over(window) - value
    )


def _with_salt(rows: DataFrame, salt_by: Column | str) -> DataFrame:
    return rows.withColumn(_SALT_COLUMN, pmod(xxhash64(salt_by), lit(SALT_BUCKETS)))
