"""Approximate statistics from mergeable sketches. Only bounded-size summaries are shuffled, never input rows.

A scan with a million tasks yields a million sketches, too many for one task to merge. They are therefore merged in two
stages: first within each of `MERGE_BUCKETS` buckets, then across buckets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from landfall.functions.clock import day_bucket
from landfall.operators.history import History
from landfall.workspace import create_control_df, materialize

# 16 KB per sketch and a standard error of 0.6%.
DISTINCT_LG_K = 15
# 64 KB per sketch and a standard error below 0.006 for similarity estimates.
OVERLAP_LG_K = 13
# Rank error is below 0.1%.
QUANTILE_K = 4096
MERGE_BUCKETS = 512
# 8 MB of sketches per block. Each pair of blocks is compared in a single task.
OVERLAP_BLOCK_SIZE = 128


def build_daily_distinct_sketches(history: History) -> DataFrame:
    """Build a HyperLogLog `sketch` of the non-null values per UTC `day` and `column_name`."""

    def build_sketch(name: str) -> Column:
        # Hashing first lets the empty string count as a value, which the sketch would otherwise skip.
        return hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), DISTINCT_LG_K
        ).alias(name)

    partials = history.rows.groupBy(col("landed_at").cast("date"), _merge_bucket()).agg(
        *map(build_sketch, history.columns)
    )
    return (
        partials.withColumn("day", day_bucket(col("landed_at").cast("timestamp_ntz")))
        .unpivot("day", history.columns, "column_name", "sketch")
        .groupBy("day", "column_name")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate `approx_distinct` per `column_name` from the sketches alone, per day and overall (`period` `all`)."""
    periods = daily_sketches.withColumn("period", explode(array("day", lit("all"))))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return periods.groupBy("period", "column_name").agg(
        estimate.alias("approx_distinct")
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.01,
    margin: float = 0.002,
) -> DataFrame:
    """Find the non-null values that occur in at least `min_share` of rows, and none below `min_share - margin`.

    A frequent-items sketch with `m` counters has an error of at most 4/m of the row count, so `approx_rows` is within
    a quarter of `margin` and a threshold at the midpoint of the margin is safe.
    """
    threshold = min_share - margin / 2
    top_k = lit(int(1 / (min_share - margin)) + 2)
    n_counters = lit(int(16 / margin))
    sketches = [
        call_function(
            "approx_top_k_accumulate", col(c).cast("string"), n_counters
        ).alias(c)
        for c in columns
    ]
    merged = call_function("approx_top_k_combine", "sketch", n_counters)
    return (
        df.groupBy(_merge_bucket())
        .agg(count(lit(1)).alias("n_rows"), *sketches)
        .unpivot("n_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            call_function("approx_top_k_estimate", merged, top_k).alias("top"),
        )
        .select(
            "column_name", "n_rows", inline("top").alias("value_text", "approx_rows")
        )
        .filter(
            col("value_text").isNotNull()
            & (col("approx_rows") >= col("n_rows") * threshold)
        )
        .drop("n_rows")
    )


def compute_scan_bounds(df: DataFrame, key: str, n_ranges: int) -> DataFrame:
    """Split the non-null values of an integer `key` into ranges of nearly equal size.

    Returns `range_no`, an `upper_bound` that is an existing key, and the exact `n_rows`. The quantile sketch preserves
    64-bit keys exactly, whereas `percentile_approx` would round them to doubles.
    """
    ddl = "range_no int, upper_bound bigint, n_rows bigint"
    keys = df.select(col(key).cast("bigint")).dropna()
    partials = keys.groupBy(_merge_bucket()).agg(
        kll_sketch_agg_bigint(key, QUANTILE_K).alias("sketch"), F.max(key).alias(key)
    )
    merged = partials.agg(
        kll_merge_agg_bigint("sketch", QUANTILE_K).alias("sketch"),
        F.max(key).alias("greatest"),
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([n / n_ranges for n in range(1, n_ranges + 1)])
    )
    quantile_values, max_key = merged.select(
        when(col("greatest").isNotNull(), quantiles), "greatest"
    ).first()
    if max_key is None:
        return create_control_df(df.sparkSession, [], ddl)
    bounds = list(accumulate([*quantile_values[:-1], max_key], max))
    counts = keys.groupBy(
        _find_range_number(col(key), bounds, 1, n_ranges).alias("range_no")
    ).count()
    all_ranges = create_control_df(
        df.sparkSession, [(n, bound, 0) for n, bound in enumerate(bounds, 1)], ddl
    )
    joined = all_ranges.join(counts, "range_no", "left")
    return joined.select(
        "range_no", "upper_bound", coalesce("count", "n_rows").alias("n_rows")
    )


def estimate_snapshot_overlap(
    history: History, block_size: int = OVERLAP_BLOCK_SIZE
) -> DataFrame:
    """Estimate the Jaccard `similarity` between the rows of each pair of snapshots, `earlier_at` and `later_at`.

    Rows are scanned once to build one theta sketch per snapshot. Sketches are shuffled in blocks, and each pair of
    blocks is expanded into snapshot pairs only within a task.
    """
    # The hash skips nulls, so the pattern of nulls is hashed as well.
    row_hash = xxhash64(
        *history.columns, *(col(name).isNull() for name in history.attributes)
    )
    partials = history.rows.groupBy("landed_at", _merge_bucket()).agg(
        theta_sketch_agg(row_hash, OVERLAP_LG_K).alias("part")
    )
    sketches = partials.groupBy("landed_at").agg(
        theta_union_agg("part", OVERLAP_LG_K).alias("sketch")
    )
    numbered = history.calendar.numbered(materialize(sketches, "sketches"))
    block = floor(col("snapshot_no") / block_size)
    other_block = col("other")
    replicated = numbered.withColumn(
        "other", explode(sequence(lit(0), lit(history.calendar.size // block_size)))
    )
    snapshot_sketch = struct("landed_at", "sketch")
    pairs = (
        replicated.groupBy(least(block, other_block), greatest(block, other_block))
        .agg(
            collect_list(when(block <= other_block, snapshot_sketch)).alias(
                "earlier_ones"
            ),
            collect_list(when(block > other_block, snapshot_sketch)).alias(
                "later_ones"
            ),
            bool_and(block == other_block).alias("is_one_block"),
        )
        .withColumn(
            "later_ones",
            when(col("is_one_block"), col("earlier_ones")).otherwise(col("later_ones")),
        )
        .select("earlier_ones", inline("later_ones").alias("later_at", "later"))
        .select(
            "later_at", "later", inline("earlier_ones").alias("earlier_at", "earlier")
        )
        .filter(col("earlier_at") < col("later_at"))
    )
    intersection_size = theta_sketch_estimate(theta_intersection("earlier", "later"))
    union_size = theta_sketch_estimate(
        theta_union("earlier", "later", OVERLAP_LG_K + 2)
    )
    similarity = least(intersection_size / union_size, lit(1.0)).alias("similarity")
    return pairs.select("earlier_at", "later_at", similarity)


def _merge_bucket() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")


def _find_range_number(
    key: Column, bounds: Sequence[int], first: int, last: int
) -> Column:
    """Binary search ranges `first` to `last` for the first one whose upper bound is at least `key`."""
    if first == last:
        return lit(first)
    middle = (first + last) // 2
    lower = _find_range_number(key, bounds, first, middle)
    upper = _find_range_number(key, bounds, middle + 1, last)
    return when(key <= bounds[middle - 1], lower).otherwise(upper)
