"""Deterministic sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from landfall.operators.groups import with_lookup
from landfall.workspace import materialize

BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame, stratum: str, key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample one in `one_in` rows, rounded up, per non-null `stratum`, taking the lowest hashes of the unique `key`.

    To avoid ranking a whole stratum in one task, rows are bucketed by the hash's leading bits, and the bucket counts
    determine the cutoff bucket. Rows beyond it are filtered at the scan; the rest are ranked within their bucket.
    """
    key_hash = xxhash64(lit(seed), key)
    bucket = col("bucket")
    last_bucket = col("last_bucket")
    bucketed = df.withColumn("bucket", shiftright(key_hash, 64 - BUCKET_BITS))
    cutoffs = materialize(
        _compute_sample_cutoffs(
            bucketed.groupBy(stratum, bucket).count(), stratum, one_in
        ),
        "sample-ends",
    )
    rank = row_number().over(Window.partitionBy(stratum, bucket).orderBy(key_hash, key))
    candidates = (
        with_lookup(bucketed, cutoffs, [stratum], key)
        .filter(bucket <= last_bucket)
        .repartition(stratum, bucket)
    )
    sampled = candidates.withColumn("place", rank).filter(
        (bucket < last_bucket) | (col("place") <= col("owed"))
    )
    return sampled.select(df.columns)


def _compute_sample_cutoffs(
    bucket_counts: DataFrame, stratum: str, one_in: int
) -> DataFrame:
    """Return each stratum's cutoff bucket (`last_bucket`) and the number of rows to take from it (`owed`)."""
    stratum_window = Window.partitionBy(stratum)
    sample_size = call_function(
        "div", F.sum("count").over(stratum_window) + (one_in - 1), lit(one_in)
    )
    preceding_count = F.sum("count").over(stratum_window.orderBy("bucket")) - col(
        "count"
    )
    cutoffs = bucket_counts.withColumn("owed", sample_size - preceding_count).filter(
        col("owed").between(1, col("count"))
    )
    return cutoffs.select(stratum, col("bucket").alias("last_bucket"), "owed")
