"""Shared helpers for near-duplicate detection: splitting buckets into bounded blocks and finding connected components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64

from landfall.operators.groups import with_lookup
from landfall.workspace import materialize


def assign_blocks(
    df: DataFrame, bucket_cols: Sequence[str], member_col: str, block_rows: int
) -> DataFrame:
    """Hash each bucket's distinct members into blocks of about `block_rows`, adding `blocks` (count) and `block` (index).

    Few buckets need more than one block, so only those are materialized and looked up.
    """
    block_counts = df.groupBy(*bucket_cols).agg(
        ceil(count(lit(1)) / block_rows).alias("blocks")
    )
    oversized_buckets = materialize(block_counts.filter(col("blocks") > 1), "crowded")
    with_counts = with_lookup(df, oversized_buckets, bucket_cols, member_col).fillna(
        {"blocks": 1}
    )
    return with_counts.withColumn(
        "block", pmod(xxhash64(lit("block"), member_col), "blocks")
    )


def find_component_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in the connected component of each of a task's distinct `ids`.

    `left` and `right` are edge endpoints, as indices into `ids`. One edge from each id to its root gives the same
    connectivity as the full set of pairs.
    """
    order = np.argsort(ids)
    ranks = np.argsort(order)
    roots = np.arange(len(ids))
    edges = np.stack([ranks[left], ranks[right]])
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return ids[order[roots[ranks]]]
