"""Discover candidate keys from the data in a table.

If two distinct rows match on a set of columns, no subset of those columns can be a key. Nearly all candidates are
pruned by finding such a pair within a single batch, which requires no shuffle. The table is then deduplicated once,
and the smallest remaining candidates are validated against the full table, grouping by their own columns only.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, from_json, lit, posexplode, when

from landfall.workspace import materialize

CandidateKey = tuple[int, ...]


def minimal_unique_keys(rows: DataFrame, max_columns: int = 3) -> list[tuple[str, ...]]:
    """Return all minimal unique keys of up to `max_columns` columns, ignoring duplicate rows. Nulls compare equal."""
    column_indices = range(len(rows.columns))
    renamed_df = rows.toDF(*(f"c{index}" for index in column_indices))
    pending = [
        candidate
        for size in range(1, max_columns + 1)
        for candidate in combinations(column_indices, size)
    ]
    pending = _prune_candidates(
        pending, _find_non_unique_within_batches(renamed_df, pending)
    )
    distinct_df = materialize(renamed_df.distinct(), "different-rows")
    keys: list[CandidateKey] = []
    while pending:
        pending_set = set(pending)
        minimal_candidates = [
            candidate
            for candidate in pending
            if pending_set.isdisjoint(_proper_subsets(candidate))
        ]
        verified = set(
            _prune_candidates(
                minimal_candidates,
                _find_non_unique_by_count(distinct_df, minimal_candidates),
            )
        )
        keys += sorted(verified)
        pending = [
            c
            for c in pending
            if c not in minimal_candidates and verified.isdisjoint(_proper_subsets(c))
        ]
    return [tuple(rows.columns[index] for index in key) for key in keys]


def _find_non_unique_within_batches(
    df: DataFrame, candidates: Sequence[CandidateKey]
) -> DataFrame:
    """Return the `candidate_no` of each candidate with duplicate values among the distinct rows of any batch."""

    def find_non_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining = dict(enumerate(candidates))
        for batch in batches:
            codes = pd.DataFrame(
                {
                    n: c.dictionary_encode("encode").indices
                    for n, c in enumerate(batch.columns)
                }
            )
            codes = codes.drop_duplicates()
            unique_in_batch: set[CandidateKey] = set()
            for candidate_no, candidate in list(remaining.items()):
                if (
                    unique_in_batch.isdisjoint(_proper_subsets(candidate))
                    and codes.duplicated(list(candidate)).any()
                ):
                    del remaining[candidate_no]
                else:
                    unique_in_batch.add(candidate)
        rejected = [
            candidate_no
            for candidate_no in range(len(candidates))
            if candidate_no not in remaining
        ]
        yield pa.record_batch({"candidate_no": pa.array(rejected, pa.int32())})

    return df.mapInArrow(find_non_unique, "candidate_no int")


def _find_non_unique_by_count(
    distinct_df: DataFrame, candidates: Sequence[CandidateKey]
) -> DataFrame:
    """Return the `candidate_no` of each candidate with duplicate values in an already deduplicated DataFrame."""
    column_indices = sorted(set().union(*candidates))
    key_values = [
        when(array_contains("candidate", index), distinct_df[index])
        for index in column_indices
    ]
    exploded_df = distinct_df.select(
        "*",
        posexplode(_candidates_literal(candidates)).alias("candidate_no", "candidate"),
    )
    return (
        exploded_df.groupBy("candidate_no", *key_values).count().where(col("count") > 1)
    )


def _prune_candidates(
    candidates: Sequence[CandidateKey], non_unique_df: DataFrame
) -> list[CandidateKey]:
    """Drop the non-unique candidates, collecting at most one row per candidate to the driver."""
    rejected = {
        row.candidate_no
        for row in non_unique_df.select("candidate_no").distinct().collect()
    }
    return [
        candidate
        for candidate_no, candidate in enumerate(candidates)
        if candidate_no not in rejected
    ]


def _proper_subsets(candidate: CandidateKey) -> Iterator[CandidateKey]:
    for size in range(1, len(candidate)):
        yield from combinations(candidate, size)


def _candidates_literal(candidates: Sequence[CandidateKey]) -> Column:
    return from_json(
        lit(str([list(candidate) for candidate in candidates])), "array<array<int>>"
    )
