"""Ordered window calculations that stay parallel even when data is skewed across groups or time.

A plain window sorts each group in one task. A timeline first range-partitions all rows into chunks of similar size.
Windows then run within each chunk, and only one summary per chunk is combined across the group.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    last,
    least,
    max_by,
    reverse,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from landfall.workspace import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


class RunningAggregate(NamedTuple):
    """A running `sum` or `min` of `value` from the start of a group, or from its end if `backward` is set."""

    aggregate: str
    value: Column
    backward: bool = False


@dataclass(frozen=True)
class Timeline:
    """Rows with a `chunk` id. `group` columns must be non-null, and `order` must be unique within a group."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Range-partition `df` into chunks. Finding the boundaries adds a scan, so materialize expensive inputs."""
        chunked = df.repartitionByRange(*group, *order).withColumn(
            "chunk", spark_partition_id()
        )
        # Partition boundaries are sampled, so materialize to keep them stable across later stages and retries.
        return cls(materialize(chunked, "timeline"), group, order)

    def with_last_before(self, name: str, value: Column) -> "Timeline":
        """Add column `name` with the last non-null `value` among the group's preceding rows."""
        chunk_last = max_by(value, when(value.isNotNull(), struct(*self.order)))
        carryover = last(chunk_last, ignorenulls=True).over(
            self._across_chunks().rowsBetween(*_PRECEDING_FRAME)
        )
        chunk_local = last(value, ignorenulls=True).over(
            self._within_chunk().rowsBetween(*_PRECEDING_FRAME)
        )
        return self._extended(
            self.rows, {name: carryover}, {name: coalesce(chunk_local, name)}
        )

    def with_trailing(self, name: str, value_col: str, size: int) -> "Timeline":
        """Add array column `name` with the non-null `value_col` values of up to `size` preceding rows, oldest first."""
        reverse_rank = row_number().over(self._within_chunk(backward=True))
        tail_rows = self.rows.withColumn("age", reverse_rank).filter(col("age") <= size)
        tail_values = sort_array(collect_list(struct("age", value_col)), asc=False)[
            value_col
        ]
        carryover = flatten(
            collect_list(tail_values).over(self._across_chunks().rowsBetween(-size, -1))
        )
        chunk_local = collect_list(value_col).over(
            self._within_chunk().rowsBetween(-size, -1)
        )
        trailing = reverse(F.slice(reverse(concat(name, chunk_local)), 1, size))
        return self._extended(tail_rows, {name: carryover}, {name: trailing})

    def with_running(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add running aggregates under the given names."""
        carryover, combined = {}, {}
        for name, (aggregate, value, backward) in aggregates.items():
            partial = call_function(aggregate, value)
            preceding_chunks = self._across_chunks(backward).rowsBetween(
                *_PRECEDING_FRAME
            )
            carryover[name] = call_function(aggregate, partial).over(preceding_chunks)
            chunk_local = partial.over(
                self._within_chunk(backward).rowsBetween(*_CUMULATIVE_FRAME)
            )
            combined[name] = (
                zeroifnull(name) + zeroifnull(chunk_local)
                if aggregate == "sum"
                else least(name, chunk_local)
            )
        return self._extended(self.rows, carryover, combined)

    def _extended(
        self,
        df: DataFrame,
        carryover: Mapping[str, Column],
        combined: Mapping[str, Column],
    ) -> "Timeline":
        """Compute each chunk's `carryover` columns from `df`, join them to the rows and replace them with `combined`."""
        join_keys = [*self.group, "chunk"]
        carryover_df = df.groupBy(join_keys).agg(
            *(value.alias(name) for name, value in carryover.items())
        )
        return replace(
            self, rows=self.rows.join(carryover_df, join_keys).withColumns(combined)
        )

    def _within_chunk(self, backward: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.group, "chunk").orderBy(
            *map(desc if backward else asc, self.order)
        )

    def _across_chunks(self, backward: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(
            desc("chunk") if backward else "chunk"
        )
