"""Sinks and helpers for streams that must never drop late rows.

Without a watermark, Spark's state store would have to retain every key indefinitely. These sinks keep that state in
tables instead, so a micro-batch's cost is proportional to the data it touches. Micro-batch writes are idempotent.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from landfall.sources import files
from landfall.sources.tables import VersionedTable
from landfall.workspace import iter_row_batches, create_empty_df

MAX_DELTAS = 32


def start(writer: DataStreamWriter, base_dir: str, every: str | None) -> StreamingQuery:
    """Start a query checkpointed in `base_dir`, triggered at an interval like `1 minute` or once on available data."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", files.join(base_dir, "progress"))
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    base_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its batch ID to `process_batch`."""
    return start(stream_df.writeStream.foreachBatch(process_batch), base_dir, every)


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use `count` state partitions for queries first started in this context. The count cannot be changed later.

    Spark reads the count only from the session config, and each partition adds a task to every micro-batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def read_file_sink(stream_df: DataFrame, path: str) -> DataFrame:
    """Read the rows committed to a Parquet sink of `stream_df`. The result is empty before the first micro-batch."""
    spark = stream_df.sparkSession
    if not files.exists(spark, path):
        return create_empty_df(spark, stream_df.schema)
    return spark.read.schema(stream_df.schema).parquet(path)


class MergeOnReadTable:
    """A table that commits each micro-batch as one atomic delta and merges the deltas on read.

    `merge_fn` reduces its input to the current rows. Like latest-per-key, it must give the same result however the
    rows are batched. The deltas are compacted after `max_deltas` micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_deltas: int = MAX_DELTAS,
    ):
        self._table = VersionedTable(spark, path, schema)
        self._merge = merge_fn
        self._max_deltas = max_deltas

    def read(self) -> DataFrame:
        """Merge the deltas and return the current rows."""
        return self._merge(self._table.read())

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch, skipping it if it was already committed before a restart."""
        if self._table.note.get("batch_no", -1) >= batch_id:
            return
        if self._table.folder_count >= self._max_deltas:
            # Vacuum before compacting, so active readers can use the current deltas until the next compaction.
            self._table.sweep()
            self._table.replace(self.read())
        self._table.append(df, note={"batch_no": batch_id})


class Ledger:
    """An append-only, deduplicated table partitioned by `day`, an integer expression that is equal for duplicates."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, day: Column):
        self._spark = spark
        self._path = path
        self._schema = schema
        self.day = day

    def read(self, days: Collection[int]) -> DataFrame:
        """Return the rows currently stored in the given day partitions."""
        paths = [
            path
            for day in days
            if files.exists(self._spark, path := files.join(self._path, f"day={day}"))
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def add_new(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Append distinct rows whose `key_cols` are not yet stored, then return all rows for the days in `df`."""
        join_key = struct(*key_cols).alias("identity")
        partition_dfs = []
        for day_rows in iter_row_batches(df.select(self.day).distinct()):
            days = [day for (day,) in day_rows]
            incoming_df = (
                df.filter(self.day.isin(days))
                .distinct()
                .select("*", join_key, self.day.alias("day"))
            )
            new_df = incoming_df.join(
                self.read(days).select(join_key), "identity", "left_anti"
            ).drop("identity")
            new_df.write.partitionBy("day").mode("append").parquet(self._path)
            partition_dfs.append(self.read(days))
        return reduce(DataFrame.union, partition_dfs)
