"""Replay stored tables into a streaming job, for backfills or restart testing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landfall.sources import files
from landfall.workspace import run_concurrently, scratch_folder

DEFAULT_NUM_DELIVERIES = 2


class Replay:
    """Replays all rows of a table, unchanged, as a `stream` split into several deliveries.

    `delivery_no` assigns each row to a zero-based delivery. By default rows are assigned independently of their
    content, so they can arrive out of order and duplicates can span deliveries.
    """

    def __init__(
        self,
        rows: DataFrame,
        schema: StructType | str,
        delivery_no: Column | None = None,
    ):
        self.spark = rows.sparkSession
        default_delivery_no = pmod(
            xxhash64(monotonically_increasing_id()), lit(DEFAULT_NUM_DELIVERIES)
        )
        self._rows = rows.withColumn(
            "delivery", default_delivery_no if delivery_no is None else delivery_no
        )
        base_dir = scratch_folder(self.spark, "replay")
        self._waiting = files.join(base_dir, "waiting")
        self._inbox = files.join(base_dir, "inbox")
        files.make_folder(self.spark, self._inbox)
        self.stream = (
            self.spark.readStream.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self._inbox)
        )

    def prepare(self) -> set[int]:
        """Write the deliveries to the staging directory and return their numbers."""
        self._rows.write.partitionBy("delivery").parquet(self._waiting)
        return {
            int(name.partition("=")[2])
            for name in files.visible_names(self.spark, self._waiting)
        }

    def deliver(self, number: int) -> None:
        """Move a staged delivery into the stream's input directory."""
        files.move(
            self.spark,
            files.join(self._waiting, f"delivery={number}"),
            files.join(self._inbox, str(number)),
        )


def run_replays(
    start_query: Callable[[], StreamingQuery], replays: Sequence[Replay]
) -> None:
    """Restart the query from its checkpoint after each delivery, and wait for it to catch up and terminate."""
    deliveries = run_concurrently(
        replays[0].spark, [partial(Replay.prepare, replay) for replay in replays]
    )
    for delivery_no in sorted(set().union(*deliveries)):
        for replay, staged_deliveries in zip(replays, deliveries):
            if delivery_no in staged_deliveries:
                replay.deliver(delivery_no)
        start_query().awaitTermination()
