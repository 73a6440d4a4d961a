"""Streaming jobs that process files arriving in the landing zone. Each stores its tables and checkpoint in `folder`.

`objects_df` is a stream of archived or listed objects, such as the output of `stream_objects`, and `prefix` is the
part of each object key before the table name.
"""

from collections.abc import Collection
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_substr,
    replace,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landfall.functions.clock import HOUR_PATTERN, day_of_bucket
from landfall.operators.data_files import (
    FEED_KEYS,
    FILE_ORDER,
    filter_data_files,
    is_good,
    read_by_name,
)
from landfall.operators.groups import latest_per_key
from landfall.operators.reconciliation import match_writes, write_events
from landfall.sources import files
from landfall.sources.objects import SITES_PREFIX
from landfall.sources.parts import snapshot_key, find_incomplete_snapshots
from landfall.spec import TableSpec
from landfall.streaming.sinks import (
    Ledger,
    MergeOnReadTable,
    read_file_sink,
    start,
    start_foreach_batch,
)
from landfall.workspace import materialize, scratch_scope


class IngestStream:
    """Ingests each of a table's data files exactly once, appending its records to a typed table or to quarantine.

    Both are partitions of one file sink, so each record is parsed once and never shuffled, and a file's valid and
    malformed records are committed atomically.
    """

    _FILE = ("object_key", "site", "snapshot_hour")

    def __init__(
        self,
        objects_df: DataFrame,
        spec: TableSpec,
        integer_columns: Collection[str],
        folder: str,
        prefix: str = SITES_PREFIX,
    ):
        self._spec, self._folder = spec, folder
        files_df = filter_data_files(objects_df, spec.name, prefix=prefix)
        records_df = read_by_name(
            files_df, spec.columns, integer_columns, keep_empty=True
        )
        is_malformed = col("fault").isNotNull()
        self._records = records_df.select(
            *self._FILE,
            "record_no",
            *spec.columns,
            col("fault").alias("reason"),
            when(is_malformed, col("record_text")).alias("record_text"),
            when(is_good(), "loaded")
            .when(is_malformed, "quarantined")
            .otherwise("empty_file")
            .alias("outcome"),
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        writer = self._records.writeStream.format("parquet").partitionBy("outcome")
        return start(
            writer.option("path", files.join(self._folder, "records")),
            self._folder,
            every,
        )

    def loaded(self) -> DataFrame:
        """Return the valid, typed records of complete snapshots, with their source file and snapshot hour."""
        loaded_df = _filter_complete_snapshots(self._stored()).filter(
            col("outcome") == "loaded"
        )
        return loaded_df.select(*self._FILE, "record_no", *self._spec.columns)

    def quarantined(self) -> DataFrame:
        """Return the raw text and rejection reason of each malformed record."""
        malformed_df = self._stored().filter(col("outcome") == "quarantined")
        return malformed_df.select(*self._FILE, "record_no", "reason", "record_text")

    def ingested_files(self) -> DataFrame:
        """Return `n_loaded`, `n_quarantined` and `n_keys` (distinct keys) per ingested file, including empty files."""
        is_loaded = col("outcome") == "loaded"
        return (
            self._stored()
            .groupBy(*self._FILE)
            .agg(
                count_if(is_loaded).alias("n_loaded"),
                count("reason").alias("n_quarantined"),
                count_distinct(when(is_loaded, col(self._spec.key))).alias("n_keys"),
            )
        )

    def _stored(self) -> DataFrame:
        return read_file_sink(self._records, files.join(self._folder, "records"))


class LatestSnapshotStream:
    """Serves the valid records of each site's latest snapshot of a table, even when files arrive out of order.

    Each micro-batch parses only the latest snapshot per site and the parts of incomplete snapshots. Every parsed file
    is stored with at least one row, so an empty snapshot also replaces its predecessor. Readers only ever see one
    complete snapshot per site.
    """

    def __init__(
        self,
        objects_df: DataFrame,
        spec: TableSpec,
        integer_columns: Collection[str],
        folder: str,
        prefix: str = SITES_PREFIX,
    ):
        self._spec = spec
        self._integer_columns = integer_columns
        self._folder = folder
        self._files = filter_data_files(objects_df, spec.name, prefix=prefix)
        schema = self._content(self._files).schema
        self._table = MergeOnReadTable(
            objects_df.sparkSession,
            files.join(folder, "table"),
            schema,
            self._still_needed,
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return start_foreach_batch(self._files, self._refresh, self._folder, every)

    def current(self) -> DataFrame:
        """Return the valid records of the current snapshots, with `site`, `snapshot_hour` and `record_no`."""
        current_df = _filter_complete_snapshots(self._table.read())
        return current_df.filter("is_good").select(
            "site", "snapshot_hour", "record_no", *self._spec.columns
        )

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            candidates_df = _filter_by_snapshots(
                batch_df,
                materialize(_find_candidate_snapshots(batch_df), "contenders"),
                "left_semi",
            )
            self._table.add(self._content(candidates_df), batch_id)

    def _content(self, snapshots_df: DataFrame) -> DataFrame:
        records_df = read_by_name(
            snapshots_df, self._spec.columns, self._integer_columns, keep_empty=True
        )
        return records_df.select(
            *FEED_KEYS,
            *FILE_ORDER,
            "record_no",
            *self._spec.columns,
            is_good().alias("is_good"),
        )

    @staticmethod
    def _still_needed(df: DataFrame) -> DataFrame:
        return _filter_by_snapshots(df, _find_candidate_snapshots(df), "left_semi")


class WriteMatchStream:
    """Continuously reconciles the writes reported in a log stream with the files in an object stream.

    Either side may arrive arbitrarily late, and unmatched writes are visible immediately. Events from both streams are
    stored in a ledger, and matches are recomputed for the folders affected by each micro-batch.
    """

    def __init__(
        self,
        log: DataFrame,
        objects_df: DataFrame,
        folder: str,
        tolerance: timedelta = timedelta(minutes=5),
        prefix: str = SITES_PREFIX,
    ):
        self._folder, self._tolerance = folder, tolerance
        spark = log.sparkSession
        self._events = write_events(log, filter_data_files(objects_df, prefix=prefix))
        folder_day = day_of_bucket(regexp_substr("path_key", lit(f"{HOUR_PATTERN}/$")))
        day = coalesce(replace(folder_day, lit("/")).cast("int"), lit(0))
        self._ledger = Ledger(
            spark, files.join(folder, "events"), self._events.schema, day
        )
        # New files can only add matches, so the row with the highest count is the latest for each write.
        deduplicate = partial(latest_per_key, keys=["log_id"], order=["n_matches"])
        schema = StructType.fromDDL(
            "log_id bigint, path_key string, n_matches bigint, object_key string"
        )
        self.matches = MergeOnReadTable(
            spark, files.join(folder, "matches"), schema, deduplicate
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return start_foreach_batch(self._events, self._match, self._folder, every)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger_df = self._ledger.add_new(batch_df, ["log_id", "object_key"])
        events_df = ledger_df.join(
            batch_df.select("path_key").distinct(), "path_key", "left_semi"
        )
        with scratch_scope():
            self.matches.add(match_writes(events_df, self._tolerance), batch_id)


def _find_candidate_snapshots(df: DataFrame) -> DataFrame:
    """Return the `snapshot_key` of each feed's latest complete snapshot and of every incomplete snapshot."""
    parts_df = _filter_complete_snapshots(
        df.select(*FEED_KEYS, *FILE_ORDER).distinct()
    ).withColumn("object_key", snapshot_key())
    return find_incomplete_snapshots(df).union(
        latest_per_key(parts_df, FEED_KEYS, FILE_ORDER).select("object_key")
    )


def _filter_complete_snapshots(df: DataFrame) -> DataFrame:
    return _filter_by_snapshots(df, find_incomplete_snapshots(df), "left_anti")


def _filter_by_snapshots(
    df: DataFrame, snapshots_df: DataFrame, join_type: str
) -> DataFrame:
    return df.join(snapshots_df, snapshot_key() == col("snapshot_key"), join_type)
