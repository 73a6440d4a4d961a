"""Streaming jobs for submissions. Each stores its tables and checkpoint under `base_dir`."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, floor, lit, replace
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.clock import day_of_bucket, epoch_hours, from_epoch, hour_bucket
from landfall.jobs.intake import Intake
from landfall.operators.constraints import flag_violations
from landfall.operators.groups import latest_per_key
from landfall.sources import files
from landfall.sources.landing import LandingZone
from landfall.streaming.sinks import Ledger, MergeOnReadTable, start_foreach_batch
from landfall.workspace import run_concurrently, iter_row_batches


class UpsertStream:
    """Upserts the latest valid submission per key into `table` and writes invalid submissions to `quarantine`."""

    def __init__(self, submissions_df: DataFrame, intake: Intake, base_dir: str):
        self._submissions = submissions_df
        self._intake = intake
        self._folder = base_dir
        spark = submissions_df.sparkSession
        valid_df, invalid_df = intake.split(submissions_df)
        self.table = MergeOnReadTable(
            spark, files.join(base_dir, "table"), valid_df.schema, intake.winners
        )
        self.quarantine = MergeOnReadTable(
            spark,
            files.join(base_dir, "quarantine"),
            invalid_df.schema,
            DataFrame.distinct,
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query."""
        return start_foreach_batch(self._submissions, self._upsert, self._folder, every)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = self._intake.split(batch_df)
        deltas = {
            self.table: self._intake.winners(valid_df),
            self.quarantine: invalid_df.distinct(),
        }
        run_concurrently(
            batch_df.sparkSession,
            [partial(table.add, df, batch_id) for table, df in deltas.items()],
        )


class ConstraintMonitor:
    """Maintains `counts` of submissions, violations and late submissions per UTC hour of `received_at`.

    Each submission's validation result is recorded once in a ledger. Counts for the days in a micro-batch are then
    recomputed from the ledger, so redeliveries and retried micro-batches are not double-counted.
    """

    def __init__(
        self,
        df: DataFrame,
        intake: Intake,
        base_dir: str,
        late_after: timedelta = timedelta(hours=1),
    ):
        self._folder = base_dir
        self._id = intake.submission_id
        spark = df.sparkSession
        self._verdicts = flag_violations(df, intake.spec, intake.parents).select(
            self._id,
            epoch_hours(col("received_at")).alias("hour_no"),
            "has_null",
            "is_too_long",
            (col("is_mistyped") | col("is_orphan")).alias("has_bad_value"),
            (col("received_at") - col("submitted_at") > lit(late_after)).alias(
                "is_late"
            ),
        )
        day = floor(col("hour_no") / 24)
        self._ledger = Ledger(
            spark, files.join(base_dir, "verdicts"), self._verdicts.schema, day
        )
        # The ledger is append-only, so the highest row count for an hour is the most recent.
        merge_fn = partial(latest_per_key, keys=["hour_start"], order=["n_rows"])
        self.counts = MergeOnReadTable(
            spark,
            files.join(base_dir, "counts"),
            self._count(self._verdicts).schema,
            merge_fn,
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query."""
        return start_foreach_batch(self._verdicts, self._tally, self._folder, every)

    def _tally(self, batch_df: DataFrame, batch_id: int) -> None:
        validation_df = self._ledger.add_new(batch_df, [self._id])
        self.counts.add(self._count(validation_df), batch_id)

    @staticmethod
    def _count(validation_df: DataFrame) -> DataFrame:
        counts_df = validation_df.groupBy("hour_no").agg(
            count(lit(1)).alias("n_rows"),
            count_if("has_null").alias("n_null"),
            count_if("is_too_long").alias("n_too_long"),
            count_if("has_bad_value").alias("n_bad_value"),
            count_if("is_late").alias("n_late"),
        )
        return counts_df.select(
            from_epoch("HOUR", col("hour_no")).alias("hour_start"),
            *counts_df.columns[1:]
        )


class HourlyLandingStream:
    """Deduplicates a stream by `key` and writes it as CSV, partitioned by the hour of its `timestamp` column.

    Duplicates fall in the same hour, so a micro-batch is checked only against the ledger's keys for its own hours.
    Keys are recorded after the files are published, so a micro-batch retried after a restart is checked against the
    landed files instead.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        timestamp: str,
        zone: LandingZone,
        table: str,
        base_dir: str,
    ):
        self._rows = rows
        self._key = key
        self._timestamp = col(timestamp)
        self._zone = zone
        self._table = table
        self._folder = base_dir
        self._hour = hour_bucket(self._timestamp)
        day = replace(day_of_bucket(col("hour")), lit("/")).cast("int")
        self._ledger = Ledger(
            rows.sparkSession,
            files.join(base_dir, "keys"),
            self._keys(rows).schema,
            day,
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query."""
        return start_foreach_batch(self._rows, self._land, self._folder, every)

    def _land(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        marker_path = files.join(self._folder, "begun", str(batch_id))
        is_retry = files.exists(spark, marker_path)
        files.make_folder(spark, marker_path)
        for hour_rows in iter_row_batches(
            self._keys(df).select("hour", self._ledger.day.alias("day")).distinct()
        ):
            hours = [row.hour for row in hour_rows]
            if is_retry:
                seen_df = self._zone.read(self._table, df.schema, hours)
            else:
                seen_df = self._ledger.read({row.day for row in hour_rows}).filter(
                    col("hour").isin(hours)
                )
            new_df = (
                df.filter(self._hour.isin(hours))
                .distinct()
                .join(seen_df.select(self._key), self._key, "left_anti")
            )
            self._zone.land_by_hour(
                new_df, self._table, self._timestamp, df.columns, as_snapshots=False
            )
        self._ledger.add_new(self._keys(df), [self._key])

    def _keys(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._key, self._hour.alias("hour"))
