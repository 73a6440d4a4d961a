"""Incremental extraction of append-only tables into the landing zone."""

import json
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from landfall.functions.clock import format_hour_folder, utc_time
from landfall.sources import files
from landfall.sources.dialects import LOSSLESS_DIALECT
from landfall.sources.extracts import Stretch
from landfall.sources.landing import WriteResult, LandingZone


class IncrementalExtract:
    """Lands each row exactly once, in the first run that sees it and whose watermark is past its `cursor` value.

    `cursor` is a TIMESTAMP_NTZ column. A row may commit after the run that covered its timestamp, so each run looks
    back by `overlap`, which should exceed the source's longest transaction. Rows that have already landed are excluded
    using a lossless comparison.

    A run stages its rows, writes a checkpoint with its watermark, and then publishes them. After an interruption, the
    next run either finishes publishing or rereads the same range, so no row is lost or duplicated.
    """

    def __init__(
        self,
        zone: LandingZone,
        table: str,
        cursor: str,
        overlap: timedelta = timedelta(hours=12),
    ):
        self._zone = replace(zone, dialect=LOSSLESS_DIALECT)
        self._table = table
        self._cursor = cursor
        self._overlap = overlap
        self._receipts = files.join(zone.root, "_increments", zone.table_key(table))

    def run(
        self, read_range: Callable[[Stretch], DataFrame], until: datetime
    ) -> WriteResult | None:
        """Land new rows earlier than `until` in its hour folder. Return None if the watermark has already reached it.

        `read_range` returns the table's rows in a cursor range, so a database read is partitioned over only those rows.
        """
        spark = self._zone.spark
        until = utc_time(until)
        since = None
        if checkpoints := files.visible_names(spark, self._receipts):
            last_checkpoint = json.loads(
                files.read_text(spark, files.join(self._receipts, checkpoints[-1]))
            )
            since = datetime.fromisoformat(last_checkpoint["until"])
            self._zone.publish(
                last_checkpoint["staging"], self._zone.hour_key(self._table, since)
            )
            if until <= since:
                return None
        cursor_range = Stretch(self._cursor, since and since - self._overlap, until)
        df = read_range(cursor_range)
        staged = self._zone.stage(
            df.exceptAll(self._landed(df, cursor_range)) if since else df
        )
        checkpoint = {"until": until.isoformat(), "staging": staged.folder}
        files.create_text(
            spark,
            files.join(self._receipts, f"{len(checkpoints):010d}.json"),
            json.dumps(checkpoint),
        )
        path_key = self._zone.hour_key(self._table, until)
        self._zone.publish(staged.folder, path_key)
        return WriteResult(path_key, staged.row_count, df.columns)

    def _landed(self, df: DataFrame, cursor_range: Stretch) -> DataFrame:
        """Return the rows in `cursor_range` that have already landed. Only runs within the overlap can contain any."""
        days = (
            cursor_range.since + timedelta(days=n)
            for n in range(self._overlap.days + 2)
        )
        landed_df = self._zone.read(
            self._table,
            df.schema,
            [format_hour_folder(day).rpartition("/")[0] for day in days],
        )
        return cursor_range.of(landed_df.select(df.columns))
