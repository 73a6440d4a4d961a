"""Alerts for hourly snapshots that miss their arrival deadline."""

from collections.abc import Collection, Iterable, Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, least, timestamp_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from landfall.functions.clock import (
    EPOCH,
    HOUR_MICROS,
    as_utc,
    bucket_start,
    epoch_hours,
    epoch_micros,
    from_epoch,
    hour_bucket,
    timestamp_ntz_literal,
    utc_time,
)
from landfall.operators.data_files import FEED_KEYS, filter_data_files
from landfall.sources import files
from landfall.sources.objects import SITES_PREFIX
from landfall.sources.parts import part_no
from landfall.streaming.sinks import read_file_sink, start, state_partitions

_FAR_FUTURE_EVENT_TIME = datetime(2200, 1, 1)
_ARRIVAL_SCHEMA = "site string, table_name string, hour_no bigint, arrived bigint"
_EVENT_SCHEMA = (
    "site string, table_name string, hour_no bigint, event string, at bigint"
)
_STATE_SCHEMA = "next_hour bigint, open_bounds array<bigint>, early_hours array<bigint>, early_arrivals array<bigint>"


class OverdueAlertStream:
    """Raises an alert when a feed's hourly file is missing `grace` after the hour ends, and clears it on arrival.

    A feed is one site's snapshots of one of `tables`. Monitoring starts at the hour of its first file or the hour of
    `since`, whichever is later. A per-feed state timeout raises the alert even if the feed receives no more files.

    With `wall_clock`, deadlines use processing time, which also detects an outage of all sites. Otherwise they use
    event time (the latest arrival of a monitored snapshot), which makes replays deterministic. A file advances the
    watermark at most to the end of the hour after its snapshot hour. Files modified after `present` (default: the
    current time) do not advance it.
    """

    def __init__(
        self,
        objects_df: DataFrame,
        tables: Collection[str],
        base_dir: str,
        since: datetime,
        grace: timedelta = timedelta(minutes=15),
        wall_clock: bool = False,
        present: datetime | None = None,
        prefix: str = SITES_PREFIX,
    ):
        self._folder = base_dir
        self._wall_clock = wall_clock
        timeout = (
            GroupStateTimeout.ProcessingTimeTimeout
            if wall_clock
            else GroupStateTimeout.EventTimeTimeout
        )
        first_hour = (utc_time(since) - EPOCH) // timedelta(hours=1)
        tracker = _DeadlineTracker(
            first_hour, grace // timedelta(microseconds=1), wall_clock
        )
        snapshots_df = filter_data_files(objects_df, *tables, prefix=prefix).where(
            part_no() == 1
        )
        by_feed = _build_watermarked_arrivals(snapshots_df, present).groupBy(*FEED_KEYS)
        events_df = by_feed.applyInPandasWithState(
            tracker.watch, _EVENT_SCHEMA, _STATE_SCHEMA, "append", timeout
        )
        self._events = events_df.select(
            *FEED_KEYS,
            hour_bucket(from_epoch("HOUR", col("hour_no"))).alias("snapshot_hour"),
            "event",
            from_epoch("MICROSECOND", col("at")).alias("at"),
        )

    def start(
        self, every: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query. The first run fixes the state `partitions` count (default: shuffle partitions)."""
        if self._wall_clock and not every:
            raise ValueError(
                "watching the wall clock never ends, so it needs an interval"
            )
        writer = self._events.writeStream.format("parquet").option(
            "path", files.join(self._folder, "events")
        )
        with (
            state_partitions(self._events.sparkSession, partitions)
            if partitions
            else nullcontext()
        ):
            return start(writer, self._folder, every)

    def events(self) -> DataFrame:
        """Return the event log. `at` is the missed deadline for `raised` events and the arrival time for `cleared`."""
        return read_file_sink(self._events, files.join(self._folder, "events"))

    def alerts(self) -> DataFrame:
        """Return one row per feed and overdue hour, with `due_at`, `cleared_at` and `is_open`."""
        due_at, cleared_at = (
            F.max(when(col("event") == event, col("at")))
            for event in ("raised", "cleared")
        )
        grouped = self.events().groupBy(*FEED_KEYS, "snapshot_hour")
        return grouped.agg(
            due_at.alias("due_at"),
            cleared_at.alias("cleared_at"),
            cleared_at.isNull().alias("is_open"),
        )


def _build_watermarked_arrivals(
    snapshots_df: DataFrame, present: datetime | None
) -> DataFrame:
    """Build a stream of file arrivals whose watermark tracks `last_modified` without dropping late files.

    A separate branch advances the watermark and emits no rows. Arrivals get a far-future event time to stay ahead.
    """
    arrival_micros = epoch_micros(col("last_modified"))
    far_future = timestamp_micros(
        epoch_micros(timestamp_ntz_literal(_FAR_FUTURE_EVENT_TIME))
    )
    epoch_hour = epoch_hours(bucket_start(col("snapshot_hour")))
    is_past = col("last_modified") <= (
        timestamp_ntz_literal(present) if present else as_utc(current_timestamp())
    )
    event_time = timestamp_micros(least(arrival_micros, (epoch_hour + 2) * HOUR_MICROS))
    watermark_df = (
        snapshots_df.where(is_past)
        .select(event_time.alias("clock"))
        .withWatermark("clock", "0 seconds")
    )
    arrivals_df = snapshots_df.select(
        *FEED_KEYS, epoch_hour.alias("hour_no"), arrival_micros.alias("arrived")
    )
    agg_df = arrivals_df.mapInArrow(
        _preaggregate_earliest_arrivals, _ARRIVAL_SCHEMA
    ).withColumn("clock", far_future)
    return watermark_df.where(col("clock") > far_future).unionByName(
        agg_df, allowMissingColumns=True
    )


def _preaggregate_earliest_arrivals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the earliest arrival per feed and hour, since Spark cannot combine map-side before a stateful operator."""
    for batch in batches:
        earliest = (
            pa.table(batch)
            .group_by([*FEED_KEYS, "hour_no"], use_threads=False)
            .aggregate([("arrived", "min")])
        )
        yield from earliest.rename_columns({"arrived_min": "arrived"}).to_batches()


class _HourIntervalSet:
    """A set of hours stored as the `bounds` of half-open intervals, so a long outage needs only two integers."""

    def __init__(self, bounds: Iterable[int]):
        self.bounds = set(bounds)

    def __contains__(self, epoch_hour: int) -> bool:
        return sum(bound <= epoch_hour for bound in self.bounds) % 2 == 1

    def toggle(self, epoch_hour: int) -> None:
        self.bounds ^= {epoch_hour, epoch_hour + 1}


@dataclass(frozen=True)
class _DeadlineTracker:
    """Tracks deadlines per feed. The group state holds the next hour due, the open alerts and early arrivals."""

    first_hour: int
    grace_micros: int
    wall_clock: bool

    def due(self, epoch_hour: int) -> int:
        return (epoch_hour + 1) * HOUR_MICROS + self.grace_micros

    def watch(
        self, feed_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        next_hour, open_bounds, early_hours, early_arrivals = state.getOption or (
            None,
            [],
            [],
            [],
        )
        first_arrival = dict(zip(early_hours, early_arrivals))
        for batch in () if state.hasTimedOut else batches:
            for hour, arrived_at in batch.groupby("hour_no")["arrived"].min().items():
                first_arrival[hour] = min(
                    arrived_at, first_arrival.get(hour, arrived_at)
                )
        if next_hour is None:
            next_hour = max(
                self.first_hour,
                min(first_arrival, key=lambda hour: (first_arrival[hour], hour)),
            )

        now_millis = (
            state.getCurrentProcessingTimeMs()
            if self.wall_clock
            else state.getCurrentWatermarkMs()
        )
        open_alerts = _HourIntervalSet(open_bounds)
        events = []
        while self.due(next_hour) < now_millis * 1000:
            if next_hour not in first_arrival or first_arrival[next_hour] > self.due(
                next_hour
            ):
                open_alerts.toggle(next_hour)
                events.append((*feed_key, next_hour, "raised", self.due(next_hour)))
            next_hour += 1
        for hour, arrived_at in first_arrival.items():
            if hour in open_alerts:
                open_alerts.toggle(hour)
                events.append((*feed_key, hour, "cleared", arrived_at))

        early_by_hour = {
            hour: arrived_at
            for hour, arrived_at in first_arrival.items()
            if hour >= next_hour
        }
        state.update(
            (
                next_hour,
                sorted(open_alerts.bounds),
                list(early_by_hour),
                list(early_by_hour.values()),
            )
        )
        next_due_millis = self.due(next_hour) // 1000
        if self.wall_clock:
            state.setTimeoutDuration(next_due_millis - now_millis + 1)
        else:
            state.setTimeoutTimestamp(next_due_millis)
        if events:
            yield pd.DataFrame(events, columns=[*FEED_KEYS, "hour_no", "event", "at"])
