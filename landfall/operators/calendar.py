"""A chronological index of the snapshots in a history."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lead,
    least,
    posexplode,
    sequence,
    sort_array,
    unix_date,
)

from landfall.functions.clock import timestamp_ntz_literal
from landfall.workspace import MAX_CONTROL_ROWS, materialize


@dataclass(frozen=True)
class Calendar:
    """`frame` has one row per snapshot: a zero-based chronological `snapshot_no`, `landed_at` and `next_landed_at`."""

    frame: DataFrame
    size: int
    earliest: datetime | None
    latest: datetime | None

    @classmethod
    def of(cls, df: DataFrame) -> "Calendar":
        """Index the distinct `landed_at` values in `df` by position within the day, offset by earlier days' counts."""
        times = col("times")
        day_window = Window.orderBy("day")
        by_day = df.groupBy(_day_no(col("landed_at")).alias("day"))
        days_df = by_day.agg(sort_array(collect_set("landed_at")).alias("times"))
        offsets_df = days_df.select(
            "day", F.size(times).alias("runs"), get(times, 0).alias("first")
        ).select(
            "day",
            (F.sum("runs").over(day_window) - col("runs")).alias("earlier"),
            lead("first").over(day_window).alias("next_day_first"),
        )
        exploded_df = days_df.join(offsets_df, "day").select(
            "*", posexplode(times).alias("place", "landed_at")
        )
        snapshot_no = (col("earlier") + col("place")).alias("snapshot_no")
        next_landed_at = coalesce(get(times, col("place") + 1), "next_day_first").alias(
            "next_landed_at"
        )
        calendar_df = materialize(
            exploded_df.select(snapshot_no, "landed_at", next_landed_at), "calendar"
        )
        return cls(
            calendar_df,
            *calendar_df.agg(
                count("landed_at"), F.min("landed_at"), F.max("landed_at")
            ).first()
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add `snapshot_no`, dropping rows whose snapshot is not in the calendar."""
        return df.join(
            self.as_lookup(self.frame.select("landed_at", "snapshot_no")), "landed_at"
        )

    def as_lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a narrow per-snapshot lookup table if the calendar is small enough."""
        return broadcast(lookup_df) if self.size <= MAX_CONTROL_ROWS else lookup_df

    def with_time(
        self, df: DataFrame, snapshot_no: Column, output_col: str
    ) -> DataFrame:
        """Add the landing time of snapshot `snapshot_no` as `output_col`, or null if there is no such snapshot."""
        times_df = self.frame.select(
            col("snapshot_no").alias("timed_no"), col("landed_at").alias(output_col)
        )
        return df.join(
            self.as_lookup(times_df), snapshot_no == col("timed_no"), "left"
        ).drop("timed_no")

    def in_force(self, df: DataFrame, as_of: Column) -> DataFrame:
        """Add the `snapshot_no` and `landed_at` of the latest snapshot at or before `as_of`, or nulls if there is none.

        Each snapshot's validity interval is exploded into days so that the as-of join runs as an equi-join.
        """
        start = col("landed_at")
        end = col("next_landed_at")
        days = sequence(_day_no(start), _day_no(coalesce(end, start)))
        intervals_df = self.frame.select(
            "snapshot_no", start, end, explode(days).alias("reign_day")
        )
        same_day = col("reign_day") == _day_no(
            least(as_of, timestamp_ntz_literal(self.latest))
        )
        in_interval = (start <= as_of) & (end.isNull() | (as_of < end))
        return df.join(
            self.as_lookup(intervals_df), same_day & in_interval, "left"
        ).drop("reign_day", "next_landed_at")


def _day_no(timestamp: Column) -> Column:
    return unix_date(timestamp.cast("date"))
