"""Questions about a table's past, answered from its full snapshots.

Full snapshots repeat almost every row of their predecessor. `History.presence` therefore folds them, in the only
shuffle that sees all rows, into one row per distinct content with a bitmap of the snapshots that hold it. Versions,
changes, memberships and value counts are derived from those far fewer rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    shiftleft,
    stack,
    struct,
    when,
)

from landfall.functions.clock import hour_bucket, instant, utc_time
from landfall.functions.text import labels_where
from landfall.operators.calendar import Calendar
from landfall.operators.groups import latest_per_key, with_lookup
from landfall.workspace import control_frame, materialize

BLOCK = 32


@dataclass(frozen=True)
class History:
    """Full copies of one table. A snapshot is all rows with one `landed_at`; within it, rows of one key are copies."""

    rows: DataFrame
    key: str
    known_calendar: Calendar | None = None

    @property
    def attributes(self) -> list[str]:
        """The table's columns other than its key."""
        return [
            name for name in self.rows.columns if name not in (self.key, "landed_at")
        ]

    @property
    def columns(self) -> list[str]:
        """The key and the attributes."""
        return [self.key, *self.attributes]

    @cached_property
    def calendar(self) -> Calendar:
        """The numbered snapshots."""
        return self.known_calendar or Calendar.of(self.rows)

    @property
    def bits(self) -> range:
        """The bit positions that `presence` can set."""
        return range(max(1, min(BLOCK, self.calendar.size)))

    def restricted_to(self, times: DataFrame) -> "History":
        """The history of the existing snapshots with these `landed_at` values. A scan can prune by their time span."""
        calendar = Calendar.of(times)
        span = col("landed_at").between(
            instant(calendar.earliest), instant(calendar.latest)
        )
        return History(
            calendar.numbered(self.rows.filter(span)).drop("snapshot_no"),
            self.key,
            calendar,
        )

    def presence(self, attributes: Sequence[str]) -> DataFrame:
        """Each distinct key and `attributes` per block; bit `i` of `seen` stands for snapshot `block_start + i`."""
        bit = (col("snapshot_no") % BLOCK).cast("int")
        return (
            self.calendar.numbered(self.rows)
            .groupBy(
                self.key, *attributes, (col("snapshot_no") - bit).alias("block_start")
            )
            .agg(
                bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit)).alias(
                    "seen"
                )
            )
        )

    def runs(self, attributes: Sequence[str]) -> DataFrame:
        """Each longest run of consecutive snapshots, `first_no` to `last_no`, in which a key keeps its `attributes`."""
        seen, bit = col("seen"), col("bit")
        # A run opens at a set bit whose lower neighbour is clear. Adding 1 there flips the run and one bit more.
        opens_run = bit_get(seen.bitwiseAND(bitwise_not(shiftleft(seen, 1))), bit) == 1
        rest = call_function("shiftright", seen, bit)
        run_length = bit_count(rest.bitwiseXOR(rest + 1)) - 1
        first_no = col("block_start") + bit
        pieces = (
            self.presence(attributes)
            .withColumn("bit", explode(sequence(lit(0), lit(self.bits[-1]))))
            .filter(opens_run)
            .select(
                self.key,
                *attributes,
                first_no.alias("first_no"),
                (first_no + run_length - 1).alias("last_no"),
            )
        )
        return (
            pieces
            if self.calendar.size <= BLOCK
            else _join_across_blocks(pieces, self.key, attributes)
        )


def versions(history: History) -> DataFrame:
    """One row per run of unchanged attributes, with `version_no`, `valid_from`, `valid_to` and `is_current`."""
    in_time_order = Window.partitionBy(history.key).orderBy("first_no")
    runs = history.runs(history.attributes).withColumn(
        "version_no", row_number().over(in_time_order)
    )
    runs = history.calendar.with_time(runs, col("first_no"), "valid_from")
    runs = history.calendar.with_time(runs, col("last_no") + 1, "valid_to")
    is_current = col("valid_to").isNull().alias("is_current")
    return runs.select(
        *history.columns, "version_no", "valid_from", "valid_to", is_current
    )


def change_feed(history: History) -> DataFrame:
    """The inserts, updates and deletes that lead from each snapshot to the next, with an update's `changed_columns`.

    A run opens with an update if it directly follows another of its key, else with an insert. It closes with a
    delete unless another follows directly or the history ends.
    """
    in_time_order = Window.partitionBy(history.key).orderBy("first_no")
    after_run = col("last_no") + 1
    differs = {
        name: ~col(name).eqNullSafe(lag(name).over(in_time_order))
        for name in history.attributes
    }
    runs = history.runs(history.attributes).withColumns(
        {
            "follows": lag(after_run).over(in_time_order).eqNullSafe(col("first_no")),
            "is_followed": lead("first_no", 1, history.calendar.size).over(
                in_time_order
            )
            == after_run,
            "differing": labels_where(differs),
        }
    )
    follows = col("follows")
    differing = col("differing")
    opening = _change(
        col("first_no"),
        when(follows, "update").otherwise("insert"),
        when(follows, differing),
    )
    closing = _change(
        after_run, when(~col("is_followed"), "delete"), lit(None).cast("string")
    )
    changes = runs.select(*history.columns, inline(array(opening, closing))).filter(
        col("change_type").isNotNull()
    )
    dated = history.calendar.with_time(changes, col("snapshot_no"), "landed_at")
    return dated.select("landed_at", *history.columns, "change_type", "changed_columns")


def memberships(history: History, group: str) -> DataFrame:
    """`n_members`, `n_joined` and `n_left` per snapshot and non-null `group` that has members in it or just before."""
    runs = history.runs([group]).filter(col(group).isNotNull())
    moves = stack(
        lit(2), "first_no", lit(1), lit(0), col("last_no") + 1, lit(0), lit(1)
    )
    movements = (
        runs.select(group, moves.alias("moved_no", "joined", "left"))
        .filter(col("moved_no") < history.calendar.size)
        .groupBy(group, "moved_no")
        .agg(F.sum("joined").alias("joined"), F.sum("left").alias("left"))
    )
    in_time_order = Window.partitionBy(group).orderBy("moved_no")
    levels = movements.withColumns(
        {
            "n_members": F.sum(col("joined") - col("left")).over(in_time_order),
            "steady_until": lead("moved_no", 1, history.calendar.size).over(
                in_time_order
            )
            - 1,
        }
    )
    last_listed = when(col("n_members") > 0, col("steady_until")).otherwise(
        col("moved_no")
    )
    filled = levels.withColumn(
        "snapshot_no", explode(sequence("moved_no", last_listed))
    )
    moved = col("snapshot_no") == col("moved_no")
    return history.calendar.with_time(filled, col("snapshot_no"), "landed_at").select(
        "landed_at",
        group,
        "n_members",
        when(moved, col("joined")).otherwise(0).alias("n_joined"),
        when(moved, col("left")).otherwise(0).alias("n_left"),
    )


def as_of(history: History, moments: Sequence[datetime]) -> DataFrame:
    """For each moment, `as_of`, the whole snapshot that was the latest then. No other snapshot is shuffled."""
    moments = sorted(set(map(utc_time, moments)))
    landed_at = col("landed_at")
    chosen = history.rows.agg(
        *(F.max(when(landed_at <= instant(m), landed_at)) for m in moments)
    ).first()
    ddl = "as_of timestamp_ntz, landed_at timestamp_ntz"
    asked = control_frame(history.rows.sparkSession, zip(moments, chosen), ddl)
    snapshots = history.rows.filter(
        landed_at.isin([instant(time) for time in chosen if time])
    ).distinct()
    return snapshots.join(broadcast(asked), "landed_at").select(
        "as_of", "landed_at", *history.columns
    )


def latest_snapshot(history: History) -> DataFrame:
    """The rows of the newest snapshot, each once."""
    return as_of(history, [datetime.max]).select(history.columns)


def look_up(
    history: History, rows: DataFrame, at: str, attributes: Sequence[str]
) -> DataFrame:
    """Give each row its key's `attributes`, as `known_<name>`, from the snapshot that was the latest at its time `at`.

    Also adds that snapshot's `landed_at` and a `status` of `found`, `absent` or `no_snapshot`. Each distinct key and
    snapshot is looked up once, so a placeholder key is no hot spot.
    """
    known = {name: f"known_{name}" for name in attributes}
    records = history.presence(attributes).withColumnsRenamed(
        {**known, history.key: "known_key"}
    )
    bit = (col("snapshot_no") % BLOCK).cast("int")
    in_that_snapshot = (col("block_start") == col("snapshot_no") - bit) & (
        bit_get("seen", bit) == 1
    )
    dated = history.calendar.in_force(rows, col(at))
    question = [history.key, "snapshot_no"]
    asked = dated.select(question).distinct()
    answers = asked.join(
        records, (col(history.key) == col("known_key")) & in_that_snapshot
    )
    answers = materialize(answers.select(*question, "seen", *known.values()), "answers")
    matched = with_lookup(dated, answers, question, struct(*rows.columns))
    is_found = col("seen").isNotNull()
    status = (
        when(col("landed_at").isNull(), "no_snapshot")
        .when(is_found, "found")
        .otherwise("absent")
    )
    return matched.select(
        *rows.columns, "landed_at", status.alias("status"), *known.values()
    )


def last_copy_per_hour(history: History) -> DataFrame:
    """Each `snapshot_hour`'s last snapshot, with `n_copies`: how many rows its key had in the whole hour.

    Superseded snapshots are only counted by key, and only the hours that have one take part in the join with them.
    """
    calendar = history.calendar.frame.select(
        "landed_at", hour_bucket(col("landed_at")).alias("snapshot_hour")
    )
    hour = Window.partitionBy("snapshot_hour")
    is_first, is_last = (
        col("landed_at") == extreme("landed_at").over(hour)
        for extreme in (F.min, F.max)
    )
    roles = calendar.withColumn(
        "role", when(~is_last, "superseded").when(is_first, "only").otherwise("rerun")
    )

    def copies(role: str, columns: Sequence[str]) -> DataFrame:
        snapshots = history.calendar.as_lookup(roles.filter(col("role") == role))
        return (
            history.rows.join(snapshots, "landed_at")
            .groupBy("snapshot_hour", *columns)
            .count()
        )

    earlier = copies("superseded", [history.key]).withColumnRenamed("count", "earlier")
    reruns = copies("rerun", history.columns).join(
        earlier, ["snapshot_hour", history.key], "left"
    )
    reruns = reruns.withColumn(
        "count", col("count") + coalesce("earlier", lit(0))
    ).drop("earlier")
    return (
        copies("only", history.columns)
        .unionByName(reruns)
        .withColumnRenamed("count", "n_copies")
    )


def rebuild(changes: DataFrame, key: str, moment: datetime) -> DataFrame:
    """The table at `moment` from its `change_feed` alone, with the time at which each row last changed."""
    so_far = changes.filter(col("landed_at") <= instant(moment)).drop("changed_columns")
    surviving = latest_per_key(so_far, [key], ["landed_at"]).filter(
        col("change_type") != "delete"
    )
    return surviving.withColumn("changed_at", col("landed_at")).drop(
        "landed_at", "change_type"
    )


def differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key of two keyed tables, with its new values, or its old ones if it is gone.

    `change_type` is `insert`, `update`, `delete`, or null if nothing changed.
    """
    attributes = struct(*(name for name in new.columns if name != key))
    paired = old.select(key, attributes.alias("old")).join(
        new.select(key, attributes.alias("new")), key, "full"
    )
    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(before != after, "update")
    )
    current = paired.select(
        key, coalesce(after, before).alias("current"), change_type.alias("change_type")
    )
    return current.select(key, "current.*", "change_type")


def _change(
    snapshot_no: Column, change_type: Column, changed_columns: Column
) -> Column:
    return struct(
        snapshot_no.alias("snapshot_no"),
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
    )


def _join_across_blocks(
    pieces: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Rejoin the runs that block boundaries cut apart."""
    in_time_order = Window.partitionBy(key).orderBy("first_no")
    this_piece = struct(*attributes, col("first_no").alias("edge"))
    continuation = lag(struct(*attributes, (col("last_no") + 1).alias("edge"))).over(
        in_time_order
    )
    marked = pieces.withColumn(
        "opened_no", when(~this_piece.eqNullSafe(continuation), col("first_no"))
    )
    return (
        marked.withColumn("opened_no", F.max("opened_no").over(in_time_order))
        .groupBy(key, *attributes, col("opened_no").alias("first_no"))
        .agg(F.max("last_no").alias("last_no"))
    )
