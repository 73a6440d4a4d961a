"""Landing zone maintenance jobs: compaction, retention and table restore."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit, struct, when

from landfall.functions.clock import (
    bucket_start,
    day_of_bucket,
    timestamp_ntz_literal,
    utc_time,
)
from landfall.operators.constraints import flag_violations
from landfall.operators.data_files import (
    FEED_KEYS,
    FILE_ORDER,
    filter_data_files,
    parse_object_keys,
    get_latest_snapshot_files,
    read_by_name,
)
from landfall.operators.groups import latest_per_key
from landfall.sources.objects import SITES_PREFIX
from landfall.sources.parts import snapshot_key
from landfall.sources.tables import VersionedTable
from landfall.spec import TableSpec
from landfall.workspace import create_control_df, iter_row_batches, materialize


class CompactedTable:
    """One source table's landed records, compacted into large typed files and partitioned by day.

    Each day's malformed records go to a quarantine partition in the same table. Each file is therefore parsed once, and
    a day's well-formed and malformed records are replaced in the same commit.
    """

    _QUARANTINE = "quarantine/"
    _ORIGIN = ("site", "snapshot_hour", "object_key")

    def __init__(
        self, spec: TableSpec, integer_columns: Collection[str], store: VersionedTable
    ):
        self.spec = spec
        self._integer_columns = integer_columns
        self._store = store

    def compact(
        self,
        objects: DataFrame,
        days: Collection[str] | None = None,
        prefix: str = SITES_PREFIX,
    ) -> None:
        """Rebuild the given `YYYY/MM/DD` days (default: all) from the data files in `objects`. Source files are kept."""
        day = day_of_bucket(col("snapshot_hour"))
        files_df = filter_data_files(objects, self.spec.name, prefix=prefix)
        if days is not None:
            files_df = files_df.filter(day.isin(*days))
        for batch in iter_row_batches(files_df.select(day).distinct()):
            batch_days = [name for (name,) in batch]
            self._replace_days(files_df.filter(day.isin(batch_days)), batch_days)

    def rows(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the well-formed records for `days` (default: all), with `site`, `snapshot_hour` and `object_key`."""
        days = self._store.partitions - self._quarantines() if days is None else days
        return self._store.read(days).select(*self.spec.columns, *self._ORIGIN)

    def quarantined(self) -> DataFrame:
        """Return the raw malformed records with their source file, `record_no` and `reason`."""
        return self._store.read(self._quarantines()).select(*self._ORIGIN, "fault.*")

    def _replace_days(self, files_df: DataFrame, days: Collection[str]) -> None:
        day = day_of_bucket(col("snapshot_hour"))
        is_malformed = col("fault").isNotNull()
        records = read_by_name(
            files_df, self.spec.columns, self._integer_columns
        ).select(
            *self.spec.columns,
            *self._ORIGIN,
            when(
                is_malformed,
                struct("record_no", col("fault").alias("reason"), "record_text"),
            ).alias("fault"),
            when(is_malformed, concat(lit(self._QUARANTINE), day))
            .otherwise(day)
            .alias("section"),
        )
        # Rebalancing coalesces each day into a few files while still splitting a large day across many tasks.
        partitions = [*days, *(self._QUARANTINE + name for name in days)]
        self._store.replace_partitions(
            records.hint("rebalance", "section"), col("section"), partitions
        )

    def _quarantines(self) -> set[str]:
        return {
            name for name in self._store.partitions if name.startswith(self._QUARANTINE)
        }


def retention_decisions(
    objects: DataFrame, cutoff: datetime, prefix: str = SITES_PREFIX
) -> DataFrame:
    """Return each object's `action` (`keep` or `delete`) and `reason`, without reading object bodies.

    Data files at or after the cutoff are `recent`. Before it, each feed keeps all parts of each day's latest snapshot
    as `daily`, and the rest are `expired`. Other objects are deleted only if they are a `leftover` of a write that
    failed before the cutoff. Parts of a partially published snapshot are kept, since a restarted run completes it.
    """
    parsed_df = parse_object_keys(objects, prefix).withColumn(
        "snapshot_key", snapshot_key()
    )
    key = col("snapshot_key")
    files_df = parsed_df.filter("is_data_file").withColumns(
        {"day": day_of_bucket(col("snapshot_hour")), "object_key": key}
    )
    latest_df = latest_per_key(
        files_df.select(*FEED_KEYS, "day", *FILE_ORDER, key),
        [*FEED_KEYS, "day"],
        FILE_ORDER,
    )
    daily_snapshots = latest_df.select(key, lit(True).alias("is_daily"))
    is_leftover = col("object_key").contains("/_temporary/") & (
        col("last_modified") < timestamp_ntz_literal(cutoff)
    )
    reason = (
        when(~col("is_data_file"), when(is_leftover, "leftover").otherwise("other"))
        .when(
            bucket_start(col("snapshot_hour")) >= timestamp_ntz_literal(cutoff),
            "recent",
        )
        .when(col("is_daily"), "daily")
        .otherwise("expired")
    )
    classified_df = parsed_df.join(daily_snapshots, "snapshot_key", "left").withColumn(
        "reason", reason
    )
    action = when(col("reason").isin("expired", "leftover"), "delete").otherwise("keep")
    return classified_df.select("object_key", action.alias("action"), "reason")


def apply_retention(
    objects: DataFrame,
    cutoff: datetime,
    decisions: VersionedTable,
    working_copy: VersionedTable,
    prefix: str = SITES_PREFIX,
) -> None:
    """Record the retention decisions for `objects`, then apply them to `working_copy`, a copy of the zone.

    The copy is partitioned by last-modified date. Only days missing a retained object are copied, and only days with
    deletions are rewritten. The keys to delete are broadcast in bounded batches, so object bodies are never shuffled.
    `objects` is never modified. After an interruption, a rerun with the same cutoff applies the recorded decisions.
    """
    note = {"cutoff": utc_time(cutoff).isoformat()}
    day = col("last_modified").cast("date").cast("string")
    if decisions.note != note:
        decisions.replace(retention_decisions(objects, cutoff, prefix), note=note)
    to_keep, to_delete = (
        decisions.read().filter(col("action") == action)
        for action in ("keep", "delete")
    )

    missing_df = objects.select("object_key", "last_modified").join(
        to_keep, "object_key", "left_semi"
    )
    if working_copy.exists:
        missing_df = missing_df.join(
            working_copy.read(), missing_df.columns, "left_anti"
        )
    for batch in iter_row_batches(missing_df.select(day).distinct()):
        working_copy.replace_partitions(
            objects.filter(day.isin([name for (name,) in batch])), day
        )

    pending_deletes = (
        working_copy.read()
        .select(day.alias("day"), "object_key")
        .join(to_delete, "object_key", "left_semi")
    )
    for batch in filter(None, iter_row_batches(pending_deletes.orderBy("day"))):
        days = {row.day for row in batch}
        keys = broadcast(
            create_control_df(
                working_copy.spark,
                ([row.object_key] for row in batch),
                "object_key string",
            )
        )
        working_copy.replace_partitions(
            working_copy.read(days).join(keys, "object_key", "left_anti"), day, days
        )
    working_copy.sweep()


def restore_table(
    objects: DataFrame,
    spec: TableSpec,
    integer_columns: Collection[str],
    parents: Mapping[str, DataFrame],
    target: VersionedTable,
    quarantine: VersionedTable,
    prefix: str = SITES_PREFIX,
) -> None:
    """Overwrite `target` with the valid rows of each site's latest snapshot, including their site and hour.

    Rows are deduplicated by key, keeping the last valid record of the latest snapshot. Malformed and invalid records
    overwrite `quarantine`. If any step fails or no snapshot exists, an existing target table is left unchanged.
    """
    latest_files = get_latest_snapshot_files(
        filter_data_files(objects, spec.name, prefix=prefix)
    )
    if target.exists and latest_files.isEmpty():
        raise FileNotFoundError(
            f"no complete snapshot of {spec.name} lies under {prefix}"
        )
    records = read_by_name(latest_files, spec.columns, integer_columns)
    reasons = coalesce("fault", "reasons")
    rejected_text = when(reasons.isNotNull(), col("record_text"))
    flagged = flag_violations(records, spec, parents).withColumns(
        {"reasons": reasons, "record_text": rejected_text}
    )
    quarantine_columns = ["object_key", "record_no", "reasons", "record_text"]
    checked_df = materialize(
        flagged.select(
            *spec.columns, "site", "snapshot_hour", "last_modified", *quarantine_columns
        ),
        "restore",
    )
    latest_df = latest_per_key(
        checked_df.filter(col("reasons").isNull()),
        [spec.key],
        [*FILE_ORDER, "record_no"],
    )
    quarantine.replace(
        checked_df.filter(col("reasons").isNotNull()).select(quarantine_columns)
    )
    target.replace(latest_df.select(*spec.columns, "site", "snapshot_hour"))
