"""Jobs that maintain a stored history of full snapshots: validation, mirroring and erasure."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from landfall.functions.clock import timestamp_ntz_literal
from landfall.operators.constraints import flag_violations, is_invalid
from landfall.operators.history import History
from landfall.sources import files
from landfall.sources.tables import VersionedTable
from landfall.spec import TableSpec
from landfall.workspace import (
    create_control_df,
    iter_row_batches,
    materialize,
    create_empty_df,
)


def snapshot_partition() -> Column:
    """Return the partition column of the tables that these jobs read and write."""
    return col("landed_at")


def publish_valid_snapshots(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    published: VersionedTable,
    quarantine: VersionedTable,
) -> DataFrame:
    """Publish each snapshot in `df` that passes all constraints, and quarantine the violating rows of the rest.

    Returns the violation counts per `landed_at` and whether the snapshot was `published`. Reprocessing a snapshot
    overwrites its partition in both tables and leaves other snapshots unchanged.
    """
    spark = df.sparkSession
    row_key = ["landed_at", spec.key]
    key_copies = count(lit(1)).alias("key_copies")
    is_duplicate = col("key_copies") > 1
    # Collapse unique keys into one row per snapshot, so a single pass yields both row counts and duplicate keys.
    key_counts = (
        df.groupBy(row_key)
        .agg(key_copies)
        .withColumn(spec.key, when(is_duplicate, col(spec.key)))
    )
    key_stats = materialize(
        key_counts.groupBy(key_counts.columns).count(), "key-copies"
    )
    row_counts = key_stats.groupBy("landed_at").agg(
        F.sum(col("key_copies") * col("count")).alias("n_rows")
    )

    def validate_and_publish(snapshots: Sequence[Row]) -> DataFrame:
        partitions = {row.name for row in snapshots}
        times = [row.landed_at for row in snapshots]
        in_range = col("landed_at").between(
            timestamp_ntz_literal(min(times, default=None)),
            timestamp_ntz_literal(max(times, default=None)),
        )
        duplicate_keys = key_stats.filter(in_range & is_duplicate).drop("count")
        flagged = flag_violations(df.filter(in_range), spec, parents).join(
            duplicate_keys, row_key, "left"
        )
        quarantine.replace_partitions(
            flagged.filter(is_invalid() | is_duplicate),
            snapshot_partition(),
            partitions,
        )

        batch_df = create_control_df(
            spark, snapshots, "landed_at timestamp_ntz, n_rows bigint, name string"
        ).drop("name")
        counts = batch_df.join(
            _violations_per_snapshot(quarantine.read(partitions), spec.key),
            "landed_at",
            "left",
        )
        results = materialize(
            counts.withColumn("published", col("n_null").isNull()).fillna(0), "verdicts"
        )
        valid_df = df.filter(in_range).join(
            broadcast(results.filter("published")), "landed_at", "left_semi"
        )
        published.replace_partitions(
            valid_df.select(df.columns), snapshot_partition(), partitions
        )
        return results

    ordered_snapshots = row_counts.withColumn("name", _snapshot_name()).orderBy(
        "landed_at"
    )
    return reduce(
        DataFrame.union, map(validate_and_publish, iter_row_batches(ordered_snapshots))
    )


def merge_into_mirror(mirror: VersionedTable, history: History) -> None:
    """Merge new snapshots into `mirror`, which has one row per key. Snapshots may arrive in any order.

    Each row holds the key's latest attributes, `first_seen_at`, `last_seen_at`, `n_snapshots` and `is_deleted` (true if
    the key is missing from the latest snapshot). The commit also references a stored list of all merged snapshots.
    """
    spark = mirror.spark
    times = history.rows.select("landed_at")
    manifest = mirror.note.get("merged")
    processed = (
        spark.read.parquet(files.join(mirror.path, manifest))
        if manifest
        else create_empty_df(spark, times.schema)
    )
    pending = history.restricted_to(
        times.distinct().join(processed, "landed_at", "left_anti")
    )
    if mirror.exists and not pending.calendar.size:
        return
    merged = processed.union(pending.calendar.frame.select("landed_at"))
    manifest = f"merged/{uuid4().hex}"
    merged.write.parquet(files.join(mirror.path, manifest))

    runs = pending.runs(pending.attributes).withColumn(
        "n_snapshots", col("last_no") - col("first_no") + 1
    )
    runs = pending.calendar.with_time(runs, col("first_no"), "first_seen_at")
    versions = pending.calendar.with_time(runs, col("last_no"), "last_seen_at").drop(
        "first_no", "last_no"
    )
    if mirror.exists:
        versions = versions.unionByName(mirror.read().drop("is_deleted"))
    per_key = versions.groupBy(pending.key).agg(
        max_by(struct(*pending.attributes), "last_seen_at").alias("latest"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("n_snapshots").alias("n_snapshots"),
    )
    is_deleted = (col("last_seen_at") < merged.agg(F.max("landed_at")).scalar()).alias(
        "is_deleted"
    )
    mirror_df = per_key.select(
        pending.key,
        "latest.*",
        "first_seen_at",
        "last_seen_at",
        "n_snapshots",
        is_deleted,
    )
    mirror.replace(mirror_df, note={"merged": manifest})


@dataclass(frozen=True)
class ErasureResult:
    """The result of an erasure. `counts` holds `n_erased` (rows) and `n_keys_erased` per affected `landed_at`.

    `awaiting_deletion` lists superseded folders written by another run. The erasure is physically complete once the
    table's administrator has deleted them.
    """

    counts: DataFrame
    awaiting_deletion: list[str]


def erase_departed(
    table: VersionedTable, current_df: DataFrame, key: str
) -> ErasureResult:
    """Delete the keys missing from `current_df` from a table partitioned by `snapshot_partition`.

    Missing keys are found by reading only the key columns, and only the snapshots containing them are rewritten. Old
    files are removed only after the new ones are committed, so an interrupted run loses no data and a rerun completes it.
    """
    unmatched_df = table.read().join(current_df.select(key), key, "left_anti")
    to_erase = materialize(unmatched_df.groupBy("landed_at", key).count(), "departed")
    for snapshots in filter(
        None, iter_row_batches(to_erase.select(_snapshot_name()).distinct())
    ):
        partitions = {name for (name,) in snapshots}
        existing_df = table.read(partitions)
        retained_df = existing_df.join(
            materialize(to_erase.select(key).distinct(), "departed-keys"),
            key,
            "left_anti",
        )
        table.replace_partitions(
            retained_df.select(existing_df.columns),
            snapshot_partition(),
            emptied=partitions,
        )
    counts = to_erase.groupBy("landed_at").agg(
        F.sum("count").alias("n_erased"), count(key).alias("n_keys_erased")
    )
    return ErasureResult(counts, table.sweep())


def _violations_per_snapshot(violations_df: DataFrame, key: str) -> DataFrame:
    return violations_df.groupBy("landed_at").agg(
        count_if("has_null").alias("n_null"),
        count_if("is_too_long").alias("n_too_long"),
        count_if("is_orphan").alias("n_orphans"),
        count_distinct(when(col("key_copies").isNotNull(), col(key))).alias(
            "n_repeated_keys"
        ),
    )


def _snapshot_name() -> Column:
    return snapshot_partition().cast("string")
