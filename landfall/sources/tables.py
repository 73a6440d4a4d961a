"""Read plain Parquet tables and publish job output to versioned Parquet tables."""

import json
import logging
from collections.abc import Collection, Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.sources import files
from landfall.workspace import create_empty_df

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "partition"


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


class _Commit(NamedTuple):
    """One table version. `folders` maps each data folder to its partition name, or to None if unpartitioned."""

    version: int
    schema: dict | None
    folders: Mapping[str, str | None]
    note: Mapping


class VersionedTable:
    """A Parquet table with atomic commits.

    Every write goes to a new folder under `data/` and becomes visible once a numbered commit file under `commits/`
    references it. Readers always see a complete version, and an interrupted write leaves the previous version current.
    Each commit also stores the writer's metadata in `note`, so a job can checkpoint its progress atomically with its
    data. Only one writer is supported at a time: a conflicting commit raises `FileExistsError`.

    A write may be partitioned by `partition`, a non-null expression whose string value is the partition name.
    Partitions are read and replaced independently. Writes do not shuffle, so each task produces one file per partition
    it has rows for. If `schema` is given, the table reads as empty until its first commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self._last_seen = _Commit(0, schema and schema.jsonValue(), {}, {})

    @property
    def exists(self) -> bool:
        """Whether anything has been committed."""
        return self._head().version > 0

    @property
    def note(self) -> Mapping:
        """The metadata that writers have committed with the data."""
        return self._head().note

    @property
    def folder_count(self) -> int:
        """The number of data folders in the current version."""
        return len(self._head().folders)

    @property
    def partitions(self) -> set[str]:
        """The partition names in the current version."""
        return {name for name in self._head().folders.values() if name is not None}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to `partitions`. Later commits do not change the result."""
        head = self._head()
        if head.schema is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        schema = StructType.fromJson(head.schema)
        selected_folders = [
            folder
            for folder, name in head.folders.items()
            if partitions is None or name in partitions
        ]
        if not selected_folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(files.join(self.path, "data", folder) for folder in selected_folders)
        )

    def replace(
        self,
        rows: DataFrame,
        partition: Column | None = None,
        note: Mapping | None = None,
    ) -> None:
        """Overwrite the table with `rows`."""
        base = self._head()
        self._publish(base, rows.schema, self._write(rows, partition), note)

    def replace_remarked(self, rows: DataFrame, annotation_column: str) -> DataFrame:
        """Overwrite the table with `rows`, omitting `annotation_column` from the committed schema.

        Return the stored rows, including that column.
        """
        base = self._head()
        (write_name,) = self._write(rows, None)
        self._publish(
            base, rows.drop(annotation_column).schema, {write_name: None}, None
        )
        return self.spark.read.schema(rows.schema).parquet(
            files.join(self.path, "data", write_name)
        )

    def append(self, rows: DataFrame, note: Mapping | None = None) -> None:
        """Append `rows` to the table."""
        base = self._head()
        self._publish(
            base, rows.schema, {**base.folders, **self._write(rows, None)}, note
        )

    def replace_partitions(
        self, rows: DataFrame, partition: Column, emptied: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in `rows`, and drop any partitions in `emptied` that receive no rows."""
        base = self._head()
        new_folders = self._write(rows, partition)
        replaced_partitions = {*new_folders.values(), *emptied}
        unchanged_folders = {
            folder: name
            for folder, name in base.folders.items()
            if name not in replaced_partitions
        }
        self._publish(base, rows.schema, {**unchanged_folders, **new_folders}, None)

    def sweep(self) -> list[str]:
        """Delete the folders written by this process that the table no longer references.

        Unreferenced folders from other runs are never deleted here. They are logged and returned for manual
        cleanup.
        """
        orphaned_folders = []
        for folder in self._unused_folders():
            if files.is_owned_path(folder):
                files.discard(self.spark, folder)
            else:
                log.warning(
                    "no longer part of its table and ready for deletion: %s", folder
                )
                orphaned_folders.append(folder)
        return orphaned_folders

    def _unused_folders(self) -> list[str]:
        data_dir = files.join(self.path, "data")
        referenced_folders = self._head().folders
        partitioned_writes = {
            name.partition("/")[0] for name in referenced_folders if "/" in name
        }
        existing_folders = []
        for write_name in files.visible_names(self.spark, data_dir):
            if write_name in partitioned_writes:
                existing_folders += [
                    f"{write_name}/{name}"
                    for name in files.visible_names(
                        self.spark, files.join(data_dir, write_name)
                    )
                ]
            else:
                existing_folders.append(write_name)
        return [
            files.join(data_dir, name)
            for name in existing_folders
            if name not in referenced_folders
        ]

    def _write(
        self, rows: DataFrame, partition: Column | None
    ) -> dict[str, str | None]:
        folder = files.allocate_unique_folder(files.join(self.path, "data"), "write")
        write_name = folder.rpartition("/")[2]
        if partition is None:
            rows.write.parquet(folder)
            return {write_name: None}
        rows.withColumn(_PARTITION_COLUMN, partition).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(folder)
        return {
            f"{write_name}/{name}": unquote(name.partition("=")[2])
            for name in files.visible_names(self.spark, folder)
        }

    def _publish(
        self, base: _Commit, schema: StructType, folders: Mapping, note: Mapping | None
    ) -> None:
        commit = _Commit(
            base.version + 1, schema.jsonValue(), folders, {**base.note, **(note or {})}
        )
        files.create_text(
            self.spark, self._commit_path(commit.version), json.dumps(commit._asdict())
        )
        self._last_seen = commit

    def _head(self) -> _Commit:
        """Find the latest commit by exponential search, since streaming jobs produce very long commit logs."""
        latest, step = self._last_seen.version, 1
        while step:
            if files.exists(self.spark, self._commit_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest > self._last_seen.version:
            self._last_seen = _Commit(
                **json.loads(files.read_text(self.spark, self._commit_path(latest)))
            )
        return self._last_seen

    def _commit_path(self, version: int) -> str:
        return files.join(self.path, "commits", f"{version:010d}.json")
