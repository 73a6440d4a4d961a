"""Copy objects to another root, byte for byte and in chunks, and compute their sizes and checksums."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    explode,
    lit,
    size,
    split,
    substr,
    transform,
)

from landfall.functions.clock import EPOCH
from landfall.sources import files
from landfall.sources.task_folder import TaskFolder, get_storage_settings
from landfall.workspace import collect_bounded


class ExportResult(NamedTuple):
    """The number of files written, and the paths skipped because they conflict with a folder in the target."""

    written: int
    clashes: list[str]


class _SourceObject(NamedTuple):
    key: str
    last_modified: datetime
    n_bytes: int
    chunks: Callable[[], Iterable[bytes]]


def export_objects(
    objects: DataFrame, prefix: str, target_root: str, verify: bool = False
) -> ExportResult:
    """Copy the objects whose key starts with `prefix` to `target_root`.

    Folder markers are skipped, as are keys with an empty, `.` or `..` segment, which could allow path traversal.
    Reruns and task retries are idempotent. A target file of the same size is skipped without being read if it is newer
    than its source. If it is not newer, or `verify` is set, it is skipped only if the checksums match.
    """
    prefix = prefix if not prefix or prefix.endswith("/") else f"{prefix}/"
    spark = objects.sparkSession
    target = TaskFolder.of(spark, target_root)
    read_objects = _make_object_reader(objects)
    relative_path = substr("object_key", lit(len(prefix) + 1))
    is_safe = ~arrays_overlap(split(relative_path, "/"), lit(["", ".", ".."]))
    selected_df = objects.filter(col("object_key").startswith(prefix) & is_safe)
    conflicts = (
        _find_folder_conflicts(selected_df.select(relative_path.alias("path")))
        if target.has_folders
        else []
    )
    staging_dir = files.allocate_unique_folder(target.uri, "_export")

    def is_up_to_date(source: _SourceObject, path: str) -> bool:
        target_info = target.system.get_file_info(target.path(path))
        if not target_info.is_file or target_info.size != source.n_bytes:
            return False
        is_newer = (
            EPOCH + timedelta(microseconds=target_info.mtime_ns // 1000)
            > source.last_modified
        )
        return (is_newer and not verify) or _sha256(target.chunks(path)) == _sha256(
            source.chunks()
        )

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_written = 0
        for source in read_objects(batches):
            if not is_up_to_date(source, path := source.key.removeprefix(prefix)):
                target.put(path, source.chunks(), staging_dir.rpartition("/")[2])
                num_written += 1
        yield pa.record_batch({"written": [num_written]})

    try:
        counts_df = selected_df.filter(~relative_path.isin(conflicts)).mapInArrow(
            copy_partition, "written bigint"
        )
        return ExportResult(counts_df.agg(F.sum("written")).first()[0] or 0, conflicts)
    finally:
        files.discard(spark, staging_dir)


def compute_digests(objects: DataFrame) -> DataFrame:
    """Return each object's `object_key`, `n_bytes`, and `sha256` as a lowercase hex digest."""
    read_objects = _make_object_reader(objects)

    def hash_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = [
                (source.key, source.n_bytes, _sha256(source.chunks()))
                for source in read_objects([batch])
            ]
            yield pa.record_batch(
                list(zip(*rows)), names=["object_key", "n_bytes", "sha256"]
            )

    return objects.mapInArrow(
        hash_objects, "object_key string, n_bytes bigint, sha256 string"
    )


def _make_object_reader(
    objects: DataFrame,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[_SourceObject]]:
    """Build a function that reads the objects in a task's batches, from the `body` column or from storage."""
    settings = get_storage_settings(objects.sparkSession)

    def read_objects(batches: Iterable[pa.RecordBatch]) -> Iterator[_SourceObject]:
        get_folder = cache(partial(TaskFolder, settings=settings))
        for row in (row for batch in batches for row in batch.to_pylist()):
            key = row["object_key"]
            last_modified = row["last_modified"]
            if "body" in row:
                content = (row["body"] or "").encode()
                yield _SourceObject(key, last_modified, len(content), [content].copy)
            else:
                yield _SourceObject(
                    key,
                    last_modified,
                    row["n_bytes"],
                    partial(get_folder(row["root"]).chunks, key),
                )

    return read_objects


def _find_folder_conflicts(paths: DataFrame) -> list[str]:
    """Find paths that are also parent folders of other paths. Object stores allow this, but file systems do not."""
    segments = split("path", "/")
    parents = paths.select(
        F.slice(segments, 1, size(segments) - 1).alias("names")
    ).distinct()
    folders = transform(
        "names", lambda _, index: array_join(F.slice("names", 1, index + 1), "/")
    )
    conflicts_df = paths.join(
        parents.select(explode(folders).alias("path")).distinct(), "path", "left_semi"
    )
    return sorted(
        row.path for row in collect_bounded(conflicts_df, "files that are also folders")
    )


def _sha256(chunks: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    return digest.hexdigest()
