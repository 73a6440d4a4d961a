"""Represent a file store as a DataFrame of objects, each with an `object_key` and `last_modified` (UTC).

Every landing zone operator takes such a DataFrame. A Parquet archive includes each object's `body`. A file listing has
`root` and `n_bytes` instead, and each file is opened and streamed lazily when its content is needed.
"""

import posixpath
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr

from landfall.functions.clock import as_utc, from_epoch, outermost_periods
from landfall.sources import files
from landfall.sources.task_folder import TaskFolder
from landfall.workspace import create_control_df, materialize, create_empty_df

OBJECT_SCHEMA = "object_key string, last_modified timestamp_ntz, body string"
LISTING_SCHEMA = (
    "object_key string, last_modified timestamp_ntz, root string, n_bytes bigint"
)
# Key prefix before the table name in a multi-site landing zone. The `*` wildcard matches one folder level.
SITES_PREFIX = "landing/*/"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
_ENTRY_SCHEMA = (
    "object_key string, is_folder boolean, modified_micros bigint, n_bytes bigint"
)
# Traversal depth of each listing stage: down to the sites, then to the day folders, then unlimited.
_LISTING_DEPTHS = (1, 4, None)
_TASK_BYTES = 128 << 20
_FILE_OPEN_COST_BYTES = 64 << 10


def read_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List the files under `root`/`prefix`, with keys relative to `root`.

    Like any Spark file scan, this skips hidden and zero-byte files. Use `walk_objects` to include them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    folder = files.join(root, prefix)
    scan_df = (
        reader.load(folder)
        if files.exists(spark, folder)
        else create_empty_df(spark, _BINARY_FILE_SCHEMA)
    )
    return _as_listing(scan_df, root)


def stream_objects(
    spark: SparkSession, root: str, prefix: str = "", max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the `read_objects` listing as files arrive, regardless of age. `*` in `prefix` matches one folder level."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    scan = reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_files_per_batch,
        maxFileAge="36500d",
    )
    return _as_listing(scan.load(files.join(root, prefix)), root)


def walk_zone(
    spark: SparkSession,
    root: str,
    prefix: str = SITES_PREFIX,
    tables: Collection[str] = (),
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """List a landing zone. If `tables` is given, list only their folders, optionally restricted to `periods`."""
    folders = [
        f"{prefix}{table}/{period}"
        for table in set(tables)
        for period in outermost_periods(periods)
    ]
    return walk_objects(
        spark,
        root,
        posixpath.dirname(prefix.partition("*")[0]),
        folders if tables else None,
    )


def walk_objects(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    folder_globs: Sequence[str] | None = None,
) -> DataFrame:
    """List all files under `root`/`prefix`, including hidden and empty ones, with keys relative to `root`.

    `folder_globs` restricts the listing to matching folders, where `*` matches one folder level. Tasks traverse the
    tree in stages, repartitioning the folders as it fans out. The listing is materialized once, then repartitioned to
    balance the bytes read per task.
    """
    if not files.exists(spark, files.join(root, prefix)):
        raise FileNotFoundError(files.join(root, prefix))
    store = TaskFolder.of(spark, root)
    parallelism = spark.sparkContext.defaultParallelism
    seed_entries = [
        (folder.strip("/"), True, 0, 0)
        for folder in ([prefix] if folder_globs is None else folder_globs)
    ]
    entries_df = create_control_df(spark, seed_entries, _ENTRY_SCHEMA)
    for stage, depth in enumerate(_LISTING_DEPTHS):
        stage_df = (
            entries_df.repartition(parallelism, "object_key") if stage else entries_df
        )
        entries_df = stage_df.mapInArrow(
            _make_listing_task(
                store, depth, expand_stars=bool(folder_globs) and not stage
            ),
            _ENTRY_SCHEMA,
        )

    metrics = Observation()
    last_modified = from_epoch("MICROSECOND", col("modified_micros")).alias(
        "last_modified"
    )
    listing_df = entries_df.select(
        "object_key", last_modified, lit(store.uri).alias("root"), "n_bytes"
    )
    listing_df = materialize(
        listing_df.observe(
            metrics, F.sum(col("n_bytes") + _FILE_OPEN_COST_BYTES).alias("bytes")
        ),
        "listing",
    )
    return listing_df.repartition(
        max(parallelism, (metrics.get["bytes"] or 0) // _TASK_BYTES), "object_key"
    )


def get_declared_schema(objects_df: DataFrame) -> str:
    """Return the archive schema if `objects_df` has a `body` column, otherwise the listing schema."""
    return OBJECT_SCHEMA if "body" in objects_df.columns else LISTING_SCHEMA


def _as_listing(scan_df: DataFrame, root: str) -> DataFrame:
    root = files.qualify_path(scan_df.sparkSession, root)
    return scan_df.select(
        substr("path", lit(len(root) + 2)).alias("object_key"),
        as_utc(col("modificationTime")).alias("last_modified"),
        lit(root).alias("root"),
        col("length").alias("n_bytes"),
    )


def _make_listing_task(store: TaskFolder, depth: int | None, expand_stars: bool):
    """Build a `mapInArrow` function that lists folders `depth` levels deep, yielding files and unvisited subfolders."""

    def list_entries(folder: str) -> Iterator[dict]:
        parent, wildcard, suffix = (
            folder.partition("*") if expand_stars else (folder, "", "")
        )
        for info in store.system.get_file_info(
            fs.FileSelector(store.path(parent), allow_not_found=True)
        ):
            if not (wildcard and info.is_file):
                yield {
                    "object_key": posixpath.join(parent, info.base_name) + suffix,
                    "is_folder": not info.is_file,
                    "modified_micros": (info.mtime_ns or 0) // 1000,
                    "n_bytes": info.size,
                }

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer = []
            pending = [(entry, 0) for entry in batch.to_pylist()]
            while pending:
                entry, level = pending.pop()
                if entry["is_folder"] and level != depth:
                    pending += [
                        (child, level + 1)
                        for child in list_entries(entry["object_key"])
                    ]
                else:
                    buffer.append(entry)
                if len(buffer) >= 10_000:
                    yield pa.RecordBatch.from_pylist(buffer, batch.schema)
                    buffer = []
            yield pa.RecordBatch.from_pylist(buffer, batch.schema)

    return list_folders
