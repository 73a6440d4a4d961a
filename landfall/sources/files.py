"""Folder and marker file operations on any file system that Spark can access.

Table data never passes through this module. As a safeguard, `discard` only deletes paths that this process
allocated through `allocate_unique_folder`, or their direct children.
"""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

MAX_CONCURRENT_REQUESTS = 64

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"

_owned_folders: set[str] = set()


def join(root: str, *parts: str) -> str:
    """Append path segments to a URI or local path."""
    return "/".join([root.rstrip("/"), *(part.strip("/") for part in parts if part)])


def allocate_unique_folder(parent: str, prefix: str) -> str:
    """Generate a unique folder path under `parent` and register it as owned by this process."""
    path = join(parent, f"{prefix}-{uuid4().hex}")
    _owned_folders.add(path)
    return path


def is_owned_path(path: str) -> bool:
    """Return whether `path` is a folder from `allocate_unique_folder` or a direct child of one."""
    parent, _, name = path.rpartition("/")
    return path in _owned_folders or (
        parent in _owned_folders and name not in ("", ".", "..")
    )


def discard(spark: SparkSession, path: str) -> None:
    """Recursively delete a path owned by this process. Raise `PermissionError` for any other path."""
    if not is_owned_path(path):
        raise PermissionError(f"{path} was not made by this run")
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)
    _owned_folders.discard(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or folder."""
    fs, hadoop_path = _locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def settings(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Return the session's effective Hadoop settings whose keys match the regex `pattern`."""
    return dict(
        spark._jsparkSession.sessionState().newHadoopConf().getValByRegex(pattern)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents unless they exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in `folder` that do not start with `_` or `.`, or an empty list if it is missing."""
    return sorted(_list_visible_entries(spark, folder))


def list_visible_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each visible file in `folder`, keyed by name."""
    return {
        name: status.getLen()
        for name, status in _list_visible_entries(spark, folder).items()
    }


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    fs, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def map_concurrently(
    operation: Callable, spark: SparkSession, *arguments: Iterable[str]
) -> list:
    """Apply a file operation to many paths and return the results. Requests are I/O-bound, so they run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(lambda *paths: operation(spark, *paths), *arguments))


def can_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the file system of `path` supports native concatenation."""
    fs, hadoop_path = _locate(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concat(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Natively concatenate part files written by this process into a new file. The parts may be deleted."""
    fs, target_path = _locate(spark, target)
    source_paths = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, _HADOOP_PATH_CLASS), len(parts)
    )
    for index, part in enumerate(parts):
        source_paths[index] = _locate(spark, part)[1]
    fs.create(target_path, False).close()
    fs.concat(target_path, source_paths)


def is_mounted(qualified_path: str) -> bool:
    """Return whether tasks can open the path as a local file."""
    return qualified_path.startswith("file:")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config or a commit record."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of a UTF-8 file of any size."""
    fs, hadoop_path = _locate(spark, path)
    java_io = spark._jvm.java.io
    with closing(
        java_io.BufferedReader(java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    ) as reader:
        return reader.readLine()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file. An existing file is never overwritten."""
    temp_path = join(path.rpartition("/")[0], f"_draft-{uuid4().hex}")
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file non-atomically. Use only for paths that readers do not access yet."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def _list_visible_entries(spark: SparkSession, folder: str) -> dict:
    fs, hadoop_path = _locate(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return {
        name: status
        for status in statuses
        if not (name := status.getPath().getName()).startswith(("_", "."))
    }


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
