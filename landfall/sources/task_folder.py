"""File access from Spark tasks, which have no SparkSession and so use Arrow file systems instead of Hadoop's."""

import posixpath
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from landfall.sources import files

CHUNK_BYTES = 8 << 20
# Sentinel offset beyond the end of any file.
EOF_OFFSET = 1 << 62

# Maps Hadoop S3A settings to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_BOOLEAN_OPTIONS = ("connection.ssl.enabled", "path.style.access")
_S3_URI_PATTERN = re.compile("s3a?://(([^/]+).*)")


def get_storage_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's global and per-bucket Hadoop S3A connection settings and credentials, for use in tasks."""
    return files.settings(
        spark,
        rf"^fs\.s3a\.(bucket\..+\.)?({'|'.join([*_S3_OPTIONS, *_S3_BOOLEAN_OPTIONS])})$",
    )


@dataclass(frozen=True)
class TaskFolder:
    """A storage folder and its connection settings. It holds no SparkSession, so it can be serialized to tasks."""

    uri: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "TaskFolder":
        """Create a `TaskFolder` for `path` using the endpoint and credentials in the session's Hadoop configuration."""
        return cls(
            (
                path.rstrip("/")
                if _S3_URI_PATTERN.match(path)
                else files.qualify_path(spark, path)
            ),
            get_storage_settings(spark),
        )

    def __getstate__(self) -> dict:
        return {"uri": self.uri, "settings": self.settings}

    @property
    def has_folders(self) -> bool:
        """Whether the store is a hierarchical file system with cheap renames, rather than an object store."""
        return self.uri.startswith(("file:", "hdfs:", "viewfs:"))

    @property
    def is_mounted(self) -> bool:
        """Whether tasks can access the folder through the local file system."""
        return self.uri.startswith("file:")

    @property
    def system(self) -> fs.FileSystem:
        """The Arrow file system for the store."""
        return self._location[0]

    def path(self, key: str) -> str:
        """Resolve a key relative to this folder to a path in `system`."""
        return posixpath.join(self._location[1], key)

    def open(self, key: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self.system.open_input_file(self.path(key))

    def read(self, key: str) -> pa.Buffer:
        """Read an entire file into memory. Use only for small files."""
        with self.open(key) as stream:
            return stream.read_buffer()

    def chunks(
        self,
        key: str,
        chunk_bytes: int = CHUNK_BYTES,
        start: int = 0,
        stop: int = EOF_OFFSET,
    ) -> Iterator[bytes]:
        """Stream a file of any size in chunks, optionally limited to the byte range [`start`, `stop`)."""
        with self.open(key) as stream:
            stream.seek(start)
            yield from iter(
                lambda: stream.read(min(chunk_bytes, stop - stream.tell())), b""
            )

    def put(
        self, key: str, chunks: Iterable[bytes], staging_dir: str = "_drafts"
    ) -> None:
        """Write a file atomically, so that failed or retried tasks never expose partial output.

        Object store uploads are already atomic. On other stores, the file is written under `staging_dir` and renamed.
        """
        target_path = self.path(key)
        write_path = (
            self.path(posixpath.join(staging_dir, uuid4().hex))
            if self.has_folders
            else target_path
        )
        if self.has_folders:
            self.system.create_dir(posixpath.dirname(target_path))
            self.system.create_dir(posixpath.dirname(write_path))
        with self.system.open_output_stream(write_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        if self.has_folders:
            self.system.move(write_path, target_path)

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), self.uri.removeprefix("file:")
        if s3_match := _S3_URI_PATTERN.match(self.uri):
            return fs.S3FileSystem(**self._s3_options(s3_match[2])), s3_match[1]
        return fs.FileSystem.from_uri(self.uri)

    def _s3_options(self, bucket: str) -> dict[str, object]:
        """Build the Arrow S3 options for a bucket. As in Hadoop, per-bucket settings override global ones."""

        def get_setting(name: str) -> str | None:
            return self.settings.get(
                f"fs.s3a.bucket.{bucket}.{name}"
            ) or self.settings.get(f"fs.s3a.{name}")

        return {
            **{
                option: value
                for name, option in _S3_OPTIONS.items()
                if (value := get_setting(name))
            },
            "scheme": (
                "http" if get_setting("connection.ssl.enabled") == "false" else "https"
            ),
            "force_virtual_addressing": get_setting("path.style.access") != "true",
        }
