"""The landing zone: append-only CSV snapshots under `<root>/<prefix><table>/YYYY/MM/DD/HH/`."""

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
)
from pyspark.sql.types import StructType

from landfall.functions.clock import (
    EPOCH,
    as_utc,
    epoch_hours,
    format_hour_folder,
    outermost_periods,
)
from landfall.functions.text import named
from landfall.sources import files
from landfall.sources.assembly import concatenate
from landfall.sources.dialects import LANDING_DIALECT, Dialect
from landfall.sources.parts import (
    sort_part_files,
    format_part_name,
    find_incomplete_writes,
)
from landfall.workspace import create_empty_df

DEFAULT_PREFIX = "landing/postgres/"
# Partial extracts use separate prefixes so that readers cannot mistake them for full snapshots.
DELTA_PREFIX = "deltas/postgres/"
INCREMENT_PREFIX = "increments/postgres/"

_FOLDER_NAME_PATTERN = re.compile(r"[^\W_][\w$. -]*")
_HOUR_COLUMN = "landing_hour"
_MANIFEST = "_parts.json"


@dataclass(frozen=True)
class WriteResult:
    """Metadata for a completed write, including its folder key, row count and columns."""

    path_key: str
    row_count: int
    columns: Sequence[str]
    cuts: Sequence[int] = ()


class StagedWrite(NamedTuple):
    """An unpublished write. For single-file output, `cuts` holds byte offsets that fall on record boundaries."""

    folder: str
    row_count: int
    cuts: Sequence[int] = ()


class _FileMove(NamedTuple):
    source: str
    target: str
    is_first_part: bool


@dataclass(frozen=True)
class LandingZone:
    """The storage location and write options for snapshots.

    Each task writes its own files without a shuffle. Values may contain line breaks, so files are not splittable;
    `max_file_records` keeps each one small enough for a task. Readers treat the files of one write as a single
    snapshot, and only once all are present; see `landfall.sources.parts`. Set `single_file` for consumers that require
    one file per snapshot: rows are still written in parallel, and the part files are concatenated afterwards.
    """

    spark: SparkSession
    root: str
    prefix: str = DEFAULT_PREFIX
    dialect: Dialect = LANDING_DIALECT
    max_file_records: int = 250_000
    single_file: bool = False

    def table_key(self, table: str) -> str:
        """Return the key of a table's folder, with a trailing slash."""
        if not _FOLDER_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"{table!r} cannot name a landing folder")
        return f"{self.prefix}{table}/"

    def hour_key(self, table: str, run_time: datetime) -> str:
        """Return the key of a table's hour folder for `run_time`, with a trailing slash."""
        return f"{self.table_key(table)}{format_hour_folder(run_time)}/"

    def land(self, df: DataFrame, table: str, run_time: datetime) -> WriteResult:
        """Append `df` to the run's UTC hour folder, keeping existing files. Empty input produces a header-only file."""
        path_key = self.hour_key(table, run_time)
        staged = self.stage(df)
        self.publish(staged.folder, path_key)
        return WriteResult(path_key, staged.row_count, df.columns, staged.cuts)

    def land_by_hour(
        self,
        df: DataFrame,
        table: str,
        timestamp: Column,
        columns: Sequence[str],
        as_snapshots: bool = True,
    ) -> None:
        """Append the selected `columns` of `df`, partitioned by the hour of `timestamp`, in a single pass.

        Each hour uses as few files as its size allows. With `as_snapshots` they form one snapshot, otherwise one each.
        Spark only writes partitions as `name=value` folders, so the output is staged and then renamed.
        """
        table_key = self.table_key(table)
        staging = self._staging_folder()
        moves = []
        hour_col = coalesce(
            epoch_hours(as_utc(timestamp)),
            raise_error("a row without a time has no hour folder"),
        )
        rebalanced_df = df.select(
            *map(named, columns), hour_col.alias(_HOUR_COLUMN)
        ).hint("rebalance", _HOUR_COLUMN)
        writer = self.dialect.writer(rebalanced_df).option(
            "maxRecordsPerFile", self.max_file_records
        )
        writer.partitionBy(_HOUR_COLUMN).save(staging)
        for epoch_hour, paths in self._divided_files(staging).items():
            folder = files.join(
                self.root,
                table_key + format_hour_folder(EPOCH + timedelta(hours=epoch_hour)),
            )
            for parts in [paths] if as_snapshots else zip(paths):
                moves += _plan_snapshot_moves(parts, folder, uuid4().hex)
        self._move(moves)
        files.discard(self.spark, staging)

    def land_texts(
        self,
        text_df: DataFrame,
        table: str,
        run_time: datetime,
        staged: Mapping[int, Sequence[str]] | None = None,
    ) -> None:
        """Write one snapshot from (part number, text without its trailing LF) rows, ordered by part number.

        `staged` holds additional parts of the snapshot, as yielded by `staged_texts`.
        """
        folder = files.join(self.root, self.hour_key(table, run_time))
        staging = self._staging_folder()
        text_df.toDF("part", "text").write.partitionBy("part").text(
            staging, lineSep="\n"
        )
        parts = {**self._divided_files(staging), **(staged or {})}
        paths = [path for _, paths in sorted(parts.items()) for path in paths]
        self._move(_plan_snapshot_moves(paths, folder, uuid4().hex))
        files.discard(self.spark, staging)

    @contextmanager
    def staged_texts(
        self, text_df: DataFrame
    ) -> Iterator[tuple[dict[int, list[str]], DataFrame]]:
        """Stage (part number, position within the part, text) rows in a single pass, without a shuffle.

        Rows with a null position are complete parts; the rest are fragments. Yield the file paths of the complete
        parts, for `land_texts`, and a DataFrame of the fragments. The files backing both are deleted on exit.
        """
        staging = self._staging_folder()
        fragments_folder = files.join(staging, "fragments")
        complete_parts = {}
        fragment_moves = {}
        try:
            for path, part, position in self._write_singly(
                text_df.toDF("part", "place", "text"), staging
            ):
                if position is None:
                    complete_parts[part] = [path]
                else:
                    fragment_moves[path] = files.join(
                        fragments_folder, f"{part}_{position}"
                    )
            files.map_concurrently(
                files.move, self.spark, fragment_moves, fragment_moves.values()
            )
            yield complete_parts, self._read_fragments(fragments_folder).toDF(
                *text_df.columns
            )
        finally:
            files.discard(self.spark, staging)

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write `df` and a manifest of its files to a hidden staging folder that readers ignore."""
        staging = self._staging_folder()
        try:
            staged = (
                self._write_as_one_file(df, staging)
                if self.single_file
                else self._write(df, staging)
            )
        except Exception:
            files.discard(self.spark, staging)
            raise
        names = sort_part_files(files.visible_names(self.spark, staging))
        files.write_text(self.spark, files.join(staging, _MANIFEST), json.dumps(names))
        return staged

    def publish(self, staging: str, path_key: str) -> None:
        """Move staged files to their hour folder as one snapshot. Retrying resumes an interrupted publish."""
        if pending_paths := {
            files.join(staging, name)
            for name in files.visible_names(self.spark, staging)
        }:
            names = json.loads(
                files.read_text(self.spark, files.join(staging, _MANIFEST))
            )
            paths = [files.join(staging, name) for name in names]
            write_id = staging.rpartition("-")[2]
            moves = _plan_snapshot_moves(
                paths, files.join(self.root, path_key), write_id
            )
            self._move([move for move in moves if move.source in pending_paths])
        if files.is_owned_path(staging):
            files.discard(self.spark, staging)

    def read(
        self, table: str, schema: StructType, periods: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table from the landing zone, adding `snapshot_hour`, `path_key` and `file_name` columns.

        With `periods`, only those year, month, day or hour folders are listed. Files outside hour folders and
        partially published snapshots are ignored.
        """
        table_key = self.table_key(table)
        patterns = [
            files.join(self.root, table_key, hour_glob)
            for hour_glob in _build_hour_globs(periods)
        ]
        if matched_patterns := [
            pattern for pattern in patterns if files.has_glob_match(self.spark, pattern)
        ]:
            reader = self.dialect.reader(self.spark, schema).option(
                "pathGlobFilter", "*.csv"
            )
            df = reader.load(matched_patterns)
            path = col("_metadata.file_path")
            write_id = substring_index("_metadata.file_name", "-part-", 1)
            df = df.filter(~write_id.isin(find_incomplete_writes(df.inputFiles())))
        else:
            df = create_empty_df(self.spark, schema)
            path = lit("")
        hour = substring_index(substring_index(path, "/", -5), "/", 4)
        return df.select(
            "*",
            hour.alias("snapshot_hour"),
            concat(lit(table_key), hour, lit("/")).alias("path_key"),
            substring_index(path, "/", -1).alias("file_name"),
        )

    def _write(self, df: DataFrame, folder: str, header: bool = True) -> StagedWrite:
        """Write `df` as CSV, counting rows during the write so that the source is read only once."""
        observation = Observation()
        writer = self.dialect.writer(
            df.observe(observation, count(lit(1)).alias("rows"))
        )
        writer.options(header=header, maxRecordsPerFile=self.max_file_records).mode(
            "append"
        ).save(folder)
        return StagedWrite(folder, observation.get["rows"])

    def _write_as_one_file(self, df: DataFrame, folder: str) -> StagedWrite:
        temp_folder = self._staging_folder()
        file_name = "whole.csv"
        self.dialect.writer(create_empty_df(self.spark, df.schema)).save(temp_folder)
        header_sizes = files.list_visible_file_sizes(self.spark, temp_folder)
        row_count = self._write(df, temp_folder, header=False).row_count
        file_sizes = files.list_visible_file_sizes(self.spark, temp_folder)
        part_sizes = header_sizes | {
            part: file_sizes[part] for part in sort_part_files(file_sizes)
        }
        concatenate(self.spark, temp_folder, part_sizes, file_name)
        files.move(
            self.spark,
            files.join(temp_folder, file_name),
            files.join(folder, file_name),
        )
        files.discard(self.spark, temp_folder)
        return StagedWrite(
            folder, row_count, list(accumulate(part_sizes.values()))[:-1]
        )

    def _write_singly(
        self, text_df: DataFrame, folder: str
    ) -> list[tuple[str, int, int | None]]:
        """Write each `text` value to its own file and return each file's path, `part` and `place`.

        Partitioning the output by those columns would force each task to sort all of its rows first.
        """
        observation = Observation()
        label = struct("row", "part", "place")
        indexed_df = text_df.withColumn("row", monotonically_increasing_id())
        observed_df = indexed_df.observe(
            observation, sort_array(collect_list(label)).alias("labels")
        )
        observed_df.select("text").write.option("maxRecordsPerFile", 1).text(
            folder, lineSep="\n"
        )
        # The first task writes a file even if its partition is empty.
        names = sort_part_files(
            name
            for name, size in files.list_visible_file_sizes(self.spark, folder).items()
            if size
        )
        labelled_files = zip(names, observation.get["labels"], strict=True)
        return [
            (files.join(folder, name), part, position)
            for name, (_, part, position) in labelled_files
        ]

    def _read_fragments(self, folder: str) -> DataFrame:
        """Read `<part>_<place>` files as (part, place, text) rows, preserving all bytes except the trailing LF."""
        if not files.exists(self.spark, folder):
            return create_empty_df(self.spark, "part bigint, place bigint, text string")
        files_df = self.spark.read.format("binaryFile").load(_escape_glob(folder))
        label = split(substring_index("path", "/", -1), "_").cast("array<bigint>")
        return files_df.select(
            label[0],
            label[1],
            substring("content", 1, length("content") - 1).cast("string"),
        )

    def _staging_folder(self) -> str:
        return files.allocate_unique_folder(files.join(self.root, "_staging"), "write")

    def _divided_files(self, staging: str) -> dict[int, list[str]]:
        """Return the file paths of a write partitioned by an integer column, keyed by partition value."""
        folders = [
            files.join(staging, name)
            for name in files.visible_names(self.spark, staging)
        ]
        return {
            int(folder.rpartition("=")[2]): [
                files.join(folder, name) for name in sort_part_files(names)
            ]
            for folder, names in zip(
                folders,
                files.map_concurrently(files.visible_names, self.spark, folders),
            )
        }

    def _move(self, moves: Sequence[_FileMove]) -> None:
        """Rename files concurrently. First parts move last, signalling a complete snapshot to streaming readers."""
        for is_first_part in (False, True):
            batch = [move for move in moves if move.is_first_part == is_first_part]
            files.map_concurrently(
                files.move,
                self.spark,
                (move.source for move in batch),
                (move.target for move in batch),
            )


def _plan_snapshot_moves(
    paths: Sequence[str], folder: str, write_id: str
) -> list[_FileMove]:
    numbered = enumerate(paths, 1)
    return [
        _FileMove(
            path, files.join(folder, format_part_name(write_id, n, len(paths))), n == 1
        )
        for n, path in numbered
    ]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _build_hour_globs(periods: Iterable[str] | None) -> list[str]:
    """Build non-overlapping glob patterns for the hour folders in `periods`, or for all hours if it is None."""
    return [
        period + re.sub("[A-Z]", "[0-9]", "YYYY/MM/DD/HH"[len(period) :])
        for period in outermost_periods(periods)
    ]
