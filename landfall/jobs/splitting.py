"""Split a single-file snapshot of any size, from any writer, into part files of bounded size.

Spark's CSV reader uses a single task for a file with quoted line breaks. This module reads blocks of lines in parallel
instead, treating a line as a row continuation if an odd number of unescaped quotes precedes it. The first pass counts
the rows per block, which determines the part number of every line. In the second pass, each task writes the parts
contained in its block and stages its fragments of parts that span blocks. Only those fragments are shuffled.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    greatest,
    lit,
    regexp_count,
    replace,
    sort_array,
    struct,
    when,
)

from landfall.sources.landing import LandingZone
from landfall.workspace import collect_bounded, materialize, scratch_scope

_QUOTE_AT_FIELD_EDGE = r'"(?:(?<![^,]")|(?![^,\r]))'
_HEADER_PART = -1


class _BlockStart(NamedTuple):
    """Whether a block starts inside a quoted value, and how many rows start before it, including the header."""

    quoted: bool
    rows: int


def split_snapshot(
    path: str, target: LandingZone, table: str, run_time: datetime
) -> None:
    """Land the file at `path` in `target` as one snapshot, split into consecutive parts that each include the header.

    Every part except the last has the zone's `max_file_records`. Record order and bytes are preserved, and the source
    file is not modified.
    """
    max_records = target.max_file_records
    is_header = col("part_no") == _HEADER_PART
    with scratch_scope(), _fixed_input_splits(target.spark):
        lines = _read_lines(target.spark, path)
        starts, max_header_lines = _compute_block_starts(lines)
        # A single task reads from the start of the file and stops once it is guaranteed to be past the header.
        is_header_block = col("block").isin(
            [block for block, start in starts.items() if start.rows <= 1]
        )
        head_df = _build_part_texts(
            lines.filter(is_header_block).coalesce(1).limit(max_header_lines),
            starts,
            max_records,
        )
        header = materialize(
            head_df.filter(is_header).agg(_concat_ordered_texts()), "header"
        ).scalar()
        with_header = concat_ws("\n", when(col("needs_header"), header), "text").alias(
            "text"
        )
        texts = _build_part_texts(lines, starts, max_records).select(
            "part_no", "block", with_header
        )
        with target.staged_texts(texts) as (complete_parts, fragments):
            merged_parts = fragments.groupBy(greatest("part_no", lit(0))).agg(
                _concat_ordered_texts()
            )
            target.land_texts(merged_parts, table, run_time, complete_parts)


@contextmanager
def _fixed_input_splits(spark: SparkSession) -> Iterator[None]:
    """Keep input splits identical across reads. By default they depend on the core count, which can change mid-job."""
    config_key = "spark.sql.files.minPartitionNum"
    if was_unset := spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(config_key)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its `block`, whether it is non-empty (`filled`) and whether it toggles quoting (`flips`).

    A stray quote in the middle of a field is ignored, so it does not merge the rest of the file into one row.
    """
    line, placeholder = col("value"), lit("_")
    masked_line = replace(
        replace(line, lit("\\\\"), placeholder), lit('\\"'), placeholder
    )
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_block_start").alias("block"),
        (line != "").alias("filled"),
        (
            line.contains('"')
            & (regexp_count(masked_line, lit(_QUOTE_AT_FIELD_EDGE)) % 2 == 1)
        ).alias("flips"),
        line.cast("binary").alias("line"),
    )


def _compute_block_starts(lines: DataFrame) -> tuple[dict[int, _BlockStart], int]:
    """Return the start state of each block, and an upper bound on the number of lines up to the end of the header.

    A task cannot know whether its block starts inside quotes, so it counts rows for both cases. Only one line up to the
    end of the header starts a row, so the bound is one plus the lines in the header's blocks that do not start a row.
    """

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, slices in _group_by_block(batches):
            n_lines = 0
            n_toggles = 0
            row_counts = np.zeros(2, np.int64)
            for batch, is_continuation in _track_quote_state(slices, False):
                n_lines += len(batch)
                n_toggles += batch["flips"].true_count
                row_counts += np.bincount(
                    is_continuation[np.asarray(batch["filled"])], minlength=2
                )
            stats = {
                "block": block,
                "n_lines": n_lines,
                "flips": n_toggles % 2 == 1,
                "rows": row_counts.tolist(),
            }
            yield pa.RecordBatch.from_pylist([stats])

    schema = "block bigint, n_lines bigint, flips boolean, rows array<bigint>"
    block_stats = lines.drop("line").mapInArrow(count_rows, schema)
    starts = {}
    start = _BlockStart(False, 0)
    max_header_lines = 1
    for block, n_lines, toggles_quote, row_counts in collect_bounded(
        block_stats.orderBy("block"), "blocks in the file"
    ):
        if block in starts:
            raise ValueError("only one file can be split at a time")
        if start.rows <= 1:
            max_header_lines += n_lines - row_counts[start.quoted]
        starts[block], start = start, _BlockStart(
            start.quoted != toggles_quote, start.rows + row_counts[start.quoted]
        )
    return starts, max_header_lines


def _build_part_texts(
    lines: DataFrame, starts: Mapping[int, _BlockStart], max_records: int
) -> DataFrame:
    """Concatenate lines into one `text` per `block` and `part_no`, dropping empty lines between rows.

    `block` is null if the text is a complete part. `needs_header` is true if the text starts any part but the first.
    """
    # The first part is merged with the header, so a file with no records still produces one part.
    boundary_parts = {
        _HEADER_PART,
        0,
        *(_last_part_index(start.rows, max_records) for start in starts.values()),
    }

    def split_by_part(
        slices: Iterable[pa.RecordBatch], in_quotes: bool, n_rows: int
    ) -> Iterator[tuple[int, pa.Array]]:
        for batch, is_continuation in _track_quote_state(slices, in_quotes):
            is_nonempty = np.asarray(batch["filled"])
            row_numbers = n_rows + np.cumsum(is_nonempty & ~is_continuation)
            mask = is_nonempty | is_continuation
            parts, texts, n_rows = (
                _last_part_index(row_numbers[mask], max_records),
                batch["line"].filter(mask),
                row_numbers[-1],
            )
            yield from (
                (int(parts[start]), texts[start:stop])
                for start, stop in _find_run_boundaries(parts)
            )

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, slices in _group_by_block(batches):
            initial_part = max(0, _last_part_index(starts[block].rows, max_records))
            for part, runs in groupby(
                split_by_part(slices, *starts[block]), itemgetter(0)
            ):
                text = b"\n".join(b"\n".join(np.asarray(texts)) for _, texts in runs)
                block_array = pa.array(
                    [block if part in boundary_parts else None], pa.int64()
                )
                needs_header = part > initial_part
                yield pa.record_batch(
                    {
                        "part_no": [part],
                        "block": block_array,
                        "text": [text],
                        "needs_header": [needs_header],
                    }
                )

    texts_df = lines.mapInArrow(
        join_lines, "part_no bigint, block bigint, text binary, needs_header boolean"
    )
    return texts_df.withColumn("text", col("text").cast("string"))


def _last_part_index(n_rows: int | np.ndarray, max_records: int) -> int | np.ndarray:
    """Return the zero-based part index of the last of a file's first `n_rows` rows (`_HEADER_PART` for the header)."""
    return (n_rows - 2) // max_records


def _concat_ordered_texts() -> Column:
    return concat_ws(
        "\n", sort_array(collect_list(struct("part_no", "block", "text")))["text"]
    ).alias("text")


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Slice a task's batches at block boundaries and group the slices by block."""
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in _find_run_boundaries(batch["block"].to_numpy())
    )
    return groupby(slices, lambda batch: batch["block"][0].as_py())


def _track_quote_state(
    slices: Iterable[pa.RecordBatch], in_quotes: bool
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each slice of a block with a mask of the lines that start inside quotes. `in_quotes` is the initial state."""
    for batch in slices:
        toggles_quote = np.asarray(batch["flips"])
        ends_in_quotes = np.logical_xor.accumulate(toggles_quote) ^ in_quotes
        yield batch, ends_in_quotes ^ toggles_quote
        in_quotes = ends_in_quotes[-1]


def _find_run_boundaries(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and stop indices of each run of equal values."""
    return pairwise(
        [0, *np.flatnonzero(np.diff(values)) + 1, len(values)] if len(values) else []
    )
