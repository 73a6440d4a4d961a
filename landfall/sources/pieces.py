"""Split landed files of any size into DataFrame rows of bounded size.

A piece is a row whose `body` holds the file's header and consecutive complete records. `records_before` counts the
records in the file's earlier pieces, and `n_bytes` is the total file size. A piece is empty only if its file has no
records.

Large files are split into byte spans and read in parallel. A span's first line either starts a row or falls inside a
quoted value, so each task counts rows for both cases. Chaining these counts from the start of the file resolves each
span's row boundaries. Quote parity is not reliable: one unclosed quote would invert it for the rest of the file.
"""

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import chain, islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, octet_length, sequence, zeroifnull
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from landfall.functions.csv_text import TRUNCATED_ROW_PATTERN, ROW_PATTERN
from landfall.sources.task_folder import EOF_OFFSET, TaskFolder, get_storage_settings
from landfall.workspace import create_control_df

PIECE_COLUMNS = ("body", "records_before", "n_bytes")
PIECE_BYTES = 4 << 20
SPAN_PIECES = 8

_HEAD_BYTES = 64 << 10
# A quote left unclosed for more than this many bytes is considered malformed and parsed as literal text.
_LONGEST_VALUE_BYTES = 64 << 20
_SPAN_COLUMNS = ("span_start", "span_stop", "records_before")


def pieces(
    files_df: DataFrame, piece_bytes: int = PIECE_BYTES, per_file: int | None = None
) -> DataFrame:
    """Split each file into pieces, keeping only the first `per_file` if set.

    Listed files are streamed from storage. An existing `body` is treated as a single piece.
    """
    if "records_before" in files_df.columns:
        return files_df
    if "body" in files_df.columns:
        return files_df.withColumns(
            {"records_before": lit(0), "n_bytes": zeroifnull(octet_length("body"))}
        )
    settings = get_storage_settings(files_df.sparkSession)

    def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_folder = cache(partial(TaskFolder, settings=settings))
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for row_index, span in enumerate(
                batch.select(["root", "object_key", *_SPAN_COLUMNS]).to_pylist()
            ):
                root, key, start, stop, records_before_span = span.values()
                read_chunks = partial(get_folder(root).chunks, key)
                header = (
                    next(
                        chain.from_iterable(
                            _iter_complete_rows(read_chunks(_HEAD_BYTES))
                        )
                    )
                    if start
                    else b""
                )
                for records_before, body in islice(
                    split_at_record_boundaries(
                        read_chunks(piece_bytes, start, stop), header
                    ),
                    per_file,
                ):
                    buffer.append(
                        (row_index, records_before_span + records_before, body)
                    )
                    buffered_bytes += len(body)
                    if buffered_bytes >= piece_bytes:
                        yield _append_piece_columns(batch, buffer)
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield _append_piece_columns(batch, buffer)

    schema = (
        StructType(list(files_df.schema))
        .add("records_before", "long")
        .add("body", "binary")
    )
    spans_df = files_df.withColumns(
        {
            name: lit(n).cast("bigint")
            for name, n in zip(_SPAN_COLUMNS, (0, EOF_OFFSET, 0))
        }
    )
    if per_file is None:
        is_large = zeroifnull("n_bytes") > SPAN_PIECES * piece_bytes
        spans_df = spans_df.filter(~is_large).unionByName(
            _split_into_row_spans(files_df.filter(is_large), piece_bytes, settings)
        )
    return (
        spans_df.mapInArrow(read_spans, schema)
        .withColumn("body", col("body").cast("string"))
        .drop("root")
    )


def read_first_pieces(files_df: DataFrame) -> DataFrame:
    """Read the first piece of each file to get its header. The rest of a listed file is not read."""
    return pieces(files_df, _HEAD_BYTES, per_file=1)


def read_pieces_at_offsets(
    spark: SparkSession, path: str, offsets: Sequence[int]
) -> DataFrame:
    """Read one file in parallel as `body` rows. `offsets` are record boundaries, starting at the end of the header."""
    parent, _, name = path.rpartition("/")
    folder = TaskFolder.of(spark, parent)
    header_bytes = offsets[0]

    def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with folder.open(name) as file:
            header = file.read_at(header_bytes, 0)
            for span in (span for batch in batches for span in batch.to_pylist()):
                yield pa.record_batch(
                    {
                        "body": [
                            header
                            + file.read_at(span["stop"] - span["start"], span["start"])
                        ]
                    }
                )

    spans_df = create_control_df(spark, pairwise(offsets), "start bigint, stop bigint")
    return spans_df.mapInArrow(read_spans, "body binary").select(
        col("body").cast("string")
    )


def split_at_record_boundaries(
    chunks: Iterable[bytes], header: bytes = b""
) -> Iterator[tuple[int, bytes]]:
    """Yield `(records_before, body)` for each piece of a file, given chunks that may end mid-record.

    If `header` is provided, the chunks must contain only records.
    """
    records_before = 0
    for rows in _iter_complete_rows(chunks):
        if rows and not header:
            header = rows.pop(0)
        if rows:
            yield records_before, b"\n".join([header, *rows])
            records_before += len(rows)
    if not records_before:
        yield 0, header


def _iter_complete_rows(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Yield the rows completed by each chunk. A sentinel comma ensures that the last match is the incomplete row."""
    remainder = b""
    for chunk in chunks:
        pattern = (
            TRUNCATED_ROW_PATTERN
            if len(remainder) < _LONGEST_VALUE_BYTES
            else ROW_PATTERN
        )
        *rows, remainder = re.findall(pattern.encode(), remainder + chunk + b",")
        remainder = remainder[:-1]
        yield rows
    yield re.findall(ROW_PATTERN.encode(), remainder)


def _split_into_row_spans(
    files_df: DataFrame, piece_bytes: int, settings: dict[str, str]
) -> DataFrame:
    """Split files into row-aligned spans distributed across all cores. Only offsets and counts are shuffled."""
    span_bytes = SPAN_PIECES * piece_bytes
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    columns = files_df.columns

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_folder = cache(partial(TaskFolder, settings=settings))
        for batch in batches:
            spans = map(
                dict.values,
                batch.select(["root", "object_key", "span_start"]).to_pylist(),
            )
            candidates = [
                _find_candidate_boundaries(
                    get_folder(root), key, start, start + span_bytes, piece_bytes
                )
                for root, key, start in spans
            ]
            yield batch.append_column(
                "readings", pa.array(candidates, pa.list_(pa.list_(pa.int64())))
            )

    def resolve_boundaries(file_spans: pa.Table) -> pa.Table:
        folder = TaskFolder(file_spans["root"][0].as_py(), settings)
        key = file_spans["object_key"][0].as_py()
        offsets = file_spans["span_start"].to_pylist()
        resolved, start, stop, records_before, n_rows = {}, 0, 0, 0, 0
        for offset, candidates in sorted(
            dict(zip(offsets, file_spans["readings"].to_pylist())).items()
        ):
            if stop < offset + span_bytes:
                candidates_by_start = {
                    first_start: (next_start, count)
                    for first_start, next_start, count in candidates
                }
                if stop not in candidates_by_start:
                    row_offsets = _find_row_offsets(
                        folder.chunks(key, piece_bytes, stop), stop, offset + span_bytes
                    )
                    candidates_by_start[stop] = row_offsets[-1], len(row_offsets) - 1
                stop, count = candidates_by_start[stop]
                n_rows += count
            if n_rows - 1 > records_before:
                resolved[offset] = [start, stop, records_before]
                start, records_before = stop, n_rows - 1
        resolved = resolved or {0: [0, 0, 0]}
        resolved[max(resolved)][1] = EOF_OFFSET
        row_indices = [i for i, offset in enumerate(offsets) if offset in resolved]
        bounds = (
            pa.array(values, pa.int64())
            for values in zip(*(resolved[offsets[i]] for i in row_indices))
        )
        return pa.table(
            [*file_spans.select(columns).take(row_indices).columns, *bounds],
            [*columns, *_SPAN_COLUMNS],
        )

    offset = explode(sequence(lit(0), col("n_bytes") - 1, lit(span_bytes)))
    spans_df = files_df.withColumn("span_start", offset).repartition(parallelism)
    candidates_schema = StructType(list(spans_df.schema)).add(
        "readings", ArrayType(ArrayType(LongType()))
    )
    candidates_df = spans_df.mapInArrow(count_rows, candidates_schema)
    schema = StructType(
        [*files_df.schema, *(StructField(name, LongType()) for name in _SPAN_COLUMNS)]
    )
    by_file = candidates_df.repartition(parallelism, "object_key").groupBy(
        "root", "object_key", "n_bytes"
    )
    return by_file.applyInArrow(resolve_boundaries, schema).repartition(parallelism)


def _find_candidate_boundaries(
    folder: TaskFolder, key: str, start: int, stop: int, chunk_bytes: int
) -> list[tuple[int, int, int]]:
    """Return (first row offset, next span's first row offset, row count) for each possible first row of a span.

    The correct offset may be missing after a row that is longer than a chunk.
    """
    candidate_starts = {0}
    if start:
        head = b"".join(folder.chunks(key, chunk_bytes, start - 1, start + chunk_bytes))
        lines = head.partition(b"\n")[2]
        quoted = b'"' + lines
        remainders = (
            lines,
            quoted[re.match(TRUNCATED_ROW_PATTERN.encode(), quoted).end() :],
        )
        candidate_starts = {
            start - 1 + len(head) - len(rows)
            for remainder in remainders
            if (rows := remainder.lstrip(b"\n"))
        }
    candidates, row_offsets = [], ()
    for first_start in sorted(candidate_starts):
        if first_start not in row_offsets:
            row_offsets = _find_row_offsets(
                folder.chunks(key, chunk_bytes, first_start), first_start, stop
            )
        candidates.append(
            (
                first_start,
                row_offsets[-1],
                len(row_offsets) - 1 - bisect_left(row_offsets, first_start),
            )
        )
    return candidates


def _find_row_offsets(chunks: Iterable[bytes], offset: int, stop: int) -> Sequence[int]:
    """Return row start offsets for chunks read from `offset`, ending with the first at or after `stop`, or with EOF."""
    row_offsets, remainder = array("q"), b""
    for chunk in chain(chunks, [b""]):
        pattern = (
            TRUNCATED_ROW_PATTERN
            if chunk and len(remainder) < _LONGEST_VALUE_BYTES
            else ROW_PATTERN
        )
        text = remainder + chunk
        match_starts = [
            match.start()
            for match in re.finditer(pattern.encode(), text + b"," if chunk else text)
        ]
        remainder_start = match_starts.pop() if chunk else len(text)
        row_offsets.extend(offset + position for position in match_starts)
        offset, remainder = offset + remainder_start, text[remainder_start:]
        if row_offsets and row_offsets[-1] >= stop:
            return row_offsets[: bisect_left(row_offsets, stop) + 1]
    row_offsets.append(offset)
    return row_offsets


def _append_piece_columns(
    batch: pa.RecordBatch, buffered_pieces: list[tuple[int, int, bytes]]
) -> pa.RecordBatch:
    row_indices, records_before, bodies = map(pa.array, zip(*buffered_pieces))
    file_metadata = batch.drop_columns(_SPAN_COLUMNS).take(row_indices)
    return file_metadata.append_column("records_before", records_before).append_column(
        "body", bodies
    )
