"""Read and write a tokenized corpus as binary files of patched frame-of-reference (PFOR) blocks.

A folder contains `*.pfor` files and a Parquet table, `manifest`, listing each file and its starting token offset. The
manifest is committed last, so an incomplete folder cannot be read and orphan files from failed tasks are never listed.
Each file stores whole documents as arrays: document ids, their validity mask, token offsets and the fields of `Blocks`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    dump_arrays,
    to_bytes_and_offsets,
    load_arrays,
    downcast_unsigned,
    slice_batches,
)
from landfall.llm.columns import select_id_and_text
from landfall.llm.pfor import Blocks
from landfall.llm.tokenizing import ID_BYTES
from landfall.operators.groups import with_running_total
from landfall.sources import files
from landfall.sources.task_folder import TaskFolder
from landfall.workspace import materialize

FILE_TOKENS = 2 << 20
FILES_PER_TASK = 16

_MAGIC = b"PFORIDS1"
_MANIFEST = "manifest"


def write_token_files(
    docs: DataFrame,
    encoder: WorkerSingleton,
    folder: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_tokens: int = FILE_TOKENS,
    percentile: float = 90,
) -> None:
    """Tokenize each full text, append `end_id`, and write the tokens to a new folder in ascending document id order.

    Texts are range-partitioned by id in one shuffle before tokenizing, since they are smaller than their token ids.
    Files roll over at `file_tokens` tokens, so only a longer document produces a larger file. A null or empty text is
    stored as just `end_id`. Null ids sort first, ties on id are ordered by text, and empty input writes no token files.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    store = TaskFolder.of(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = (
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.get().encode(batch["text"])}
            )
            for batch in slice_batches(batches, "text", 2 * file_tokens)
        )
        for file_idx, file_batch in enumerate(
            _coalesce_batches(encoded, file_tokens * ID_BYTES)
        ):
            file_name = f"part-{partition_id:06d}-{file_idx:06d}.pfor"
            arrays, n_tokens = _build_file_arrays(file_batch, end_id, percentile)
            store.put(file_name, dump_arrays(_MAGIC, arrays))
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "range_no": [partition_id],
                    "n_tokens": [n_tokens],
                }
            )

    ordered = (
        select_id_and_text(docs, id_col, text_col)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    written = materialize(
        ordered.mapInArrow(
            write_partition, "file string, range_no bigint, n_tokens bigint"
        ),
        "files",
    )
    manifest = with_running_total(
        written, [], "range_no", ["file"], col("n_tokens"), "start"
    )
    manifest.select("file", "start", "n_tokens").write.parquet(
        files.join(folder, _MANIFEST)
    )


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read documents as `doc_id`, `start` (global token offset), `n_tokens` and packed `ids`, including the end token.

    Only documents whose token offset is in [`start`, `stop`) are decoded, using the block index.
    """
    store = TaskFolder.of(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            doc_ids, has_id, offsets, *block_arrays = load_arrays(
                _MAGIC, store.read(entry["file"])
            )
            offsets = offsets.astype(np.int64)
            first, last = np.searchsorted(offsets[:-1] + entry["start"], [start, stop])
            offsets = offsets[first : last + 1]
            columns = {
                "doc_id": pa.array(
                    doc_ids[first:last].view(np.int64), mask=has_id[first:last] == 0
                ),
                "start": offsets[:-1] + entry["start"],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    Blocks(*block_arrays).decode(offsets[0], offsets[-1]),
                    offsets - offsets[0],
                ),
            }
            yield pa.record_batch(columns)

    manifest = spark.read.parquet(files.join(folder, _MANIFEST))
    entries = manifest.filter(
        (col("start") < stop) & (col("start") + col("n_tokens") > start)
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, entries.count() // FILES_PER_TASK
    )
    return entries.repartition(n_tasks).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= min_bytes:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _build_file_arrays(
    docs: pa.RecordBatch, end_id: int, percentile: float
) -> tuple[list[np.ndarray], int]:
    data, byte_offsets = to_bytes_and_offsets(docs["ids"])
    token_ids = np.insert(data.view("<u4"), byte_offsets[1:] // ID_BYTES, end_id)
    offsets = byte_offsets // ID_BYTES + np.arange(len(byte_offsets))
    doc_ids = docs["doc_id"].fill_null(0).to_numpy().view(np.uint64)
    has_id = docs["doc_id"].is_valid().cast(pa.uint8()).to_numpy()
    return [
        doc_ids,
        has_id,
        downcast_unsigned(offsets),
        *Blocks.encode(token_ids, percentile),
    ], len(token_ids)
