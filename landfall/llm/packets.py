"""Shuffle tables of word ids and counts as compressed packets, with one row per map task and shard.

Using one Spark row per n-gram would take ten times the bytes and dominate the runtime.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard

from landfall.llm.batches import downcast_unsigned
from landfall.llm.hash_arrays import distinct_rows, runs

PACKET_SCHEMA = "table string, shard bigint, n_rows bigint, payload binary"

_MERGE_ROWS = 1 << 20
_SORT_BITS = 20


def aggregate_counts(
    ids: np.ndarray, counts: Iterable[np.ndarray | None] = (None,)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of `ids` and the grouped sums of each `counts` column. A None column counts rows."""
    distinct, codes = distinct_rows(ids)
    return distinct, np.array(
        [np.bincount(codes, column, distinct.shape[1]) for column in counts], np.int64
    )


def pack(
    table: str, shards: np.ndarray, ids: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build one packet per target shard. Rows are roughly sorted and split into byte planes to improve compression."""
    sort_keys = shards.astype(np.uint64)
    for column in ids[:2]:
        sort_keys = sort_keys << np.uint64(_SORT_BITS) | column.astype(np.uint64).clip(
            max=2**_SORT_BITS - 1
        )
    order = np.argsort(sort_keys)
    rows = _concat_ids_and_counts(ids, counts).take(order, axis=1)
    planes = rows.view(np.uint8).reshape(*rows.shape, rows.itemsize).transpose(0, 2, 1)
    compressor = zstandard.ZstdCompressor(level=1)
    packets = [
        (
            table,
            shard,
            run.stop - run.start,
            _compress_planes(planes[..., run], compressor),
        )
        for shard, run in runs(shards[order])
    ]
    types = {
        "table": pa.string(),
        "shard": pa.int64(),
        "n_rows": pa.int64(),
        "payload": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(packets, pa.struct(types)))


def merge(
    packets: Iterable[pa.RecordBatch], n_ids: int, n_counts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate the counts in a stream of packets. Memory scales with distinct rows rather than total rows."""
    decompressor = zstandard.ZstdDecompressor()
    buffered, n_pending = [np.empty((n_ids + n_counts, 0), np.uint8)], 0

    def aggregate_buffered() -> tuple[np.ndarray, np.ndarray]:
        rows = np.concatenate(buffered, axis=1)
        return aggregate_counts(rows[:n_ids], rows[n_ids:])

    for batch in packets:
        for n_rows, payload in zip(batch["n_rows"].to_pylist(), batch["payload"]):
            if n_rows:
                planes = np.frombuffer(
                    decompressor.decompress(payload.as_py()), np.uint8
                )
                value_bytes = np.ascontiguousarray(
                    planes.reshape(n_ids + n_counts, -1, n_rows).transpose(0, 2, 1)
                )
                buffered.append(value_bytes.view(f"u{value_bytes.shape[2]}")[..., 0])
                n_pending += n_rows
            if n_pending > max(_MERGE_ROWS, buffered[0].shape[1]):
                buffered, n_pending = [_concat_ids_and_counts(*aggregate_buffered())], 0
    return aggregate_buffered()


def _concat_ids_and_counts(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.concatenate([downcast_unsigned(ids), downcast_unsigned(counts)])


def _compress_planes(planes: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress into one zstd frame with a block per byte plane, so each plane gets its own entropy coding."""
    stream = compressor.compressobj(planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in np.ascontiguousarray(planes).reshape(-1, planes.shape[-1])
    ]
    return b"".join([*blocks, stream.flush()])
