"""Executor-side utilities for processing Arrow batches with NumPy in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20

_ALIGNMENT = 8


class WorkerSingleton:
    """An object that each Python worker builds once from a bounded-size seed and reuses across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, seed: object):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"seed": seed})

    def get(self):
        """Return this worker's instance. It is cached in the broadcast value, which a worker retains across tasks."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["seed"])
        return cache["built"]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices in which the non-null `column` holds at most `max_bytes`, excluding the slice's first row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of `items` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * items.itemsize).astype(np.int32)),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the narrowest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def dump_arrays(magic: bytes, arrays: Sequence[np.ndarray]) -> Iterator[bytes]:
    """Serialize flat unsigned arrays, yielding the file contents in chunks.

    The layout is eight magic bytes, the number of arrays, each array's item size and length, and then the array data.
    All numbers are little-endian, header fields are 64-bit, and each array is padded to a multiple of 8 bytes.
    """
    shapes = [number for array in arrays for number in (array.itemsize, array.size)]
    yield magic + np.array([len(arrays), *shapes], "<u8").tobytes()
    for array in arrays:
        yield array.astype(f"<u{array.itemsize}", copy=False).tobytes() + bytes(
            -array.nbytes % _ALIGNMENT
        )


def load_arrays(magic: bytes, content: pa.Buffer | bytes) -> list[np.ndarray]:
    """Return zero-copy views of the arrays serialized by `dump_arrays`."""
    if bytes(content[: len(magic)]) != magic:
        raise ValueError(f"the file does not start with {magic!r}")
    count = int(np.frombuffer(content, "<u8", 1, len(magic))[0])
    shapes = np.frombuffer(content, "<u8", 2 * count, len(magic) + 8).reshape(count, 2)
    arrays = []
    offset = len(magic) + 8 + shapes.nbytes
    for item_size, length in shapes.tolist():
        arrays.append(np.frombuffer(content, f"<u{item_size}", length, offset))
        offset += arrays[-1].nbytes + -arrays[-1].nbytes % _ALIGNMENT
    return arrays
