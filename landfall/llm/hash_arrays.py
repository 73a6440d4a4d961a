"""Read-only count tables, stored as sorted hash arrays in shard files that workers memory-map."""

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from xxhash import xxh3_128_hexdigest

from landfall.llm.batches import dump_arrays, load_arrays, downcast_unsigned
from landfall.sources.task_folder import TaskFolder

_MAGIC = b"HASHARR1"
_BUCKET_KEYS = 16
# Small enough for a batch of lookups to fit in the CPU cache.
_KEY_BATCH_SIZE = 8192
_RARE = 255
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_rows(columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of a table given as one array of non-negative integers per column."""
    keys = np.ones(columns.shape[1], np.uint64)
    for column in columns:
        np.add(keys, column, out=keys, dtype=np.uint64, casting="unsafe")
        keys *= _HASH_MULTIPLIER
        keys ^= keys >> np.uint64(32)
    return keys * _HASH_MULTIPLIER


def shard_for_keys(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each key to a shard, independently of the leading bits used for indexing within a shard."""
    return ((keys >> np.uint64(8)) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )


def distinct_rows(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate a columnar table by row hash, returning the distinct rows and each input row's index into them."""
    codes, keys = pd.factorize(hash_rows(columns))
    indices = np.empty(len(keys), np.int64)
    indices[codes] = np.arange(len(codes))
    return columns.take(indices, axis=1), codes


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield (value, slice) for each run of equal values in a sorted array."""
    stops = (
        [*(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        if len(values)
        else []
    )
    return (
        (int(values[start]), slice(start, stop))
        for start, stop in zip([0, *stops], stops)
    )


class HashArray(NamedTuple):
    """A single shard that maps sorted 64-bit keys to rows of counts.

    `directory` holds the start offset of each bucket of keys with the same leading bits, so `tails` stores only the
    bits that follow. With 32-bit tails, the false positive rate is about 1 in 300 million lookups. Only a few rows of
    counts are common, so they are dictionary-encoded as one-byte codes into `values`; the keys at `rare_places` have
    their own rows, appended after the common ones.
    """

    directory: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    rare_places: np.ndarray
    values: np.ndarray

    @classmethod
    def build(
        cls, keys: np.ndarray, counts: np.ndarray, tail_type: type = np.uint32
    ) -> "HashArray":
        """Build a shard from distinct keys and their counts, given as one array per column."""
        order = np.argsort(keys)
        keys = keys[order]
        rows, codes = distinct_rows(counts)
        common_codes = np.argsort(-np.bincount(codes), kind="stable")[:_RARE]
        short_codes = np.full(rows.shape[1], _RARE, np.uint8)
        short_codes[common_codes] = np.arange(len(common_codes))
        codes = codes[order]
        rare_indices = np.flatnonzero(short_codes[codes] == _RARE)
        prefix_bits = max(1, (len(keys) // _BUCKET_KEYS).bit_length())
        buckets, tails = _split_keys(keys, prefix_bits, np.dtype(tail_type))
        directory = np.searchsorted(buckets, np.arange(2**prefix_bits + 1))
        values = rows[:, np.concatenate([common_codes, codes[rare_indices]])]
        return cls(
            downcast_unsigned(directory),
            tails,
            short_codes[codes],
            downcast_unsigned(rare_indices),
            downcast_unsigned(values.ravel()),
        )

    def find(self, keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each key's bucket and return the indices of matched keys and their `width` count columns."""
        if not len(self.tails):
            return np.empty(0, np.int64), np.empty((width, 0), np.int64)
        buckets, tails = _split_keys(
            keys, len(self.directory).bit_length() - 1, self.tails.dtype
        )
        start, stop = (
            self.directory.take(buckets + offset).astype(np.int64) for offset in (0, 1)
        )
        positions, last = start.copy(), stop - 1
        for power in reversed(range(int((last - start).max(initial=0)).bit_length())):
            steps = np.minimum(last - positions, 1 << power)
            positions += steps * (self.tails.take(positions + steps) <= tails)
        matched = np.flatnonzero(
            (self.tails.take(positions, mode="clip") == tails) & (start < stop)
        )
        positions = positions.take(matched)
        codes = self.codes.take(positions).astype(np.int64)
        rare = np.flatnonzero(codes == _RARE)
        codes[rare] += np.searchsorted(
            self.rare_places, positions[rare].astype(self.rare_places.dtype)
        )
        return matched, self.values.reshape(width, -1).take(codes, axis=1)


class HashTable:
    """A table of `width` counts per key, stored as one `HashArray` file per shard and memory-mapped lazily."""

    def __init__(self, folder: TaskFolder, name: str, shards: int, width: int):
        self.folder = folder
        self.name = name
        self.shards = shards
        self.width = width
        self._mapped: dict[int, HashArray] = {}

    def store(self, shard: int, array: HashArray) -> None:
        """Write a shard file atomically."""
        self.folder.put(self._file(shard), dump_arrays(_MAGIC, array))

    def lookup(self, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Look up each key in its given shard and return the counts by column. Missing keys get zeros."""
        counts = np.zeros((self.width, len(keys)), np.int64)
        order = np.argsort(shards, kind="stable")
        for shard, run in runs(shards[order]):
            if shard not in self._mapped:
                self._mapped[shard] = HashArray(
                    *load_arrays(_MAGIC, _memory_map(self.folder, self._file(shard)))
                )
            for start in range(run.start, run.stop, _KEY_BATCH_SIZE):
                batch_indices = order[start : min(start + _KEY_BATCH_SIZE, run.stop)]
                matched, values = self._mapped[shard].find(
                    keys.take(batch_indices), self.width
                )
                for column, matched_values in zip(counts, values):
                    column.put(batch_indices.take(matched), matched_values)
        return counts

    def _file(self, shard: int) -> str:
        return f"{self.name}/{shard:07d}.bin"


def _split_keys(
    keys: np.ndarray, prefix_bits: int, tail_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    tails = keys >> np.uint64(max(0, 64 - prefix_bits - 8 * tail_type.itemsize))
    return (keys >> np.uint64(64 - prefix_bits)).view(np.int64), tails.astype(tail_type)


def _memory_map(folder: TaskFolder, key: str) -> pa.Buffer:
    """Memory-map a file, first caching it in the executor's SparkFiles directory if its storage is not mounted."""
    if not folder.is_mounted:
        cache = TaskFolder(
            f"file:{os.path.abspath(SparkFiles.getRootDirectory())}/{xxh3_128_hexdigest(folder.uri)}"
        )
        if not os.path.exists(cache.path(key)):
            cache.put(key, folder.chunks(key))
        folder = cache
    with pa.memory_map(folder.path(key)) as mapped:
        return mapped.read_buffer()
