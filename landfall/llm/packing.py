"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Each chunk is placed to minimize the sum, over all gap sizes (remaining capacities), of the squared number of open
sequences with that gap. This keeps every gap size available, so later chunks can find an exact fit. Opening a sequence
just to add a gap size pays off on an unbounded stream but not on a finite corpus, so a new sequence is opened only when
no existing one has room.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from landfall.llm.batches import WorkerSingleton
from landfall.llm.columns import columns_except
from landfall.llm.tokenizing import ID_BYTES, encode_documents, pack_token_id

POOL_DOCUMENTS = 50_000


class OpenSequences:
    """Tracks the partially filled sequences of one pool, indexed by gap (remaining capacity)."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._by_gap: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence, and return the sequence index and the chunk's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit sequences of {self._capacity}"
            )
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence_idx, self._opened = self._opened, self._opened + 1
        else:
            sequence_idx = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._by_gap[gap - length].append(sequence_idx)
            self._counts[gap - length] += 1
        return sequence_idx, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the gap that minimizes the sum of squares (smallest on ties), or the full capacity if none fits.

        Decrementing a count n changes the sum by 1 - 2n, and incrementing it changes the sum by 2n + 1.
        """
        gaps = np.flatnonzero(self._counts[length:]) + length
        if not gaps.size:
            return self._capacity
        residual_cost = np.where(gaps > length, 2 * self._counts[gaps - length] + 1, 0)
        return int(gaps[np.argmin(1 - 2 * self._counts[gaps] + residual_cost)])


def chunk_documents(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append `end_id` to each document's packed `ids` and split documents longer than `capacity` into chunks.

    The first chunk holds the remainder and the rest are full. Returns one row per chunk with `doc_id`, `piece` (the
    zero-based chunk index), `start`, `length` and packed `ids`.
    """
    terminated = encoded.select(
        "doc_id", concat("ids", lit(pack_token_id(end_id))).alias("ids")
    )
    n_tokens = (F.length("ids") / ID_BYTES).cast("int")
    chunk_ends = sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity))
    start = greatest(col("end") - capacity, lit(0))
    length = least("end", lit(capacity))
    return terminated.select("*", posexplode(chunk_ends).alias("piece", "end")).select(
        "doc_id",
        "piece",
        start.cast("bigint").alias("start"),
        length.cast("bigint").alias("length"),
        substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
    )


def place_pieces(pieces: DataFrame, capacity: int, pools: int) -> DataFrame:
    """Add each chunk's `sequence_id` and `offset` within that sequence, replacing existing columns with these names.

    Chunks are hash-partitioned on `doc_id`, `piece` and `length` into `pools` that are packed independently, longest
    chunk first. Each task streams its rows and keeps only the open sequences in memory. The result does not depend on
    the input partitioning.
    """
    pooled = pieces.select(
        *columns_except(pieces, ("pool", "sequence_id", "offset")),
        pmod(xxhash64("doc_id", "piece", "length"), lit(pools))
        .cast("int")
        .alias("pool"),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, sequences = None, None
        for batch in batches:
            result = np.empty((2, len(batch)), np.int64)
            for row_idx, (pool, length) in enumerate(
                zip(batch["pool"].to_pylist(), batch["length"].to_pylist())
            ):
                if pool != current_pool:
                    current_pool = pool
                    sequences = OpenSequences(capacity)
                sequence_idx, offset = sequences.place(length)
                result[:, row_idx] = sequence_idx * pools + pool, offset
            yield batch.append_column("sequence_id", pa.array(result[0])).append_column(
                "offset", pa.array(result[1])
            )

    ordered = pooled.repartitionById(pools, "pool").sortWithinPartitions(
        "pool", desc("length"), "doc_id", "piece"
    )
    schema = (
        StructType(list(pooled.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return ordered.mapInArrow(pack_partition, schema).drop("pool")


def pack_documents(
    docs: DataFrame,
    encoder: WorkerSingleton,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    pool_documents: int = POOL_DOCUMENTS,
) -> DataFrame:
    """Tokenize, chunk and pack every document without truncation.

    Returns the `chunk_documents` columns plus `ids_crc32`, `sequence_id` and `offset`. Token ids are shuffled with
    their chunk, and the checksum is computed after packing. A null or empty text yields one chunk containing only
    `end_id`. Duplicate rows and rows with a null id are each packed. Other columns are dropped, and empty input
    produces empty output.
    """
    chunks = chunk_documents(
        encode_documents(docs, encoder, id_col, text_col), capacity, end_id
    )
    packed = place_pieces(chunks, capacity, docs.count() // pool_documents + 1)
    return packed.select(
        *chunks.columns, crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its packed `ids` and its chunks' `doc_ids` and `offsets`, in order."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk)
    ).alias("ids")
    chunk_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", ids, *chunk_cols)
    )
