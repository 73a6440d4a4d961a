"""Byte-level BPE encoding and decoding that produces the same token ids and text as the `tokenizers` library.

Merges are applied to a doubly linked list of symbols using a priority queue ordered by rank, so a word of n bytes takes
O(n log n) steps. Only pre-tokenization is delegated to the library, because it depends on the library's Unicode tables.
"""

import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit, raise_error, when
from tokenizers.pre_tokenizers import ByteLevel

from landfall.functions.text import named
from landfall.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    to_bytes_and_offsets,
    slice_batches,
)
from landfall.llm.columns import select_id_and_text
from landfall.llm.tokenizing import ID_BYTES, WordEncoder

_NO_SYMBOL = -1


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply BPE merges, lowest rank first and leftmost on ties. `merges` maps an id pair to (rank, merged id)."""
    queue = [
        (merge, left)
        for left, merge in enumerate(map(merges.get, pairwise(symbols)), 1)
        if merge
    ]
    heapify(queue)
    symbols = [_NO_SYMBOL, *symbols, _NO_SYMBOL]
    prev_index = list(range(-1, len(symbols) - 1))
    next_index = list(range(1, len(symbols) + 1))
    while queue:
        merge, left = heappop(queue)
        right = next_index[left]
        is_stale = merges.get((symbols[left], symbols[right])) != merge
        if is_stale:
            continue
        symbols[left], symbols[right] = merge[1], _NO_SYMBOL
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        for start in (prev_index[left], left):
            if new_merge := merges.get((symbols[start], symbols[next_index[start]])):
                heappush(queue, (new_merge, start))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class ByteBpe:
    """A byte-level BPE codec built from the vocabulary and merges in a tokenizer's JSON definition."""

    def __init__(self, definition: str):
        spec = _validate_tokenizer_spec(json.loads(definition))
        self._vocabulary = vocabulary = spec["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        self._merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._strings = _token_bytes(vocabulary | self._added)
        self._words = WordEncoder(self.encode_text)

    def encode_text(self, text: str) -> list[int]:
        """Encode one text as token ids. Special token strings in the text are encoded as those tokens."""
        ids = []
        for part in self._around_added.split(text):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word, _ in self._splitter.pre_tokenize_str(part):
                ids += merge_symbols(
                    [self._vocabulary[byte] for byte in word], self._merges
                )
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. The array must not contain nulls."""
        return self._words.encode(texts)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids by concatenating its tokens' bytes."""
        data, offsets = to_bytes_and_offsets(packed_ids)
        content, token_offsets = to_bytes_and_offsets(
            self._strings.take(data.view("<u4").clip(max=len(self._strings) - 1))
        )
        texts = to_binary_array(content, token_offsets[offsets // ID_BYTES]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def load_bpe_codec(spark: SparkSession, path: str) -> WorkerSingleton:
    """Load a codec from a tokenizer JSON file, for use with this module's functions and `encode_documents`."""
    definition = Path(path).read_text(encoding="utf-8")
    _validate_tokenizer_spec(json.loads(definition))
    return WorkerSingleton(spark, ByteBpe, definition)


def decode_documents(
    encoded: DataFrame,
    codec: WorkerSingleton,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Decode each row of packed token ids, including special tokens, and return `doc_id` and `text`.

    Null or empty input decodes to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.get().decode(batch["ids"])}
            )

    ids = coalesce(named(ids_col), lit(b""))
    valid_ids = when(length(ids) % ID_BYTES == 0, ids).otherwise(
        raise_error("packed ids end in part of an id")
    )
    ids_df = encoded.select(
        named(id_col).cast("bigint").alias("doc_id"), valid_ids.alias("ids")
    )
    return ids_df.mapInArrow(decode, "doc_id bigint, text string")


def round_trip(
    docs: DataFrame,
    codec: WorkerSingleton,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode and decode each full text in one pass, returning `doc_id`, the packed `ids` and the `decoded` text.

    Null text is treated as empty and yields no token ids. Duplicate rows and rows with a null id are preserved; other
    columns are dropped.
    """

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids = codec.get().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "decoded": codec.get().decode(ids),
                }
            )

    texts = select_id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(
        encode_and_decode, "doc_id bigint, ids binary, decoded string"
    )


def _validate_tokenizer_spec(spec: dict) -> dict:
    """Return `spec` unchanged, or raise ValueError if it uses features beyond plain byte-level BPE."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return spec


def _token_bytes(vocabulary: Mapping[str, int]) -> pa.Array:
    """Build a lookup array from token id to bytes, with a trailing empty entry for out-of-vocabulary ids.

    In token strings, printable bytes map to themselves and the remaining bytes map, in order, to U+0100 and up.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(0x100)) - set(printable))
    byte_map = {chr(byte): byte for byte in printable} | {
        chr(0x100 + n): byte for n, byte in enumerate(unprintable)
    }
    id_to_bytes = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        id_to_bytes[token_id] = (
            bytes(map(byte_map.get, token))
            if byte_map.keys() >= set(token)
            else token.encode()
        )
    return pa.array(id_to_bytes, pa.binary())
