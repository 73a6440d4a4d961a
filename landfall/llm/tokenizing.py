"""Tokenize text into token ids, caching the encoding of each distinct word per worker.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers. They can be read with
`numpy.frombuffer(ids, "<u4")`, and Spark can slice, measure and hash them without unpacking.
"""

import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from landfall.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    slice_batches,
)
from landfall.llm.columns import select_id_and_text

ID_BYTES = 4
MEMO_BYTES = 64 << 20

_PROBE_TEXT = "It's two  words,\n\n\tor 12 more. Über café\u00a0 \u3000 (end)."


class WordEncoder:
    """Batch encoder that splits texts into words and caches each word's token ids.

    Text is split only at the start of whitespace and between a letter and a following period or comma. Tokenizers with
    regex pre-tokenization never merge across these boundaries; a tokenizer that does is rejected.
    """

    def __init__(
        self, encode_text: Callable[[str], Sequence[int]], memo_bytes: int = MEMO_BYTES
    ):
        self._encode_text = encode_text
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())
        self._ends_space = _build_suffix_table(str.isspace, below=0x10000)
        self._ends_letter = _build_suffix_table(str.isalpha, below=0x800)
        if np.frombuffer(
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py(), "<u4"
        ).tolist() != list(encode_text(_PROBE_TEXT)):
            raise ValueError(
                "this tokenizer does not encode the words of a text independently"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text. The array must not contain nulls."""
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = self._cuts(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = to_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        for delimiters, can_split_after in (
            (b" \n", ~self._ends_space),
            (b".,", self._ends_letter),
        ):
            positions = np.flatnonzero(
                (data[2:] == delimiters[0]) | (data[2:] == delimiters[1])
            )
            is_boundary[positions + 2] = can_split_after[
                data[positions], data[positions + 1]
            ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return packed ids for distinct words. A full cache retains its older half, which holds the common words."""
        if self._words.nbytes + self._ids.nbytes > self._memo_bytes:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(new_words)])
        return self._ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        ids, lengths = array("I"), array("I")
        for encoded in map(self._encode_text, words.cast(pa.string()).to_pylist()):
            ids.extend(encoded)
            lengths.append(len(encoded))
        return to_binary_array(
            np.array(ids, "<u4"), lengths_to_offsets(np.array(lengths))
        )


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_library_encoder(spark: SparkSession, path: str) -> WorkerSingleton:
    """Load an encoder backed by the `tokenizers` library. Its JSON file is read on the driver and sent to workers."""
    return WorkerSingleton(
        spark, _build_library_encoder, Path(path).read_text(encoding="utf-8")
    )


def encode_documents(
    docs_df: DataFrame,
    encoder: WorkerSingleton,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id` and packed `ids` for every input row, including duplicates and null ids, without a shuffle.

    Texts are never truncated, and no special tokens are added. Null or empty text produces no token ids.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.get().encode(batch["text"])}
            )

    return select_id_and_text(docs_df, id_col, text_col).mapInArrow(
        encode_batches, "doc_id bigint, ids binary"
    )


def pack_token_id(token_id: int) -> bytes:
    """Serialize one token id in the packed binary format."""
    return token_id.to_bytes(ID_BYTES, "little")


def _build_library_encoder(definition: str) -> WordEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordEncoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )


def _build_suffix_table(predicate: Callable[[str], bool], below: int) -> np.ndarray:
    """Build a lookup table from a text's last two UTF-8 bytes to whether its last character matches `predicate`."""
    table = np.zeros((256, 256), bool)
    for character in filter(predicate, map(chr, range(below))):
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table
