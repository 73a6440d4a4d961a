"""Text scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

A model is a folder of hash tables written by `ngram_training`. `words` stores each word's id and count. For each
length n, `grams-n` stores the adjusted count of every n-gram, and `contexts-n` stores, for every n-word context, the
sum of its successors' adjusted counts and how many of those counts are 1, 2 and 3+. Nothing is pruned or quantized.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from landfall.llm.batches import downcast_unsigned, lengths_to_offsets, slice_batches
from landfall.llm.columns import select_id_and_text
from landfall.llm.hash_arrays import HashTable, hash_rows, shard_for_keys
from landfall.sources import files
from landfall.sources.task_folder import TaskFolder

MODEL_FILE = "model.json"

_SCORED_BYTES = 2 << 20
_START_ID = 0
# Words never contain spaces, so a space is safe to use as the end-of-text token.
_END_TOKEN = b" "
_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double, perplexity double"


class Tokens(NamedTuple):
    """A tokenized batch of texts: distinct token hashes, each token's index into them, and each text's start offset.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    """

    keys: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize an array of texts. The array must not contain nulls."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = split.flatten().cast(pa.large_binary()).dictionary_encode()
        codes = words.indices.to_numpy()
        is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(split.value_lengths().to_numpy())
        ]
        keys = np.fromiter(
            map(
                xxh3_64_intdigest,
                [*words.dictionary.to_numpy(zero_copy_only=False), _END_TOKEN],
            ),
            np.uint64,
        )
        return cls(
            keys,
            np.insert(codes[is_word], offsets[1:], len(keys) - 1),
            offsets + np.arange(len(offsets)),
        )

    def windows(self, word_ids: np.ndarray, order: int) -> np.ndarray:
        """Return the ids of the n-gram ending at each token, by column. Each text is left-padded with start tokens."""
        ids = downcast_unsigned(word_ids)[self.codes]
        position_in_text = np.arange(len(ids)) - np.repeat(
            self.offsets[:-1], np.diff(self.offsets)
        )
        shifted = (
            np.where(position_in_text >= lag, np.roll(ids, lag), _START_ID)
            for lag in reversed(range(order))
        )
        return np.stack(list(shifted))


@dataclass(frozen=True)
class NgramModel:
    """The location of a model's tables, along with its metadata.

    `discounts` holds the discounts for counts 0, 1, 2 and 3+ at each n-gram length. `empty_context` is the row that
    `contexts-0` would hold.
    """

    folder: TaskFolder
    order: int
    n_tokens: int
    n_words: int
    shard_rows: int
    discounts: Sequence[Sequence[float]] = ()
    empty_context: Sequence[int] = (0, 0, 0, 0)

    def table(self, kind: str, length: int = 1) -> HashTable:
        """Return the `words` table, or the `grams` or `contexts` table for the given length."""
        n_shards = (
            self.n_words if length == 1 else self.n_tokens
        ) // self.shard_rows + 1
        name = kind if kind == "words" else f"{kind}-{length}"
        return HashTable(
            self.folder, name, n_shards, {"words": 2, "grams": 1, "contexts": 4}[kind]
        )

    def word_ids(
        self, word_table: HashTable, tokens: Tokens
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each distinct token's id and training count. Unknown tokens share an id that no n-gram uses."""
        ids, counts = word_table.lookup(
            tokens.keys, shard_for_keys(tokens.keys, word_table.shards)
        )
        return np.where(counts > 0, ids, self.n_words + 1), counts


def get_ngram_shards(table: HashTable, ids: np.ndarray) -> np.ndarray:
    """Assign each n-gram to a shard by its last two words, which spreads frequent words across shards to avoid skew."""
    return shard_for_keys(hash_rows(ids[-2:]), table.shards)


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model from a folder written by `train_model`."""
    metadata = json.loads(files.read_text(spark, files.join(folder, MODEL_FILE)))
    return NgramModel(TaskFolder.of(spark, folder), **metadata)


def score_documents(
    docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score the full text of each document. Workers memory-map the model files, so no shuffle is needed.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `unigram_score` (baseline log10 probability with
    add-one smoothing), `score` (log10 probability under the model) and `perplexity`. Null or empty text is scored as a
    single end token. Duplicate rows and rows with a null id are scored normally, and other columns are dropped.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in slice_batches(batches, "text", _SCORED_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **scorer.scores(Tokens.of(batch["text"]))}
            )

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        score_batches, _SCORE_SCHEMA
    )


class _Scorer:
    """A per-task scorer that caches the model's memory-mapped shards."""

    def __init__(self, model: NgramModel):
        self.model = model
        self.words = model.table("words")
        self.grams = {
            length: model.table("grams", length) for length in range(1, model.order + 1)
        }
        self.contexts = {
            length: model.table("contexts", length) for length in range(1, model.order)
        }

    def scores(self, tokens: Tokens) -> dict[str, np.ndarray]:
        model = self.model
        starts = tokens.offsets[:-1]
        n_tokens = np.diff(tokens.offsets)
        word_ids, counts = model.word_ids(self.words, tokens)
        unigram_log_probs = np.log10(
            (counts + 1) / (model.n_tokens + model.n_words + 1)
        )
        score = np.add.reduceat(np.log10(self._probabilities(tokens, word_ids)), starts)
        return {
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(
                (counts > 0)[tokens.codes], starts, dtype=np.int64
            ),
            "unigram_score": np.add.reduceat(unigram_log_probs[tokens.codes], starts),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }

    def _probabilities(self, tokens: Tokens, word_ids: np.ndarray) -> np.ndarray:
        """Compute each token's probability, interpolating from a uniform distribution up to the longest context.

        The uniform distribution covers the vocabulary plus the unknown word. Unigrams are looked up once per distinct
        word, and longer entries only if their suffix was found.
        """
        model = self.model
        windows = tokens.windows(word_ids, self.model.order)
        if not model.n_tokens:
            return np.ones(len(tokens.codes))
        (counts,) = self._lookup(self.grams, word_ids[None])
        probs = self._interpolated(
            1, counts, model.empty_context, 1 / (model.n_words + 1)
        )[tokens.codes]
        positions = np.arange(len(probs))
        counts = counts[tokens.codes]
        prev_codes = tokens.windows(np.arange(1, len(word_ids) + 1), 2)[0]
        context = self._lookup(
            self.contexts, np.append(_START_ID, word_ids)[None]
        ).take(prev_codes, axis=1)
        for length in range(2, model.order + 1):
            if length > 2:
                context = self._lookup(
                    self.contexts, windows[-length:-1].take(positions, axis=1)
                )
            is_known = context[0] > 0
            positions = positions[is_known]
            counts = counts[is_known]
            context = context.compress(is_known, axis=1)
            counts[counts > 0] = self._lookup(
                self.grams, windows[-length:].take(positions[counts > 0], axis=1)
            )[0]
            probs[positions] = self._interpolated(
                length, counts, context, probs[positions]
            )
        return probs

    def _interpolated(
        self,
        length: int,
        counts: np.ndarray,
        context: Sequence,
        lower_probs: np.ndarray,
    ) -> np.ndarray:
        discounts = np.array(self.model.discounts[length - 1])
        discount_mass = sum(
            discount * n_grams for discount, n_grams in zip(discounts[1:], context[1:])
        )
        return (
            counts - discounts[counts.clip(max=3)] + discount_mass * lower_probs
        ) / context[0]

    @staticmethod
    def _lookup(tables: dict[int, HashTable], ids: np.ndarray) -> np.ndarray:
        table = tables[len(ids)]
        return table.lookup(hash_rows(ids), get_ngram_shards(table, ids))
