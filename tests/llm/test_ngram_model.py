"""Tests for the Kneser-Ney model against a dictionary-based reference implementation."""

from random import Random

import numpy as np
import pytest

from landfall.llm import packets
from landfall.llm.hash_arrays import HashArray, HashTable
from landfall.llm.ngram_model import load_model, score_documents
from landfall.llm.ngram_training import estimate_discounts, train_model
from landfall.sources.task_folder import TaskFolder
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.llm.plain import ReferenceKneserNeyModel


def generate_markov_text(seed: int) -> str:
    """Generate text from a first-order Markov chain."""
    rng, word_ids = Random(seed), [0]
    for _ in range(150):
        word_ids.append((7 * word_ids[-1] + int(rng.paretovariate(1))) % 211)
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_model_scores_match_reference(spark, tmp_path, order):
    train_rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, generate_markov_text(n)) for n in range(30)),
    ]
    eval_rows = [
        *train_rows,
        (200, generate_markov_text(99)),
        (201, prose(7, 500)),
        (202, "never seen"),
    ]
    train_model(
        documents(spark, train_rows),
        str(tmp_path / "the model"),
        order,
        shard_rows=3000,
    )
    reference = ReferenceKneserNeyModel([text for _, text in train_rows], order)
    scores_df = score_documents(
        documents(spark, eval_rows), load_model(spark, str(tmp_path / "the model"))
    )
    assert_rows(scores_df, [reference.row(*row) for row in eval_rows])
    for context in (
        reference.grams("w0 w1 w8")[2][:-1],
        reference.grams("again again")[2][:-1],
    ):
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)


def test_held_out_text_has_lower_perplexity_than_reversed_text(spark, tmp_path):
    model = train_model(
        documents(spark, ((n, generate_markov_text(n)) for n in range(80))),
        str(tmp_path / "model"),
    )
    held_out = generate_markov_text(1000)
    docs_df = documents(
        spark, enumerate([held_out, " ".join(reversed(held_out.split()))])
    )
    original_row, reversed_row = sorted(score_documents(docs_df, model).collect())
    assert original_row.score > original_row.unigram_score
    assert 5 * original_row.perplexity < reversed_row.perplexity


@pytest.mark.parametrize("texts", [[], [None], ["a a a a a a a a"]])
def test_training_handles_corpus_too_small_to_fill_shards(spark, tmp_path, texts):
    model = train_model(
        documents(spark, enumerate(texts)), str(tmp_path / "model"), shard_rows=1
    )
    rows = [(1, "a b"), (2, "")]
    reference = ReferenceKneserNeyModel(texts, 3)
    assert_rows(
        score_documents(documents(spark, rows), model),
        [reference.row(*row) for row in rows],
    )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 30, 4: 15}) == pytest.approx(
        [0, 0.5, 1.1, 2.0]
    )
    assert (
        estimate_discounts({1: 100, 2: 1, 3: 30, 4: 15})
        == estimate_discounts({})
        == [0, 0.5, 1, 1.5]
    )


def test_hash_array_preserves_common_rare_and_large_counts():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 20_000, np.uint64)
    counts = np.stack([rng.zipf(1.3, 10_000).clip(max=2**40), np.arange(10_000) % 3])
    matched_indices, values = HashArray.build(keys[:10_000], counts).find(keys, 2)
    assert matched_indices.tolist() == list(range(10_000)) and np.array_equal(
        values, counts
    )


def test_shard_in_unmounted_store_is_fetched_once(spark, tmp_path):
    class RemoteFolder(TaskFolder):
        is_mounted = False

        def chunks(self, key):
            fetched_keys.append(key)
            return super().chunks(key)

    fetched_keys = []
    folder = RemoteFolder.of(spark, str(tmp_path))
    keys = np.array([2**40, 2**63, 2**50], np.uint64)
    HashTable(folder, "counts", 1, 1).store(
        0, HashArray.build(keys[:2], np.array([[7, 9]]))
    )
    for _ in range(2):
        assert HashTable(folder, "counts", 1, 1).lookup(
            keys, np.zeros(3, np.uint8)
        ).tolist() == [[7, 9, 0]]
    assert len(fetched_keys) == 1


def test_merge_sums_counts_across_many_packets():
    ids = np.stack([np.arange(300_000), np.arange(300_000) * 2**20])
    packet = packets.pack(
        "table", np.zeros(300_000, np.uint8), ids, np.full((1, 300_000), 2)
    )
    merged_ids, counts = packets.merge([packet] * 9, 2, 1)
    assert np.array_equal(np.sort(merged_ids), ids) and (counts == 18).all()
