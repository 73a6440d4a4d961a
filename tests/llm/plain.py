"""Brute-force reference implementations for verifying the corpus operators."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from xxhash import xxh64_intdigest

from landfall.llm.ngram_training import estimate_discounts
from tests.llm.corpus import split_words

START, END = " start", " end"


class ReferenceKneserNeyModel:
    """Textbook implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = estimate_discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)] for n in counts.values()
                ),
            )
            for context, counts in self.followers.items()
        }

    def grams(self, text: str | None) -> list[tuple[str, ...]]:
        tokens = [*[START] * (self.order - 1), *split_words(text), END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple[str, ...]) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / (len(self.words) + 1)
        )
        if ngram[:-1] not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def row(self, doc_id: int | None, text: str | None) -> tuple:
        ngrams = self.grams(text)
        denominator = self.words.total() + len(self.words) + 1
        counts = [self.words[ngram[-1]] for ngram in ngrams]
        log_prob = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        add_one_log_prob = sum(
            math.log10((count + 1) / denominator) for count in counts
        )
        return (
            doc_id,
            len(ngrams),
            sum(map(bool, counts)),
            add_one_log_prob,
            log_prob,
            10 ** (-log_prob / len(ngrams)),
        )


def reference_connected_components(ids: list[int], adjacency: np.ndarray) -> list[int]:
    labels = np.array(ids)
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


def pairwise_hamming_distances(left: list[int], right: list[int]) -> np.ndarray:
    return np.bitwise_count((np.array(left)[:, None] ^ np.array(right)).view(np.uint64))


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
        )
    )


def group_by_sequence(segments: list, capacity: int) -> dict[int, list]:
    """Group segments by sequence in offset order, asserting that they are contiguous and fit within `capacity`."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        *offsets, total = accumulate(
            (segment.length for segment in sequence), initial=0
        )
        assert [segment.offset for segment in sequence] == offsets and total <= capacity
    return sequences
