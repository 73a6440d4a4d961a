"""Tests for sum-of-squares sequence packing."""

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest

from landfall.llm.packing import (
    OpenSequences,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from landfall.llm.queries import BYTE_TOKENIZER
from landfall.llm.tokenizing import load_library_encoder, get_tokenizer_path
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.llm.plain import group_by_sequence


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(fill_levels: Counter) -> int:
        return sum(
            count**2
            for fill, count in Counter(fill_levels.values()).items()
            if fill < 20
        )

    rng = Random(0)
    sequences = OpenSequences(20)
    fill_levels = Counter()
    for length in (rng.randint(1, 20) for _ in range(300)):
        candidates = [
            seq_id for seq_id, fill in fill_levels.items() if fill + length <= 20
        ] or [len(fill_levels)]
        min_cost = min(
            sum_of_squares(fill_levels + Counter({seq_id: length}))
            for seq_id in candidates
        )
        seq_id, offset = sequences.place(length)
        assert offset == fill_levels[seq_id]
        fill_levels[seq_id] += length
        assert sum_of_squares(fill_levels) == min_cost
    with pytest.raises(ValueError):
        sequences.place(21)


def test_pooled_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = Random(1)
    lengths = [min(2048, int(rng.lognormvariate(6, 0.9)) + 1) for _ in range(6000)]
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id int, length int"
    ).selectExpr("*", "0 AS piece")
    placements = place_pieces(pieces_df, 2048, pools=3).collect()
    assert len(group_by_sequence(placements, 2048)) <= 1.005 * sum(lengths) / 2048
    assert_rows(place_pieces(pieces_df.repartition(5), 2048, pools=3), placements)


def test_packs_each_token_of_edge_case_documents_exactly_once(
    spark, odd_docs, no_docs, byte_tokenizer
):
    encoder = load_library_encoder(spark, get_tokenizer_path(BYTE_TOKENIZER))
    capacity = 121
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array([*byte_tokenizer.encode(text or "").ids, 0], "<u4")
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            chunk = ids[max(0, end - capacity) : end]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    end - len(chunk),
                    len(chunk),
                    chunk.tobytes(),
                    crc32(chunk),
                )
            )
    packed_df = pack_documents(odd_docs, encoder, capacity, end_id=0, pool_documents=10)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)

    sequences = group_by_sequence(packed_df.collect(), capacity).items()
    expected_sequences = [
        (seq_id, b"".join(piece.ids for piece in pieces))
        for seq_id, pieces in sequences
    ]
    assert_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"), expected_sequences
    )
    assert pack_documents(no_docs, encoder, capacity, end_id=0).collect() == []
