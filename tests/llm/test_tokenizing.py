"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.bpe import (
    ByteBpe,
    load_bpe_codec,
    decode_documents,
    merge_symbols,
    round_trip,
)
from landfall.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from landfall.llm.tokenizing import (
    WordEncoder,
    encode_documents,
    load_library_encoder,
    get_tokenizer_path,
)
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS

FRAGMENTS = [
    *" \n\t.,'aZ7é×\x1c\x85\u00a0\u0301\u2003\u3000Σ漢",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    max_size=6,
)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def own_bpe():
    return ByteBpe(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def forgetful_encoder(word_tokenizer):
    return WordEncoder(
        lambda text: reference_token_ids(word_tokenizer, text), memo_bytes=500
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(TEXTS)
def test_encode_matches_tokenizers_library(
    own_bpe, forgetful_encoder, byte_tokenizer, word_tokenizer, texts
):
    for encoder, tokenizer in (
        (own_bpe, byte_tokenizer),
        (forgetful_encoder, word_tokenizer),
    ):
        encoded = encoder.encode(pa.array(["cut off", *texts], pa.string())[1:])
        assert encoded.to_pylist() == [
            packed(reference_token_ids(tokenizer, text)) for text in texts
        ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(
        st.integers(90, 260) | st.integers(0, 50_300) | st.just(50_256), max_size=12
    )
)
def test_decode_matches_tokenizers_library(own_bpe, byte_tokenizer, ids):
    assert own_bpe.decode(pa.array([packed(ids)])).to_pylist() == [
        byte_tokenizer.decode(ids, False)
    ]


def test_merges_lowest_rank_first_and_skips_stale_entries():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (23, 23): (3, 2323)}
    assert merge_symbols([1, 2, 3, 2, 3], merges) == [1, 2323]
    assert merge_symbols([1, 1, 1], merges) == [11, 1]
    assert merge_symbols([], merges) == []


def test_edge_case_documents_round_trip(spark, odd_docs, no_docs, byte_tokenizer):
    codec = load_bpe_codec(spark, get_tokenizer_path(BYTE_TOKENIZER))
    expected = [
        (doc_id, packed(reference_token_ids(byte_tokenizer, text)), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(round_trip(odd_docs, codec), expected)
    assert_rows(
        decode_documents(encode_documents(odd_docs, codec), codec),
        [(n, text) for n, _, text in expected],
    )
    assert_rows(
        decode_documents(
            spark.createDataFrame([(1, None)], "doc_id int, ids binary"), codec
        ),
        [(1, "")],
    )
    assert round_trip(no_docs, codec).collect() == []


def test_library_encoder_matches_full_text_tokenization(
    spark, odd_docs, word_tokenizer
):
    encoded_df = encode_documents(
        odd_docs, load_library_encoder(spark, get_tokenizer_path(WORD_TOKENIZER))
    )
    assert_rows(
        encoded_df,
        [
            (doc_id, packed(reference_token_ids(word_tokenizer, text)))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_rejects_incompatible_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_bpe_codec(spark, get_tokenizer_path(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="independently"):
        WordEncoder(lambda text: [len(text)])
