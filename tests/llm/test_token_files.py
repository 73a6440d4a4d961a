"""Tests for token files and their patched frame-of-reference (PFOR) block encoding."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from landfall.llm.pfor import BLOCK, Blocks
from landfall.llm.queries import WORD_TOKENIZER
from landfall.llm.token_files import read_token_files, write_token_files
from landfall.llm.tokenizing import load_library_encoder, get_tokenizer_path
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose


@pytest.fixture
def encoder(spark):
    return load_library_encoder(spark, get_tokenizer_path(WORD_TOKENIZER))


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1)),
    st.integers(1, 40),
    st.integers(0, 100),
    st.data(),
)
def test_pfor_round_trips_arbitrary_values_and_ranges(
    values, repeats, percentile, data
):
    values = np.repeat(np.array(values, np.uint32), repeats)
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    blocks = Blocks.encode(values, percentile)
    assert blocks.decode(0, len(values)).tolist() == values.tolist()
    assert blocks.decode(start, stop).tolist() == values[start:stop].tolist()


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 50_000 + np.arange(BLOCK, dtype=np.uint32) % 8
    values[[5, 99]] = 2**31, 2**32 - 1
    blocks = Blocks.encode(values)
    assert (blocks.bases.tolist(), blocks.planes.nbytes) == ([50_000], 3 * BLOCK // 8)
    assert blocks.exception_places.tolist() == [5, 99]


def test_documents_round_trip_in_doc_id_order(spark, tmp_path, encoder, word_tokenizer):
    rows = [*EDGE_CASE_ROWS, *((1000 - 7 * n, prose(n, 5 * n)) for n in range(60))]
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, rows), encoder, str(output_dir), end_id=2, file_tokens=1000
    )
    assert len(list(output_dir.glob("*.pfor"))) > 10
    (output_dir / "part-999999-000000.pfor").write_bytes(b"left by a lost task")

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids = [
        [*word_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], offset, len(tokens), np.array(tokens, "<u4").tobytes())
        for row, offset, tokens in zip(rows, offsets, ids)
    ]
    assert_rows(read_token_files(spark, str(output_dir)), expected)
    assert_rows(
        read_token_files(spark, str(output_dir), expected[30][1] - 1, expected[41][1]),
        expected[30:41],
    )


def test_task_retry_after_partial_write_stores_each_document_once(
    spark, tmp_path, encoder
):
    class FailingEncoder:
        calls = 0

        def get(self):
            self.calls += 1
            if self.calls == 4 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "lost").touch()
                raise OSError("executor lost")
            return encoder.get()

    docs_df = documents(spark, [(n, prose(n, 100)) for n in range(80)])
    for name, run_encoder in (("calm", encoder), ("repeated", FailingEncoder())):
        write_token_files(
            docs_df, run_encoder, str(tmp_path / name), end_id=2, file_tokens=100
        )
    assert (tmp_path / "lost").exists()
    baseline_df, retried_df = (
        read_token_files(spark, str(tmp_path / name)) for name in ("calm", "repeated")
    )
    assert_rows(retried_df, baseline_df.collect())


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path, encoder, no_docs
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(no_docs, encoder, output_dir, end_id=2)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, encoder, output_dir, end_id=2)
