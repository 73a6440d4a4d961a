"""Fixtures shared by the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from landfall.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from landfall.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture
def odd_docs(spark):
    """Edge-case documents in several partitions, with extra columns whose names collide with the operators' own."""
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    """An empty documents DataFrame that the optimizer cannot detect as empty."""
    return documents(spark, [])


@pytest.fixture(scope="session")
def byte_tokenizer():
    """The bundled byte-level tokenizer."""
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer():
    """The bundled tokenizer with end-of-word markers."""
    return Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
