"""Vocabulary file fixtures for the corpus operator tests."""

import pytest

from pawledger.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from pawledger.llm.tokenizing import vocabulary_path


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return vocabulary_path(WORD_VOCABULARY)


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return vocabulary_path(BYTE_VOCABULARY)
