"""Fixtures for the operators' vocabulary and a reference encoder from the `tokenizers` library."""

import pytest
from tokenizers import Tokenizer

from ordermill.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
