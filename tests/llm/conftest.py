"""Codec fixture that loads the vocabulary once per test session."""

import pytest

from tallystar.llm.vocabulary import load_codec


@pytest.fixture(scope="session")
def codec():
    return load_codec()
