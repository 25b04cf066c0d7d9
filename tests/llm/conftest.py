"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from countylens.workspace import get_shared_folder


@pytest.fixture(scope="session", autouse=True)
def checkpoint_folder(spark):
    return get_shared_folder(spark)


@pytest.fixture(scope="session")
def vocabularies():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def ids_of(vocabularies):
    """Return a function that encodes a whole text into reference token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
