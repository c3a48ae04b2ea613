"""Shared tokenizer fixtures."""

import os

import pytest
from tokenizers import Tokenizer

from martwright.llm.queries import TOKENIZER_FILE, load_default_encoder


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}.")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")


@pytest.fixture
def encoder(tokenizer_dir):
    return load_default_encoder(tokenizer_dir)
