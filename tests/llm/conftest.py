"""Tokenizer fixtures. TOKENIZER_DIR is the directory containing the vocabulary files."""

import os

import pytest

from starloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from starloom.llm.token_ids import resolve_tokenizer_path


def _get_tokenizer_file(name: str) -> str:
    return resolve_tokenizer_path(
        name, os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR isn't set")
    )


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return _get_tokenizer_file(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return _get_tokenizer_file(BYTE_TOKENIZER)
