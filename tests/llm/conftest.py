"""Fixtures for the vocabularies in TOKENIZER_DIR and the reference tokenizers that define their expected output."""

import base64
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from rentlake.llm.queries import MULTILINGUAL_RANKS, TRAINING_TOKENIZER
from rentlake.llm.vocabulary import (
    SPLIT_PATTERN,
    Vocabulary,
    read_ranks,
    read_tokenizer,
    get_tokenizer_path,
)


@pytest.fixture(scope="session")
def ranks() -> Vocabulary:
    return read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="session")
def ranks_library() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(get_tokenizer_path(MULTILINGUAL_RANKS)).read_bytes().splitlines(),
    )
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "expected",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )


@pytest.fixture(scope="session")
def merges() -> Vocabulary:
    return read_tokenizer(get_tokenizer_path(TRAINING_TOKENIZER))


@pytest.fixture(scope="session")
def merges_library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(TRAINING_TOKENIZER))
