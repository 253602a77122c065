"""Tokenizer fixtures for the corpus operator tests."""

import os
import string

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from weftline.llm import queries


def tiny_tokenizer():
    """Build a minimal byte-level BPE tokenizer that only merges a space with a following lowercase letter."""
    merges = [("Ġ", letter) for letter in string.ascii_lowercase]
    tokens = [
        "<pad>",
        "<s>",
        "</s>",
        *sorted(pre_tokenizers.ByteLevel.alphabet()),
        *map("".join, merges),
    ]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


@pytest.fixture(scope="session")
def tokenizer_dir(tmp_path_factory):
    """Return ``TOKENIZER_DIR``. If it is unset, point it at a temporary directory of stub tokenizers."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        if "TOKENIZER_DIR" not in os.environ:
            stub_dir = tmp_path_factory.mktemp("tokenizers")
            for name in (queries.PACKING_TOKENIZER, queries.STORAGE_TOKENIZER):
                tiny_tokenizer().save(str(stub_dir / name))
            monkeypatch.setenv("TOKENIZER_DIR", str(stub_dir))
        yield os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_dir):
    return queries.tokenizer_file(queries.PACKING_TOKENIZER, tokenizer_dir)


@pytest.fixture(scope="session")
def byte_tokenizer(tokenizer_dir):
    return queries.tokenizer_file(queries.STORAGE_TOKENIZER, tokenizer_dir)
