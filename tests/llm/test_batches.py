"""The helpers that run inside tasks."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm import brute_force
from tests.llm.samples import random_prose
from weftline.llm import batches, queries, tokenizing, words

EDGE_CASE_FRAGMENTS = [
    *"aB1 .,!?'\n\t\r\x0b\x1c\x85\xa0 　́éİΣ中😀\0",
    "'s",
    "  ",
    "\n\n",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)


def test_blocks_are_bounded_and_keep_every_row():
    texts = ["x" * length for length in [0, 10, 500, 3, 3, 3, 90, 90, 0, 0]]
    source = [
        pa.record_batch({"text": texts[at : at + 3]}) for at in range(0, len(texts), 3)
    ]
    regrouped = [
        block["text"].to_pylist()
        for block in batches.rebatch_by_size(source, "text", 100)
    ]
    assert sum(regrouped, []) == texts
    assert all(sum(map(len, block[:-1])) < 100 for block in regrouped)


def test_no_group_is_split():
    source = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [2, 2], [2, 3], [3, 4])
    ]
    regrouped = [
        block["key"].to_pylist()
        for block in batches.align_batches_to_groups(source, "key")
    ]
    assert regrouped == [[1] * 3, [2] * 3, [3, 3], [4]]


@given(EDGE_CASE_TEXTS)
@settings(deadline=None)
def test_words_end_at_ascii_white_space_only(texts):
    vocabulary, indices, lengths = words.split_words(pa.array(["skipped", *texts])[1:])
    assert vocabulary.take(indices).to_pylist() == [
        word for text in texts for word in brute_force.words(text)
    ]
    assert lengths.tolist() == [len(brute_force.words(text)) for text in texts]


def assert_matches_reference_tokenizer(encoder, tokenizer, texts):
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [own.tolist() for own in np.split(ids, bounds[1:-1])] == expected


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, queries.STORAGE_TOKENIZER])
def test_texts_get_the_same_ids_in_pieces_as_whole(tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(name, tokenizer_dir))
    encoder = tokenizing.CachingTokenizer(tokenizer)

    @given(EDGE_CASE_TEXTS)
    @settings(deadline=None, max_examples=400)
    def compare(texts):
        assert_matches_reference_tokenizer(encoder, tokenizer, texts)

    compare()


def test_a_full_cache_changes_no_id(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2000)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    encoder = tokenizing.CachingTokenizer(tokenizer)
    for seed in (1, 2, 1):
        assert_matches_reference_tokenizer(
            encoder, tokenizer, [random_prose(seed, 300)]
        )


def test_a_tokenizer_with_other_boundaries_is_given_whole_texts(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_reference_tokenizer(
        tokenizing.CachingTokenizer(tokenizer), tokenizer, ["One, two.\nThree", ""]
    )
