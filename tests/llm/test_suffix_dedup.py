"""Tests for suffix-array deduplication against a brute-force count of all sliding windows."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.helpers import LARGE_DATA_CONF, rows, settings
from tests.llm import brute_force
from tests.llm.samples import documents, random_prose
from weftline.llm import suffix_arrays
from weftline.llm.batches import lengths_to_offsets
from weftline.llm.suffix_dedup import remove_repeats


@given(st.text("ab\0é", min_size=6, max_size=60), st.integers(1, 6))
@examples(deadline=None)
def test_longest_previous_factors_match_brute_force(text, min_length):
    data = text.encode()
    prefixes = [data[pos : pos + 6] for pos in range(len(data) - 5)]
    suffix_array, lcp = suffix_arrays.build_suffix_array(
        np.frombuffer(data, np.uint8), np.arange(len(prefixes)), 6
    )
    match_lengths = [
        max(
            (len(os.path.commonprefix([prefixes[pos], x])) for x in prefixes[:pos]),
            default=0,
        )
        for pos in suffix_array
    ]
    assert [prefixes[pos] for pos in suffix_array] == sorted(prefixes)
    assert suffix_arrays.longest_previous_factors(
        suffix_array, lcp, min_length
    ).tolist() == [length * (length >= min_length) for length in match_lengths]


@given(
    st.lists(st.text("ab", min_size=9, max_size=70), min_size=1, max_size=3),
    st.sampled_from([1, 2, 5, 9]),
)
@examples(deadline=None, max_examples=300)
def test_equal_windows_share_bucket_and_runs_with_repeats_are_flagged(
    texts, ngram_size
):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    runs = zip(
        *suffix_arrays.find_minimiser_runs(
            data, lengths_to_offsets(list(map(len, texts))), 9, ngram_size
        )
    )
    bucket_by_window, positions = {}, []
    for text_index, start, count, bucket, may_repeat in runs:
        windows = [
            texts[text_index][pos : pos + 9] for pos in range(start, start + count)
        ]
        assert all(
            bucket_by_window.setdefault(window, bucket) == bucket for window in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
        positions += [(text_index, pos) for pos in range(start, start + count)]
    assert positions == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 8)
    ]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize(
    "size", [{}, LARGE_DATA_CONF], ids=["whole buckets", "split buckets"]
)
def test_deduplication_matches_brute_force(spark, size, keep_first):
    rng = random.Random(3)
    passages = [
        random_prose(seed, n_words) for seed, n_words in enumerate([2, 3, 4, 5, 12, 30])
    ] + ["é" * 40, "ab" * 15]

    def generate_text():
        return "".join(
            rng.choice([random_prose(rng.random(), 4), rng.choice(passages)])
            for _ in range(rng.randrange(6))
        )

    docs = [(doc_id, generate_text()) for doc_id in rng.sample(range(-99, 99), 70)] + [
        (100, "x" * 26),
        (101, "y" * 25),
    ]
    with settings(spark, size):
        deduped_df = remove_repeats(
            documents(spark, docs), min_bytes=25, keep_first=keep_first
        )
        assert rows(
            deduped_df.select("doc_id", "spans", "kept")
        ) == brute_force.remove_repeats(docs, 25, keep_first)


def test_finds_repeats_across_chunk_boundaries(spark):
    long_text = random_prose(1, 100_000).encode("ascii", "ignore").decode()
    docs = [
        (1, long_text + long_text[262_000:262_300]),
        (2, long_text[262_044:262_244]),
        (3, long_text[:199]),
    ]
    deduped_df = remove_repeats(documents(spark, docs), keep_first=False).select(
        "doc_id", "spans", "kept"
    )
    assert rows(deduped_df) == brute_force.remove_repeats(docs, 200, keep_first=False)


@pytest.mark.parametrize(
    "keep_first, twice, first", [(True, "twice", "abcdé"), (False, "", "�")]
)
def test_handles_nulls_duplicates_and_split_utf8_characters(
    spark, keep_first, twice, first
):
    docs = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "abcdé"),
        (None, "abcdèz"),
    ]
    deduped_df = remove_repeats(
        documents(spark, docs), min_bytes=4, keep_first=keep_first
    )
    expected = [
        (None, 7, "�z"),
        (1, 0, ""),
        (2, 0, ""),
        (3, 5, twice),
        (3, 5, twice),
        (4, 6, first),
    ]
    assert rows(deduped_df.select("doc_id", "n_bytes", "text")) == expected


def test_handles_empty_input(spark):
    assert rows(remove_repeats(documents(spark, []))) == []
