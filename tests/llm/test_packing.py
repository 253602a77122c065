"""Tests for Karmarkar-Karp differencing and sequence packing."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import TEXTS_SCHEMA, frame, rows
from tests.llm.samples import documents, random_prose, token_ids
from weftline.llm import packing


def reference_differencing_loads(sizes, n_windows):
    """Return sorted window loads from the largest differencing method, applied to full load tuples."""
    partitions = [[size] + [0] * (n_windows - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: max(loads) - min(loads))
        ascending, descending = sorted(partitions.pop()), sorted(
            partitions.pop(), reverse=True
        )
        partitions.append([a + b for a, b in zip(ascending, descending)])
    return sorted(partitions[0])


@pytest.mark.parametrize("n_windows", [1, 2, 3, 10, 60])
def test_differencing_matches_reference_implementation(n_windows):
    sizes = random.Random(n_windows).sample(range(1, 10**9), 50)
    loads = np.bincount(packing.difference(sizes, n_windows), sizes, n_windows)
    assert sorted(loads) == reference_differencing_loads(sizes, n_windows)


def test_windows_are_added_until_none_overflows():
    assert sorted(packing.assign_windows(np.array([6, 6, 6]), capacity=10)) == [0, 1, 2]


def test_splits_documents_only_to_avoid_excess_padding():
    doc_lengths = (
        np.random.default_rng(0).lognormal(3, 1, 2000).astype(int).clip(1, 200)
    )
    assert (
        packing.plan_pool(doc_lengths, 256, max_padding=0.02)[2].tolist()
        == doc_lengths.tolist()
    )
    _, _, chunk_lengths, window_ids = packing.plan_pool(
        np.full(400, 129), 256, max_padding=0.02
    )
    assert np.bincount(window_ids, chunk_lengths).max() <= 256
    assert chunk_lengths.sum() / (256 * (window_ids.max() + 1)) > 0.97


def test_each_token_is_packed_once_and_sequences_have_no_gaps(spark, word_tokenizer):
    docs = [(doc_id, random_prose(doc_id, doc_id * 3)) for doc_id in range(60)] + [
        (None, "no id"),
        (70, None),
        (71, " "),
    ]
    docs.append((72, random_prose(0, 30_000)))
    chunks = packing.pack_documents(
        documents(spark, docs), word_tokenizer, end_id=2, capacity=256
    ).collect()

    tokens_by_doc = defaultdict(bytes)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (len(tokens_by_doc[chunk.doc_id]), len(chunk.ids)) == (
            4 * chunk.start,
            4 * chunk.length,
        )
        tokens_by_doc[chunk.doc_id] += chunk.ids
    doc_ids, texts = zip(*docs)
    assert tokens_by_doc == dict(zip(doc_ids, token_ids(word_tokenizer, texts)))
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (chunk.offset, 4 * chunk.doc_tokens) == (
            sequence_lengths[chunk.sequence_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 256
    assert sum(sequence_lengths.values()) > 0.97 * 256 * len(sequence_lengths)


@pytest.mark.parametrize(
    "n_copies, expected", [(3, [2, 2, 2, 9, 9, 9, 9, 9]), (4, [2, 2, 2, 2])]
)
def test_packs_duplicate_rows_and_pads_sequences(
    spark, word_tokenizer, n_copies, expected
):
    docs = frame(spark, [(1, "")] * n_copies, TEXTS_SCHEMA).coalesce(1)
    chunks = packing.pack_documents(docs, word_tokenizer, end_id=2, capacity=8)
    expected_row = (0, n_copies, (1,) * n_copies, np.array(expected, "<u4").tobytes())
    assert rows(packing.build_padded_sequences(chunks, capacity=8, pad_id=9)) == [
        expected_row
    ]


def test_empty_input(spark, word_tokenizer):
    assert (
        rows(packing.pack_documents(documents(spark, []), word_tokenizer, end_id=2))
        == []
    )
