"""Tests for cover trees and hard negative mining, checked against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_VECTORS,
    VECTORS_SCHEMA,
    clustered_vectors,
    documents,
)
from weftline.llm.cover_trees import CoverTreeSearch, grow_tree
from weftline.llm.hard_negatives import MiningConfig, mine_hard_negatives
from weftline.llm.leaders import TopKMatches


def make_labelled_vectors(vectors):
    return {
        "vector": vectors,
        "vec_id": np.arange(len(vectors))[::-1],
        "label": np.arange(len(vectors)) % 3,
    }


def search_cover_tree(table, queries, k):
    top_k = TopKMatches(len(queries["low"]), k)
    search = CoverTreeSearch(grow_tree(table), queries, top_k)
    search.run()
    return list(zip(*top_k.found())), search.n_verified


@given(
    st.integers(0, 99),
    st.sampled_from([1, 40, 400]),
    st.sampled_from([1, 2, 8]),
    st.sampled_from([0, 0.02, 1]),
    st.sampled_from([0, 3, 256, 2**28]),
)
@settings(deadline=None, max_examples=80)
def test_search_returns_top_k_within_score_range(
    seed, n_rows, n_dimensions, spread, scale
):
    table = make_labelled_vectors(
        np.floor(
            scale * clustered_vectors(seed, n_rows, n_dimensions, 5, spread)
        ).astype(np.int64)
    )
    scores = table["vector"][:12] @ table["vector"].T
    low, high = np.sort(np.random.default_rng(seed).choice(scores, 2, axis=1)).T
    queries = {name: values[:12] for name, values in table.items()}
    queries |= {"low": low, "high": high, "wants_same": np.arange(len(low)) % 2 == 0}
    expected = []
    for n, row in enumerate(scores):
        is_candidate = (
            ((table["label"] == n % 3) == (n % 2 == 0))
            & (low[n] <= row)
            & (row <= high[n])
        )
        is_candidate[n] = False
        expected += [
            (n, -neg_score, vec_id)
            for neg_score, vec_id in sorted(
                zip(-row[is_candidate], table["vec_id"][is_candidate])
            )[:3]
        ]
    assert search_cover_tree(table, queries, 3)[0] == expected


@pytest.mark.parametrize("low, high", [(-(2**62), 2**62), (20_000, 20_100)])
def test_search_prunes_most_clusters_below_or_above_score_range(low, high):
    table = make_labelled_vectors(
        np.floor(256 * clustered_vectors(1, 6000, 16, 60, 0.03)).astype(np.int64)
    )
    queries = {name: values[:100] for name, values in table.items()}
    queries |= {
        "low": np.full(100, low),
        "high": np.full(100, high),
        "wants_same": np.zeros(100, bool),
    }
    matches, n_verified = search_cover_tree(table, queries, 5)
    assert matches and n_verified < 0.1 * 100 * 6000
    assert sorted(grow_tree(table)["leaves"]) == list(range(6000))


def test_sharded_mining_with_duplicate_vectors_matches_brute_force(spark):
    vectors = (
        clustered_vectors(2, 1500, 6, 12, 0.2) * np.linspace(0.5, 2, 1500)[:, None]
    )
    vectors[::3] = vectors[-1]
    values = [(n - 50, vector, n % 4) for n, vector in enumerate(vectors.tolist())]
    config = MiningConfig(n_positives=3, n_negatives=4, low_percent=50, high_percent=95)
    vectors_df = documents(spark, values, VECTORS_SCHEMA)
    is_anchor = col("vec_id") % 20 == 0
    mined = mine_hard_negatives(
        vectors_df, is_anchor, config, shard_values=5000, block_values=3000
    )
    assert (
        rows(mined)
        == brute_force.hard_negatives(
            values, lambda vec_id: vec_id % 20 == 0, 3, 4, 50, 95
        )
        != []
    )


def test_edge_case_rows_and_score_range_boundaries(spark):
    quantised_rows = [
        (1, 1, 0),
        (2, 10, 0),
        (3, 10, 1),
        (4, 8, 1),
        (5, 7, 1),
        (6, 11, 1),
        (7, -10, 0),
        (8, -10, 1),
        (9, 0, 1),
    ]
    values = [
        (vec_id, [x / 256, 0.0], label) for vec_id, x, label in quantised_rows
    ] + EDGE_CASE_VECTORS
    mined = rows(
        mine_hard_negatives(
            documents(spark, [*values, (140, [1e30, 1.0], 0)], VECTORS_SCHEMA),
            lit(True),
        )
    )
    assert mined == brute_force.hard_negatives(values, lambda vec_id: True)
    assert [row[1:] for row in mined if row[0] == 1] == [
        (2, 1, 3, 10, 10),
        (2, 2, 4, 10, 8),
        (130, 1, 9, 0, 0),
    ]


def test_empty_input_and_invalid_config(spark):
    assert (
        rows(mine_hard_negatives(documents(spark, [], VECTORS_SCHEMA), lit(True))) == []
    )
    with pytest.raises(ValueError, match="rising percentages"):
        MiningConfig(low_percent=101)
