"""Tests for the Chosen Path similarity join, checked against brute-force all-pairs similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import rows, settings
from tests.llm import brute_force
from tests.llm.samples import INTERNAL_COLUMN_NAMES, documents, random_prose
from weftline.llm import chosen_paths, overlaps, tiles
from weftline.llm.keys import KEY_COLUMNS, with_row_key, split_by_bloom_filter
from weftline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
    find_similar_pairs,
)
from weftline.llm.shingles import min_matching_hashes, recall_bound
from weftline.plans.sizing import TASK_ROWS_SETTING
from weftline.plans.snapshots import snapshot


def make_duplicate_clusters():
    """Generate near and exact duplicates, a chain of cumulative edits, and unrelated texts that share a passage."""
    rng = random.Random(5)

    def replace_random_words(text, n_edits):
        words = text.split()
        for pos in rng.sample(range(len(words)), n_edits):
            words[pos] = random_prose(rng.random(), 1) + "x"
        return " ".join(words)

    texts = [
        replace_random_words(random_prose(0, 150), rng.randrange(3)) for _ in range(30)
    ]
    texts += [
        replace_random_words(random_prose(seed, 100), rng.randrange(4))
        for seed in range(1, 15)
        for _ in range(3)
    ]
    texts += [
        f"{random_prose(99, 30)} {random_prose(seed, 60)}" for seed in range(100, 130)
    ]
    for _ in range(12):
        texts.append(replace_random_words(texts[-1], 1))
    texts += [texts[0].title(), "two words", "Two  words", "two"]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_duplicate_classes_match_brute_force(spark):
    docs = make_duplicate_clusters()
    assert rows(
        duplicate_classes(documents(spark, docs))
    ) == brute_force.duplicate_classes(docs)


def test_bucket_splitting_tiling_and_extra_runs_preserve_results(spark, monkeypatch):
    monkeypatch.setattr(chosen_paths, "_EXPECTED_DEPTH", 1)
    docs = make_duplicate_clusters()
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", TASK_ROWS_SETTING: "800"}
    ):
        actual = duplicate_classes(
            documents(spark, docs), SimilarityConfig(bucket_size=4)
        )
        assert rows(actual) == brute_force.duplicate_classes(docs)


def variant(positions, suffix=""):
    """Return a fixed 200-word text with the words at the given positions modified."""
    return " ".join(
        f"{word}x{suffix}" if pos in positions else word
        for pos, word in enumerate(random_prose(7, 200).split())
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of sets and shingles that each join sends for comparison."""
    counts, original_pairs = [], tiles.Tiling.pairs

    def spy_pairs(tiling, settled):
        result = original_pairs(tiling, settled)
        counts.append(
            tuple(
                result.selectExpr("inline(sets)")
                .selectExpr("count(1)", "sum(size(difference))")
                .first()
            )
        )
        return result

    monkeypatch.setattr(tiles.Tiling, "pairs", spy_pairs)
    return counts


def test_large_cluster_of_mixed_variants_matches_brute_force(spark):
    rng = random.Random(1)
    single_edit = [variant({pos}) for pos in range(100)]
    multi_edit = [variant(rng.sample(range(0, 200, 9), 3)) for _ in range(200)]
    unique_suffix = [
        f"{variant({})} {random_prose(seed, rng.randrange(10, 60))}"
        for seed in range(100, 200)
    ]
    edit_chain = [variant(range(0, 5 * n, 5)) for n in range(30)]
    docs = list(
        enumerate(
            [
                *single_edit,
                *single_edit[:5],
                *multi_edit,
                *multi_edit[:5],
                *unique_suffix,
                *edit_chain,
                random_prose(8, 200),
            ]
        )
    )
    docs_df = documents(spark, docs)
    config = SimilarityConfig(recall=1 - 1e-7)
    with settings(spark, {TASK_ROWS_SETTING: "10000"}):
        assert rows(
            duplicate_classes(docs_df, config)
        ) == brute_force.duplicate_classes(docs)
        distinct_docs = list(
            {text: (doc_id, text) for doc_id, text in reversed(docs)}.values()
        )[::-1]
        pairs = rows(find_similar_pairs(docs_df, config).select("doc_a", "doc_b"))
    assert pairs == sorted(
        tuple(sorted(pair)) for pair in brute_force.similar_pairs(distinct_docs)
    )


@pytest.mark.parametrize("n_own_words, n_links", [(2, 2999), (40, 0)])
def test_template_with_unique_suffixes_skips_pairwise_comparison(
    spark, compared, n_own_words, n_links
):
    template = variant({})
    docs = [
        (n, " ".join([template, *(f"w{n}x{pos}" for pos in range(n_own_words))]))
        for n in range(3000)
    ]
    assert rows(duplicate_classes(documents(spark, docs))) == [
        (n, 0 if n_links else n, n_links) for n in range(3000)
    ]
    assert compared[0][0] < 30


def test_comparison_input_scales_linearly_with_variant_count(spark, compared):
    rng = random.Random(2)
    words = random_prose(7, 200).split()
    edit_positions = [rng.sample(range(200), 3) for _ in range(4000)]
    docs = [
        (n, " ".join(f"x{n}" if pos in positions else w for pos, w in enumerate(words)))
        for n, positions in enumerate(edit_positions)
    ]
    for n_docs in (2000, 4000):
        assert (
            duplicate_classes(documents(spark, docs[:n_docs]))
            .where("n_links > 0")
            .count()
            > n_docs / 2
        )
        n_sets, n_shingles = compared[-1]
        assert n_sets <= 3.1 * n_docs and n_shingles <= 31 * n_sets


@pytest.mark.parametrize("seed", range(6))
def test_tile_similarities_match_exact_jaccard_for_any_centres(monkeypatch, seed):
    monkeypatch.setattr(overlaps, "_PAIRS_AT_ONCE", 500)
    rng = random.Random(seed)

    def make_random_tile(n_sets):
        centre = set(rng.sample(range(60), rng.choice([0, 30])))
        differences = [
            {*rng.sample(range(60), 4), *rng.sample(range(60, 600), 3)}
            for _ in range(n_sets)
        ]
        sets = [
            {"n_shingles": len(centre ^ diff), "difference": list(diff)}
            for diff in differences
        ]
        batch = pa.record_batch(
            {"centre": pa.array([list(centre)], pa.list_(pa.int64())), "sets": [sets]}
        )
        return overlaps.Tile(batch.to_struct_array()[0]), [
            centre ^ diff for diff in differences
        ]

    (left, left_sets), (right, right_sets) = make_random_tile(100), make_random_tile(70)
    for other, other_sets in [(right, right_sets), (left, left_sets)]:
        actual = np.vstack(
            [jaccard for _, jaccard in overlaps.similarities(left, other)]
        )
        expected = np.array(
            [[len(a & b) / len(a | b) for b in other_sets] for a in left_sets]
        )
        assert np.array_equal(
            actual, np.triu(expected, 1) if other is left else expected
        )


def test_includes_pairs_at_threshold_and_excludes_pairs_below(spark):
    texts = [[f"w{seed}x{pos}" for pos in range(104)] for seed in range(1000)]
    docs = [(2 * seed, " ".join(words)) for seed, words in enumerate(texts)]
    docs += [
        (2 * seed + 1, " ".join(words[: 84 - seed % 2]))
        for seed, words in enumerate(texts)
    ]
    pairs = set(rows(find_similar_pairs(documents(spark, docs))))
    assert pairs <= {(2 * seed, 2 * seed + 1, 0.8) for seed in range(0, 1000, 2)}
    assert len(pairs) >= 499


def test_deeper_runs_need_more_repetitions():
    min_matches = min_matching_hashes(0.8, 1e-4)
    assert recall_bound(0.8, min_matches, [1]) == pytest.approx(
        0.75 * 0.8 + 0.25 * 0.96, abs=0.001
    )
    assert (
        recall_bound(0.8, min_matches, [7] * 5)
        < 0.99
        < recall_bound(0.8, min_matches, [7] * 15)
    )


EDGE_CASE_DOCS = [
    (1, None),
    (2, None),
    (3, ""),
    (3, ""),
    (4, "a b"),
    (4, "a b"),
    (None, "A b"),
    (None, "c"),
    (5, "d"),
    (5, "e"),
]


def test_edge_case_rows(spark):
    long_text = random_prose(1, 60_000)
    classes = rows(
        duplicate_classes(
            documents(
                spark, [*EDGE_CASE_DOCS, (6, long_text), (7, f"{long_text} and more")]
            )
        )
    )
    empty_doc_rows = [(1, 1, 0), (2, 2, 0), (3, 3, 0), (3, 3, 0)]
    assert classes == [
        (None, None, 0),
        (None, 4, 2),
        *empty_doc_rows,
        *[(4, 4, 2)] * 2,
        *[(5, 5, 0)] * 2,
        (6, 6, 1),
        (7, 6, 1),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs = with_row_key(
        spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs, snapshot(docs.where("doc_id % 20 = 0").select(*KEY_COLUMNS))
    )
    assert candidates_df.where("doc_id % 20 = 0").count() == 1000
    assert (
        candidates_df.count() < 1300
        and candidates_df.count() + unmatched_df.count() == 20_000
    )


def test_keeps_one_row_per_duplicate_class(spark):
    expected = [
        (None, "c"),
        (1, None),
        (2, None),
        (3, ""),
        (4, "a b"),
        (5, "d"),
        (5, "e"),
    ]
    assert rows(drop_near_duplicates(documents(spark, EDGE_CASE_DOCS))) == [
        (*row, *INTERNAL_COLUMN_NAMES) for row in expected
    ]


def test_empty_input(spark):
    assert rows(duplicate_classes(documents(spark, []))) == []
