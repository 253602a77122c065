"""Tests for word co-occurrence, n-grams and the estimates derived from them."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import frame, rows
from weftline.models.next_word import NextWordModel
from weftline.operators.text import cooccurrence, estimates, ngrams


def make_line_words(spark, texts):
    return cooccurrence.tokenize_lines(
        frame(spark, [(text,) for text in texts], "line string")
    )


def random_lines(seed, lengths):
    rng = random.Random(seed)
    return [
        [f"w{int(rng.paretovariate(0.4))}" for _ in range(length)] for length in lengths
    ]


def count_pairs(lines):
    return Counter(pair for line in lines for pair in combinations(line, 2))


def test_computes_and_sorts_relative_frequencies(spark, any_size):
    frequencies_df = cooccurrence.relative_frequency(
        make_line_words(spark, ["a b a c", "B, 2nd c!", "solo", "", None])
    )
    assert [
        tuple(row) for row in cooccurrence.sort_followers(frequencies_df).collect()
    ] == [
        ("a", "c", 2, 0.5),
        ("a", "a", 1, 0.25),
        ("a", "b", 1, 0.25),
        ("b", "c", 2, 2 / 3),
        ("b", "a", 1, 1 / 3),
    ]


@pytest.mark.parametrize("segment_words", [1, 7, 512])
def test_pair_counts_are_independent_of_segment_size(spark, segment_words):
    lines = random_lines(1, [0, 1, 2, 6, 7, 8, 14, 15, 90]) * 2
    line_counts = Counter(pair for line in lines for pair in set(combinations(line, 2)))
    expected = sorted(
        (*pair, count, line_counts[pair]) for pair, count in count_pairs(lines).items()
    )
    assert (
        rows(
            cooccurrence.compute_pair_counts(
                make_line_words(spark, map(" ".join, lines)), segment_words
            )
        )
        == expected
    )


def test_counts_all_pairs_in_very_long_line(spark):
    n = 50_000
    counts_df = cooccurrence.compute_pair_counts(make_line_words(spark, ["a b " * n]))
    n_pairs = n * (n - 1) // 2
    assert rows(counts_df) == [
        ("a", "a", n_pairs, 1),
        ("a", "b", n_pairs + n, 1),
        ("b", "a", n_pairs, 1),
        ("b", "b", n_pairs, 1),
    ]


def test_pairs_and_marginals_match_brute_force(spark):
    lines = random_lines(2, [1, 3, 9, 20])
    words_df = make_line_words(spark, map(" ".join, lines))
    pairs = sorted(count_pairs(lines).elements())
    assert rows(cooccurrence.generate_word_pairs(words_df)) == pairs
    assert rows(cooccurrence.compute_word_marginals(words_df)) == sorted(
        Counter(first for first, _ in pairs).items()
    )


def test_window_cooccurrence_ignores_direction(spark):
    matrix_df = cooccurrence.window_cooccurrence(
        make_line_words(spark, ["b a 9 b c"]), max_distance=2
    )
    assert rows(matrix_df) == [
        ("a", "b", 2, 2.0),
        ("a", "c", 1, 0.5),
        ("b", "b", 1, 0.5),
        ("b", "c", 1, 1.0),
    ]


def test_singleton_ngrams_count_in_denominator(spark, any_size):
    ngrams_df = ngrams.ngram_frequencies(make_line_words(spark, ["a b a b", "a c"]))
    assert rows(ngrams_df) == [
        (1, "", "a", 3, 0.5),
        (1, "", "b", 2, 1 / 3),
        (2, "a", "b", 2, 2 / 3),
    ]


def test_next_word_model_backs_off_to_one_word_context(spark, tmp_path):
    NextWordModel.fit(make_line_words(spark, ["a b z", "c b y", "d b y"])).save(
        str(tmp_path)
    )
    cases_df = make_line_words(spark, ["a b z", "q b y", "q b z"]).selectExpr(
        "array_join(words, '') AS name", "words"
    )
    scores_df = NextWordModel.load(spark, str(tmp_path)).evaluate(cases_df, "name")
    assert rows(scores_df) == [
        ("abz", 2, 2, 2, 1.0),
        ("qby", 2, 1, 1, 0.5),
        ("qbz", 2, 1, 0, 0.0),
    ]


def test_heavy_hitter_pair_counts_are_exact(spark):
    lines = random_lines(3, [8] * 300 + [600])
    counts = count_pairs(lines)
    expected = sorted(
        (*pair, count)
        for pair, count in counts.items()
        if count * 200 >= counts.total()
    )
    assert (
        rows(
            estimates.heavy_pairs(
                make_line_words(spark, map(" ".join, lines)), one_in=200
            )
        )
        == expected
    )


def test_distinct_follower_estimates_are_within_tolerance_and_deterministic(spark):
    lines = random_lines(4, [10] * 500 + [600]) + [
        ["hub", f"x{i}"] for i in range(20_000)
    ]
    counts = count_pairs(lines)
    distinct_counts = Counter(first for first, _ in counts)
    totals = Counter(first for first, _ in counts.elements())
    words_df = make_line_words(spark, map(" ".join, lines))
    estimated = rows(estimates.distinct_followers(words_df))
    assert estimated == [
        (word, totals[word], pytest.approx(distinct_counts[word], rel=0.06))
        for word in sorted(distinct_counts)
    ]
    assert rows(estimates.distinct_followers(words_df.repartition(3))) == estimated


def test_top_followers_include_cumulative_frequency(spark):
    followers_df = cooccurrence.top_followers(
        make_line_words(spark, ["a b a c", "b c"]), k=2
    )
    expected_for_b = [("b", 1, "c", 2 / 3, 2 / 3), ("b", 2, "a", 1 / 3, 1.0)]
    assert rows(followers_df) == [
        ("a", 1, "c", 0.5, 0.5),
        ("a", 2, "a", 0.25, 0.75),
        *expected_for_b,
    ]


def test_word_association_filters_by_count_and_lift(spark):
    """Across 16 pairs, "a b" has a lift of 8, "c d" has a lift of 16/13, and "e f" is below ``min_count``."""
    words_df = make_line_words(spark, ["a b"] * 2 + ["c d"] * 13 + ["e f"])
    assert rows(cooccurrence.word_association(words_df, min_count=2)) == [
        ("a", "b", 2, pytest.approx(3.0))
    ]


def test_word_similarity_uses_typical_next_words(spark):
    texts = [
        "red car",
        "red hat",
        "blue car",
        "blue hat",
        "blue sky",
        "big car",
        "old sky",
        "old man",
    ] * 2
    words_df = make_line_words(spark, [*texts, "red sky", *["x y"] * 200])
    assert rows(ngrams.similar_words(words_df)) == [("blue", "red", 2, 0.666667)]
