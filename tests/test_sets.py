"""Tests for set operators, checked against brute-force implementations."""

from collections import Counter
from itertools import combinations, permutations
from math import log10

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.brute_force import scores_to_rows, best_scores, token_set
from tests.helpers import (
    SETS_SCHEMA,
    frame,
    get_physical_plan,
    random_collections,
    spy_row_counts,
    rows,
    settings,
)
from weftline.operators.sets import (
    candidates,
    grouped,
    incremental,
    linkage,
    minhash,
    patterns,
    tokens,
)
from weftline.operators.sets.catalog import union_sides
from weftline.operators.sets.membership import SetFilter
from weftline.plans.sizing import TASK_ROWS_SETTING
from weftline.plans.snapshots import snapshot

R, S = random_collections(1)


@pytest.fixture
def sides(spark):
    return frame(spark, R, SETS_SCHEMA), frame(spark, S, SETS_SCHEMA)


@pytest.fixture
def many_copies(spark):
    """Return records with identical token sets, whose full self-join would produce 900 million rows."""
    return spark.range(30_000).select("id", lit([1, 2, 3]).alias("tokens"))


def test_token_order_is_consistent_across_sides(spark):
    r = frame(spark, [(0, [1, 2]), (1, [2]), (2, None)], SETS_SCHEMA)
    s = frame(spark, [(0, [2, 1]), (1, [1]), (1, [1])], SETS_SCHEMA)
    ordered_df = tokens.order_tokens(r, s)
    assert rows(ordered_df.where("id != 1")) == [
        ("R", 0, (2, 1)),
        ("R", 2, ()),
        ("S", 0, (2, 1)),
    ]
    assert rows(tokens.find_prefix_candidates(r, s, 0.8)) == [(0, 0, 1.0), (1, 0, 0.5)]


def test_prefix_lengths_are_exact(spark):
    ordered_df = frame(spark, [(n, list(range(n))) for n in (0, 1, 25)], SETS_SCHEMA)
    assert rows(
        tokens.build_prefix_index(ordered_df, 0.28).groupBy("id").agg(F.max("pos"))
    ) == [(1, 1), (25, 19)]


def test_jaccard_scores_for_given_pairs(spark):
    r = frame(spark, [(1, [1, 2]), (1, [3])], SETS_SCHEMA)
    s = frame(spark, [(1, [3, 4]), (2, [9]), (3, [1])], SETS_SCHEMA)
    pairs = frame(spark, [(1, 1), (1, 2)], "r_id bigint, s_id bigint")
    assert rows(tokens.compute_jaccard_scores(pairs, r, s)) == [
        (1, 1, 0.5),
        (1, 2, 0.0),
    ]


@pytest.mark.parametrize("max_array_tokens", [4, 1000])
def test_similar_groups_match_brute_force_for_any_group_size(spark, max_array_tokens):
    groups = [(group_id, token_set(members)) for group_id, (_, members) in enumerate(R)]
    expected = [
        (a, b, len(tokens_a & tokens_b), brute_force.jaccard(tokens_a, tokens_b))
        for (a, tokens_a), (b, tokens_b) in combinations(groups, 2)
        if min(len(tokens_a), len(tokens_b)) >= 2
        and brute_force.jaccard(tokens_a, tokens_b) >= 0.5
    ]
    memberships = [
        (group_id, token)
        for group_id, (_, members) in enumerate(R)
        for token in members or ()
    ]
    result_df = grouped.find_similar_groups(
        frame(spark, memberships, "id bigint, token bigint"), 0.5, 2, max_array_tokens
    )
    assert rows(result_df) == expected


@pytest.mark.parametrize("n_new", [4, 40])
def test_incremental_join_finds_pairs_involving_new_records(spark, n_new):
    r, s = (
        [(record_id, members) for record_id, (_, members) in enumerate(side)]
        for side in (R, S)
    )
    records = union_sides(frame(spark, r, SETS_SCHEMA), frame(spark, s, SETS_SCHEMA))
    existing = snapshot(records.where(col("id") >= n_new))
    new = snapshot(records.where(col("id") < n_new))
    result_df = incremental.find_incremental_pairs(existing, new, 0.5).select(
        "r_id", "s_id", "sim"
    )
    assert rows(result_df) == [
        row for row in scores_to_rows(best_scores(r, s, 0.5)) if min(row[:2]) < n_new
    ]


@pytest.mark.parametrize(
    "crowded",
    [False, True],
    ids=["few records per id", "one id has a third of the records"],
)
def test_minhash_join_has_high_recall_and_exact_scores(spark, any_size, crowded):
    r, s = random_collections(2, 150)
    if crowded:
        r, s = (
            [(0 if i % 3 == 0 else i, members) for i, members in side]
            for side in (r, s)
        )
    expected = best_scores(r, s, 0.5)
    actual = set(
        rows(
            minhash.approx_similarity_join(
                frame(spark, r, SETS_SCHEMA), frame(spark, s, SETS_SCHEMA), 0.5
            )
        )
    )
    assert actual <= set(scores_to_rows(expected))
    assert actual >= {row for row in scores_to_rows(expected) if row[2] >= 0.8}
    assert len(actual) >= 0.9 * len(expected)


def test_minhash_join_handles_duplicate_rows_and_identical_sets(spark):
    def run_join(*sides, recall):
        return rows(
            minhash.approx_similarity_join(
                *(frame(spark, side, SETS_SCHEMA) for side in sides), 0.5, recall
            )
        )

    r, s = random_collections(3, 150)
    assert (
        run_join(r * 40, s * 40, recall=0.3)
        == run_join(r, s, recall=0.3)
        != scores_to_rows(best_scores(r, s, 0.5))
    )
    r, s = (side + [(1000 + i, r[0][1]) for i in range(85)] for side in (r, s))
    assert len(run_join(r, s, recall=0.95)) >= 0.9 * len(best_scores(r, s, 0.5))


def test_token_frequencies_and_prefix_filter_cost(spark):
    r = frame(spark, [(1, [1, 2, 3, 3]), (2, [2, 3]), (3, None)], SETS_SCHEMA)
    s = frame(spark, [(1, [3, 4]), (1, [3])], SETS_SCHEMA)
    assert rows(tokens.count_token_frequencies(r, s)) == [
        (1, 1, 0, 1),
        (2, 2, 0, 2),
        (3, 2, 2, 4),
        (4, 0, 1, 1),
    ]
    # At a 50% threshold the prefixes are [1, 2] and [2, 3] in R, [4, 3] and [3] in S; at 100%, only the first tokens.
    assert rows(tokens.estimate_prefix_filter_cost(r, s, [50, 100])) == [
        (50, 7, 2, 2),
        (100, 4, 0, 0),
    ]


def test_incremental_join_prunes_non_adjacent_periods(spark, monkeypatch):
    """All 300 records on each side have the same tokens, so only the period can prune candidates."""
    candidate_counts = spy_row_counts(monkeypatch, candidates, "pair_join")
    records = snapshot(
        spark.range(300).selectExpr(
            "stack(2, 'R', 'S') side", "id", "array(7L) tokens", "id AS day"
        )
    )
    result_df = incremental.find_incremental_pairs(
        records.where("false", n_rows=0), records, 0.5, period="day"
    )
    assert result_df.count() == 898
    assert sum(candidate_counts) <= 2 * 898


def test_similarity_clusters(sides, any_size):
    edges = [(("R", r_id), ("S", s_id)) for r_id, s_id in best_scores(R, S, 0.7)]
    expected = [
        (*member, min_member[1], size)
        for member, min_member, size in brute_force.weak_components(edges)
    ]
    assert rows(linkage.cluster_by_similarity(*sides, 0.7)) == expected


def test_one_to_one_matching(sides):
    expected = brute_force.greedy_matching(best_scores(R, S, 0.5))
    assert rows(linkage.match_one_to_one(*sides, 0.5)) == scores_to_rows(expected)


def test_mutual_best_matches_avoid_pandas_udf(spark):
    records = [
        (3 * group + n, [*range(10 * group, 10 * group + 4 + n)])
        for group in range(50)
        for n in range(3)
    ]
    matches = linkage.match_one_to_one(*[frame(spark, records, SETS_SCHEMA)] * 2, 0.5)
    assert rows(matches) == [(record_id, record_id, 1.0) for record_id in range(150)]
    assert "Pandas" not in get_physical_plan(matches)


def test_matching_handles_clusters_exceeding_task_row_limit(spark, sides):
    expected = brute_force.greedy_matching(best_scores(R, S, 0.5))
    with settings(spark, {TASK_ROWS_SETTING: "250"}):
        assert rows(linkage.match_one_to_one(*sides, 0.5)) == scores_to_rows(expected)


def test_identical_sets_are_matched_in_bulk(spark, many_copies):
    with settings(spark, {TASK_ROWS_SETTING: "50000"}):
        matches = linkage.match_one_to_one(many_copies, many_copies, 0.5)
        assert rows(matches) == [
            (record_id, record_id, 1.0) for record_id in range(30_000)
        ]


@pytest.mark.parametrize("long_record", [0, 6, 1000])
def test_association_rules(sides, long_record):
    token_sets = [token_set(members) for _, members in R]
    token_counts = Counter(token for members in token_sets for token in members)
    pair_counts = Counter(
        pair for members in token_sets for pair in permutations(members, 2)
    )
    expected = [
        (
            a,
            b,
            n,
            pytest.approx(n / token_counts[a]),
            pytest.approx(n * len(token_sets) / token_counts[a] / token_counts[b]),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= 3 and 2 * n >= token_counts[a]
    ]
    assert (
        rows(patterns.mine_association_rules(sides[0], 3, 0.5, long_record)) == expected
    )


def test_frequent_itemsets(sides, any_size):
    token_sets = [sorted(token_set(members)) for _, members in R]
    support = Counter(
        itemset
        for members in token_sets
        for size in (1, 2, 3)
        for itemset in combinations(members, size)
    )
    expected = sorted(
        (itemset, n) for itemset, n in support.items() if n * 20 >= len(token_sets)
    )
    assert (
        rows(
            patterns.mine_frequent_itemsets(
                sides[0], max_size=3, min_count=2, min_share=0.05
            )
        )
        == expected
    )


def test_set_filter_is_compact_and_has_no_false_negatives(spark, any_size):
    records = spark.range(60_000).selectExpr("id", "array(id, id + 1) AS tokens")
    set_filter = SetFilter.build(
        records.where("id < 30000").union(
            frame(spark, [(-1, []), (-2, None)], SETS_SCHEMA)
        )
    )
    probes = records.selectExpr("id", "array(id + 1, NULL, id, id) AS tokens").union(
        frame(spark, [(-1, [])], SETS_SCHEMA)
    )
    positive_ids = {
        row.id
        for row in set_filter.test(probes).where("maybe_known").select("id").collect()
    }
    assert positive_ids >= set(range(30_000)) and -1 not in positive_ids
    assert len(positive_ids) < 30_000 * 1.01
    assert set_filter.words.n_bytes < 5 * 30_000
