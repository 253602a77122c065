"""Test item neighbours when the number of ratings per user is heavily skewed."""

import random
import re
from itertools import permutations

import numpy as np
import pytest

from tests.helpers import (
    LARGE_DATA_CONF,
    frame,
    get_physical_plan,
    spy_row_counts,
    rows,
    settings,
)
from weftline.operators.ratings import neighbours


def test_pairs_are_aggregated_by_item_and_include_heavy_users(
    spark, as_if_large, stored_plans
):
    rng = random.Random(0)
    stars = np.full((14, 30), np.nan)
    for user, n_rated in enumerate([30, 24] + [4] * 12):
        for item in {0, *rng.sample(range(30), n_rated)}:
            stars[user, item] = rng.randint(1, 5)
    is_rated = ~np.isnan(stars)
    centred = np.nan_to_num(stars - np.nanmean(stars, axis=0))
    n_common = is_rated.T.astype(int) @ is_rated
    dots = centred.T @ centred
    expected = [
        (
            a,
            b,
            n_common[a, b],
            pytest.approx(dots[a, b] / np.sqrt(dots[a, a] * dots[b, b]), abs=1e-6),
        )
        for a, b in permutations(range(30), 2)
        if n_common[a, b] >= 3 and dots[a, b] > 1e-9
    ]
    ratings = [
        (user, item, int(stars[user, item]))
        for user, item in np.argwhere(is_rated).tolist()
    ]
    neighbours_df = neighbours.find_item_neighbours(
        frame(spark, ratings, "user_id bigint, item_id bigint, stars int"), k=30
    )
    assert rows(neighbours_df.drop("rank")) == expected
    assert re.search(r"hashpartitioning\(a#\w+, lane#", "".join(stored_plans))


def test_predictions_prune_pairs_with_too_few_common_raters(spark, monkeypatch):
    """Items 0 and 1 have the same three raters. Every other item pair shares at most two."""
    pair_counts = spy_row_counts(
        monkeypatch, neighbours._ItemSimilarityModel, "_dot_products"
    )
    raters = [(0, 1, 2), *((first, first + 1, first + 2) for first in range(20))]
    ratings = [
        (user, item, stars)
        for item, users in enumerate(raters)
        for user, stars in zip(users, (1, 3, 5))
    ]
    ratings_df = frame(spark, ratings, "user_id bigint, item_id bigint, stars int")
    predictions = neighbours.predict_item_based(
        ratings_df, frame(spark, [(2, 0)], "user_id bigint, item_id bigint")
    )
    assert rows(predictions) == [(2, 0, 1, pytest.approx(5))]
    assert sum(pair_counts) < 10


def test_candidate_neighbour_join_bounds_task_size(spark, stored_plans):
    rng = random.Random(1)
    ratings = [
        (user, item, rng.randint(1, 5))
        for user in range(30)
        for item in rng.sample(range(12), 8)
    ]
    ratings_df = frame(spark, ratings, "user_id bigint, item_id bigint, stars int")
    targets_df = frame(
        spark,
        [(user, item) for user in range(30) for item in range(12)],
        "user_id bigint, item_id bigint",
    )
    expected = [
        (*row[:3], pytest.approx(row[3]))
        for row in rows(neighbours.predict_item_based(ratings_df, targets_df))
    ]
    with settings(spark, LARGE_DATA_CONF):
        predictions = neighbours.predict_item_based(ratings_df, targets_df)
        partition_counts = re.findall(
            r"hashpartitioning\(user_id#\w+, neighbour_id#[^)]*, (\d+)\)",
            get_physical_plan(predictions),
        )
        assert rows(predictions) == expected
    assert max(map(int, partition_counts)) > 25
    assert re.search(
        r"partial_sum\(\(value_a#\d+ \* cast\(stars_b#", "".join(stored_plans)
    )
