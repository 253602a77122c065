"""Test trained models for exact properties on small inputs and accuracy on held-out rows."""

import random
from collections import defaultdict
from itertools import permutations
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, count

from tests import brute_force
from tests.helpers import EDGES_SCHEMA, at, frame, random_graph, spy_row_counts, rows
from weftline.models import links, recommender
from weftline.models.factors import FactorModel
from weftline.operators.ratings import neighbours
from weftline.operators.ratings.history import get_latest_ratings
from weftline.operators.text import index
from weftline.plans.snapshots import snapshot
from weftline.sources.tables import SCHEMAS

RATINGS_SCHEMA = "user_id bigint, item_id bigint, stars int"


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def assert_ranked_lists(ranked_pdf, group_col):
    grouped = ranked_pdf.sort_values("rank").groupby(group_col)
    assert (grouped.cumcount() + 1).sort_index().tolist() == ranked_pdf["rank"].tolist()
    assert not (grouped.score.diff() > 0).any()
    assert np.isfinite(ranked_pdf.score).all()


def random_ratings(n_users, n_items, n_ratings):
    rng = random.Random(3)
    pairs = {
        (int(n_users * rng.random() ** 2), int(n_items * rng.random() ** 2))
        for _ in range(n_ratings)
    }
    return [(user, item, rng.randint(1, 5)) for user, item in sorted(pairs)]


def test_keeps_latest_valid_rating(spark):
    out_of_range = (4, 1, 1, 9, at(3))
    null_user = (5, None, 1, 5, at(3))
    events = [
        (1, 1, 1, 2, at(1)),
        (3, 1, 1, 4, at(2)),
        (2, 1, 1, 3, at(2)),
        out_of_range,
        null_user,
    ]
    assert rows(
        get_latest_ratings(frame(spark, events * 2, SCHEMAS["user_ratings"])).select(
            "stars"
        )
    ) == [(4,)]


def test_user_rating_every_item_does_not_cause_join_explosion(spark):
    """Self-joining user 0's items alone would produce five billion pairs."""
    heavy_user_df = spark.range(100_000).selectExpr(
        "0L AS user_id", "id AS item_id", "5 AS stars"
    )
    other_users_df = frame(
        spark,
        [(user, item, user) for user in (1, 2) for item in (7, 8)],
        heavy_user_df.schema.toDDL(),
    )
    assert rows(
        neighbours.find_item_neighbours(heavy_user_df.union(other_users_df))
    ) == [(7, 1, 8, 3, 1.0), (8, 1, 7, 3, 1.0)]


def test_multiple_heavy_users_do_not_cause_join_explosion(spark, monkeypatch):
    """Each item has two heavy raters and a light one. Self-joining the heavy users' items would produce 1.6 million rows."""
    join_row_counts = spy_row_counts(monkeypatch, neighbours, "pair_join")
    raters = (
        (item, (item % 10, (item + 1) % 10, 100 + item % 1000)) for item in range(2000)
    )
    ratings = [
        (user, item, stars)
        for item, users in raters
        for stars, user in enumerate(users, 1)
    ]
    expected = [(item, 1, (item + 1000) % 2000, 3, 1.0) for item in range(2000)]
    assert (
        rows(neighbours.find_item_neighbours(frame(spark, ratings, RATINGS_SCHEMA)))
        == expected
    )
    assert sum(join_row_counts) <= 4000


def test_item_based_predictions_match_brute_force(spark, any_size):
    ratings = random_ratings(25, 15, 260)
    by_item = defaultdict(dict)
    for user, item, stars in ratings:
        by_item[item][user] = stars
    centred = {
        item: {user: vec[user] - mean(vec.values()) for user in vec}
        for item, vec in by_item.items()
    }
    similar_items = defaultdict(list)
    for (item, vec), (other, other_vec) in permutations(centred.items(), 2):
        if (
            len(common := vec.keys() & other_vec.keys()) >= 3
            and (dot := sum(vec[u] * other_vec[u] for u in common)) > 1e-9
        ):
            norm_product = np.linalg.norm([*vec.values()]) * np.linalg.norm(
                [*other_vec.values()]
            )
            similar_items[item].append((-round(dot / norm_product, 6), other))

    expected = []
    for user, item in (
        (user, item)
        for user in range(25)
        for item in sorted(by_item)
        if user not in by_item[item]
    ):
        nearest = [
            (-neg_sim, centred[other][user])
            for neg_sim, other in sorted(similar_items[item])
            if user in centred[other]
        ][:2]
        offset = sum(sim * value for sim, value in nearest) / (
            sum(sim for sim, _ in nearest) or 1
        )
        expected.append(
            (
                user,
                item,
                len(nearest),
                pytest.approx(np.clip(mean(by_item[item].values()) + offset, 1, 5)),
            )
        )
    targets_df = frame(spark, expected, "user_id bigint, item_id bigint")
    assert (
        rows(
            neighbours.predict_item_based(
                frame(spark, ratings, RATINGS_SCHEMA), targets_df, k=2
            )
        )
        == expected
    )


def test_factor_model_learns_opposite_preferences(spark):
    ratings = [
        (user << 32, -item, 5 if (user + item) % 2 else 1)
        for user in range(20)
        for item in range(20)
    ]
    schema = "user_id bigint, item_id bigint, stars int"
    cold_start_ratings = [(7, 0, 3), (7, 99, 3)]
    model = FactorModel.fit(frame(spark, ratings[2:], schema), rank=2, iterations=3)
    for user, _, stars, is_cold, predicted in rows(
        model.predict(frame(spark, ratings[:2] + cold_start_ratings, schema))
    ):
        assert (is_cold, predicted) == (user == 7, pytest.approx(stars, abs=0.5))


def test_recommendations_are_limited_to_available_candidates(spark):
    ratings = [(1, 1, 5), (1, 2, 5), (2, 1, 1), (3, 1, 1), (3, 2, 1), (3, 3, 1)]
    ratings_df = frame(
        spark, [(0, *row, at(0)) for row in ratings], SCHEMAS["user_ratings"]
    )
    assert rows(recommender.fit_and_recommend(ratings_df).drop("score")) == [
        (1, 1, 3),
        (2, 1, 2),
        (2, 2, 3),
    ]


def test_recommends_top_k_unrated_items(spark, any_size):
    ratings = random_ratings(60, 400, 1200)
    ratings_snapshot = snapshot(frame(spark, ratings, RATINGS_SCHEMA))
    clusters = ratings_snapshot.grouped(
        "user_id", degree=count("*"), label=col("user_id") % 7
    )
    result = recommender.recommend(
        ratings_snapshot.frame,
        clusters,
        snapshot(recommender.count_ratings_by_cluster(ratings_snapshot, clusters)),
        k=5,
    )
    expected = brute_force.recommendations(
        ratings, {user: user % 7 for user, _, _ in ratings}, k=5
    )
    assert rows(result) == [pytest.approx(row) for row in expected]


def test_top_ranked_links_are_independent_of_k(spark):
    edge_rows = [
        (*edge, at(i % 100))
        for i, edge in enumerate(random_graph(9, n_vertices=200, n_edges=900))
    ]
    edges = frame(spark, edge_rows, f"{EDGES_SCHEMA}, arrived_at timestamp")
    assert rows(links.predict_links(edges, k=5)) == rows(
        links.predict_links(edges, k=200).where("rank <= 5")
    )


def test_predicts_all_candidate_links_in_tiny_graph(spark):
    edge_rows = [(1, 2, at(0)), (1, 3, at(0)), (2, 3, at(0)), (4, 4, at(0))]
    edges = frame(spark, edge_rows, f"{EDGES_SCHEMA}, arrived_at timestamp")
    assert rows(links.predict_links(edges).select("src", "dst")) == [
        (2, 1),
        (3, 1),
        (3, 2),
    ]
