"""Tests for nearest as-of joins, moving windows, peak overlap and span merging.

Results are checked against brute force on skewed data where one key has half the rows.
"""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.helpers import at, frame, in_order, get_physical_plan, rows
from tests.test_time_joins import (
    LEFT_SCHEMA,
    RIGHT_SCHEMA,
    random_key,
    random_spans,
    random_time,
)
from weftline.operators.ratings.features import compute_rolling_item_features
from weftline.operators.tables.asof import NEAREST, Aggregate, asof_join
from weftline.operators.tables.intervals import Span
from weftline.operators.tables.moving import moving_aggregates
from weftline.operators.tables.timelines import merge_spans, compute_peak_overlap

# These column names deliberately collide with the operators' internal column names.
SPANS = "at int, n_begun bigint, key0 bigint"
SPAN = Span("n_begun", "key0")
RATINGS_SCHEMA = "rating_id bigint, item_id bigint, stars int, rated_at timestamp"


def random_tables():
    rng = random.Random(2)
    left = [
        (random_key(rng), random_time(rng), rng.choice(["x", None])) for _ in range(300)
    ]
    return left, [
        (random_key(rng), rng.choice([*range(-5, 20), None]), random_time(rng))
        for _ in range(200)
    ]


def price_aggregates():
    return {
        agg_func.__name__: Aggregate(agg_func, col("price"))
        for agg_func in (F.sum, F.min, F.max)
    }


@pytest.mark.parametrize("inclusive, tolerance", [(True, None), (False, 4)])
def test_nearest_asof_join_searches_both_directions(
    spark, as_if_large, inclusive, tolerance
):
    left, right = random_tables()

    def find_nearest(key, time):
        matches = [
            row[1:]
            for row in right
            if None not in (key, time, row[2]) and key == row[0]
        ]
        candidates = [(abs(time - since), since, price) for price, since in matches]
        eligible = [
            match
            for match in candidates
            if (not inclusive) <= match[0] <= (tolerance or match[0])
        ]
        _, since, price = in_order(eligible)[0] if eligible else (None, None, None)
        return price, since

    input_dfs = frame(spark, left, LEFT_SCHEMA), frame(spark, right, RIGHT_SCHEMA)
    joined_df = asof_join(
        *input_dfs, ["key"], "t", "since", NEAREST, inclusive, tolerance
    )
    assert rows(joined_df) == in_order((*row, *find_nearest(*row[:2])) for row in left)


@pytest.mark.parametrize("length, inclusive", [(1, True), (7, False)])
def test_moving_aggregates_match_brute_force(spark, any_size, length, inclusive):
    left, right = random_tables()

    def aggregate_window(key, time):
        key_rows = [row for row in right if None not in (*row, time) and key == row[0]]
        prices = [
            price
            for _, price, since in key_rows
            if (not inclusive) <= time - since <= length
        ]
        return (sum(prices), min(prices), max(prices)) if prices else (None, None, None)

    input_dfs = frame(spark, left, LEFT_SCHEMA), frame(spark, right, RIGHT_SCHEMA)
    result_df = moving_aggregates(
        *input_dfs, ["key"], "t", "since", length, price_aggregates(), inclusive
    )
    assert rows(result_df) == in_order(
        (*row, *aggregate_window(*row[:2])) for row in left
    )
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "SortMergeJoin" not in get_physical_plan(result_df)


def test_moving_aggregates_scale_to_large_windows(spark):
    df = spark.range(300_000).selectExpr("id AS t", "id AS price")
    length = 100_000
    result_df = moving_aggregates(df, df, [], "t", "t", length, price_aggregates())
    is_correct = f"min = greatest(t - {length}, 0) AND max = t AND 2 * sum = (min + max) * (max - min + 1)"
    assert result_df.where(is_correct).count() == 300_000


def test_moving_aggregates_reject_invalid_arguments(spark):
    input_dfs = frame(spark, [], LEFT_SCHEMA), frame(spark, [], RIGHT_SCHEMA)
    cases = [
        (0, "n", F.sum, "positive length"),
        (1, "n", avg, "sum, min or max"),
        (1, "t", F.sum, "rename it"),
    ]
    for length, name, agg_func, expected_error in cases:
        with pytest.raises(ValueError, match=expected_error):
            moving_aggregates(
                *input_dfs,
                ["key"],
                "t",
                "since",
                length,
                {name: Aggregate(agg_func, col("price"))},
            )


def test_rolling_item_features_exclude_current_and_future_ratings(spark):
    input_rows = [
        (1, 7, 5, 0),
        (1, 7, 5, 0),
        (2, 7, 2, 0),
        (3, 7, 9, 1),
        (4, 7, None, 1),
        (5, 7, 4, 24),
        (6, 7, 1, 25),
    ]
    ratings = frame(
        spark, [(*row[:3], at(row[3])) for row in input_rows], RATINGS_SCHEMA
    )
    result_df = compute_rolling_item_features(ratings, timedelta(days=1)).drop(
        "item_id", "stars", "rated_at"
    )
    assert rows(result_df) == [
        (1, 0, None, None, None),
        (2, 0, None, None, None),
        (5, 2, 2, 5, 3.5),
        (6, 1, 4, 4, 4.0),
    ]


def test_peak_overlap_and_merged_spans_match_brute_force(spark, any_size):
    chained_spans = [(9, start, start + 1) for start in range(100) if start % 40] + [
        (9, 1, 1),
        (9, 40, 40),
    ]
    spans = (
        random_spans(4)
        + [
            (8, *bounds)
            for _, *bounds in random_spans(5)[:150]
            if bounds[1] - bounds[0] < 10
        ]
        + chained_spans
    )
    valid_spans = sorted(
        span for span in spans if None not in span and span[1] <= span[2]
    )
    expected_merged, expected_peaks = [], []
    for key, span_start, span_end in valid_spans:
        if (
            expected_merged
            and expected_merged[-1][0] == key
            and span_start <= expected_merged[-1][2]
        ):
            expected_merged[-1] = (
                key,
                expected_merged[-1][1],
                max(span_end, expected_merged[-1][2]),
                expected_merged[-1][3] + 1,
            )
        else:
            expected_merged.append((key, span_start, span_end, 1))
    for key in sorted({span[0] for span in valid_spans}):
        key_spans = [span[1:] for span in valid_spans if span[0] == key]
        overlap_counts = {
            start: sum(
                span_start <= start <= span_end for span_start, span_end in key_spans
            )
            for start, _ in key_spans
        }
        expected_peaks.append(
            (
                key,
                len(key_spans),
                max(overlap_counts.values()),
                max(overlap_counts, key=overlap_counts.get),
            )
        )

    spans_df = frame(spark, spans, SPANS)
    assert rows(merge_spans(spans_df, ["at"], SPAN)) == expected_merged
    assert rows(compute_peak_overlap(spans_df, ["at"], SPAN)) == expected_peaks


def test_span_operators_handle_unkeyed_and_empty_inputs(spark):
    spans_df = frame(spark, [(1, 0, 5), (2, 5, 6), (None, 8, 8)], SPANS)
    assert rows(merge_spans(spans_df, [], SPAN)) == [(0, 6, 2), (8, 8, 1)]
    assert rows(compute_peak_overlap(spans_df, [], SPAN)) == [(3, 2, 5)]
    assert (
        rows(merge_spans(spans_df.limit(0), [], SPAN))
        == rows(compute_peak_overlap(spans_df.limit(0), ["at"], SPAN))
        == []
    )
