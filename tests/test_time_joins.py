"""Tests for as-of, range and interval joins against brute force, on skewed data where one key has half the rows."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.helpers import (
    at,
    frame,
    timestamps_to_hours,
    in_order,
    get_physical_plan,
    spy_row_counts,
    rows,
    settings,
)
from weftline.operators.graph import activity
from weftline.operators.tables import intervals
from weftline.operators.tables.asof import BACKWARD, FORWARD, asof_aggregate, asof_join
from weftline.operators.tables.intervals import (
    Span,
    count_overlaps,
    interval_join,
    range_join,
)
from weftline.plans.snapshots import snapshot
from weftline.plans.sweeps import SLICE, RangeSlices

LEFT_SCHEMA = "key int, t bigint, note string"
RIGHT_SCHEMA = "key int, price int, since bigint"
A, B = Span("a0", "a1"), Span("b0", "b1")
EVENTS_SCHEMA = "src bigint, dst bigint, created_at timestamp"
INT64_BOUNDS = [-(2**63), 2**63 - 1]


def random_key(rng):
    return rng.choice([0] * 8 + [*range(1, 8), None])


def random_time(rng):
    return rng.choice([*range(-30, 30), *[7] * 20, *INT64_BOUNDS, None])


def random_spans(seed):
    """Generate zero-length, short, very long, reversed and null-bounded spans, including duplicates."""
    rng = random.Random(seed)
    starts = [rng.randrange(-300, 300) for _ in range(150)]
    spans = [
        (
            random_key(rng),
            start,
            start + rng.choice([0, 0, 1, 7, 8, 64, 500, 10**15, -3]),
        )
        for start in starts
    ]
    return spans + spans[:5] + [(0, *INT64_BOUNDS), (0, None, 4), (1, 4, None)]


def overlap(a, b):
    return None not in a + b and a[0] == b[0] and max(a[1], b[1]) <= min(a[2], b[2])


@pytest.mark.parametrize(
    "direction, inclusive, tolerance",
    [(BACKWARD, False, None), (BACKWARD, True, 2), (FORWARD, False, 3)],
)
def test_asof_join_matches_brute_force(
    spark, any_size, direction, inclusive, tolerance
):
    rng = random.Random(1)
    left = [
        (random_key(rng), random_time(rng), rng.choice(["x", None])) for _ in range(300)
    ]
    right = [
        (random_key(rng), rng.choice([1, 2, 3, None]), random_time(rng))
        for _ in range(200)
    ]

    def find_nearest(key, time):
        sign = 1 if direction == BACKWARD else -1
        matches = [
            row[1:]
            for row in right
            if None not in (key, time, row[2]) and key == row[0]
        ]
        candidates = [(sign * (time - since), price, since) for price, since in matches]
        eligible = [
            match
            for match in candidates
            if (not inclusive) <= match[0] <= (tolerance or match[0])
        ]
        return in_order(eligible)[0][1:] if eligible else (None, None)

    input_dfs = frame(spark, left, LEFT_SCHEMA), frame(spark, right, RIGHT_SCHEMA)
    joined_df = asof_join(
        *input_dfs, ["key"], "t", "since", direction, inclusive, tolerance
    )
    assert rows(joined_df) == in_order((*row, *find_nearest(*row[:2])) for row in left)
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" not in get_physical_plan(joined_df)


def test_unkeyed_running_sum_propagates_across_slices_without_right_rows(
    spark, as_if_large
):
    left_df = spark.range(1000).toDF("t")
    right_df = frame(spark, [(0, 5, 3), (0, 2, 990)], RIGHT_SCHEMA)
    result_df = asof_aggregate(
        left_df, right_df, [], "t", "since", F.sum, col("price"), "total"
    )
    assert rows(result_df) == [
        (t, None if t < 3 else 5 if t < 990 else 7) for t in range(1000)
    ]


def test_only_hot_key_is_split_into_balanced_slices(spark, as_if_large):
    input_snapshot = snapshot(
        spark.range(30_000).selectExpr(
            "if(id % 3 = 0, NULL, id % 500) AS key", "id * id AS t"
        )
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        sliced_df = (
            RangeSlices(input_snapshot, ["key"], ["t"])
            .number(input_snapshot.frame)
            .where(col(SLICE).isNotNull())
        )
    slices = rows(
        sliced_df.groupBy("key", SLICE).agg(F.min("t"), F.max("t"), count("*"))
    )
    assert {key for key, *_ in slices} == {None} and sum(
        n for *_, n in slices
    ) == 10_000
    assert max(n for *_, n in slices) < 30_000 / 100
    assert all(earlier[3] < later[2] for earlier, later in zip(slices, slices[1:]))


@pytest.mark.parametrize(
    "kind, times",
    [
        ("date", [date(1969, 12, 30), date(1969, 12, 31), date(1970, 1, 1)]),
        # Daylight saving time ends in the session time zone on the second of these days.
        ("timestamp_ntz", [datetime(2025, 4, day, 12) for day in (5, 6, 7)]),
    ],
)
def test_asof_join_handles_other_time_types_and_special_columns(spark, kind, times):
    left_df = frame(
        spark,
        [(time, {"k": 1}) for time in times],
        f"`a.t` {kind}, _row map<string, int>",
    )
    right_df = frame(spark, [(times[0],)], f"`b.t` {kind}")
    joined_df = asof_join(
        left_df, right_df, [], "a.t", "b.t", tolerance=timedelta(days=1)
    )
    assert rows(joined_df.select("`b.t`", "_row.k")) == [
        (None, 1),
        (times[0], 1),
        (times[0], 1),
    ]


def test_invalid_arguments_and_empty_inputs(spark):
    left_df = frame(spark, [(1, 5, "x")], LEFT_SCHEMA)
    empty_df = frame(spark, [], RIGHT_SCHEMA)
    with pytest.raises(ValueError, match="both tables have note, t"):
        asof_join(left_df, left_df, ["key"], "t", "t")
    with pytest.raises(ValueError, match="timestamps, dates or integers"):
        asof_join(left_df, empty_df, ["key"], "note", "since")
    with pytest.raises(ValueError, match="direction"):
        asof_join(left_df, empty_df, ["key"], "t", "since", "sideways")
    assert rows(asof_join(left_df, empty_df, ["key"], "t", "since")) == [
        (1, 5, "x", None, None)
    ]
    assert (
        rows(range_join(left_df, empty_df, ["key"], "t", Span("price", "since"))) == []
    )


def test_overlap_counts_and_interval_join_match_brute_force(
    spark, any_size, stored_plans
):
    left, right = random_spans(2), random_spans(3)
    input_dfs = frame(spark, left, "key int, a0 bigint, a1 bigint"), frame(
        spark, right, "key int, b0 bigint, b1 bigint"
    )
    counts_df = count_overlaps(*input_dfs, ["key"], A, B)
    joined_df = interval_join(*input_dfs, ["key"], A, B)
    assert rows(counts_df) == in_order(
        (*a, sum(overlap(a, b) for b in right)) for a in left
    )
    assert rows(joined_df) == sorted(
        (*a, *b[1:]) for a in left for b in right if overlap(a, b)
    )
    plans = "".join(
        [*stored_plans, get_physical_plan(counts_df), get_physical_plan(joined_df)]
    )
    assert "NestedLoop" not in plans and "Cartesian" not in plans


def test_range_join_bounds_candidate_count_for_mixed_span_lengths(spark, monkeypatch):
    candidate_counts = spy_row_counts(monkeypatch, intervals, "pair_join")
    spans_df = spark.range(5000).selectExpr(
        "id * 4 AS b0", "id * 4 + if(id < 3, 1000000000, id % 12) AS b1"
    )
    n_pairs = range_join(spark.range(20_100).toDF("t"), spans_df, [], "t", B).count()
    assert n_pairs == sum(20_100 - 4 * n if n < 3 else n % 12 + 1 for n in range(5000))
    assert candidate_counts[0] < 1.5 * n_pairs


def test_temporal_edge_operators_match_hand_computed_results(spark):
    large_id = 1 + 2**32
    events = [
        (5, 1, 0),
        (4, 1, 0),
        (1, 2, 0),
        (1, 2, 3),
        (1, 2, 3),
        (2, 1, 3),
        (2, 3, 27),
        (large_id, 2, 2),
        (1, 1, 1),
    ]
    edges = frame(
        spark,
        [(*edge, at(hour)) for *edge, hour in events]
        + [(None, 1, at(2)), (6, 1, None)],
        EVENTS_SCHEMA,
    )
    predecessors = rows(timestamps_to_hours(activity.find_predecessors(edges)))
    assert len(predecessors) == 7
    assert [row for row in predecessors if row[3]] == [
        (1, 2, 3, 4, 0),
        (2, 1, 3, large_id, 2),
        (2, 3, 27, 1, 3),
    ]
    assert (
        activity.find_predecessors(edges, max_age=timedelta(hours=3)).dropna().count()
        == 2
    )
    overlaps = activity.count_edge_overlaps(edges).select("src", "dst", "n_overlaps")
    assert rows(overlaps) == [
        (1, 2, 1),
        (2, 1, 0),
        (2, 3, 0),
        (4, 1, 1),
        (5, 1, 1),
        (large_id, 2, 1),
    ]
    assert rows(timestamps_to_hours(activity.find_concurrent_two_hop_paths(edges))) == [
        (4, 1, 2, 0, 0),
        (5, 1, 2, 0, 0),
    ]
