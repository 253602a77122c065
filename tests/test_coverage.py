"""Tests for interval joins, overlap, coverage and subtraction against nested-loop references with a skewed key."""

from itertools import pairwise

import pytest

from tests.helpers import frame, in_order, get_physical_plan, spy_row_counts, rows
from tests.test_time_joins import A, B, overlap, random_spans
from weftline.operators.tables import intervals
from weftline.operators.tables.coverage import (
    sum_covered_lengths,
    compute_load_per_period,
    sum_overlap_lengths,
    subtract_spans,
)
from weftline.operators.tables.intervals import Span, interval_join, range_join

LEFT_SPANS = "key int, a0 bigint, a1 bigint"
RIGHT_SPANS = "key int, b0 bigint, b1 bigint"
LEFT = [*random_spans(6), (20, 0, 9)]
# Keep only short spans so that there are gaps in coverage.
RIGHT = [
    span for span in random_spans(7) if None in span or span[2] - span[1] < 100
] + [(21, 0, 9)]


@pytest.fixture
def tables(spark):
    return frame(spark, LEFT, LEFT_SPANS), frame(spark, RIGHT, RIGHT_SPANS)


def total_overlap(a, other_spans):
    return sum(min(a[2], b[2]) - max(a[1], b[1]) for b in other_spans if overlap(a, b))


def uncovered_intervals(a):
    if None in a[1:] or a[1] > a[2]:
        return []
    overlapping = [b[1:] for b in RIGHT if overlap(a, b)]
    boundaries = sorted(
        {
            *a[1:],
            *(
                endpoint
                for b in overlapping
                for endpoint in b
                if a[1] <= endpoint <= a[2]
            ),
        }
    )
    return [
        (x, y)
        for x, y in pairwise(boundaries)
        if not any(start <= x and y <= end for start, end in overlapping)
    ]


def nested_loop_join(left_rows, to_span, how):
    inner_rows = [
        (*a, *b[1:]) for a in left_rows for b in RIGHT if overlap(to_span(a), b)
    ]
    unmatched_left = [
        a for a in left_rows if not any(overlap(to_span(a), b) for b in RIGHT)
    ]
    unmatched_right = [
        b for b in RIGHT if not any(overlap(to_span(a), b) for a in left_rows)
    ]
    left_outer = inner_rows + [(*a, None, None) for a in unmatched_left]
    full_outer = left_outer + [
        (b[0], *[None] * (len(left_rows[0]) - 1), *b[1:]) for b in unmatched_right
    ]
    assert inner_rows and unmatched_left and unmatched_right
    return in_order(
        {
            "left": left_outer,
            "full": full_outer,
            "semi": [a for a in left_rows if a not in unmatched_left],
            "anti": unmatched_left,
        }[how]
    )


@pytest.mark.parametrize("how", ["left", "full", "semi", "anti"])
def test_join_types_match_nested_loop_join(as_if_large, tables, how):
    assert rows(interval_join(*tables, ["key"], A, B, how)) == nested_loop_join(
        LEFT, tuple, how
    )
    joined_df = range_join(tables[0].drop("a1"), tables[1], ["key"], "a0", B, how)
    assert rows(joined_df) == nested_loop_join(
        [a[:2] for a in LEFT], lambda point: (*point, point[1]), how
    )


def test_overlap_lengths_are_exact_beyond_64_bits(spark, any_size, tables):
    right_rows = random_spans(8) * 2
    actual = rows(
        sum_overlap_lengths(
            tables[0], frame(spark, right_rows, RIGHT_SPANS), ["key"], A, B
        )
    )
    assert actual == in_order((*a, total_overlap(a, right_rows)) for a in LEFT)
    assert max(length for *_, length in actual) > 2**64


def test_covered_and_uncovered_lengths_sum_to_span_length(as_if_large, tables):
    expected_gaps = in_order(
        (a[0], *gap) for a in LEFT for gap in uncovered_intervals(a)
    )
    assert rows(subtract_spans(*tables, ["key"], A, B)) == expected_gaps
    covered_lengths = [
        (
            0
            if None in a[1:]
            else max(a[2] - a[1], 0) - sum(y - x for x, y in uncovered_intervals(a))
        )
        for a in LEFT
    ]
    assert rows(sum_covered_lengths(*tables, ["key"], A, B)) == in_order(
        (*a, n) for a, n in zip(LEFT, covered_lengths)
    )


def test_load_per_period_includes_idle_periods(any_size, tables):
    valid_spans = [b for b in RIGHT if overlap(b, b)]
    expected = []
    for key in sorted({b[0] for b in valid_spans}):
        endpoints = [endpoint for b in valid_spans if b[0] == key for endpoint in b[1:]]
        periods = range(min(endpoints) // 16, max(endpoints) // 16 + 1)
        expected += [
            (key, n, total_overlap((key, 16 * n, 16 * n + 16), valid_spans) / 16)
            for n in periods
        ]
    assert (
        rows(compute_load_per_period(tables[1].toDF("place", *B), ["place"], B, 16))
        == expected
    )


def test_avoids_join_explosion_when_all_spans_overlap(spark, monkeypatch):
    join_row_counts = spy_row_counts(monkeypatch, intervals, "pair_join")
    n = 200_000
    left_df = spark.range(n).selectExpr("1 AS key", "-id AS a0", "id AS a1")
    right_df = spark.range(n).selectExpr("1 AS key", "0L AS b0", "id AS b1")
    overlap_df = sum_overlap_lengths(left_df, right_df, ["key"], A, B)
    assert overlap_df.where(f"2 * overlap = a1 * (2 * {n} - a1 - 1)").count() == n
    assert "NestedLoop" not in get_physical_plan(overlap_df)
    assert (
        interval_join(left_df, right_df, ["key"], A, B, "semi").count() == n
        and join_row_counts == []
    )
    assert (
        subtract_spans(left_df, right_df, ["key"], A, B).where("a1 = 0").count()
        == n - 1
        and join_row_counts[0] <= n
    )


def test_range_join_without_key_uses_binning_instead_of_nested_loop(spark, as_if_large):
    points_df = spark.range(1000).toDF("t")
    spans_df = spark.range(100).selectExpr("10 * id AS b0", "10 * id + 2 AS b1")
    matched_df = range_join(points_df, spans_df, [], "t", B, "semi")
    assert rows(matched_df) == [(t,) for t in range(1000) if t % 10 <= 2]
    assert "_cuts" in get_physical_plan(
        matched_df
    ) and "NestedLoop" not in get_physical_plan(matched_df)


def test_handles_dotted_column_names_empty_input_and_invalid_arguments(spark):
    span = Span("a.first", "a.last")
    left_df = frame(spark, [(1, 0, 9)], LEFT_SPANS).toDF("k.k", *span)
    empty_df = frame(spark, [], RIGHT_SPANS).toDF("k.k", *B)
    right_df = frame(spark, [(1, 4, 4)], RIGHT_SPANS).toDF("k.k", *span)
    assert rows(subtract_spans(left_df, right_df, ["k.k"], span, span)) == [
        (1, 0, 4),
        (1, 4, 9),
    ]
    assert rows(sum_covered_lengths(left_df, empty_df, ["k.k"], span, B)) == [
        (1, 0, 9, 0)
    ]
    assert rows(interval_join(left_df, empty_df, ["k.k"], span, B, "full")) == [
        (1, 0, 9, None, None)
    ]
    assert rows(compute_load_per_period(empty_df, [], B, 5)) == []
    with pytest.raises(ValueError, match="not cross"):
        interval_join(left_df, empty_df, [], span, B, "cross")
    with pytest.raises(ValueError, match="positive length"):
        compute_load_per_period(empty_df, [], B, 0)
