"""Overlap lengths, coverage and subtraction of spans.

Spans follow the conventions of :mod:`~weftline.operators.tables.intervals`. A span's length is its end minus its
start, in microseconds for timestamps and dates, so a single-instant span has length 0.

Lengths are summed without a pairwise join. The cumulative duration of a key's spans at time ``t`` is ``t`` times
the number of open spans, minus the sum of their starts, plus the lengths of the spans that have ended. These terms
come from running sums over time, and the overlap with any interval is the difference between the cumulative
durations at its two endpoints.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, stack, when, zeroifnull

from weftline.functions.columns import all_not_null, check_disjoint_columns, named
from weftline.functions.numbers import integer_divide
from weftline.functions.times import to_numeric_time, to_time_units
from weftline.operators.tables.asof import (
    FORWARD,
    Aggregate,
    asof_aggregates,
    asof_join,
)
from weftline.operators.tables.intervals import Span, range_join
from weftline.operators.tables.timelines import merge_spans
from weftline.plans.ranking import explode_positions
from weftline.plans.snapshots import Snapshot, as_frame, as_snapshot, snapshot

# Wide enough to hold any 64-bit time value multiplied by any row count.
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
_COVERAGE_SPAN = Span("_cover_first", "_cover_last")


def sum_overlap_lengths(
    left: DataFrame | Snapshot,
    right: DataFrame | Snapshot,
    on: Sequence[str],
    left_span: Span,
    right_span: Span,
    name: str = "overlap",
) -> DataFrame:
    """Add column ``name`` with each left row's total overlap length across the right rows with the same key.

    The total is an exact decimal, and is 0 for unmatched rows.
    """
    check_disjoint_columns(as_frame(left).columns, [name])
    spans = as_frame(right).where(all_not_null(*on) & right_span.is_sound)
    events = stack(
        lit(2),
        to_numeric_time(spans, right_span.first),
        lit(1),
        to_numeric_time(spans, right_span.last),
        lit(-1),
    )
    keys = [named(key) for key in on]
    endpoints = (
        spans.select(*keys, events.alias("_end", "_step"))
        .groupBy(*keys, "_end")
        .agg(F.sum("_step").alias("_step"))
    )
    deltas = snapshot(endpoints.where("_step != 0"))
    running_sums = {
        "_n_open": Aggregate(F.sum, col("_step")),
        "_offset": Aggregate(
            F.sum, col("_end").cast(_EXACT_DECIMAL_TYPE) * col("_step")
        ),
    }

    def with_cumulative_duration(
        df: DataFrame | Snapshot, time_col: str, output_col: str
    ) -> DataFrame:
        aggregated = asof_aggregates(df, deltas, on, time_col, "_end", running_sums)
        duration = to_numeric_time(aggregated, time_col).cast(
            _EXACT_DECIMAL_TYPE
        ) * col("_n_open") - col("_offset")
        return aggregated.withColumn(output_col, zeroifnull(duration)).drop(
            *running_sums
        )

    durations = with_cumulative_duration(
        with_cumulative_duration(left, left_span.first, "_before"),
        left_span.last,
        "_after",
    )
    overlap = when(left_span.is_sound, col("_after") - col("_before")).otherwise(0)
    return durations.withColumn(name, overlap).drop("_before", "_after")


def sum_covered_lengths(
    left: DataFrame | Snapshot,
    right: DataFrame | Snapshot,
    on: Sequence[str],
    left_span: Span,
    right_span: Span,
    name: str = "covered",
) -> DataFrame:
    """Like :func:`sum_overlap_lengths`, but count time covered by several right spans only once."""
    return sum_overlap_lengths(
        left,
        _build_coverage_spans(right, on, right_span),
        on,
        left_span,
        _COVERAGE_SPAN,
        name,
    )


def subtract_spans(
    left: DataFrame | Snapshot,
    right: DataFrame | Snapshot,
    on: Sequence[str],
    left_span: Span,
    right_span: Span,
) -> DataFrame:
    """Split each left row into one row per segment of its span that no right span with the same key covers.

    Segments extend to the endpoints of the adjacent right spans and have positive length: a zero-length left span
    yields no rows, and a zero-length right span splits a segment in two. Both spans must have the same data type.
    Rows with a null key are not split.

    The right spans are merged first, so a left row joins to one row per output segment, plus at most one more.
    """
    left = as_snapshot(left).where(left_span.is_sound)
    coverage = snapshot(_build_coverage_spans(right, on, right_span))
    first = named(left_span.first)
    last = named(left_span.last)
    keys = [named(key) for key in on]
    starts = coverage.select(*keys, _COVERAGE_SPAN.first)
    ends = coverage.select(*keys, _COVERAGE_SPAN.last)
    gaps = asof_join(
        ends,
        starts,
        on,
        _COVERAGE_SPAN.last,
        _COVERAGE_SPAN.first,
        FORWARD,
        inclusive=False,
    )
    # A segment begins at the left span's start or a coverage span's end, and ends by the next coverage span's start.
    leading = asof_join(
        left, coverage, on, left_span.first, _COVERAGE_SPAN.last, FORWARD
    )
    subsequent = range_join(gaps, left, on, _COVERAGE_SPAN.last, left_span).withColumn(
        left_span.first, col(_COVERAGE_SPAN.last)
    )
    segments = leading.unionByName(subsequent).withColumn(
        left_span.last, least(last, _COVERAGE_SPAN.first)
    )
    return segments.where(first < last).drop(*_COVERAGE_SPAN)


def compute_load_per_period(
    spans: DataFrame | Snapshot, on: Sequence[str], span: Span, length: timedelta | int
) -> DataFrame:
    """Return the ``load`` per key for every ``period`` from the key's first span through its last.

    Periods have the given length and are numbered from the epoch, or from 0. The load is the time-weighted average
    number of open spans, and is 0 in gaps. The cost per span is independent of how many periods it covers.
    """
    width = to_time_units(length)
    if width < 1:
        raise ValueError(f"a period needs a positive length, not {length}")
    check_disjoint_columns(on, ["period", "load"])
    spans, keys = as_snapshot(spans).where(all_not_null(*on) & span.is_sound), [
        named(key) for key in on
    ]
    first, last = (to_numeric_time(spans.frame, endpoint) for endpoint in span)
    first, last = (
        integer_divide(time, width) - (time % width < 0).cast("int")
        for time in (first, last)
    )
    key_aliases = [f"key{i}" for i in range(len(on))]
    period_bounds = (
        spans.frame.groupBy(*keys)
        .agg(F.min(first), F.max(last))
        .toDF(*key_aliases, "opening", "closing")
    )
    offsets = explode_positions(period_bounds, expr("closing - opening + 1"))
    grid = offsets.selectExpr(*key_aliases, "opening + place").toDF(*on, "period")
    grid = grid.withColumns(
        {"_from": col("period") * width, "_to": (col("period") + 1) * width}
    )
    overlaps = sum_overlap_lengths(grid, spans, on, Span("_from", "_to"), span, "load")
    return overlaps.select(
        *keys, "period", (col("load").cast("double") / width).alias("load")
    )


def _build_coverage_spans(
    spans: DataFrame | Snapshot, on: Sequence[str], span: Span
) -> DataFrame:
    """Merge overlapping spans per key and return them in the ``_COVERAGE_SPAN`` columns."""
    endpoints = (
        named(endpoint).alias(alias) for endpoint, alias in zip(span, _COVERAGE_SPAN)
    )
    return merge_spans(
        as_frame(spans).select(*map(named, on), *endpoints), on, _COVERAGE_SPAN
    ).drop("n_spans")
