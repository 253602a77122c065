"""Range and interval joins that avoid a nested loop join.

A span is a closed interval defined by two timestamp, date or integer columns. A row with a null key or endpoint,
or whose span ends before it starts, never matches.

Overlaps are counted with two sweep-line passes, without materializing pairs. Pairs are produced by an equi-join
on bins. Each span's bin width depends on its length, so one table can efficiently mix spans of a second and spans
of a year.

The joins accept ``how``: ``inner``, ``left``, ``full``, ``semi`` or ``anti``. A sweep also determines whether a row
has a match, so semi and anti joins cost only a sort, even when all spans overlap each other.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    collect_set,
    explode,
    expr,
    floor,
    getbit,
    lit,
    log2,
    sequence,
    when,
    zeroifnull,
)

from weftline.functions.columns import all_not_null, check_disjoint_columns, named
from weftline.functions.times import to_numeric_time
from weftline.operators.tables.asof import asof_aggregate
from weftline.plans.joins import lookup, pair_join
from weftline.plans.snapshots import Snapshot, as_snapshot, snapshot

# Successive bin widths grow by a factor of 2 ** _BITS_PER_SCALE, so a span covers at most nine bins.
_BITS_PER_SCALE = 3
# Above this many distinct bin widths, it is worth computing which widths each key uses.
_FEW_SCALES = 3
_KINDS = ("inner", "left", "full", "semi", "anti")


class Span(NamedTuple):
    """The names of the columns that hold a span's inclusive start and end."""

    first: str
    last: str

    @property
    def is_sound(self) -> Column:
        """Whether both endpoints are non-null and the start is not after the end."""
        return named(self.first) <= named(self.last)


def count_overlaps(
    left: DataFrame | Snapshot,
    right: DataFrame | Snapshot,
    on: Sequence[str],
    left_span: Span,
    right_span: Span,
    name: str = "n_overlaps",
) -> DataFrame:
    """Add column ``name`` to each left row, counting the right rows with the same key and an overlapping span.

    The count is the number of right spans started by the left span's end, minus those that ended before its start.
    """
    spans = as_snapshot(right).where(right_span.is_sound)
    one = lit(1).cast("bigint")
    started = asof_aggregate(
        left, spans, on, left_span.last, right_span.first, F.sum, one, "_begun"
    )
    counts = asof_aggregate(
        started,
        spans,
        on,
        left_span.first,
        right_span.last,
        F.sum,
        one,
        "_over",
        inclusive=False,
    )
    n_overlaps = when(
        left_span.is_sound, zeroifnull("_begun") - zeroifnull("_over")
    ).otherwise(0)
    return counts.withColumn(name, n_overlaps).drop("_begun", "_over")


def range_join(
    points: DataFrame | Snapshot,
    spans: DataFrame | Snapshot,
    on: Sequence[str],
    time: str,
    span: Span,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the spans with the same key that contain its ``time``.

    A span's bins are no wider than the span, so candidate points lie less than one span length outside it.
    Each point is probed once per bin width in use.
    """

    def inner_join(points: Snapshot, spans: Snapshot) -> DataFrame:
        return _join_points_to_spans(points, spans, on, time, span)

    return _join_by_type(points, spans, on, Span(time, time), span, how, inner_join)


def interval_join(
    left: DataFrame | Snapshot,
    right: DataFrame | Snapshot,
    on: Sequence[str],
    left_span: Span,
    right_span: Span,
    how: str = "inner",
) -> DataFrame:
    """Join left and right rows that have equal keys and overlapping spans.

    When two spans overlap, the later start lies within the other span. Each pair therefore comes from exactly one
    of two range joins, and no deduplication is needed.
    """

    def inner_join(left: Snapshot, right: Snapshot) -> DataFrame:
        left = left.where(left_span.is_sound)
        right = right.where(right_span.is_sound)
        left_later = _join_points_to_spans(left, right, on, left_span.first, right_span)
        right_later = _join_points_to_spans(
            right, left, on, right_span.first, left_span
        )
        starts_differ = to_numeric_time(
            right_later, left_span.first
        ) != to_numeric_time(right_later, right_span.first)
        return left_later.unionByName(right_later.where(starts_differ))

    return _join_by_type(left, right, on, left_span, right_span, how, inner_join)


def _join_by_type(
    left: DataFrame | Snapshot,
    right: DataFrame | Snapshot,
    on: Sequence[str],
    left_span: Span,
    right_span: Span,
    how: str,
    pairs: Callable[[Snapshot, Snapshot], DataFrame],
) -> DataFrame:
    """Build a join of type ``how`` from the inner join function ``pairs`` and the unmatched rows."""
    if how not in _KINDS:
        raise ValueError(f"a join is one of {', '.join(_KINDS)}, not {how}")
    left = as_snapshot(left)
    right = as_snapshot(right)
    if how in ("semi", "anti"):
        return _filter_by_overlap(
            left, right, on, left_span, right_span, has_one=how == "semi"
        )
    joined = pairs(left, right)
    if how != "inner":
        joined = joined.unionByName(
            _filter_by_overlap(left, right, on, left_span, right_span),
            allowMissingColumns=True,
        )
    if how == "full":
        joined = joined.unionByName(
            _filter_by_overlap(right, left, on, right_span, left_span),
            allowMissingColumns=True,
        )
    return joined


def _filter_by_overlap(
    rows: Snapshot,
    others: Snapshot,
    on: Sequence[str],
    span: Span,
    other_span: Span,
    has_one: bool = False,
) -> DataFrame:
    """Return the rows that overlap a span in ``others`` if ``has_one`` is true, otherwise the unmatched rows.

    A row matches if any span that starts at or before the row's end also ends at or after the row's start.
    """
    others = others.where(other_span.is_sound)
    other_end = to_numeric_time(others.frame, other_span.last)
    with_max_end = asof_aggregate(
        rows, others, on, span.last, other_span.first, F.max, other_end, "_reach"
    )
    has_overlap = span.is_sound & (
        col("_reach") >= to_numeric_time(with_max_end, span.first)
    )
    return with_max_end.where(has_overlap.eqNullSafe(True) == has_one).drop("_reach")


def _join_points_to_spans(
    points: Snapshot, spans: Snapshot, on: Sequence[str], time: str, span: Span
) -> DataFrame:
    columns = _join_output_columns(points, spans, on)
    first = to_numeric_time(spans.frame, span.first)
    last = to_numeric_time(spans.frame, span.last)
    length = last.cast("decimal(20)") - first + 1
    with_shift = spans.frame.where(all_not_null(*on) & span.is_sound).withColumn(
        "_shift", (floor(log2(length) / _BITS_PER_SCALE) * _BITS_PER_SCALE).cast("int")
    )
    bins = explode(sequence(_bin(first), _bin(last)))
    binned_spans = snapshot(
        with_shift.withColumn("_bin", bins), shifts=collect_set("_shift")
    )

    candidates = pair_join(
        _build_probes(points.where(all_not_null(*on, time)), binned_spans, on, time),
        binned_spans,
        [*on, "_shift", "_bin"],
    )
    return candidates.where(
        to_numeric_time(candidates, time).between(first, last)
    ).select(*columns)


def _build_probes(
    points: Snapshot, binned_spans: Snapshot, on: Sequence[str], time: str
) -> Snapshot:
    """Explode each point into one probe row per ``_shift`` in use, with the corresponding ``_bin``.

    If there are many shifts and both sides need a shuffle, probe only the shifts used by the point's key.
    """
    shifts = sorted(binned_spans.metrics["shifts"])
    probe_shifts = lit(shifts).cast("array<int>")
    n_probes = points.n_rows * len(shifts)
    if (
        on
        and len(shifts) > _FEW_SCALES
        and not (binned_spans.is_small or points.is_small)
    ):
        scale_masks = binned_spans.grouped(
            list(on),
            _scales=expr(f"bit_or(shiftleft(1, int(_shift div {_BITS_PER_SCALE})))"),
        )
        points = snapshot(
            lookup(points, scale_masks, on),
            n_probes=zeroifnull(F.sum(bit_count("_scales"))),
        )
        probe_shifts = F.filter(
            probe_shifts,
            lambda shift: getbit("_scales", (shift / _BITS_PER_SCALE).cast("int")) == 1,
        )
        n_probes = points.metrics["n_probes"]
    probes = points.frame.withColumn("_shift", explode(probe_shifts)).withColumn(
        "_bin", _bin(to_numeric_time(points.frame, time))
    )
    return Snapshot(
        probes.drop("_scales"),
        n_probes,
        points.n_bytes * n_probes // (points.n_rows or 1),
        points.n_files,
    )


def _bin(time: Column) -> Column:
    return call_function("shiftright", time, col("_shift"))


def _join_output_columns(
    left: Snapshot, right: Snapshot, on: Sequence[str]
) -> list[Column]:
    right_columns = [name for name in right.frame.columns if name not in on]
    check_disjoint_columns(left.frame.columns, right_columns)
    return [named(name) for name in left.frame.columns + right_columns]
