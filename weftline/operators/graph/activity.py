"""Temporal edge operators: predecessor events, reciprocal events, and overlapping activity.

The operators take ``edges`` with ``src, dst, created_at``. An *event* is a distinct row of these columns that has
no nulls and is not a self-loop. An edge is *active* from its first event to its last, inclusive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, struct, unix_micros, when

from weftline.operators.graph.ancestry import roots
from weftline.operators.tables.asof import FORWARD, NEAREST, asof_join
from weftline.operators.tables.coverage import (
    compute_load_per_period,
    sum_overlap_lengths,
    subtract_spans,
)
from weftline.operators.tables.intervals import Span, count_overlaps, interval_join
from weftline.operators.tables.timelines import merge_spans, compute_peak_overlap
from weftline.plans.snapshots import Snapshot, snapshot

_VALID_EVENT_FILTER = "src != dst AND created_at IS NOT NULL"
_ACTIVE_SPAN = Span("first_created", "last_created")


def get_edge_events(edges: DataFrame) -> DataFrame:
    """Return the distinct ``src, dst, created_at`` events, excluding nulls and self-loops."""
    return (
        edges.where(_VALID_EVENT_FILTER).select("src", "dst", "created_at").distinct()
    )


def get_edge_spans(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, first_created, last_created`` for every edge with at least one event."""
    span_bounds = F.min("created_at").alias(_ACTIVE_SPAN.first), F.max(
        "created_at"
    ).alias(_ACTIVE_SPAN.last)
    return edges.where(_VALID_EVENT_FILTER).groupBy("src", "dst").agg(*span_bounds)


def find_predecessors(edges: DataFrame, max_age: timedelta | None = None) -> DataFrame:
    """Return each event with ``prev_src, prev_created_at``: the latest strictly earlier event into its source.

    Ties are broken by lowest source id. Both columns are null if there is no match, or none within ``max_age``.
    """
    events = snapshot(get_edge_events(edges))
    return join_predecessors(events, events, max_age)


def join_predecessors(
    events: Snapshot, candidates: Snapshot, max_age: timedelta | None = None
) -> DataFrame:
    """As-of join ``events`` to their predecessors in ``candidates``. See :func:`find_predecessors`."""
    incoming = candidates.select(
        src="dst", prev_src="src", prev_created_at="created_at"
    )
    return asof_join(
        events,
        incoming,
        ["src"],
        "created_at",
        "prev_created_at",
        inclusive=False,
        tolerance=max_age,
    )


def origins(edges: DataFrame, max_age: timedelta | None = None) -> DataFrame:
    """Return each event with ``origin_src, origin_dst, origin_created_at``: the root of its predecessor chain.

    ``n_steps`` is the number of predecessors in the chain (see :func:`find_predecessors`). An event without a
    predecessor is its own origin.
    """
    predecessor = expr(
        "named_struct('src', prev_src, 'dst', src, 'created_at', prev_created_at)"
    )
    nodes = find_predecessors(edges, max_age).select(
        struct("src", "dst", "created_at").alias("node"),
        when(col("prev_src").isNotNull(), predecessor).alias("parent"),
    )
    origin_cols = (
        col("root")[name].alias(f"origin_{name}")
        for name in ("src", "dst", "created_at")
    )
    return roots(nodes).select("node.*", *origin_cols, col("depth").alias("n_steps"))


def find_unreciprocated_events(edges: DataFrame, timeout: timedelta) -> DataFrame:
    """Return ``src, dst, created_at, due_at`` for events with no reverse event within ``timeout``.

    The window runs from ``created_at`` to ``due_at``, inclusive.
    """
    events = snapshot(get_edge_events(edges))
    reverse_events = events.select(src="dst", dst="src", answered_at="created_at")
    joined = asof_join(
        events,
        reverse_events,
        ["src", "dst"],
        "created_at",
        "answered_at",
        FORWARD,
        tolerance=timeout,
    )
    due_at = (col("created_at") + timeout).alias("due_at")
    return joined.where("answered_at IS NULL").select(
        "src", "dst", "created_at", due_at
    )


def find_nearest_reverse_events(edges: DataFrame) -> DataFrame:
    """Return each event with ``returned_at``: the time of the nearest reverse event, before or after it.

    Ties go to the earlier event. The column is null if there is no reverse event.
    """
    events = snapshot(get_edge_events(edges))
    reverse_events = events.select(src="dst", dst="src", returned_at="created_at")
    return asof_join(
        events, reverse_events, ["src", "dst"], "created_at", "returned_at", NEAREST
    )


def compute_peak_load(edges: DataFrame) -> DataFrame:
    """Return ``vertex_id, n_edges, peak, peak_at``: each vertex's peak count of active in-edges and its time."""
    peaks = compute_peak_overlap(get_edge_spans(edges), ["dst"], _ACTIVE_SPAN)
    return peaks.withColumnsRenamed({"dst": "vertex_id", "n_spans": "n_edges"})


def find_busy_periods(edges: DataFrame) -> DataFrame:
    """Return ``vertex_id, opened_at, closed_at, n_edges`` for each continuous period with an active in-edge."""
    return merge_spans(get_edge_spans(edges), ["dst"], _ACTIVE_SPAN).toDF(
        "vertex_id", "opened_at", "closed_at", "n_edges"
    )


def count_edge_overlaps(edges: DataFrame) -> DataFrame:
    """Return :func:`get_edge_spans` with ``n_overlaps``: the count of other overlapping edges into the same vertex."""
    spans = snapshot(get_edge_spans(edges))
    overlap_counts = count_overlaps(spans, spans, ["dst"], _ACTIVE_SPAN, _ACTIVE_SPAN)
    return overlap_counts.withColumn("n_overlaps", col("n_overlaps") - 1)


def sum_overlap_seconds(edges: DataFrame) -> DataFrame:
    """Return :func:`get_edge_spans` with ``shared_seconds``: total overlap with other edges into the same vertex."""
    spans = snapshot(get_edge_spans(edges))
    duration_micros = unix_micros(_ACTIVE_SPAN.last) - unix_micros(_ACTIVE_SPAN.first)
    shared_seconds = (col("overlap") - duration_micros).cast("double") / 1e6
    return (
        sum_overlap_lengths(spans, spans, ["dst"], _ACTIVE_SPAN, _ACTIVE_SPAN)
        .withColumn("shared_seconds", shared_seconds)
        .drop("overlap")
    )


def compute_daily_load(edges: DataFrame) -> DataFrame:
    """Return ``vertex_id, day, mean_load``: the time-weighted mean number of active in-edges per UTC day.

    Each vertex has a row for every day from its first incoming event to its last, including idle days.
    """
    loads = compute_load_per_period(
        get_edge_spans(edges), ["dst"], _ACTIVE_SPAN, timedelta(days=1)
    )
    return loads.selectExpr(
        "dst AS vertex_id",
        "date_from_unix_date(int(period)) AS day",
        "load AS mean_load",
    )


def find_periods_without_inflow(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, opened_at, closed_at`` for periods when an active edge's source had no active in-edge."""
    spans = snapshot(get_edge_spans(edges))
    incoming_spans = spans.select(*_ACTIVE_SPAN, src="dst")
    return subtract_spans(
        spans, incoming_spans, ["src"], _ACTIVE_SPAN, _ACTIVE_SPAN
    ).toDF("src", "dst", "opened_at", "closed_at")


def find_dead_end_edges(edges: DataFrame) -> DataFrame:
    """Return the spans from :func:`get_edge_spans` during which the destination had no active out-edge."""
    spans = snapshot(get_edge_spans(edges))
    return interval_join(
        spans,
        spans.select(*_ACTIVE_SPAN, dst="src"),
        ["dst"],
        _ACTIVE_SPAN,
        _ACTIVE_SPAN,
        "anti",
    )


def find_concurrent_two_hop_paths(edges: DataFrame) -> DataFrame:
    """Return ``src, via, dst, opened_at, closed_at`` for three-vertex paths whose edges were active concurrently."""
    spans = snapshot(get_edge_spans(edges))
    incoming = spans.select(
        "src", via="dst", in_first=_ACTIVE_SPAN.first, in_last=_ACTIVE_SPAN.last
    )
    outgoing = spans.select(
        "dst", via="src", out_first=_ACTIVE_SPAN.first, out_last=_ACTIVE_SPAN.last
    )
    paths = interval_join(
        incoming,
        outgoing,
        ["via"],
        Span("in_first", "in_last"),
        Span("out_first", "out_last"),
    )
    overlap = greatest("in_first", "out_first").alias("opened_at"), least(
        "in_last", "out_last"
    ).alias("closed_at")
    return paths.where("src != dst").select("src", "via", "dst", *overlap)
