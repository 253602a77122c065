"""Temporal cycles: cycles whose edges were created in sequence within a time limit.

Time is bucketed into periods as long as the limit, and an edge's events in one period form an *edge bucket*.
The search only joins edge buckets, so its cost does not depend on how often an edge is used. As in the static
cycle search, it is anchored at a cycle's highest-degree vertex, so that no path passes through a hub. From the
anchor, timestamps increase except for at most one wraparound, which marks the cycle's chronological start.

The temporal cycles along each *candidate cycle* of buckets are then counted without being enumerated. A temporal
cycle spans one or two periods. If two, it is within the limit exactly when its end offset in the second period is
at most its start offset in the first. Rotated to begin at its first event in the second period, it therefore forms
a chain of increasing offsets, and such chains are counted with one running sum per edge bucket.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    timestamp_micros,
    unix_micros,
    when,
)

from weftline.functions.times import to_micros, period_number
from weftline.operators.graph.cycles import validate_cycle_length
from weftline.operators.graph.structure import symmetrize_edges, follows_in_degree_order
from weftline.operators.tables.asof import asof_aggregate
from weftline.plans.joins import lookup, pair_join
from weftline.plans.snapshots import Snapshot, snapshot

_LEG = ["src", "dst", "period"]


def find_temporal_cycles(
    edges: DataFrame,
    min_length: int = 3,
    max_length: int = 6,
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return ``vertices, n_trips, first_start`` per vertex sequence, given edges with a ``created_at`` column.

    An event is a distinct edge and timestamp. ``n_trips`` counts the cycles of events with strictly increasing
    timestamps that span at most ``within``. ``vertices`` lists the cycle starting from its first event.
    """
    validate_cycle_length(min_length)
    valid_edges = edges.where("src != dst AND created_at IS NOT NULL")
    distinct_events = valid_edges.select(
        "src", "dst", unix_micros("created_at").alias("time")
    ).distinct()
    events = snapshot(
        distinct_events.withColumn("period", period_number(col("time"), within))
    )
    candidates = _find_candidate_cycles(
        _rank_edges(events), min_length, max_length, to_micros(within)
    )
    return (
        _count_temporal_cycles(candidates, events, to_micros(within))
        .groupBy("vertices")
        .agg(
            F.sum("n_trips").cast("bigint").alias("n_trips"),
            timestamp_micros(F.min("start")).alias("first_start"),
        )
    )


def _rank_edges(events: Snapshot) -> Snapshot:
    edge_buckets = events.grouped(_LEG, earliest=F.min("time"), latest=F.max("time"))
    degrees = snapshot(symmetrize_edges(edge_buckets.frame).groupBy("src").count())
    ranked = lookup(
        edge_buckets,
        degrees.select("src", src_degree="count"),
        "src",
        load="src_degree",
    )
    return snapshot(
        lookup(
            ranked,
            degrees.select(dst="src", dst_degree="count"),
            "dst",
            load="dst_degree",
        )
    )


def _find_candidate_cycles(
    edge_buckets: Snapshot, min_length: int, max_length: int, limit_us: int
) -> DataFrame:
    """Return ``vertices, periods`` in chronological order for bucket cycles whose time bounds allow a temporal cycle."""
    paths = edge_buckets.where(
        follows_in_degree_order("src_degree", "src", "dst_degree", "dst")
    ).select(
        array("src").alias("route"),
        array("period").alias("periods"),
        lit(0).alias("start_index"),
        anchor_degree="src_degree",
        anchor_time="latest",
        src="dst",
        last_time="earliest",
    )
    is_closed = col("src") == get("route", 0)
    cycles = []
    for length in range(2, max_length + 1):
        extended = snapshot(
            _extended(
                paths.frame,
                edge_buckets,
                limit_us,
                length >= min_length,
                length < max_length,
            )
        )
        cycles.append(extended.frame.where(is_closed))
        paths = extended.where(~is_closed)

    def rotate(name: str) -> Column:
        return F.slice(concat(name, name), col("start_index") + 1, size(name))

    return (
        reduce(DataFrame.union, cycles)
        .select(*map(rotate, ["route", "periods"]))
        .toDF("vertices", "periods")
    )


def _extended(
    paths: DataFrame,
    edge_buckets: Snapshot,
    limit_us: int,
    can_close: bool,
    can_extend: bool,
) -> DataFrame:
    """Extend each path by one edge bucket. ``last_time`` is a lower bound and ``anchor_time`` an upper bound."""
    last_time = col("last_time")
    anchor_time = col("anchor_time")
    starts_cycle = col("starts_trip")
    has_started = col("start_index") > 0
    earliest_time = greatest(
        "earliest", when(starts_cycle, last_time - limit_us).otherwise(last_time + 1)
    )
    deadline = when(has_started | starts_cycle, anchor_time - 1).otherwise(
        anchor_time + limit_us
    )
    closes_cycle = lit(can_close) & (col("dst") == get("route", 0))
    is_below_anchor = follows_in_degree_order(
        "anchor_degree", "route[0]", "dst_degree", "dst"
    )
    extends_path = (
        lit(can_extend) & is_below_anchor & ~array_contains("route", col("dst"))
    )

    # Before the wraparound, a bucket is in the anchor's period or the next; from then on, in it or the previous one.
    branches = paths.withColumn("starts_trip", explode(lit([False, True]))).where(
        ~(has_started & starts_cycle)
    )
    period = get("periods", 0) - (has_started | starts_cycle).cast("int")
    probes = branches.withColumn("period", explode(array(period, period + 1)))
    return (
        pair_join(probes, edge_buckets, ["src", "period"])
        .where(
            (earliest_time <= least("latest", deadline)) & (closes_cycle | extends_path)
        )
        .select(
            concat("route", array("src")).alias("route"),
            concat("periods", array("period")).alias("periods"),
            when(starts_cycle, size("route"))
            .otherwise(col("start_index"))
            .alias("start_index"),
            "anchor_degree",
            "anchor_time",
            col("dst").alias("src"),
            earliest_time.alias("last_time"),
        )
    )


def _count_temporal_cycles(
    candidates: DataFrame, events: Snapshot, limit_us: int
) -> DataFrame:
    """Return ``vertices, n_trips`` and the earliest ``start`` for each candidate with at least one temporal cycle."""
    k = size("vertices")
    index = col("index")
    first_period = get("periods", 0)
    n_in_second_period = size(array_remove("periods", first_period))
    buckets = candidates.select(
        "*", posexplode("periods").alias("index", "period")
    ).withColumns(
        {
            "src": get("vertices", index),
            "dst": get("vertices", (index + 1) % k),
            "turn": (index + n_in_second_period) % k,
        }
    )
    # A cycle may start and end at the same offset in consecutive periods, so first-period events sort last on ties.
    offset = 2 * pmod("time", lit(limit_us)) + (col("period") == first_period).cast(
        "int"
    )
    matched = snapshot(
        pair_join(buckets, events, _LEG).withColumn("clock", offset).drop(*_LEG),
        last_turn=F.max("turn"),
    )

    key = ["vertices", "periods"]
    # Partial chain counts can overflow 64 bits even when few of the chains complete a cycle.
    chains = [
        matched.where("turn = 0").select(
            "*", lit(1).cast("decimal(38)").alias("n_chains")
        )
    ]
    for position in range(1, (matched.metrics["last_turn"] or 0) + 1):
        current = matched.where(col("turn") == position)
        n_chains = col("n_chains")
        summed = asof_aggregate(
            current,
            chains[-1],
            key,
            "clock",
            "clock",
            F.sum,
            n_chains,
            "n_chains",
            inclusive=False,
        )
        chains.append(snapshot(summed.where("n_chains > 0")))
    # If any chain completes, so does the one that takes the earliest feasible event from every bucket.
    aggregates = F.sum(when(col("turn") == k - 1, col("n_chains"))), F.min(
        when(index == 0, col("time"))
    )
    counts = reduce(Snapshot.union, chains).frame.groupBy(key).agg(*aggregates)
    return counts.toDF(*key, "n_trips", "start").where("n_trips > 0")
