"""Make a directed graph acyclic by removing a small feedback arc set.

Vertices are ordered linearly, and the backward edges within each strongly connected component are removed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from weftline.functions.numbers import uniform
from weftline.operators.graph.strong import strong_components
from weftline.operators.graph.structure import symmetrize_edges, simple_edges
from weftline.plans.joins import RepeatedLookup, lookup, filter_by_keys
from weftline.plans.snapshots import Snapshot, advance_snapshot, snapshot

# Number of slots in the ordering, which bounds a hub's window size. Ties within a slot are broken by hashed id.
_SLOTS = 1 << 14
# A vertex with more arcs than this is a hub.
_HUB_ARCS = _SLOTS
# Fraction of vertices updated per iteration. Updating all at once would make neighbours swap positions.
_MOVING_SHARE = 0.6


def break_cycles(edges: DataFrame, tolerance: float = 0.03) -> DataFrame:
    """Return ``src, dst, on_cycle, removed`` for each distinct edge, excluding self-loops.

    The retained edges form a DAG. Only edges on a cycle are removed, and at most half of those. The ordering
    is refined until an iteration reduces the removals by less than the fraction ``tolerance``.
    """
    graph = snapshot(simple_edges(edges))
    components = snapshot(strong_components(graph.frame))
    labeled = lookup(
        graph, components.select(src="vertex_id", source="component_id"), "src"
    )
    labeled = lookup(
        labeled, components.select(dst="vertex_id", target="component_id"), "dst"
    )
    labeled = snapshot(
        labeled.select("src", "dst", expr("source = target AS on_cycle"))
    )

    cyclic_edges = labeled.where("on_cycle")
    slots = _order_vertices(
        snapshot(symmetrize_edges(cyclic_edges.frame.select("src", "dst"))), tolerance
    )
    with_slots = lookup(cyclic_edges, slots.select("src", start="slot"), "src")
    with_slots = lookup(with_slots, slots.select(dst="src", end="slot"), "dst")
    is_backward = expr("start > end OR (start = end AND xxhash64(src) > xxhash64(dst))")
    flagged = snapshot(
        with_slots.select("src", "dst", "on_cycle", is_backward.alias("removed")),
        n=count_if("removed"),
    )
    # The reversed ordering is equally valid, so use it if it removes fewer edges.
    is_removed = col("removed") != (2 * flagged.metrics["n"] > flagged.n_rows)
    acyclic_edges = labeled.frame.where("NOT on_cycle").withColumn(
        "removed", lit(False)
    )
    return flagged.frame.withColumn("removed", is_removed).union(acyclic_edges)


def _order_vertices(arcs: Snapshot, tolerance: float) -> Snapshot:
    """Return ``src, slot``. Vertices start ordered by their fraction of in-edges, then move to their lowest-cost gaps.

    Each iteration shuffles the arcs once, by vertex. Only the arcs of hubs are pre-aggregated by slot.
    """
    in_fraction = avg((~col("is_forward")).cast("int")) * 0.99 + uniform("src") * 0.01
    state = snapshot(
        arcs.frame.groupBy("src").agg(
            floor(in_fraction * _SLOTS).alias("slot"), count("*").alias("n")
        )
    )
    hubs = snapshot(state.frame.where(col("n") > _HUB_ARCS).select("src"))
    # Only the last row of a slot is followed by a gap, and its running cost includes the slot's other rows.
    slot_window = Window.partitionBy("src").orderBy("slot")
    costs = []
    running_window = slot_window.rowsBetween(Window.unboundedPreceding, 0)
    non_hub_arcs, hub_arcs = (
        RepeatedLookup(filter_by_keys(arcs, hubs, "src", how), "dst")
        for how in ("anti", "semi")
    )
    with non_hub_arcs, hub_arcs:
        while len(costs) < 2 or costs[-1] < costs[-2] * (1 - tolerance):
            slots = state.select("slot", dst="src")
            neighbour_slots = non_hub_arcs.join(slots).selectExpr(
                "src", "slot", "bigint(is_forward) AS n_out", "1L AS n"
            )
            if hubs.n_rows:
                hub_groups = hub_arcs.join(slots).groupBy("src", "slot")
                neighbour_slots = neighbour_slots.union(
                    hub_groups.agg(count_if("is_forward"), count("*"))
                )
            current_slots = state.frame.selectExpr(
                "src", "-1L AS slot", "0L AS n_out", "0L AS n", "slot AS own"
            )
            gaps = neighbour_slots.unionByName(
                current_slots, allowMissingColumns=True
            ).withColumns(
                {
                    "cost": F.sum(2 * col("n_out") - col("n")).over(running_window),
                    "width": lead("slot", 1, _SLOTS).over(slot_window)
                    - col("slot")
                    - 1,
                    "own": F.max("own").over(running_window),
                }
            )
            jitter = uniform("src", "slot", lit(len(costs)))
            candidate_slot = (
                col("slot") + 1 + floor(col("width") * (0.25 + jitter / 2))
            ).alias("slot")
            best_slot = F.min(
                when(col("width") > 0, struct("cost", jitter, candidate_slot))
            )["slot"]
            updated = gaps.groupBy("src").agg(
                coalesce(
                    when(uniform("src", lit(len(costs))) < _MOVING_SHARE, best_slot),
                    F.max("own"),
                ).alias("slot"),
                F.sum(when(col("slot") < col("own"), col("n_out"))).alias("n_backward"),
            )
            state = advance_snapshot(
                state, updated, cost=zeroifnull(F.sum("n_backward"))
            )
            costs.append(state.metrics["cost"])
    return state
