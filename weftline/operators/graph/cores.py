"""K-core decomposition: compute the core number of each vertex."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    least,
    lit,
)

from weftline.operators.graph.components import compute_component_labels
from weftline.operators.graph.structure import count_neighbours, get_neighbour_pairs
from weftline.plans import sizing
from weftline.plans.joins import RepeatedLookup, lookup
from weftline.plans.snapshots import Snapshot, advance_snapshot, snapshot

_ROUNDS_PER_COLLAPSE = 6
# When less than this fraction of the bounds decreases in an iteration, recompute only the affected vertices.
_FEW_FALLEN = 0.1


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``vertex_id, core_number``: the largest k such that the vertex is in a subgraph of minimum degree k.

    Each vertex's upper bound starts at its degree and is lowered to the largest h for which h neighbours have a
    bound of at least h, until convergence (Montresor, De Pellegrini and Miorandi, 2013). Direction is ignored.
    """
    links = snapshot(get_neighbour_pairs(edges))
    state = snapshot(
        count_neighbours(edges, links).withColumnRenamed("degree", "bound")
    )
    n_tasks = sizing.tasks_for(edges.sparkSession, links.n_rows)
    # Each hub has more than a task's share of the links, so there are fewer hubs than tasks.
    hubs = snapshot(
        state.frame.where(col("bound") > links.n_rows / n_tasks).select("src")
    )
    change_counts = [state.n_rows]
    n_changed = count_if(expr("bound < before"))
    with RepeatedLookup(links, "dst") as neighbours:
        for iteration in count(1):
            if links.is_small or change_counts[-1] >= _FEW_FALLEN * state.n_rows:
                updated = _lowered(
                    state.frame,
                    neighbours.join(state.select(dst="src", level="bound")),
                    hubs,
                )
            else:
                updated = _update_affected_bounds(state, neighbours, hubs)
            state = advance_snapshot(state, updated, n_fallen=n_changed)
            change_counts.append(state.metrics["n_fallen"])
            if not change_counts[-1]:
                return state.frame.selectExpr(
                    "src AS vertex_id", "int(bound) AS core_number"
                )
            # Updates keep cascading along chains, so collapse the chains when convergence stalls.
            if (
                iteration % _ROUNDS_PER_COLLAPSE == 0
                and 2 * change_counts[-1] > change_counts[-_ROUNDS_PER_COLLAPSE]
            ):
                state = advance_snapshot(
                    state,
                    _collapse_fragile_components(state, links),
                    n_fallen=n_changed,
                )


def _update_affected_bounds(
    state: Snapshot, neighbours: RepeatedLookup, hubs: Snapshot
) -> DataFrame:
    """Apply :func:`_lowered` only where a vertex's bound just decreased or a neighbour's just dropped below it."""
    changed = state.where("bound < before", n_rows=state.metrics["n_fallen"])
    neighbour_updates = neighbours.join(
        changed.select(dst="src", level="bound", was="before")
    ).drop("dst")
    lost_support = lookup(neighbour_updates, state.select("src", "bound"), "src").where(
        "level < bound AND bound <= was"
    )
    affected = snapshot(
        lost_support.select("src", "bound")
        .union(changed.frame.select("src", "bound"))
        .distinct()
    )
    affected_links = neighbours.join(affected.select(dst="src")).selectExpr(
        "dst AS src", "src AS dst"
    )
    neighbour_bounds = lookup(
        affected_links, state.select(dst="src", level="bound"), "dst"
    )
    unaffected = lookup(state, affected.select("src"), "src", "anti").withColumn(
        "before", col("bound")
    )
    return _lowered(affected.frame, neighbour_bounds, hubs).unionByName(unaffected)


def _lowered(
    state: DataFrame, neighbour_bounds: DataFrame, hubs: Snapshot
) -> DataFrame:
    """Compute each vertex's new ``bound``, keeping the previous one as ``before``.

    ``is_fragile`` marks vertices with no surplus of neighbours supporting the previous bound.
    A hub's neighbours are pre-aggregated by level to limit skew.
    """
    level_counts = neighbour_bounds.select("src", "level", lit(1).alias("n"))
    if hubs.n_rows:
        hub_rows, non_hub_rows = (
            level_counts.join(broadcast(hubs.frame), "src", how)
            for how in ("semi", "anti")
        )
        level_counts = non_hub_rows.union(hub_rows.groupBy("src", "level").count())
    levels = (
        level_counts.withColumn("own", lit(None))
        .union(state.select("src", "bound", lit(0), "bound"))
        .repartition("src")
        .groupBy("src", "level")
        .agg(F.sum("n").alias("n"), F.max("own").alias("own"))
        .withColumn(
            "support", F.sum("n").over(Window.partitionBy("src").orderBy(desc("level")))
        )
    )
    return levels.groupBy("src").agg(
        least(F.max("own"), F.max(least("level", "support"))).alias("bound"),
        F.max("own").alias("before"),
        bool_or(col("support") <= col("own")).alias("is_fragile"),
    )


def _collapse_fragile_components(state: Snapshot, links: Snapshot) -> DataFrame:
    """Lower the bounds of connected fragile vertices at the same level together.

    If one bound decreases they all must, so a chain of any length is updated in one step.
    """
    fragile = state.where("is_fragile")
    fragile_links = lookup(links, fragile.select("src", "before"), "src")
    components = snapshot(
        compute_component_labels(
            lookup(
                fragile_links, fragile.select("before", dst="src"), ["dst", "before"]
            )
        )
    )
    members = snapshot(
        lookup(state, components.select("label", src="vertex"), "src", "left")
    )
    changed_labels = (
        members.where("bound < before")
        .distinct("label")
        .select("*", lit(1).alias("fall"))
    )
    new_bound = least("bound", col("before") - col("fall"))
    updated = lookup(
        members.where("label IS NOT NULL"), changed_labels, "label", "left"
    ).withColumn("bound", new_bound)
    return (
        updated.drop("fall")
        .unionByName(members.frame.where("label IS NULL"))
        .drop("label")
    )
