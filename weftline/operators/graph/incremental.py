"""Incremental cycle detection for a batch of edges added to an existing graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from weftline.operators.graph.cycles import CycleSearch, validate_cycle_length
from weftline.plans.joins import lookup, pair_join
from weftline.plans.snapshots import Snapshot, snapshot

_END = ["tip", "is_forward"]


def find_incremental_cycles(
    existing_edges: Snapshot, new_edges: Snapshot, k: int
) -> DataFrame:
    """Return each ``cycle`` of length ``k`` that uses a new edge, with the maximum of each additional edge column.

    The inputs must have the same columns, no self-loops, and no duplicate edges within or across them. Paths
    are extended from the new edges, so the existing edges are only scanned. Falls back to a full search when
    the batch is at least as large as the existing graph.
    """
    validate_cycle_length(k)
    value_cols = [
        name for name in new_edges.frame.columns if name not in ("src", "dst")
    ]
    edges = existing_edges.select("*", lit(False).alias("is_new")).union(
        new_edges.select("*", lit(True).alias("is_new"))
    )
    if existing_edges.n_rows <= new_edges.n_rows:
        return (
            CycleSearch(edges.frame, [*value_cols, "is_new"])
            .cycles([k])
            .where("is_new")
            .drop("is_new")
        )

    edge = struct("src", "dst")
    candidates = edges.select(
        "src",
        "dst",
        when(col("is_new"), edge).alias("rival"),
        **{f"_{c}": c for c in value_cols},
    )
    steps = candidates.select(
        "*", lit(True).alias("is_forward"), tip="src", following="dst"
    ).union(
        candidates.select(
            "*", lit(False).alias("is_forward"), tip="dst", following="src"
        )
    )
    # To avoid duplicates, a cycle with several new edges is built only from the smallest one.
    is_smallest_seed = expr("rival IS NULL OR rival > seed")
    max_values = [greatest(name, f"_{name}").alias(name) for name in value_cols]

    paths = new_edges.select(
        array("src", "dst").alias("cycle"), edge.alias("seed"), *value_cols
    )
    for _ in range(k - 2):
        extended = pair_join(_choose_lower_fanout_end(paths, steps), steps, _END).where(
            "NOT array_contains(cycle, following)"
        )
        path = expr(
            "if(is_forward, array_append(cycle, following), array_prepend(cycle, following)) AS cycle"
        )
        paths = snapshot(
            extended.where(is_smallest_seed).select(path, "seed", *max_values)
        )
    open_paths = paths.select(
        "*", element_at("cycle", -1).alias("src"), element_at("cycle", 1).alias("dst")
    )
    return (
        lookup(open_paths, candidates, ["src", "dst"])
        .where(is_smallest_seed)
        .select("cycle", *max_values)
    )


def _choose_lower_fanout_end(paths: Snapshot, steps: Snapshot) -> Snapshot:
    """Select the endpoint with the lower fan-out for extending each path, to avoid a row explosion at hubs."""
    with_endpoints = paths.select(
        "*",
        element_at("cycle", -1).alias("last"),
        element_at("cycle", 1).alias("first"),
    )
    endpoints = with_endpoints.frame.selectExpr(
        "stack(2, last, true, first, false) AS (tip, is_forward)"
    ).distinct()
    fanouts = snapshot(lookup(steps, endpoints, _END, "semi").groupBy(*_END).count())
    with_fanout = lookup(
        with_endpoints,
        fanouts.where("is_forward").select(last="tip", n_out="count"),
        "last",
    )
    with_fanout = lookup(
        with_fanout,
        fanouts.where("NOT is_forward").select(first="tip", n_in="count"),
        "first",
    )
    endpoint_exprs = [
        "n_out <= n_in AS is_forward",
        "if(n_out <= n_in, last, first) AS tip",
    ]
    return snapshot(with_fanout.selectExpr(*paths.frame.columns, *endpoint_exprs))
