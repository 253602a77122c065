"""Breadth-first searches from a watchlist of vertices, given in a ``vertex_id`` column.

Search depth is unbounded. A search that runs for many iterations is assumed to be following chains, so each
further iteration also halves the remaining chains by pointer jumping.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, when

from weftline.operators.graph.structure import get_vertices, simple_edges
from weftline.plans.joins import lookup, pair_join, filter_by_keys
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import Snapshot, advance_snapshot, snapshot

STEPS_BEFORE_SHORTCUTS = 10
# A search has stopped fanning out once its frontier is smaller than this fraction of the visited set.
_THIN_FRONT = 0.2
# Path counts can overflow 64 bits at vertices that do not contribute to the result.
_ONE_PATH = "CAST(1 AS decimal(38, 0))"


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``vertex_id, hops, watched_id`` for each vertex's nearest reachable target, breaking ties by lowest id.

    ``hops`` and ``watched_id`` are null if no target is reachable.
    """
    weighted_edges = _steps(edges)
    seeds = snapshot(
        targets.select("vertex_id")
        .distinct()
        .selectExpr("*", "0L AS hops", "vertex_id AS watched_id")
    )
    initial_state = lookup(get_vertices(edges), seeds, "vertex_id", "left").withColumn(
        "is_news", col("hops") == 0
    )
    state = snapshot(initial_state, n_news=count_if("is_news"))
    for iteration in count():
        if not state.metrics["n_news"]:
            return state.frame.select(
                "vertex_id", col("hops").cast("int"), "watched_id"
            )
        state = advance_snapshot(
            state, _relax_edges(state, weighted_edges), n_news=count_if("is_news")
        )
        if iteration >= STEPS_BEFORE_SHORTCUTS:
            reached = state.where("hops IS NOT NULL")
            weighted_edges = advance_snapshot(
                weighted_edges,
                _contract_chains(weighted_edges, keep=reached, max_length=state.n_rows),
            )


def find_shortest_cycles(edges: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return ``vertex_id, k, n_cycles``: the length and count of the shortest cycles through each watchlist vertex.

    Runs a bidirectional BFS from each vertex, counting shortest paths. A search ends when its two
    frontiers meet, or when either is empty, in which case ``k`` is null. Each iteration materializes
    only its new frontiers.
    """
    weighted_edges = _steps(edges)
    sources = watchlist.select("vertex_id").distinct()
    seed_exprs = (
        "vertex_id",
        "explode(array(true, false)) AS is_outward",
        "vertex_id AS src",
        f"{_ONE_PATH} AS paths",
    )
    visited = frontier = snapshot(sources.selectExpr(*seed_exprs, "0L AS hops"))
    results = []
    for depth in count(1):
        next_frontier = snapshot(
            _next_fronts(frontier, visited, weighted_edges).withColumn(
                "hops", lit(depth).cast("bigint")
            )
        )
        summary = snapshot(
            _summarize_frontiers(frontier.union(next_frontier).frame, depth),
            n_open=count_if("is_open"),
        )
        results.append(summary.frame.where("NOT is_open").drop("is_open"))
        if not summary.metrics["n_open"]:
            break
        active_sources = summary.where("is_open")
        frontier = filter_by_keys(next_frontier, active_sources, "vertex_id")
        visited = visited.union(next_frontier)
        if (
            depth >= STEPS_BEFORE_SHORTCUTS
            and next_frontier.n_rows < visited.n_rows * _THIN_FRONT
        ):
            reached = filter_by_keys(
                visited.where("is_outward AND hops > 0"), active_sources, "vertex_id"
            )
            results.append(
                _find_long_cycles(reached, depth, weighted_edges, active_sources)
            )
            break
    return reduce(DataFrame.union, results)


def _steps(edges: DataFrame) -> Snapshot:
    return snapshot(simple_edges(edges).selectExpr("*", "1L AS length"))


def _contract_chains(edges: Snapshot, keep: Snapshot, max_length: int) -> DataFrame:
    """Redirect edges to bypass vertices with out-degree 1, except those listed in ``keep``."""
    successors = edges.grouped(
        "src", n_exits=F.count("*"), beyond=F.min("dst"), further=F.min("length")
    )
    chain_edges = successors.where("n_exits = 1").select("beyond", "further", dst="src")
    return (
        lookup(
            edges,
            filter_by_keys(chain_edges, keep.select(dst="vertex_id"), "dst", "anti"),
            "dst",
            "left",
        )
        .selectExpr(
            "src",
            "coalesce(beyond, dst) AS dst",
            "length + coalesce(further, 0) AS length",
        )
        .where(col("length") <= max_length)
    )


def _relax_edges(state: Snapshot, edges: Snapshot) -> DataFrame:
    """Propagate updated distances to predecessors, keeping the nearest target for each vertex."""
    updates = state.where("is_news", n_rows=state.metrics["n_news"]).select(
        "hops", "watched_id", dst="vertex_id"
    )
    messages = lookup(edges, updates, "dst").selectExpr(
        "src", "hops + length", "watched_id", "true"
    )
    candidates = state.frame.withColumn("is_news", lit(False)).union(messages)
    best = F.min(when(col("hops").isNotNull(), struct("hops", "watched_id", "is_news")))
    return (
        candidates.groupBy("vertex_id")
        .agg(best.alias("best"))
        .select("vertex_id", "best.*")
    )


def _next_fronts(frontier: Snapshot, visited: Snapshot, edges: Snapshot) -> DataFrame:
    """Expand each search's frontier to unvisited vertices, with their shortest-path counts in ``paths``."""
    key = ["vertex_id", "is_outward", "src"]
    forward = pair_join(edges.select("src", "dst"), frontier.where("is_outward"), "src")
    backward = pair_join(
        edges.select(src="dst", dst="src"), frontier.where("NOT is_outward"), "src"
    )
    expanded = forward.unionByName(backward).withColumn("src", col("dst"))
    return lookup(
        expanded.groupBy(key).agg(F.sum("paths").alias("paths")),
        visited.select(*key),
        key,
        "anti",
    )


def _summarize_frontiers(frontiers: DataFrame, depth: int) -> DataFrame:
    """Count each shortest cycle of length 2d - 1 or 2d once, at its unique vertex d hops from the source."""
    path_counts = frontiers.groupBy("vertex_id", "src").agg(
        expr(f"max(if(is_outward AND hops = {depth}, paths, NULL)) AS n_out"),
        expr(f"max(if(NOT is_outward AND hops = {depth}, paths, NULL)) AS n_back"),
        expr(
            f"max(if(NOT is_outward AND hops < {depth}, paths, NULL)) AS n_back_sooner"
        ),
    )
    totals = path_counts.groupBy("vertex_id").agg(
        expr("sum(n_out * n_back_sooner) AS n_odd"),
        expr("sum(n_out * n_back) AS n_even"),
        expr("least(count(n_out), count(n_back)) > 0 AS has_fronts"),
    )
    return totals.selectExpr(
        "vertex_id",
        f"CASE WHEN n_odd > 0 THEN {2 * depth - 1} WHEN n_even > 0 THEN {2 * depth} END AS k",
        "bigint(coalesce(n_odd, n_even, 0)) AS n_cycles",
        "has_fronts AND coalesce(n_odd, n_even) IS NULL AS is_open",
    )


def _find_long_cycles(
    reached: Snapshot, depth: int, edges: Snapshot, sources: Snapshot
) -> DataFrame:
    """Continue only the forward search, contracting chains, until it converges.

    Contracted edges vary in length, so a vertex may be revisited at the same or a shorter distance.
    It then propagates only the path counts it has not sent yet, tracked in ``unsent``.
    """
    unsent = when(col("hops") == depth, col("paths")).alias("unsent")
    state = snapshot(
        reached.frame.select("vertex_id", "src", "hops", "paths", unsent),
        n_news=F.count("unsent"),
    )
    max_length = edges.n_rows
    while state.metrics["n_news"]:
        edges = advance_snapshot(edges, _contract_chains(edges, sources, max_length))
        updates = state.where("unsent IS NOT NULL", n_rows=state.metrics["n_news"])
        messages = pair_join(edges, updates, "src").selectExpr(
            "vertex_id", "dst", "hops + length", "unsent", "unsent"
        )
        by_distance = (
            state.frame.withColumn("unsent", lit(None))
            .union(messages)
            .groupBy("vertex_id", "src", "hops")
        )
        path_counts = by_distance.agg(
            F.sum("paths").alias("paths"), F.sum("unsent").alias("unsent")
        )
        shortest = top_k(path_counts, ["vertex_id", "src"], ["hops"], 1).drop("rank")
        state = advance_snapshot(state, shortest, n_news=F.count("unsent"))
    cycles = sources.frame.select("vertex_id").join(
        state.frame.where("src = vertex_id"), "vertex_id", "left"
    )
    return cycles.selectExpr(
        "vertex_id", "int(hops) AS k", "bigint(coalesce(paths, 0)) AS n_cycles"
    )
