"""Link prediction: predict the edges that each vertex will add next.

A vertex may reciprocate an incoming edge, link to a two-hop neighbour, or link to one of the most
popular vertices. These cases are split into finer *rules*, and each rule's hit rate is estimated by
backtesting on the most recent edges. A candidate's score is the highest hit rate among its rules,
with ties broken by target popularity (in-degree).

All candidates from one list (an adjacency list or the global popularity ranking) are therefore ordered
by popularity. A vertex skips at most itself and its existing targets, so reading that many entries
plus k from each list gives the exact top k without generating all pairs of a hub's neighbours.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    struct,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from weftline.functions.numbers import integer_divide
from weftline.operators.graph.structure import symmetrize_edges
from weftline.plans import sizing
from weftline.plans.joins import SaltedPartitioning, adaptive_lookup, lookup, pair_join
from weftline.plans.ranking import explode_positions, top_k, with_position
from weftline.plans.snapshots import Snapshot, advance_snapshot, snapshot

# Rule ids: one for reciprocal edges, a range for popularity ranks and a range for common neighbours.
_RECIPROCAL_RULE = 0
_POPULARITY_RULE_BASE = 100
_COMMON_NEIGHBOUR_RULE_BASE = 1000
_POPULARITY_RULE_SQL = f"{_POPULARITY_RULE_BASE} + int(log2(place + 1))"
_COMMON_NEIGHBOUR_RULE_SQL = f"{_COMMON_NEIGHBOUR_RULE_BASE} * tie + int(log2(degree))"
# Edge direction flags for the ``tie`` column; both bits are set if edges exist in both directions.
_OUTGOING, _INCOMING = 1, 2
# Number of entries per page of an adjacency list.
_PAGE_SIZE = 16
# A vertex is a hub if its degree exceeds this fraction of the per-task row limit.
_HUB_SHARE = 0.1


def predict_links(
    edges: DataFrame, k: int = 5, holdout_fraction: float = 0.15
) -> DataFrame:
    """Return each vertex's ``k`` most likely new edges as ``src, rank, dst, score``, given edges with ``arrived_at``."""
    first_seen = (
        edges.where("src != dst")
        .groupBy("src", "dst")
        .agg(unix_micros(F.min("arrived_at")).alias("time"))
    )
    known_edges = snapshot(first_seen, first=F.min("time"), last=F.max("time"))
    min_time = known_edges.metrics["first"] or 0
    max_time = known_edges.metrics["last"] or 0
    is_holdout = col("time") > max_time - int((max_time - min_time) * holdout_fraction)

    rates = _compute_rule_hit_rates(
        known_edges.select("src", "dst", is_holdout.alias("came_true"))
    )
    rate = try_element_at(
        map_from_arrays(lit(list(rates)), lit(list(rates.values()))), col("rule")
    )
    adjacency, vertices = _build_adjacency_and_vertex_stats(known_edges.frame)
    salting = SaltedPartitioning(
        vertices.select("degree", src="dst").frame,
        "src",
        col("degree"),
        adjacency.n_rows * (k + 1),
    )
    candidates = _generate_candidates(adjacency, vertices, k, salting.n_tasks)
    # Aggregate candidates and take the local top k in the same tasks. A null rule marks an existing edge.
    scores = (
        salting.deal(
            candidates.unionByName(
                known_edges.frame.drop("time"), allowMissingColumns=True
            ),
            by="dst",
        )
        .groupBy(*salting.keys, "dst")
        .agg(
            zeroifnull(F.max(rate)).alias("score"),
            F.max("fans").alias("fans"),
            expr("any(rule IS NULL) is_old"),
        )
        .where("NOT is_old")
    )
    order = [desc("score"), desc("fans"), "dst"]
    return top_k(top_k(scores, salting.keys, order, k), ["src"], order, k).select(
        "src", "rank", "dst", "score"
    )


def _build_adjacency_and_vertex_stats(edges: DataFrame) -> tuple[Snapshot, Snapshot]:
    """Return symmetric adjacency (``src, dst, tie, degree``) and vertex stats (``dst, degree, fans, n_targets, place``)."""
    direction = bit_or(when(col("is_forward"), _OUTGOING).otherwise(_INCOMING))
    adjacency = snapshot(
        symmetrize_edges(edges.select("src", "dst"))
        .groupBy("src", "dst")
        .agg(direction.alias("tie"))
    )
    vertex_stats = adjacency.frame.groupBy(col("src").alias("dst")).agg(
        count("*").alias("degree"),
        count_if(col("tie") != _OUTGOING).alias("fans"),
        count_if(col("tie") != _INCOMING).alias("n_targets"),
    )
    ranked = with_position(snapshot(vertex_stats), [], [desc("fans"), "dst"])
    vertices = snapshot(
        ranked, most_targets=F.max("n_targets"), top_degree=F.max("degree")
    )
    degrees = vertices.select("degree", src="dst")
    with_degrees = adjacency.view(
        lambda rows: lookup(rows, degrees, "src", load="degree")
    )
    return (
        with_degrees
        if degrees.is_small
        else advance_snapshot(adjacency, with_degrees.frame)
    ), vertices


def _generate_candidates(
    adjacency: Snapshot, vertices: Snapshot, k: int, n_tasks: int
) -> DataFrame:
    """Return candidates as ``src, dst, rule, fans``, where ``fans`` is the target's in-degree. May include existing edges."""
    n_popular = min((vertices.metrics["most_targets"] or 0) + k + 1, vertices.n_rows)
    top_vertices = vertices.where(col("place") < n_popular, n_rows=n_popular).select(
        "dst", "fans", "place"
    )
    max_degree = vertices.metrics["top_degree"] or 0
    vertices = vertices.select(
        "dst", "fans", (col("n_targets") + k + 1).alias("n_needed"), load="degree"
    )
    neighbours = snapshot(_build_neighbour_lists(adjacency, vertices, max_degree))

    reciprocal = neighbours.frame.where(col("tie") == _INCOMING).withColumn(
        "rule", lit(_RECIPROCAL_RULE)
    )
    positions = explode_positions(
        vertices.select(src="dst", n="n_needed").frame, col("n")
    )
    popular = lookup(positions, top_vertices, "place").withColumn(
        "rule", expr(_POPULARITY_RULE_SQL)
    )
    pages = neighbours.frame.groupBy(
        col("src").alias("middle"),
        integer_divide(col("place"), _PAGE_SIZE).alias("page"),
    ).agg(
        collect_list(struct("place", "dst", "fans")).alias("entries"),
        F.max("degree").alias("n_readers"),
    )
    one_hop = neighbours.frame.selectExpr(
        "src AS middle", "dst AS src", "tie", "degree", "least(n_needed, degree) AS n"
    )
    page_requests = one_hop.withColumn(
        "page", explode(sequence(lit(0), integer_divide(col("n") - 1, _PAGE_SIZE)))
    )
    two_hop = (
        lookup(
            page_requests, pages, ["middle", "page"], load="n_readers", n_tasks=n_tasks
        )
        .select(
            "src",
            "n",
            expr(_COMMON_NEIGHBOUR_RULE_SQL).alias("rule"),
            inline("entries"),
        )
        .where("place < n")
    )
    columns = ["src", "dst", "rule", "fans"]
    return (
        reciprocal.select(columns)
        .union(popular.select(columns))
        .union(two_hop.select(columns))
        .where("src != dst")
    )


def _build_neighbour_lists(
    adjacency: Snapshot, vertices: Snapshot, max_degree: int
) -> DataFrame:
    """Add ``dst``'s stats and popularity rank within ``src`` (``place``) to each row. Only hubs use range partitioning."""

    def join_dst_stats(edges: Snapshot) -> DataFrame:
        return lookup(edges, vertices, "dst", load="load").drop("load")

    order = [desc("fans"), "dst"]
    hub_threshold = sizing.max_rows_per_task(adjacency.frame.sparkSession) * _HUB_SHARE
    position = (
        row_number().over(Window.partitionBy("src").orderBy(*order)).cast("bigint") - 1
    )
    non_hubs = join_dst_stats(
        adjacency.where(col("degree") <= hub_threshold)
    ).withColumn("place", position)
    if max_degree <= hub_threshold:
        return non_hubs
    return non_hubs.unionByName(
        with_position(
            join_dst_stats(adjacency.where(col("degree") > hub_threshold)),
            ["src"],
            order,
        )
    )


def _compute_rule_hit_rates(edges: Snapshot) -> dict[int, float]:
    """Return, per rule, the fraction of new edges predicted from the training graph that are in the holdout (``came_true``).

    Candidate counts are derived from full list lengths. Candidates that match a training or holdout edge are
    found from the edge's lower-degree endpoint. There are at most a few hundred rules.
    """
    adjacency, vertices = _build_adjacency_and_vertex_stats(
        edges.frame.where("NOT came_true")
    )
    with_degrees = lookup(
        edges, vertices.select(src="dst", src_degree="degree"), "src", load="src_degree"
    )
    with_degrees = snapshot(
        lookup(
            with_degrees,
            vertices.select("dst", "place", dst_degree="degree"),
            "dst",
            load="dst_degree",
        )
    )

    near, far = (
        expr(f"if(src_degree <= dst_degree, {endpoints})")
        for endpoints in ("src, dst", "dst, src")
    )
    oriented = with_degrees.select(
        "src", "came_true", near.alias("near"), far.alias("far")
    )
    wedges = pair_join(
        oriented,
        adjacency.select("degree", middle="src", near="dst", near_tie="tie"),
        "near",
    )
    wedges = wedges.where("middle != far AND degree > 1")
    triangles = adaptive_lookup(
        wedges,
        adjacency.select(middle="src", far="dst", far_tie="tie"),
        ["middle", "far"],
    )
    triangles = triangles.withColumn("tie", expr("if(near = src, near_tie, far_tie)"))
    unreciprocated = adjacency.where(col("tie") == _INCOMING).select("src", "dst")
    partial_counts = [
        adjacency.frame.selectExpr(_COMMON_NEIGHBOUR_RULE_SQL, "degree - 1", "0"),
        triangles.selectExpr(
            _COMMON_NEIGHBOUR_RULE_SQL, "-int(NOT came_true)", "int(came_true)"
        ),
        vertices.frame.selectExpr(
            _POPULARITY_RULE_SQL, f"{vertices.n_rows - 1}D - fans", "0"
        ),
        with_degrees.frame.selectExpr(_POPULARITY_RULE_SQL, "0", "int(came_true)"),
        unreciprocated.frame.selectExpr(str(_RECIPROCAL_RULE), "1", "0"),
        lookup(with_degrees, unreciprocated, ["src", "dst"], "semi").selectExpr(
            str(_RECIPROCAL_RULE), "0", "1"
        ),
    ]
    counts = reduce(
        DataFrame.union,
        (rows.toDF("rule", "n_suggested", "n_true") for rows in partial_counts),
    )
    rates = {_RECIPROCAL_RULE: 0.0} | dict(
        counts.groupBy("rule")
        .agg(F.sum("n_true") / (F.sum("n_suggested") + 1))
        .collect()
    )
    # Less popular vertices must not score higher, or reading only the top of the ranking could miss candidates.
    for rule in sorted(
        rule
        for rule in rates
        if _POPULARITY_RULE_BASE < rule < _COMMON_NEIGHBOUR_RULE_BASE
    ):
        rates[rule] = min(rates[rule], rates.get(rule - 1, 0.0))
    return rates
