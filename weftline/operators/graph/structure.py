"""Vertices, degrees, paths and triangles.

Graph operators take ``edges`` with 64-bit ``src`` and ``dst``. Rows with a null endpoint are ignored and
duplicate edges count once. A self-loop adds its vertex to the graph but does not count as an edge.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
    try_divide,
    when,
    zeroifnull,
)

from weftline.functions.arrays import elements
from weftline.plans.joins import lookup, pair_join
from weftline.plans.snapshots import Snapshot, as_frame, as_snapshot, snapshot

# Run another trimming iteration only if the previous one removed more than this fraction of the edges.
_MIN_TRIM_FRACTION = 0.25


def simple_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct ``src, dst`` pairs, excluding self-loops."""
    return edges.where(col("src") != col("dst")).select("src", "dst").distinct()


def get_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``vertex_id``."""
    endpoints = edges.select("src", "dst").dropna()
    return endpoints.select(explode(array("src", "dst")).alias("vertex_id")).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, with ``is_forward`` marking the original direction."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        expr("stack(2, src, dst, true, dst, src, false) AS (src, dst, is_forward)"),
        *other_columns,
    )


def get_neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Return ``src, dst`` in both directions for every pair of distinct adjacent vertices."""
    return simple_edges(symmetrize_edges(edges.select("src", "dst")))


def count_neighbours(edges: DataFrame, pairs: Snapshot) -> DataFrame:
    """Return ``src, degree`` from :func:`get_neighbour_pairs` output; a vertex with only a self-loop has degree 0."""
    self_loops = edges.where("src = dst").select("src", lit(None))
    return (
        pairs.frame.union(self_loops).groupBy("src").agg(count("dst").alias("degree"))
    )


def trim_dead_ends(edges: DataFrame) -> Snapshot:
    """Deduplicate edges and prune dead ends, adding ``src_degree`` and ``dst_degree`` from before the last trim.

    Vertices with no incoming or no outgoing edge are removed iteratively until an iteration prunes too few
    edges, so some edges that are not on any cycle may remain.
    """
    while True:
        by_vertex = symmetrize_edges(edges).groupBy("src")
        degrees = by_vertex.agg(
            count("*").alias("degree"), count_if("is_forward").alias("n_out")
        )
        has_in_and_out = expr("n_out > 0 AND n_out < degree")
        trimmed_fraction = try_divide(
            F.sum(when(~has_in_and_out, col("degree"))), F.sum("n_out")
        )
        vertices = snapshot(degrees, lost_share=zeroifnull(trimmed_fraction))
        retained = vertices.where(has_in_and_out)
        trimmed = lookup(
            edges.distinct(),
            retained.select("src", src_degree="degree"),
            "src",
            load="src_degree",
        )
        trimmed = snapshot(
            lookup(
                trimmed,
                retained.select(dst="src", dst_degree="degree"),
                "dst",
                load="dst_degree",
            )
        )
        if vertices.metrics["lost_share"] <= _MIN_TRIM_FRACTION:
            return trimmed
        edges = trimmed.frame.select(edges.columns)


def follows_in_degree_order(
    degree: str, vertex: str, other_degree: str, other_vertex: str
) -> Column:
    """Return whether ``vertex`` sorts after ``other_vertex`` by (degree, id)."""
    return expr(
        f"{degree} > {other_degree} OR ({degree} = {other_degree} AND {vertex} > {other_vertex})"
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return ``vertex_id, out_degree, in_degree, mutual_degree`` for each vertex."""
    is_forward = col("is_forward")
    upward = col("upward")
    downward = col("downward")
    return (
        symmetrize_edges(_canonicalize_edges(edges))
        .groupBy(col("src").alias("vertex_id"))
        .agg(
            count_if(when(is_forward, upward).otherwise(downward)).alias("out_degree"),
            count_if(when(is_forward, downward).otherwise(upward)).alias("in_degree"),
            count_if(upward & downward).alias("mutual_degree"),
        )
    )


def find_simple_paths(edges: DataFrame, k: int) -> DataFrame:
    """Return ``src, dst, path`` for all simple directed paths of 1 to ``k`` vertices."""
    if k < 1:
        raise ValueError(f"a path has at least one vertex, so k cannot be {k}")
    distinct_edges = snapshot(simple_edges(edges))
    singletons = get_vertices(edges).selectExpr(
        "vertex_id AS src", "vertex_id AS dst", "array(vertex_id) AS path"
    )
    levels = [singletons, distinct_edges.select("*", array("src", "dst").alias("path"))]
    while len(levels) < k:
        levels[-1] = as_snapshot(levels[-1])
        levels.append(
            pair_join(
                levels[-1], distinct_edges.select(dst="src", following="dst"), "dst"
            )
            .where(~array_contains("path", col("following")))
            .selectExpr(
                "src", "following AS dst", "concat(path, array(following)) AS path"
            )
        )
    return reduce(DataFrame.unionByName, map(as_frame, levels[:k]))


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Return ``vertex_id, degree, n_triangles, coefficient``, treating the graph as undirected.

    Each edge is oriented towards its higher-degree endpoint. With m edges, this bounds every out-degree
    by sqrt(2m), so adjacency lists stay short even for hubs.
    """
    undirected = snapshot(_canonicalize_edges(edges).select("src", "dst"))
    is_not_loop = col("src") != col("dst")
    degrees = snapshot(
        symmetrize_edges(undirected.frame)
        .groupBy("src")
        .agg(count_if(is_not_loop).alias("degree"))
    )
    ranked = lookup(undirected.where(is_not_loop), degrees, "src", load="degree")
    ranked = lookup(
        ranked, degrees.select(dst="src", dst_degree="degree"), "dst", load="dst_degree"
    )
    src_is_higher = follows_in_degree_order("degree", "src", "dst_degree", "dst")
    adjacency = snapshot(
        ranked.groupBy(
            when(src_is_higher, col("dst")).otherwise(col("src")).alias("low")
        ).agg(
            collect_list(when(src_is_higher, col("src")).otherwise(col("dst"))).alias(
                "above"
            )
        )
    )
    wedges = elements(adjacency.frame.where(size("above") > 1), "above", "middle")
    joined = lookup(
        wedges, adjacency.select(middle="low", above_middle="above"), "middle"
    )
    triangles = elements(joined, array_intersect("above", "above_middle"), "high")
    corners = triangles.select(
        explode(array("low", "middle", "high")).alias("src"), lit(1).alias("corner")
    )

    degree = col("degree")
    n_triangles = col("n_triangles")
    return (
        degrees.frame.unionByName(corners, allowMissingColumns=True)
        .groupBy(col("src").alias("vertex_id"))
        .agg(F.max(degree).alias("degree"), count("corner").alias("n_triangles"))
        .withColumn(
            "coefficient",
            when(degree > 1, 2 * n_triangles / (degree * (degree - 1.0))).otherwise(
                0.0
            ),
        )
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Return one row per endpoint pair with ``src <= dst``, flagging the directions in which an edge exists."""
    return (
        edges.dropna(subset=["src", "dst"])
        .selectExpr(
            "least(src, dst) AS low",
            "greatest(src, dst) AS high",
            "src < dst AS up",
            "src > dst AS down",
        )
        .groupBy("low", "high")
        .agg(bool_or("up"), bool_or("down"))
        .toDF("src", "dst", "upward", "downward")
    )
