"""Queries on the directed graph in ``graph_edges``. Vertex lists are returned as comma-separated strings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, size

from weftline.functions.arrays import join_as_string
from weftline.operators.graph import (
    activity,
    centrality,
    components,
    cycles,
    estimates,
    strong,
    structure,
    temporal,
    traversal,
)
from weftline.operators.graph.communities import detect_communities
from weftline.operators.graph.cores import core_numbers
from weftline.operators.sets.grouped import find_similar_groups
from weftline.queries.inputs import edges
from weftline.sources.tables import read_table


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the graph's vertices, derived from its edge endpoints."""
    return structure.get_vertices(edges(spark, folder))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's out-degree, in-degree and mutual degree."""
    return structure.vertex_degrees(edges(spark, folder))


def simple_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find all directed simple paths of up to four vertices."""
    paths_df = structure.find_simple_paths(edges(spark, folder), k=4)
    return paths_df.select(
        "src",
        "dst",
        size("path").alias("n_vertices"),
        join_as_string("path").alias("vertices"),
    )


def list_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """List all directed 4-cycles, each in traversal order starting from its smallest vertex id."""
    cycles_df = cycles.cycles(edges(spark, folder), k=4)
    return cycles_df.select(
        get("cycle", 0).alias("start_id"), join_as_string("cycle").alias("vertices")
    )


def cycle_vertex_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the vertex sets that form a 5-cycle, with the number of cycles per set."""
    return cycles.find_cycle_vertex_sets(edges(spark, folder), k=5).withColumn(
        "vertices", join_as_string("vertices")
    )


def count_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct vertex sets that form a 4-cycle."""
    return cycles.count_cycles(edges(spark, folder), k=4)


def cycle_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count cycles, their vertex sets and their vertices for each cycle length from 2 to 6."""
    return cycles.count_cycles_by_length(edges(spark, folder), max_length=6)


def vertex_cycle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cycles of length 2 to 4 through each vertex, and the other vertices on those cycles."""
    return cycles.count_cycles_by_vertex(edges(spark, folder), lengths=(2, 3, 4))


def edge_cycle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cycles of length 3 to 5 through each edge, to identify the edges that many cycles depend on."""
    return cycles.count_cycles_by_edge(edges(spark, folder), lengths=(3, 4, 5))


def cycle_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge overlapping cycles of length 3 and 4 into clusters (rings), so each can be reviewed once."""
    return cycles.find_cycle_rings(edges(spark, folder), lengths=(3, 4))


def time_ordered_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find temporal cycles of 3 to 6 edges created in chronological order within 24 hours."""
    cycles_df = temporal.find_temporal_cycles(
        edges(spark, folder), 3, 6, within=timedelta(hours=24)
    )
    return cycles_df.select(
        join_as_string("vertices").alias("vertices"),
        size("vertices").alias("k"),
        "n_trips",
        "first_start",
    )


def edge_predecessors(spark: SparkSession, folder: str) -> DataFrame:
    """Match each edge event to the latest earlier event into its source vertex, to trace a flow backwards."""
    return activity.find_predecessors(edges(spark, folder))


def edge_span_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """For each edge, count the other edges into the same vertex that were active between its first and last event."""
    return activity.count_edge_overlaps(edges(spark, folder))


def edge_nearest_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Match each edge event to the reverse event nearest in time, to show how quickly edges are reciprocated."""
    return activity.find_nearest_reverse_events(edges(spark, folder))


def vertex_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's peak number of concurrently active incoming edges, and when it was first reached."""
    return activity.compute_peak_load(edges(spark, folder))


def vertex_busy_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the overlapping intervals of each vertex's incoming edges into continuous activity periods."""
    return activity.find_busy_periods(edges(spark, folder))


def edge_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each edge event back through its predecessors to the root event, with no depth limit."""
    return activity.origins(edges(spark, folder))


def edge_shared_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each edge's overlap durations with the other edges into the same vertex."""
    return activity.sum_overlap_seconds(edges(spark, folder))


def vertex_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's time-weighted number of active incoming edges as a gap-filled daily series."""
    return activity.compute_daily_load(edges(spark, folder))


def edge_unfed_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods when an edge was active but its source had no inflow, so it could not have been forwarding."""
    return activity.find_periods_without_inflow(edges(spark, folder))


def dead_end_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Find the edges whose target vertex had no outgoing activity while they were active."""
    return activity.find_dead_end_edges(edges(spark, folder))


def concurrent_relays(spark: SparkSession, folder: str) -> DataFrame:
    """Find the two-hop paths whose edges were active at the same time, and so could have forwarded a flow."""
    return activity.find_concurrent_two_hop_paths(edges(spark, folder))


def clustering_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's triangle count and local clustering coefficient."""
    return structure.clustering_coefficients(edges(spark, folder))


def similar_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Find vertex pairs with similar out-neighbour sets, among vertices with at least four out-neighbours."""
    neighbours_df = (
        edges(spark, folder)
        .where("src != dst")
        .select("src", "dst")
        .toDF("id", "token")
    )
    return find_similar_groups(neighbours_df, 0.5, min_size=4).toDF(
        "vertex_a", "vertex_b", "n_shared", "sim"
    )


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strongly connected components. Every cycle lies within a single component."""
    return strong.strong_components(edges(spark, folder))


def weak_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the weakly connected components, which ignore edge direction."""
    return components.weak_components(edges(spark, folder))


def graph_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities: groups of vertices more densely connected to each other than to the rest of the graph."""
    return detect_communities(edges(spark, folder))


def vertex_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's core number: the largest k for which it belongs to a k-core."""
    return core_numbers(edges(spark, folder))


def watched_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest watched vertex reachable from each vertex, and its distance in hops."""
    return traversal.find_nearest_targets(
        edges(spark, folder), read_table(spark, folder, "watched_vertices")
    )


def watched_shortest_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the length and count of the shortest cycles through each watched vertex."""
    return traversal.find_shortest_cycles(
        edges(spark, folder), read_table(spark, folder, "watched_vertices")
    )


def vertex_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank with 20 iterations."""
    return centrality.pagerank(edges(spark, folder), iterations=20)


def approx_cycle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of vertex sets that form a cycle, for lengths 5, 6 and 7."""
    return estimates.approx_cycle_count(edges(spark, folder), lengths=(5, 6, 7))


def approx_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of vertices reachable from each vertex within five hops."""
    return estimates.approx_reach(edges(spark, folder), max_hops=5)
