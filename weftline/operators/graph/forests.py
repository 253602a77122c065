"""Minimum spanning forest using Boruvka's algorithm."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, struct

from weftline.operators.graph.components import (
    compute_component_labels,
    relabel_vertices,
)
from weftline.operators.graph.structure import symmetrize_edges
from weftline.plans.snapshots import advance_snapshot, snapshot


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the minimum spanning forest of undirected ``src, dst, cost`` edges.

    Ties are broken by ``src`` and then ``dst``, and duplicate rows count once. In each iteration every tree
    selects its cheapest edge to another tree, which at least halves the number of trees. Map-side aggregation
    reduces a hub's edges to the cheapest per task before the shuffle.
    """
    edge = struct("cost", "src", "dst").alias("edge")
    crossing_edges = snapshot(edges.where("src != dst").select("src", "dst", edge))
    forest_edges = [crossing_edges.frame.select("edge").limit(0)]
    while crossing_edges.n_rows:
        cheapest = (
            symmetrize_edges(crossing_edges.frame)
            .groupBy("src")
            .agg(F.min(struct("edge", "dst")).alias("best"))
        )
        selected_edges = snapshot(cheapest.select("src", "best.*"))
        forest_edges.append(selected_edges.frame.select("edge"))
        tree_labels = snapshot(compute_component_labels(selected_edges))
        contracted = relabel_vertices(
            relabel_vertices(crossing_edges, "src", tree_labels), "dst", tree_labels
        ).where("src != dst")
        endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias(
            "dst"
        )
        crossing_edges = advance_snapshot(
            crossing_edges,
            contracted.groupBy(*endpoints).agg(F.min("edge").alias("edge")),
        )
    return (
        reduce(DataFrame.union, forest_edges)
        .select("edge.src", "edge.dst", "edge.cost")
        .distinct()
    )
