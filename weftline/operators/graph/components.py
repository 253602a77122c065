"""Connected components, computed in a number of passes that is nearly independent of graph diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    count_if,
    explode,
    min_by,
    size,
)

from weftline.functions import kernels
from weftline.operators.graph.structure import simple_edges
from weftline.plans import sizing
from weftline.plans.joins import deal, lookup
from weftline.plans.snapshots import Snapshot, as_frame, as_snapshot, snapshot


def weak_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex_id, component_id, component_size``, ignoring edge direction.

    The component id is its smallest vertex id.
    """
    return labels_to_components(
        compute_component_labels(edges.select("src", "dst").dropna().distinct())
    )


def compute_component_labels(edges: DataFrame | Snapshot) -> DataFrame:
    """Return ``vertex, label`` for the endpoints of distinct edges. The label is one vertex of the component.

    Edges are partitioned by vertex, and each task assigns one root per local component. A vertex that appears
    in several tasks connects their roots, and the process repeats on this contracted graph of roots. Labels
    are then propagated back to the original vertices. Roots are chosen by hashed id: on a chain of increasing
    ids, every vertex would otherwise be the minimum in some task and the graph would not shrink.
    """
    edges = as_snapshot(edges)
    return merge_roots(
        _find_local_roots(
            edges, sizing.tasks_for(edges.frame.sparkSession, 2 * edges.n_rows)
        )
    )


def merge_roots(local_roots: DataFrame) -> DataFrame:
    """Merge per-task ``vertex, root, rank`` rows into global labels, as in :func:`compute_component_labels`.

    ``rank`` is the hash of the root.
    """
    level_labels = []
    while True:
        # A vertex has at most one root per task, which bounds the size of the collected set.
        vertex_roots = snapshot(
            local_roots.groupBy("vertex").agg(
                collect_set("root").alias("roots"),
                min_by("root", "rank").alias("parent"),
            ),
            n_ties=count_if(size("roots") > 1),
        )
        level_labels.append(vertex_roots.select("vertex", label="parent"))
        if not vertex_roots.metrics["n_ties"]:
            break
        edges = snapshot(
            simple_edges(
                vertex_roots.frame.select(explode("roots"), "parent").toDF("src", "dst")
            )
        )
        local_roots = _find_local_roots(
            edges,
            -(-2 * edges.n_rows // sizing.max_rows_per_task(local_roots.sparkSession)),
        )

    labels = level_labels.pop()
    while level_labels:
        labels = relabel_vertices(level_labels.pop(), "label", as_snapshot(labels))
    return as_frame(labels).select("vertex", "label")


def labels_to_components(labels: DataFrame) -> DataFrame:
    """Convert ``vertex, label`` to ``vertex_id, component_id, component_size``.

    The component id is its smallest vertex id.
    """
    members = snapshot(labels)
    components = members.grouped("label", smallest=F.min("vertex"), size=count("*"))
    joined = lookup(members, components, "label", load="size").select(
        "vertex", "smallest", "size"
    )
    return joined.toDF("vertex_id", "component_id", "component_size")


def relabel_vertices(
    rows: DataFrame | Snapshot, vertex_col: str, labels: Snapshot
) -> DataFrame:
    """Replace each vertex in ``vertex_col`` with its label, leaving unmatched vertices unchanged."""
    joined = lookup(
        rows,
        labels.select(**{vertex_col: "vertex", "_new": "label"}),
        vertex_col,
        "left",
    )
    return joined.withColumn(vertex_col, coalesce("_new", vertex_col)).drop("_new")


def _find_local_roots(edges: Snapshot, n_tasks: int) -> DataFrame:
    partitioned = deal(
        edges.select("src", "dst").union(edges.select(src="dst", dst="src")),
        "src",
        n_tasks,
    )
    return partitioned.groupBy("task").applyInPandas(
        kernels.link_to_leader, "vertex bigint, root bigint, rank bigint"
    )
