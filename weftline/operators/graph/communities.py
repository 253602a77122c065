"""Community detection: find groups of vertices that are far more densely connected than expected by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from weftline.functions.numbers import uniform
from weftline.operators.graph.components import labels_to_components
from weftline.operators.graph.structure import count_neighbours, get_neighbour_pairs
from weftline.plans.joins import SaltedPartitioning, RepeatedLookup, lookup
from weftline.plans.snapshots import Snapshot, advance_snapshot, snapshot

# Updating all vertices at once would make neighbours swap labels indefinitely.
_UPDATE_FRACTION = 0.7
_PATIENCE = 3


def detect_communities(edges: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Return ``vertex_id, community_id, community_size`` using label propagation, ignoring edge direction.

    Every vertex starts in its own community. In each iteration most vertices join the neighbouring community
    with the highest modularity gain (Barber and Clark, 2009), which stops a hub's label from spreading to the
    whole graph. Iteration ends when the total gain over three iterations is below ``tolerance``.
    The community id is its smallest vertex id.
    """
    links = snapshot(get_neighbour_pairs(edges))
    total_degree = max(links.n_rows, 1)
    state = materialized = snapshot(
        count_neighbours(edges, links).withColumn("label", col("src"))
    )
    partitioning = SaltedPartitioning(state.frame, "src", col("degree"), links.n_rows)
    modularities = []
    expected_links = zeroifnull(F.sum(col("degree") / total_degree * col("volume")))
    with RepeatedLookup(links, "dst") as neighbours:
        while (
            len(modularities) <= _PATIENCE
            or modularities[-1] - modularities[-1 - _PATIENCE] >= tolerance
        ):
            # Attach the community volume to each label so the links are shuffled only once per iteration.
            volumes = state.grouped("label", volume=F.sum("degree"), size=count("*"))
            members = advance_snapshot(
                materialized,
                lookup(state, volumes, "label", load="size").drop("size"),
                chance=expected_links,
            )
            volumes.release()
            neighbour_labels = neighbours.join(
                members.select("label", "volume", dst="src")
            ).select("src", "label", "volume")
            should_update = uniform("src", lit(len(modularities))) < _UPDATE_FRACTION
            modularity = F.round(
                (zeroifnull(F.sum("n_inside")) - members.metrics["chance"])
                / total_degree,
                6,
            )
            materialized = advance_snapshot(
                members,
                _propose_labels(
                    members, neighbour_labels, partitioning, should_update, total_degree
                ),
                modularity=modularity,
            )
            state = materialized.view(_select_best_labels)
            modularities.append(materialized.metrics["modularity"])
    communities = labels_to_components(
        state.frame.select(col("src").alias("vertex"), "label")
    )
    return communities.toDF("vertex_id", "community_id", "community_size")


def _propose_labels(
    members: Snapshot,
    neighbour_labels: DataFrame,
    partitioning: SaltedPartitioning,
    should_update: Column,
    total_degree: int,
) -> DataFrame:
    """Propose the next ``label`` for each vertex and salt bucket.

    ``gain`` is set only for vertices that span several buckets. ``n_inside`` counts intra-community links.
    """
    label_counts = (
        partitioning.deal(neighbour_labels, by="label")
        .groupBy(*partitioning.keys, "label", "volume")
        .agg(count("*").alias("n"))
    )
    vertices = partitioning.copy(
        members.select("src", "degree", own="label", own_volume="volume").frame
    )

    def score_label(label_col: str, n_links: Column, volume_col: str) -> Column:
        degree_fraction = col("degree") / total_degree
        self_correction = when(
            col(label_col) == col("own"), degree_fraction * col("degree")
        ).otherwise(0)
        return _label_sort_key(
            n_links - degree_fraction * col(volume_col) + self_correction, label_col
        )

    best = F.max(
        greatest(
            score_label("label", col("n"), "volume"),
            score_label("own", lit(0), "own_volume"),
        )
    )
    return (
        vertices.join(label_counts.hint("merge"), partitioning.keys, "left")
        .groupBy(*partitioning.keys)
        .agg(
            F.max("degree").alias("degree"),
            when(should_update, best["label"]).otherwise(F.max("own")).alias("label"),
            when(F.max("n_lanes") > 1, best["gain"]).alias("gain"),
            expr("sum(if(label = own, n, 0)) AS n_inside"),
        )
    )


def _select_best_labels(choices: DataFrame) -> DataFrame:
    """Reduce the per-bucket proposals to one ``src, degree, label`` row per vertex."""
    best_label = F.max(_label_sort_key(col("gain"), "label"))["label"]
    hub_labels = (
        choices.where("gain IS NOT NULL").groupBy("src", "degree").agg(best_label)
    )
    return (
        choices.where("gain IS NULL").select("src", "degree", "label").union(hub_labels)
    )


def _label_sort_key(gain: Column, label_col: str) -> Column:
    """Build a sort key on gain, breaking ties by label hash to avoid a bias towards low or high ids."""
    return struct(
        gain.alias("gain"),
        xxhash64(label_col).alias("draw"),
        col(label_col).alias("label"),
    )
