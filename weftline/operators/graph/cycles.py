"""Find directed cycles of a fixed length.

A cycle is k distinct vertices, each with an edge to the next and the last to the first. Every cycle
is found once, from its *anchor*: its highest-degree vertex. A bidirectional search extends paths from
the anchor through lower-ranked vertices only and joins them on their endpoints. Paths therefore need only
half the cycle's length, and none passes through a hub, which would cross join its in-edges and out-edges.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    arrays_overlap,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    reverse,
    size,
    sort_array,
    when,
)

from weftline.functions.arrays import elements
from weftline.operators.graph.components import compute_component_labels
from weftline.operators.graph.structure import follows_in_degree_order, trim_dead_ends
from weftline.plans.joins import lookup, pair_join
from weftline.plans.snapshots import Snapshot, snapshot


def validate_cycle_length(k: int) -> None:
    """Raise ``ValueError`` if the cycle length is below 2."""
    if k < 2:
        raise ValueError(f"a cycle has at least two vertices, so k cannot be {k}")


class CycleSearch:
    """Bidirectional cycle search over a preprocessed graph.

    The edge columns in ``value_cols`` are propagated along paths; each cycle gets the maximum over its edges.
    """

    def __init__(self, edges: DataFrame, value_cols: Sequence[str] = ()):
        self._carried = list(value_cols)
        # Any vertex ordering gives correct results, so duplicate and trimmed edges may count towards the degree.
        self.edges = trim_dead_ends(
            edges.where("src != dst").select("src", "dst", *value_cols)
        )

        def orient_edges(from_col: str, to_col: str) -> Snapshot:
            return self.edges.select(
                lit(from_col == "src").alias("is_forward"),
                *value_cols,
                tip=from_col,
                tip_degree=f"{from_col}_degree",
                following=to_col,
                following_degree=f"{to_col}_degree",
            )

        self._steps = orient_edges("src", "dst").union(orient_edges("dst", "src"))

    def first_steps(self) -> Snapshot:
        """Return the forward and backward single-edge paths from an ``anchor`` to a lower-ranked ``tip``."""
        return self._steps.where(
            follows_in_degree_order(
                "tip_degree", "tip", "following_degree", "following"
            )
        ).select(
            col("tip").alias("anchor"),
            col("tip_degree").alias("anchor_degree"),
            "is_forward",
            array().cast("array<bigint>").alias("between"),
            col("following").alias("tip"),
            *self._carried,
        )

    def cycles(self, lengths: Sequence[int]) -> DataFrame:
        """Return each ``cycle`` whose length is in ``lengths``, in traversal order from its anchor."""
        return self.closed(*self.halves(lengths, self.first_steps()), lengths)

    def halves(
        self, lengths: Sequence[int], initial_paths: Snapshot
    ) -> tuple[Snapshot, Snapshot]:
        """Return each anchor's candidate forward and backward half-paths for cycles of the given ``lengths``."""
        lengths = sorted(lengths)
        validate_cycle_length(lengths[0])
        paths = {1: initial_paths}
        for n_edges in range(2, (lengths[-1] + 1) // 2 + 1):
            only_forward = n_edges > lengths[-1] // 2
            prefixes = paths[n_edges - 1]
            paths[n_edges] = snapshot(
                self._extended(
                    prefixes.where("is_forward") if only_forward else prefixes
                )
            )

        forward = reduce(
            Snapshot.union, (paths[n] for n in {(k + 1) // 2 for k in lengths})
        ).where("is_forward")
        backward = reduce(
            Snapshot.union, (paths[n] for n in {k // 2 for k in lengths})
        ).where("NOT is_forward")
        aliases = {f"other_{name}": name for name in self._carried}
        backward_aliased = backward.select("anchor", "tip", back="between", **aliases)
        return (
            forward.select("anchor", "between", "tip", *self._carried),
            backward_aliased,
        )

    def closed(
        self,
        forward: Snapshot,
        backward: Snapshot,
        lengths: Sequence[int],
        *extra_keys: str,
    ) -> DataFrame:
        """Join the paths from :meth:`halves` on anchor, tip and any ``extra_keys`` to form each ``cycle``."""
        n_forward = size("between")
        n_backward = size("back")
        return (
            pair_join(forward, backward, ["anchor", "tip", *extra_keys])
            .where(
                (n_forward - n_backward).between(0, 1)
                & (n_forward + n_backward + 2).isin(list(lengths))
            )
            .where(~arrays_overlap("between", "back"))
            .select(
                concat(array("anchor"), "between", array("tip"), reverse("back")).alias(
                    "cycle"
                ),
                *extra_keys,
                *self._merged_values(),
            )
        )

    def _extended(self, paths: Snapshot) -> DataFrame:
        steps = self._steps.select(
            "is_forward",
            "tip",
            "following",
            "following_degree",
            *(col(name).alias(f"other_{name}") for name in self._carried),
        )
        return (
            pair_join(paths, steps, ["tip", "is_forward"])
            .where(
                follows_in_degree_order(
                    "anchor_degree", "anchor", "following_degree", "following"
                )
            )
            .where(~array_contains("between", col("following")))
            .select(
                "anchor",
                "anchor_degree",
                "is_forward",
                concat("between", array("tip")).alias("between"),
                col("following").alias("tip"),
                *self._merged_values(),
            )
        )

    def _merged_values(self) -> list[Column]:
        return [greatest(name, f"other_{name}").alias(name) for name in self._carried]


def canonicalize_cycle(cycle_col: str) -> Column:
    """Rotate a cycle to start at its smallest vertex id."""
    start = array_position(cycle_col, array_min(cycle_col)).cast("int")
    return F.slice(concat(cycle_col, cycle_col), start, size(cycle_col))


def cycles(edges: DataFrame, k: int) -> DataFrame:
    """Return each ``cycle`` of length ``k`` once, in traversal order from its smallest vertex id."""
    return _search_cycles(edges, [k]).select(canonicalize_cycle("cycle").alias("cycle"))


def group_by_vertex_set(cycles_df: DataFrame) -> DataFrame:
    """Group ``cycle`` rows by vertex set, returning the sorted ``vertices`` and their ``n_cycles``."""
    return cycles_df.groupBy(sort_array("cycle").alias("vertices")).agg(
        count("*").alias("n_cycles")
    )


def find_cycle_vertex_sets(edges: DataFrame, k: int) -> DataFrame:
    """Return ``vertices, n_cycles`` for each set of ``k`` vertices with a cycle through all of them."""
    return group_by_vertex_set(_search_cycles(edges, [k]))


def count_cycles(
    edges: DataFrame, k: int, distinct_by: str = "vertex_set"
) -> DataFrame:
    """Count the cycles of length ``k``, returning a single ``k, n_cycles`` row.

    With ``distinct_by="vertex_set"``, cycles over the same vertices count once. With ``"rotation"``, each
    distinct cyclic order counts separately.
    """
    if distinct_by not in ("vertex_set", "rotation"):
        raise ValueError(
            f"cycles are distinct by 'vertex_set' or 'rotation', not by {distinct_by!r}"
        )
    cycles_df = _search_cycles(edges, [k])
    distinct_cycles = (
        group_by_vertex_set(cycles_df) if distinct_by == "vertex_set" else cycles_df
    )
    return distinct_cycles.agg(lit(k).alias("k"), count("*").alias("n_cycles"))


def count_cycles_by_length(edges: DataFrame, max_length: int = 6) -> DataFrame:
    """Return ``k, n_cycles, n_vertex_sets, n_vertices`` for every length from 2 to ``max_length``."""
    validate_cycle_length(max_length)
    members = elements(
        group_by_vertex_set(_search_cycles(edges, range(2, max_length + 1))),
        "vertices",
        "vertex",
    )
    is_first = col("index") == 0
    per_vertex = members.groupBy(size("vertices").alias("k"), "vertex").agg(
        F.sum(when(is_first, col("n_cycles"))).alias("n_cycles"),
        count_if(is_first).alias("n_sets"),
    )
    zeros = edges.sparkSession.range(2, max_length + 1).selectExpr(
        "int(id) AS k", "0L AS n_cycles", "0L AS n_sets"
    )
    return (
        per_vertex.unionByName(zeros, allowMissingColumns=True)
        .groupBy("k")
        .agg(
            F.sum("n_cycles").alias("n_cycles"),
            F.sum("n_sets").alias("n_vertex_sets"),
            count("vertex").alias("n_vertices"),
        )
    )


def count_cycles_by_vertex(
    edges: DataFrame, lengths: Sequence[int] = (2, 3, 4)
) -> DataFrame:
    """Return ``vertex_id``, ``cycles_<k>`` per length, and ``n_partners``: how many other vertices share a cycle."""
    members = elements(_search_cycles(edges, lengths), "cycle", "vertex_id").withColumn(
        "k", size("cycle")
    )
    vertex_pairs = members.select("vertex_id", "k", explode("cycle").alias("partner"))
    length_counts = [count_if(col("k") == k).alias(f"n{k}") for k in lengths]
    pair_counts = vertex_pairs.groupBy("vertex_id", "partner").agg(*length_counts)
    # A vertex is paired with itself on all of its cycles, so that row holds the largest counts.
    return pair_counts.groupBy("vertex_id").agg(
        *(F.max(f"n{k}").alias(f"cycles_{k}") for k in lengths),
        (count("*") - 1).alias("n_partners"),
    )


def count_cycles_by_edge(
    edges: DataFrame, lengths: Sequence[int] = (3, 4, 5)
) -> DataFrame:
    """Return ``src, dst, n_cycles, shortest``: the count and minimum length of the cycles containing each edge."""
    k = size("cycle")
    cycle_edges = elements(_search_cycles(edges, lengths), "cycle", "src").withColumn(
        "dst", get("cycle", (col("index") + 1) % k)
    )
    return cycle_edges.groupBy("src", "dst").agg(
        count("*").alias("n_cycles"), F.min(k).alias("shortest")
    )


def find_cycle_rings(edges: DataFrame, lengths: Sequence[int] = (3, 4)) -> DataFrame:
    """Merge short cycles that share a vertex into rings, returning ``vertex_id, ring_id, ring_size, ring_cycles``."""
    anchor_pairs = _search_cycles(edges, lengths).select(
        get("cycle", 0).alias("src"), explode("cycle").alias("dst")
    )
    anchor_edges = snapshot(
        anchor_pairs.groupBy("src", "dst").agg(count("*").alias("n_cycles"))
    )
    anchor_counts = anchor_edges.where("src = dst").select("n_cycles", vertex="src")
    members = snapshot(
        lookup(compute_component_labels(anchor_edges), anchor_counts, "vertex", "left")
    )
    rings = members.grouped(
        "label",
        smallest=F.min("vertex"),
        size=count("*"),
        ring_cycles=F.sum("n_cycles"),
    )
    return (
        lookup(members, rings, "label", load="size")
        .select("vertex", "smallest", "size", "ring_cycles")
        .toDF("vertex_id", "ring_id", "ring_size", "ring_cycles")
    )


def _search_cycles(edges: DataFrame, lengths: Sequence[int]) -> DataFrame:
    validate_cycle_length(min(lengths))
    return CycleSearch(edges).cycles(lengths)
