"""Tests for k-core decomposition of a graph too large to scan in full on every iteration."""

from itertools import combinations, pairwise

from tests import brute_force
from tests.helpers import EDGES_SCHEMA, frame, spy_row_counts, rows, settings
from weftline.operators.graph import cores
from weftline.plans.sizing import TASK_ROWS_SETTING


def test_later_iterations_only_recompute_vertices_near_lowered_bounds(
    spark, monkeypatch
):
    recomputed_counts = spy_row_counts(monkeypatch, cores, "_lowered")
    clique_edges = [
        edge
        for start in range(1, 100, 3)
        for edge in combinations([0, start, start + 1, start + 2], 2)
    ]
    edges = clique_edges + list(pairwise([1, *range(1000, 1030)]))
    with settings(spark, {TASK_ROWS_SETTING: "200"}):
        assert rows(
            cores.core_numbers(frame(spark, edges, EDGES_SCHEMA))
        ) == brute_force.core_numbers(edges)
    assert max(recomputed_counts[1:]) < 40
    assert len(recomputed_counts) < 15
