"""Tests for graph operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise, permutations, product

import pytest
from pyspark.sql.functions import expr, timestamp_seconds, unix_seconds

from tests import brute_force, quality
from tests.helpers import (
    EDGES_SCHEMA,
    at,
    frame,
    timestamps_to_hours,
    random_graph,
    spy_row_counts,
    rows,
    settings,
)
from weftline.operators.graph import (
    centrality,
    components,
    cycles,
    incremental,
    structure,
    temporal,
    traversal,
)
from weftline.operators.graph.acyclic import break_cycles
from weftline.operators.graph.communities import detect_communities
from weftline.operators.graph.cores import core_numbers
from weftline.plans.sizing import TASK_ROWS_SETTING
from weftline.plans.snapshots import snapshot
from weftline.queries import graphs

DENSE_GRAPH = random_graph(1, n_vertices=14, n_edges=55)
SPARSE_GRAPH = random_graph(2, n_vertices=120, n_edges=130)


def make_cycle_edges(start_id, length):
    return [
        (start_id + offset, start_id + (offset + 1) % length)
        for offset in range(length)
    ]


def make_vertices_df(spark, ids):
    return frame(spark, [(vertex,) for vertex in ids], "vertex_id bigint")


def test_vertices_and_degrees(spark):
    edges = frame(
        spark, [(1, 2), (1, 2), (2, 1), (2, 3), (4, 4), (5, None)], EDGES_SCHEMA
    )
    assert rows(structure.get_vertices(edges)) == [(1,), (2,), (3,), (4,)]
    assert rows(structure.vertex_degrees(edges)) == [
        (1, 1, 1, 1),
        (2, 2, 1, 1),
        (3, 0, 1, 0),
        (4, 0, 0, 0),
    ]


def test_clustering_coefficients(spark):
    edges = frame(spark, [(1, 2), (2, 1), (2, 3), (1, 3), (3, 4), (5, 5)], EDGES_SCHEMA)
    expected = [
        (1, 2, 1, 1.0),
        (2, 2, 1, 1.0),
        (3, 3, 1, 1 / 3),
        (4, 1, 0, 0.0),
        (5, 0, 0, 0.0),
    ]
    assert rows(structure.clustering_coefficients(edges)) == expected


@pytest.mark.parametrize("k", [1, 4])
def test_simple_paths(spark, any_size, k):
    expected = sorted(
        (path[0], path[-1], path) for path in brute_force.paths(DENSE_GRAPH, k)
    )
    assert (
        rows(structure.find_simple_paths(frame(spark, DENSE_GRAPH, EDGES_SCHEMA), k))
        == expected
    )


def test_cycles_of_several_lengths(spark, any_size):
    result_df = cycles.CycleSearch(frame(spark, DENSE_GRAPH, EDGES_SCHEMA)).cycles(
        [2, 3, 4, 7]
    )
    assert rows(result_df.select(cycles.canonicalize_cycle("cycle"))) == [
        (c,) for c in brute_force.cycles(DENSE_GRAPH, 2, 3, 4, 7)
    ]


def test_cycle_count_deduplicates_by_vertex_set_or_rotation(spark):
    complete_graph = frame(spark, permutations(range(5), 2), EDGES_SCHEMA)
    assert rows(cycles.count_cycles(complete_graph, 5)) == [(5, 1)]
    assert rows(cycles.count_cycles(complete_graph, 5, distinct_by="rotation")) == [
        (5, 24)
    ]
    assert rows(cycles.count_cycles(complete_graph, 6)) == [(6, 0)]


def test_invalid_cycle_arguments_are_rejected(spark):
    with pytest.raises(ValueError):
        cycles.cycles(frame(spark, [], EDGES_SCHEMA), 1)
    with pytest.raises(ValueError):
        cycles.count_cycles(frame(spark, [], EDGES_SCHEMA), 3, distinct_by="edges")


def test_cycle_search_avoids_path_explosion_at_hub(spark):
    """Joining the hub's in-edges with its out-edges would produce 2.5 billion paths."""
    n = 50_000
    edges = spark.range(n).selectExpr(
        f"stack(3, {n}L, id, id, id + {n + 1}, id + {n + 1}, {n}L) AS (src, dst)"
    )
    cycle_counts = cycles.count_cycles_by_length(edges, max_length=6)
    assert rows(cycle_counts) == [
        (2, 0, 0, 0),
        (3, n, n, 2 * n + 1),
        (4, 0, 0, 0),
        (5, 0, 0, 0),
        (6, 0, 0, 0),
    ]


def test_cycle_counts_by_vertex_set_vertex_and_edge(spark):
    edges = frame(spark, DENSE_GRAPH, EDGES_SCHEMA)
    expected_cycles = brute_force.cycles(DENSE_GRAPH, 3, 4)
    counts_by_vertex_set = Counter(
        tuple(sorted(cycle)) for cycle in expected_cycles if len(cycle) == 4
    )
    assert rows(cycles.find_cycle_vertex_sets(edges, 4)) == sorted(
        counts_by_vertex_set.items()
    )

    cycles_by_vertex = defaultdict(list)
    lengths_by_edge = defaultdict(list)
    for cycle in expected_cycles:
        for edge in pairwise((*cycle, cycle[0])):
            cycles_by_vertex[edge[0]].append(cycle)
            lengths_by_edge[edge].append(len(cycle))
    assert rows(cycles.count_cycles_by_vertex(edges, (3, 4))) == sorted(
        (
            vertex,
            *(sum(len(cycle) == k for cycle in vertex_cycles) for k in (3, 4)),
            len(set().union(*vertex_cycles)) - 1,
        )
        for vertex, vertex_cycles in cycles_by_vertex.items()
    )
    assert rows(cycles.count_cycles_by_edge(edges, (3, 4))) == sorted(
        (*e, len(lengths), min(lengths)) for e, lengths in lengths_by_edge.items()
    )


def test_rings_merge_cycles_that_share_a_vertex(spark):
    edges = (
        make_cycle_edges(1, 3)
        + make_cycle_edges(3, 4)
        + make_cycle_edges(10, 3)
        + make_cycle_edges(20, 5)
        + make_cycle_edges(30, 2)
        + [(6, 10), (10, 6)]
    )
    expected = [(vertex, 1, 6, 2) for vertex in range(1, 7)] + [
        (vertex, 10, 3, 1) for vertex in range(10, 13)
    ]
    assert rows(cycles.find_cycle_rings(frame(spark, edges, EDGES_SCHEMA))) == expected


@pytest.mark.parametrize("n_new", [2, 40, 120])
def test_incremental_search_finds_cycles_created_by_new_edges(spark, n_new):
    graph = brute_force.build_adjacency(random_graph(3, n_vertices=40, n_edges=220))
    edges = random.Random(0).sample(
        [(src, dst) for src in graph for dst in graph[src]], 190
    )
    existing_edges = edges[n_new:]
    new_edges = edges[:n_new]
    expected = sorted(
        set(brute_force.cycles(edges, 4)) - set(brute_force.cycles(existing_edges, 4))
    )
    result_df = incremental.find_incremental_cycles(
        *(
            snapshot(frame(spark, subset, EDGES_SCHEMA))
            for subset in (existing_edges, new_edges)
        ),
        4,
    )
    assert expected
    assert rows(result_df.select(cycles.canonicalize_cycle("cycle"))) == [
        (cycle,) for cycle in expected
    ]


def test_incremental_search_avoids_path_explosion_near_hub(spark, monkeypatch):
    join_row_counts = spy_row_counts(monkeypatch, incremental, "pair_join")
    hub_edges = snapshot(
        spark.range(1, 20_000).selectExpr("stack(2, 0L, id, id, 0L) AS (src, dst)")
    )
    result_df = incremental.find_incremental_cycles(
        hub_edges, snapshot(frame(spark, [(1, 2), (2, 3)], EDGES_SCHEMA)), 4
    )
    assert rows(result_df.select(cycles.canonicalize_cycle("cycle"))) == [
        ((0, 1, 2, 3),)
    ]
    assert sum(join_row_counts) < 20


def test_temporal_cycles_match_brute_force(spark, any_size):
    rng = random.Random(4)
    events = [
        (rng.randrange(7), rng.randrange(7), rng.randrange(40)) for _ in range(170)
    ]
    hours_by_edge = defaultdict(set)
    for src, dst, hour in events:
        hours_by_edge[src, dst].add(hour)
    expected = []
    for route in brute_force.paths(list(hours_by_edge), 5):
        time_sequences = product(
            *(hours_by_edge[edge] for edge in pairwise((*route, route[0])))
        )
        start_hours = [
            s[0]
            for s in time_sequences
            if all(a < b for a, b in pairwise(s)) and s[-1] - s[0] <= 10
        ]
        if start_hours and len(route) >= 3:
            expected.append((route, len(start_hours), at(min(start_hours)).timestamp()))

    edge_rows = [(src, dst, at(hour)) for src, dst, hour in events] + [
        (1, 2, None),
        (None, 1, at(3)),
    ]
    edges = frame(spark, edge_rows, f"{EDGES_SCHEMA}, created_at timestamp")
    result_df = temporal.find_temporal_cycles(edges, 3, 5, within=timedelta(hours=10))
    assert rows(
        result_df.withColumn("first_start", unix_seconds("first_start"))
    ) == sorted(expected)


def test_temporal_cycle_count_avoids_join_explosion_on_hot_edges(
    spark, any_size, monkeypatch
):
    n_minutes, window_minutes = 3000, 24 * 60
    created_at = timestamp_seconds(
        int(at(0).timestamp()) + 60 * expr("id div 3")
    ).alias("created_at")
    edges = spark.range(3 * n_minutes).select(
        expr("id % 3 AS src"), expr("(id + 1) % 3 AS dst"), created_at
    )
    join_row_counts = spy_row_counts(monkeypatch, temporal, "pair_join")
    n_cycles = sum(
        math.comb(min(window_minutes, n_later), 2) for n_later in range(n_minutes)
    )
    routes = [(0, 1, 2), (1, 2, 0), (2, 0, 1)]
    assert rows(timestamps_to_hours(temporal.find_temporal_cycles(edges, 3, 3))) == [
        (route, n_cycles, 0) for route in routes
    ]
    assert max(join_row_counts) <= 9 * edges.count()


def test_graph_without_temporal_cycles_returns_no_rows(spark):
    edges = frame(
        spark,
        [(1, 2, at(0)), (2, 3, at(1)), (3, 1, at(25))],
        f"{EDGES_SCHEMA}, created_at timestamp",
    )
    assert rows(temporal.find_temporal_cycles(edges, 3, 3)) == []


def test_weak_components(spark, any_size):
    edges = SPARSE_GRAPH + list(pairwise(range(1000, 1100)))
    assert rows(
        components.weak_components(frame(spark, edges, EDGES_SCHEMA))
    ) == brute_force.weak_components(edges)


def test_chain_of_consecutive_ids_contracts_in_every_iteration(spark, monkeypatch):
    edge_counts = spy_row_counts(monkeypatch, components, "simple_edges")
    with settings(spark, {TASK_ROWS_SETTING: "200"}):
        result_df = components.weak_components(
            spark.range(30_000).selectExpr("id AS src", "id + 1 AS dst")
        )
    assert all(
        current < 0.8 * previous
        for previous, current in pairwise([30_000, *edge_counts])
    )
    assert rows(result_df.select("component_id", "component_size").distinct()) == [
        (0, 30_001)
    ]


def test_ring_of_cliques_has_one_community_per_clique(spark):
    clique_edges = [
        edge
        for start_id in range(0, 48, 8)
        for edge in combinations(range(start_id, start_id + 8), 2)
    ]
    edges = (
        clique_edges
        + [(start_id, (start_id + 9) % 48) for start_id in range(0, 48, 8)]
        + [(90, 90), (None, 91)]
    )
    assert rows(detect_communities(frame(spark, edges, EDGES_SCHEMA))) == [
        *((v, v - v % 8, 8) for v in range(48)),
        (90, 90, 1),
    ]


def test_communities_meet_modularity_threshold_on_graph_with_hub(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    assert (
        quality.modularity(
            dataset_dir, graphs.graph_communities(spark, dataset_dir).toPandas()
        )
        >= 0.4
    )


def test_core_numbers_at_any_depth(spark):
    edges = (
        DENSE_GRAPH
        + SPARSE_GRAPH
        + list(pairwise([0, *range(1000, 3000)]))
        + make_cycle_edges(5000, 50)
    )
    assert rows(
        core_numbers(frame(spark, edges, EDGES_SCHEMA))
    ) == brute_force.core_numbers(edges)


def test_break_cycles_produces_dag_and_preserves_non_cycle_edges(spark):
    edges = DENSE_GRAPH + make_cycle_edges(1000, 30) + [(1000, 2000), (2000, 2001)]
    graph = brute_force.build_adjacency(edges)
    labeled_edges = rows(break_cycles(frame(spark, edges, EDGES_SCHEMA)))
    expected = sorted(
        (src, dst, src in brute_force.bfs_distances(graph, dst))
        for src in graph
        for dst in graph[src]
    )
    assert [row[:3] for row in labeled_edges] == expected
    assert all(
        size == 1
        for *_, size in brute_force.strong_components(
            [row[:2] for row in labeled_edges if not row[3]]
        )
    )
    assert all(row[2] for row in labeled_edges if row[3])
    assert sum(row[3] for row in labeled_edges) <= 0.4 * sum(
        row[2] for row in labeled_edges
    )


def test_nearest_targets_at_any_depth(spark):
    edges = (
        SPARSE_GRAPH
        + list(pairwise(range(1000, 1400)))
        + [(1100, 1150), (1300, 2000)]
        + make_cycle_edges(2000, 7)
    )
    graph = brute_force.build_adjacency(edges)
    targets = [5, 5, 9, 1399, 900, 77777]
    expected = []
    for vertex in sorted(graph):
        reachable_targets = [
            (hops, dst)
            for dst, hops in brute_force.bfs_distances(graph, vertex).items()
            if dst in targets
        ]
        expected.append((vertex, *min(reachable_targets, default=(None, None))))
    assert (
        rows(
            traversal.find_nearest_targets(
                frame(spark, edges, EDGES_SCHEMA), make_vertices_df(spark, targets)
            )
        )
        == expected
    )


def test_shortest_cycles(spark, any_size):
    layers = [[100], [101, 102], [103, 104, 105], [106], [107, 108], [100]]
    layered_edges = [edge for pair in pairwise(layers) for edge in product(*pair)]
    edges = (
        DENSE_GRAPH + make_cycle_edges(200, 6) + layered_edges + [(100, 50), (50, 200)]
    )
    graph = brute_force.build_adjacency(edges)
    ids = sorted({*graph, 77777})
    result_df = traversal.find_shortest_cycles(
        frame(spark, edges, EDGES_SCHEMA), make_vertices_df(spark, ids * 2)
    )
    assert rows(result_df) == [
        (vertex, *brute_force.shortest_cycles(graph, vertex)) for vertex in ids
    ]


def test_shortest_cycle_search_stores_each_vertex_once_per_direction(
    spark, monkeypatch
):
    layers = [[0], *(range(10 * depth, 10 * depth + 10) for depth in range(1, 8)), [0]]
    edges = [edge for pair in pairwise(layers) for edge in product(*pair)] + [
        (25, 11),
        (35, 11),
    ]
    frontier_sizes = spy_row_counts(monkeypatch, traversal, "_next_fronts")
    assert rows(
        traversal.find_shortest_cycles(
            frame(spark, edges, EDGES_SCHEMA), make_vertices_df(spark, [0])
        )
    ) == [(0, 8, 10**7)]
    assert frontier_sizes == [20] * 4


def test_shortest_cycles_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(traversal, "STEPS_BEFORE_SHORTCUTS", 3)
    detour_edges = [
        *pairwise([20, *range(1001, 1010), 30]),
        *pairwise([100, *range(2001, 2060), 150]),
        (200, 1005),
    ]
    edges = (
        make_cycle_edges(0, 400)
        + detour_edges
        + make_cycle_edges(3000, 31)
        + list(pairwise(range(4000, 4060)))
    )
    graph = brute_force.build_adjacency(edges)
    ids = [0, 25, 2030, 3000, 4030]
    result_df = traversal.find_shortest_cycles(
        frame(spark, edges, EDGES_SCHEMA), make_vertices_df(spark, ids)
    )
    assert rows(result_df) == [
        (vertex, *brute_force.shortest_cycles(graph, vertex)) for vertex in ids
    ]


def test_pagerank(spark, any_size):
    weights = {
        vertex: Counter(targets)
        for vertex, targets in brute_force.build_adjacency(SPARSE_GRAPH).items()
    }
    scores = dict(
        rows(
            centrality.pagerank(frame(spark, SPARSE_GRAPH, EDGES_SCHEMA), iterations=7)
        )
    )
    assert scores == pytest.approx(brute_force.pagerank(weights, 7), rel=1e-10)


def test_weighted_pagerank_follows_self_loops(spark):
    weights = {"a": {"a": 1, "b": 1, "c": 2}, "b": {"a": 5, "c": 1}, "c": {}}
    edges = [
        (src, dst, weight) for src in weights for dst, weight in weights[src].items()
    ]
    scores = centrality.weighted_pagerank(
        frame(spark, edges, "src string, dst string, weight bigint"), iterations=3
    )
    assert dict(rows(scores)) == pytest.approx(
        brute_force.pagerank(weights, 3), rel=1e-10
    )
