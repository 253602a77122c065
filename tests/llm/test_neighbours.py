"""Tests for HNSW nearest-neighbour search, with recall measured against brute force."""

import numpy as np
import pytest

from tests.helpers import frame, rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_VECTORS,
    VECTORS_SCHEMA,
    clustered_vectors,
    documents,
)
from weftline.llm import cli, vector_shards
from weftline.llm.neighbours import (
    GraphIndexConfig,
    build_index,
    find_exact_neighbours,
    build_incremental_shards,
    find_nearest_neighbours,
)
from weftline.llm.small_world import HnswGraph


def sample_vectors(kind, n_rows):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(n_rows, 48))
    if kind == "a third are near copies":
        vectors[::3] = vectors[0] + 1e-3 * vectors[::3]
    if kind == "norms differ":
        return vectors * rng.lognormal(0, 0.7, (n_rows, 1))
    if kind == "clusters":
        return clustered_vectors(3, n_rows, 48, 30, 0.05)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "kind", ["spread evenly", "a third are near copies", "norms differ", "clusters"]
)
def test_single_graph_recall_is_at_least_90_percent(kind):
    vectors = sample_vectors(kind, 2600)
    config = GraphIndexConfig()
    queries, points = np.split(vectors / np.linalg.norm(vectors, axis=1).max(), [100])
    graph = HnswGraph(points, config.degree)
    graph.insert_all(config.width)
    approximate = HnswGraph(points, config.degree, graph.links.copy()).nearest(
        queries, 96
    )
    exact = np.argsort(-queries @ points.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(exact_ids, approx_ids[:20])
                for exact_ids, approx_ids in zip(exact, approximate)
            ]
        )
        >= 0.9
    )

    assert [layer.shape for layer in graph.layers] == [(2500, 48), (104, 24), (4, 24)]
    for layer in graph.layers:
        for node, links in enumerate(layer):
            neighbours = links[links >= 0].tolist()
            assert 0 < len(neighbours) == len(set(neighbours) - {node}) and max(
                neighbours
            ) < len(layer)


def test_batched_search_matches_single_query_search():
    queries, points = np.split(sample_vectors("spread evenly", 700), [100])
    graph = HnswGraph(points, degree=4)
    graph.insert_all(12)

    def search_single_query(query, width):
        beam, distance = [0], -points @ query
        for layer in reversed(graph.layers):
            visited = set()
            while frontier := [node for node in beam if node not in visited]:
                visited.add(frontier[0])
                beam = sorted(
                    {*beam, *layer[frontier[0]].tolist()} - {-1}, key=distance.item
                )[:width]
        return beam

    assert graph.nearest(queries, 12).tolist() == [
        search_single_query(query, 12) for query in queries
    ]


def test_sharded_search_with_duplicate_vectors_returns_exact_scores_in_order(
    spark, stored_plans
):
    vectors = sample_vectors("spread evenly", 2400)[:, :12].copy()
    vectors[::3] = vectors[0]
    values = [(n - 50, vector) for n, vector in enumerate(vectors.tolist())]
    vectors_df = documents(spark, values, VECTORS_SCHEMA)
    index = build_index(vectors_df, GraphIndexConfig(degree=6, shard_values=10_000))
    queries = vectors_df.where("vec_id % 40 = 0")
    assert rows(index.selectExpr("explode(ids)")) == [(vec_id,) for vec_id, _ in values]

    expected = brute_force.nearest_neighbours(
        values, lambda vec_id: vec_id % 40 == 0, k=5
    )
    assert rows(find_exact_neighbours(index, queries, k=5)) == expected
    actual = rows(
        find_nearest_neighbours(index, queries, k=5, width=12, block_values=1000)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) >= 0.9 * len(expected)
    assert not [plan for plan in stored_plans if "Join" in plan or "Broadcast" in plan]


def test_each_shuffle_holds_at_most_two_index_copies(spark, monkeypatch):
    values = list(enumerate(sample_vectors("norms differ", 50).tolist()))
    vectors_df = documents(spark, values, VECTORS_SCHEMA)
    replication_factors = []
    original_tiles = vector_shards._tiles

    def spy_tiles(*args):
        result = original_tiles(*args)
        replication_factors.append(result.where("is_shard").count() / index.count())
        return result

    index = build_index(vectors_df)
    monkeypatch.setattr(vector_shards, "_tiles", spy_tiles)
    actual = find_nearest_neighbours(index, vectors_df, k=3, block_values=800)
    assert rows(actual) == brute_force.nearest_neighbours(
        values, lambda vec_id: True, k=3
    )
    assert replication_factors == [2, 2, 1]


def test_extending_index_deduplicates_ids_and_keeps_first_vector(spark, tmp_path):
    old_path, new_path, index_path, extended_path = (
        str(tmp_path / name) for name in ("old", "new", "stored", "extended")
    )
    values = list(enumerate(sample_vectors("norms differ", 60).tolist()))
    frame(spark, values[:40], VECTORS_SCHEMA).write.parquet(old_path)
    frame(spark, [*values[30:], (0, values[1][1])], VECTORS_SCHEMA).write.parquet(
        new_path
    )
    assert cli.main(["index-vectors", old_path, index_path]) == 0
    assert (
        cli.main(["index-vectors", new_path, extended_path, "--extend", index_path])
        == 0
    )
    index = spark.read.parquet(extended_path)
    vectors_df = documents(spark, values, VECTORS_SCHEMA)
    assert rows(
        find_nearest_neighbours(index, vectors_df, k=4)
    ) == brute_force.nearest_neighbours(values, lambda _: True, k=4)
    assert build_incremental_shards(index, vectors_df).count() == 0


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    values = [
        *EDGE_CASE_VECTORS,
        (1, [-1.0, -1.0]),
        (2, [1e150, 0.0]),
        (3, [1e-200, 1e-200]),
    ]
    vectors_df = documents(spark, values, VECTORS_SCHEMA)
    expected = brute_force.nearest_neighbours(values, lambda vec_id: True, k=20)
    assert (
        rows(find_nearest_neighbours(build_index(vectors_df), vectors_df)) == expected
    )


def test_empty_inputs(spark):
    vectors_df = documents(spark, EDGE_CASE_VECTORS, VECTORS_SCHEMA)
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    assert (
        rows(find_nearest_neighbours(build_index(empty_df), vectors_df))
        == rows(find_nearest_neighbours(build_index(vectors_df), empty_df))
        == []
    )


def test_cli_searches_stored_index_and_reports_recall(spark, tmp_path):
    vectors_path, index_path, report_path = (
        str(tmp_path / name) for name in ("table", "index", "report")
    )
    frame(
        spark, enumerate(sample_vectors("norms differ", 30).tolist()), VECTORS_SCHEMA
    ).write.parquet(vectors_path)
    assert cli.main(["index-vectors", vectors_path, index_path]) == 0
    assert (
        cli.main(
            [
                "search-vectors",
                index_path,
                report_path,
                "--queries",
                vectors_path,
                "--k",
                "3",
                "--recall",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(report_path)) == [
        (vec_id, 3, 3, 1.0) for vec_id in range(30)
    ]
