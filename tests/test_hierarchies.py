"""Tests for dependency layers and merge trees against reference algorithms."""

import random

import pyarrow.parquet as pq
import pytest

from tests.helpers import frame, rows, settings, write_files
from weftline import cli
from weftline.operators.sets import linkage
from weftline.plans.snapshots import snapshot


def reference_layers(edges):
    edges = {edge for edge in edges if None not in edge}
    reachable = {vertex: {vertex} for edge in edges for vertex in edge}
    for _ in reachable:
        for src, dst in edges:
            reachable[src] |= reachable[dst]
    component = {
        vertex: min(other for other in descendants if vertex in reachable[other])
        for vertex, descendants in reachable.items()
    }
    layer = dict.fromkeys(reachable, 0)
    for _ in reachable:
        for src, dst in edges:
            layer[component[dst]] = max(
                layer[component[dst]],
                layer[component[src]] + (component[src] != component[dst]),
            )
    return sorted(
        (vertex, component[vertex], layer[component[vertex]]) for vertex in reachable
    )


def kruskal(pairs):
    cluster_by_member, merges = {}, []
    for r_id, s_id, similarity in sorted(
        pairs, key=lambda pair: (-pair[2], pair[0], pair[1])
    ):
        r_cluster, s_cluster = (
            cluster_by_member.setdefault(member, {member})
            for member in (("r", r_id), ("s", s_id))
        )
        if r_cluster is not s_cluster:
            merges.append((r_id, s_id, similarity))
            cluster_by_member |= dict.fromkeys(
                merged_cluster := r_cluster | s_cluster, merged_cluster
            )
    return sorted(merges)


def test_layer_output_is_globally_sorted(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {"a.txt": "0 9 +5\r\n0 5 07\n0 7 5\nbroken\n0 7 1\n0 9 1\n0 3 3\n"},
    )
    output = tmp_path / "out"
    assert (
        cli.main(["layers", source, str(output), "--strict"]) == 1
        and not output.exists()
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert cli.main(["layers", source, str(output)]) == 0
    partitions = [
        pq.read_table(part_file).to_pylist()
        for part_file in sorted(output.glob("part-*"))
    ]
    assert len(partitions) > 1
    assert [tuple(row.values()) for row in sum(partitions, [])] == [
        (3, 3, 0),
        (9, 9, 0),
        (5, 5, 1),
        (7, 5, 1),
        (1, 1, 2),
    ]
    assert rows(spark.read.parquet(str(output / "_quarantine")).select("line")) == [
        ("broken",)
    ]
    assert cli.main(["layers", source, str(output)]) == 1


@pytest.mark.parametrize("n_copies", [0, 3000])
def test_duplicate_sets_are_merged_without_generating_all_pairs(
    spark, monkeypatch, n_copies
):
    edge_counts = []
    original_spanning_forest = linkage.spanning_forest
    monkeypatch.setattr(
        linkage,
        "spanning_forest",
        lambda edges: edge_counts.append(edges.count())
        or original_spanning_forest(edges),
    )
    duplicates_df = spark.range(n_copies).selectExpr("id", "array(1L, 2L) AS tokens")
    expected = {(0, n, 1.0) for n in range(n_copies)} | {
        (n, 0, 1.0) for n in range(n_copies)
    }
    assert rows(linkage.build_merge_tree(duplicates_df, duplicates_df, 0.5)) == sorted(
        expected
    )
    assert edge_counts == [len(expected)]
