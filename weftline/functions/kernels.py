"""In-memory algorithms that run within a single task, on input whose size is bounded upstream in Spark."""

import heapq
import sys
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle


def label_connected_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each ``vertex`` to its ``root``, the smallest vertex in its connected component."""
    vertices, endpoints = np.unique(
        edges[["src", "dst"]].to_numpy(), return_inverse=True
    )
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(vertices))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pd.DataFrame({"vertex": vertices, "root": vertices[parent]})


def link_to_leader(edges: pd.DataFrame) -> pd.DataFrame:
    """Like :func:`label_connected_components`, but pick the ``root`` by lowest ``rank``, a one-to-one hash of its id."""
    ids = edges[["src", "dst"]].to_numpy().ravel()
    ranks = pd.util.hash_array(ids).view(np.int64)
    components = label_connected_components(
        pd.DataFrame(ranks.reshape(-1, 2), columns=["src", "dst"])
    )
    vertices = ids[np.unique(ranks, return_index=True)[1]]
    roots = vertices[np.searchsorted(components["vertex"], components["root"])]
    return pd.DataFrame({"vertex": vertices, "root": roots, "rank": components["root"]})


def label_strong_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each ``vertex`` to a ``label``, the smallest id in its strongly connected component (Kosaraju's algorithm)."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(edges["src"].tolist(), edges["dst"].tolist()):
        successors[src].append(dst)
        predecessors[dst].append(src)

    postorder, visited = [], set()
    stack = [(None, iter(list(successors)))]
    while stack:
        vertex, neighbors = stack[-1]
        next_vertex = next(
            (neighbor for neighbor in neighbors if neighbor not in visited), None
        )
        if next_vertex is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(next_vertex)
            stack.append((next_vertex, iter(successors[next_vertex])))

    labels = {}
    for root in reversed(postorder[:-1]):
        pending = [root]
        while pending:
            vertex = pending.pop()
            if vertex not in labels:
                labels[vertex] = root
                pending.extend(predecessors[vertex])
    components = pd.DataFrame(
        {"vertex": labels.keys(), "label": labels.values()}, dtype="int64"
    )
    return components.assign(
        label=components.groupby("label")["vertex"].transform("min")
    )


def count_hamiltonian_cycles(edge_lists: pa.Array, vertex_counts: pa.Array) -> pa.Array:
    """Count the Hamiltonian cycles of each graph in a batch of very small graphs (Held and Karp, 1962).

    A graph with n vertices numbers them 0 to n - 1. Its entry in ``edge_lists`` holds edges from ``i`` to ``j``.
    """
    sizes = vertex_counts.to_numpy()
    max_size = int(sizes.max())
    adjacency = np.zeros((len(sizes), max_size, max_size))
    graph_ids = np.repeat(np.arange(len(sizes)), edge_lists.value_lengths())
    adjacency[
        graph_ids,
        edge_lists.flatten().field("i").to_numpy(),
        edge_lists.flatten().field("j").to_numpy(),
    ] = 1

    cycle_counts = np.zeros(len(sizes))
    path_counts = {1: np.tile(np.eye(max_size)[0], (len(sizes), 1))}
    for visited_mask in range(1, 1 << max_size, 2):
        next_counts = np.einsum("gi,gij->gj", path_counts.pop(visited_mask), adjacency)
        all_visited = (1 << sizes) - 1 == visited_mask
        cycle_counts[all_visited] = next_counts[all_visited, 0]
        for vertex in range(max_size):
            if not visited_mask >> vertex & 1:
                path_counts.setdefault(
                    visited_mask | 1 << vertex, np.zeros_like(next_counts)
                )[:, vertex] = next_counts[:, vertex]
    return pa.array(cycle_counts)


def match_best_first(set_pairs: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Compute a greedy one-to-one matching, ordered by ``sim`` descending, then ``r_id``, then ``s_id``.

    Each set pair represents the cross product of its members. Only its smallest unmatched member on each
    side is pushed onto the heap, so large groups of duplicates are never expanded into all pairs.
    """
    ids_by_key = defaultdict(list)
    for key, member_id in members.sort_values("id", ascending=False)[
        ["set_key", "id"]
    ].itertuples(index=False):
        ids_by_key[key].append(member_id)

    def find_min_unmatched(key, matched_ids):
        ids = ids_by_key[key]
        while ids and ids[-1] in matched_ids:
            ids.pop()
        return ids[-1] if ids else None

    pairs = set_pairs[["sim", "a_key", "b_key"]].itertuples(index=False)
    candidates = [
        (-sim, ids_by_key[a_key][-1], ids_by_key[b_key][-1], a_key, b_key)
        for sim, a_key, b_key in pairs
    ]
    heapq.heapify(candidates)
    matches = []
    matched_left = set()
    matched_right = set()
    while candidates:
        neg_sim, r_id, s_id, a_key, b_key = heapq.heappop(candidates)
        if r_id not in matched_left and s_id not in matched_right:
            matches.append((r_id, s_id, -neg_sim))
            matched_left.add(r_id)
            matched_right.add(s_id)
        r_id = find_min_unmatched(a_key, matched_left)
        s_id = find_min_unmatched(b_key, matched_right)
        if r_id is not None and s_id is not None:
            heapq.heappush(candidates, (neg_sim, r_id, s_id, a_key, b_key))
    return pd.DataFrame(matches, columns=["r_id", "s_id", "sim"])


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
