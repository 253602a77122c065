"""Hierarchical navigable small world (HNSW) graph for a single shard (Malkov and Yashunin, 2018).

Nodes arrive in random order, so each layer is a prefix of the layer below. Searches traverse the graph
in lockstep and nodes are inserted in batches, so every step is vectorized.

Similarity is the raw inner product (Morozov and Babenko, 2018). When norms vary, this gives much higher
recall than a distance-based graph over vectors transformed to have equal norms.
"""

from collections.abc import Iterator

import numpy as np

from weftline.llm.batches import (
    lengths_to_offsets,
    find_run_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

_INSERT_BATCH_SIZE = 256
# Gather vectors in chunks of this many values, so they are still in the CPU cache when multiplied.
_CACHED_VALUES = 1 << 15
# Beam width in layers used only for routing. With a width of 1, a search often ends in the wrong cluster.
_ROUTING_WIDTH = 12
# Each beam is a sorted row of keys. From high to low bits, a key packs a distance, a node ID and an expanded flag.
_NODE_BITS = 22
_DISTANCE_BITS = 62 - _NODE_BITS
_EMPTY_KEY = np.iinfo(np.int64).max


class HnswGraph:
    """HNSW graph over vectors with norm at most 1. ``links`` stores all layers' adjacency lists in one flat array.

    Each node has ``degree`` neighbour slots, or twice as many in the base layer. Unused slots hold -1.
    """

    def __init__(
        self, points: np.ndarray, degree: int, links: np.ndarray | None = None
    ):
        if len(points) >= 1 << _NODE_BITS:
            raise ValueError(
                f"a shard of {len(points)} vectors is too large for one graph"
            )
        sizes, widths = [len(points)], [2 * degree]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
            widths.append(degree)
        offsets = lengths_to_offsets(np.multiply(sizes, widths))
        self.points, self.degree = points, degree
        self.links = np.full(offsets[-1], -1, np.int32) if links is None else links
        self.layers = [
            flat.reshape(size, -1)
            for flat, size in zip(np.split(self.links, offsets[1:-1]), sizes)
        ]

    def insert_all(self, beam_width: int) -> None:
        """Insert all nodes, top layer first, linking each to some of the ``beam_width`` nearest earlier nodes found."""
        n_inserted = 0
        for top_level, layer in reversed(list(enumerate(self.layers))):
            for start in range(n_inserted, len(layer), _INSERT_BATCH_SIZE):
                self._insert(
                    np.arange(start, min(start + _INSERT_BATCH_SIZE, len(layer))),
                    top_level,
                    beam_width,
                )
            n_inserted = len(layer)

    def nearest(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` approximate nearest neighbours per unit query vector, nearest first, padded with -1."""
        beam = self._entry(queries)
        for level in reversed(range(len(self.layers))):
            beam = self._walk(
                self.layers[level],
                queries,
                beam,
                _ROUTING_WIDTH if level else beam_width,
            )
        return _decode_node_ids(beam)

    def _entry(self, queries: np.ndarray) -> np.ndarray:
        return _keys(queries @ self.points[:1].T, 0)

    def _insert(self, batch: np.ndarray, top_level: int, beam_width: int) -> None:
        queries = self.points[batch]
        # Earlier nodes in the same batch are not yet reachable through the graph, so score them by brute force.
        batch_keys = np.where(
            batch < batch[:, None], _keys(queries @ queries.T, batch), _EMPTY_KEY
        )
        beam = (
            self._entry(queries) if batch[0] else np.full((len(batch), 1), _EMPTY_KEY)
        )
        for level in reversed(range(len(self.layers))):
            beam = self._walk(
                self.layers[level],
                queries,
                beam,
                beam_width if level <= top_level else _ROUTING_WIDTH,
            )
            if level <= top_level:
                candidates = _decode_node_ids(
                    np.sort(np.hstack([beam, batch_keys]))[:, :beam_width]
                )
                self._link(
                    self.layers[level],
                    batch,
                    self._spread_out(batch, candidates, self.degree),
                )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entries: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding each beam's nearest unexpanded node until none remain."""
        beams = np.full((len(queries), beam_width), _EMPTY_KEY)
        beams[:, : entries.shape[1]] = np.where(
            entries == _EMPTY_KEY, _EMPTY_KEY, entries & ~1
        )[:, :beam_width]
        active = np.arange(len(queries))
        beam = beams.copy()
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = visited[active[:, None], _decode_node_ids(beam)] = True
        while len(active):
            rows = np.arange(len(active))
            position = (beam & 1).argmin(axis=1)
            nearest = beam[rows, position]
            beam[rows, position] |= 1
            if (is_done := nearest & 1 == 1).any():
                beams[active[is_done]] = beam[is_done]
                active = active[~is_done]
                beam = beam[~is_done]
                nearest = nearest[~is_done]
            neighbours = layer.take(_decode_node_ids(nearest), 0)
            # Unused slots (-1) index the previous row's trailing sentinel, which is always marked visited.
            flat_indices = (active * visited.shape[1])[:, None] + neighbours
            unvisited = np.flatnonzero(~visited.take(flat_indices))
            visited.put(flat_indices.take(unvisited), True)
            row = unvisited // layer.shape[1]
            node = neighbours.take(unvisited)
            _merge_into_beam(
                beam, row, _keys(self._products(node, queries, active[row]), node)
            )
        return beams

    def _products(
        self, nodes: np.ndarray, queries: np.ndarray, query_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the inner product of each node's vector with its corresponding query."""
        products = np.empty(len(nodes))
        for chunk in _chunk_slices(len(nodes), queries.shape[1]):
            np.einsum(
                "ij,ij->i",
                self.points.take(nodes[chunk], 0),
                queries.take(query_ids[chunk], 0),
                out=products[chunk],
            )
        return products

    def _spread_out(
        self, nodes: np.ndarray, candidates: np.ndarray, n_neighbours: int
    ) -> np.ndarray:
        """Select ``n_neighbours`` neighbours for each node using the HNSW diversity heuristic.

        Candidates that are closer to an already selected neighbour than to the node are ranked last.
        """
        rows = np.arange(len(nodes))[:, None]
        n_candidates = candidates.shape[1]
        similarity = self._products(
            candidates.ravel(), self.points, nodes.repeat(n_candidates)
        ).reshape(candidates.shape)
        order = np.argsort(np.where(candidates < 0, np.inf, -similarity), kind="stable")
        candidates = candidates[rows, order]
        similarity = similarity[rows, order]
        occludes = np.empty((*candidates.shape, n_candidates), bool)
        for chunk in _chunk_slices(len(nodes), n_candidates * self.points.shape[1]):
            vectors = self.points.take(candidates[chunk], 0)
            np.greater(
                vectors @ vectors.transpose(0, 2, 1),
                similarity[chunk, None, :],
                out=occludes[chunk],
            )
        is_occluded = candidates < 0
        for rank in range(n_candidates - 1):
            is_occluded[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~is_occluded[:, rank, None]
            )
        return candidates[
            rows, np.argsort(is_occluded, kind="stable")[:, :n_neighbours]
        ]

    def _link(
        self, layer: np.ndarray, batch: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional edges between a batch and its neighbours, pruning adjacency lists that overflow."""
        layer[batch, : neighbours.shape[1]] = neighbours
        rank, row = np.nonzero(neighbours.T >= 0)
        order = np.argsort(neighbours[row, rank], kind="stable")
        source = batch[row[order]]
        target = neighbours[row, rank][order]
        offsets = find_run_offsets(target)
        max_degree = layer.shape[1]
        targets = target[offsets[:-1]]
        n_new = np.minimum(np.diff(offsets), max_degree)
        reverse_links = np.full((len(targets), max_degree), -1)
        reverse_links[lengths_to_run_ids(n_new), concat_ranges(0, n_new)] = source[
            concat_ranges(offsets[:-1], n_new)
        ]
        candidates = -np.sort(-np.hstack([layer[targets], reverse_links]))
        layer[targets] = candidates[:, :max_degree]
        n_candidates = (candidates >= 0).sum(axis=1)
        overflow_rows = np.argsort(-n_candidates, kind="stable")[
            : np.count_nonzero(n_candidates > max_degree)
        ]
        for start in range(0, len(overflow_rows), _INSERT_BATCH_SIZE):
            chunk = overflow_rows[start : start + _INSERT_BATCH_SIZE]
            layer[targets[chunk]] = self._spread_out(
                targets[chunk], candidates[chunk, : n_candidates[chunk[0]]], max_degree
            )


def _merge_into_beam(beam: np.ndarray, row: np.ndarray, keys: np.ndarray) -> None:
    """Merge keys into their beam rows in place. Most are farther than the row's last entry and skip the sort."""
    is_nearer = keys < beam[row, -1]
    n_new = np.bincount(row[is_nearer])
    beam_width = beam.shape[1]
    changed = np.flatnonzero(n_new)
    merged = np.full((len(changed), beam_width + n_new.max(initial=0)), _EMPTY_KEY)
    merged[:, :beam_width] = beam[changed]
    merged[
        lengths_to_run_ids(n_new[changed]), concat_ranges(beam_width, n_new[changed])
    ] = keys[is_nearer]
    merged.sort(kind="stable")
    beam[changed] = merged[:, :beam_width]


def _chunk_slices(n_rows: int, values_per_row: int) -> Iterator[slice]:
    step = max(_CACHED_VALUES // values_per_row, 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _keys(similarity: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    distance = (
        (2.0 - similarity.astype(np.float64)) * 2.0 ** (_DISTANCE_BITS - 2)
    ).astype(np.int64)
    return (distance << _NODE_BITS | nodes) << 1


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return np.where(keys == _EMPTY_KEY, -1, keys >> 1 & (1 << _NODE_BITS) - 1)
