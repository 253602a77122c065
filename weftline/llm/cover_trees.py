"""Per-shard cover tree (Beygelzimer, Kakade and Langford, 2006) for exact maximum inner product search.

Vectors are projected onto the unit sphere and compared by angular distance. Each node is centred on one of its
points. Its children's centres are separated by more than the next level's radius, and cover all of its points
within that radius. If a query is at angle ``a`` from a centre whose points lie within ``r``, their inner products
are bounded by the cosines of ``a + r`` and ``a - r``, scaled by the norms.

Bounding a very small child costs more than scoring its points, so those points are stored as leaves of the parent.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from weftline.llm.batches import lengths_to_offsets, find_run_offsets, concat_ranges
from weftline.llm.leaders import TopKMatches
from weftline.llm.vector_shards import Arrays

# Nodes are numbered in breadth-first order, so each node's children are contiguous, as are its entries in ``leaves``.
TREE_ARRAYS = dict.fromkeys(["vector", "vec_id", "label"], pa.int64()) | {
    "radius": pa.float64()
}
TREE_ARRAYS |= dict.fromkeys(["centre", "n_children", "n_leaves", "leaves"], pa.int32())

# The covering radius at level i is BASE ** i.
BASE = 1.3
MIN_POINTS = 16
# Error margin for angles, so that floating-point rounding never prunes a valid match.
_TOLERANCE = 1e-6
_PROPOSED_CENTRES = 64
_WINDOW_BATCH_SIZE = 1024
_LEAF_BATCH_SIZE = 256


def grow_tree(rows: Arrays) -> Arrays:
    """Build a cover tree from ``vector, vec_id, label`` rows and return its ``TREE_ARRAYS``."""
    points, _ = _project_to_sphere(rows["vector"])
    nodes, radii, n_children, leaves = (
        [(0, np.arange(len(points)), math.inf)],
        [],
        [],
        [],
    )
    for centre, members, level in nodes:
        radii.append(_angles(points[members] @ points[centre]).max())
        children = []
        if len(members) > 2 * MIN_POINTS and radii[-1] > _TOLERANCE:
            level = min(level, math.ceil(math.log(radii[-1], BASE))) - 1
            assignments = _assign_centres(points, members, centre, BASE**level)
            centres, sizes = np.unique(assignments, return_counts=True)
            children = [
                (child, members[assignments == child], level)
                for child in centres[sizes >= MIN_POINTS]
            ]
            members = members[np.isin(assignments, centres[sizes < MIN_POINTS])]
        nodes += children
        n_children.append(len(children))
        leaves.append(members)
    structure = {
        "centre": [node[0] for node in nodes],
        "radius": radii,
        "n_children": n_children,
    }
    structure |= {
        "n_leaves": [len(node_leaves) for node_leaves in leaves],
        "leaves": np.concatenate(leaves),
    }
    return dict(rows) | {name: np.asarray(values) for name, values in structure.items()}


class CoverTreeSearch:
    """Batched best-first search of a single cover tree.

    Each window is a query with a ``vector``, a score range from ``low`` to ``high``, a ``vec_id`` to exclude, a
    ``label``, and a ``wants_same`` flag that selects equal or different labels. Matches are added to ``top_matches``,
    whose thresholds may already have been raised by other trees. ``n_verified`` counts the window-leaf pairs scored.
    """

    def __init__(self, tree: Arrays, windows: Arrays, top_matches: TopKMatches):
        self._tree = tree
        self._windows = windows
        self._leaders = top_matches
        vectors = tree["vector"].reshape(len(tree["vec_id"]), -1)
        points, max_norm = _project_to_sphere(vectors)
        norms = np.maximum(np.linalg.norm(windows["vector"], axis=1), 1)
        self._centres = points[tree["centre"], :-1]
        self._directions = windows["vector"] / norms[:, None]
        self._reach = norms * max_norm
        # float64 multiplication is much faster, and is exact as long as every sum fits in the 53-bit significand.
        exact_dtype = np.float64 if self._reach.max() < 2**52 else np.int64
        self._vectors = vectors.astype(exact_dtype)
        self._asked = windows["vector"].astype(exact_dtype)
        self._first_child = lengths_to_offsets(tree["n_children"]) + 1
        self._first_leaf = lengths_to_offsets(tree["n_leaves"])
        self.n_verified = 0

    def run(self) -> None:
        """Expand each window's best nodes, doubling the number per round, until the frontier is empty."""
        for start in range(0, len(self._asked), _WINDOW_BATCH_SIZE):
            window, node, min_angle = self._bounded(
                np.arange(start, min(start + _WINDOW_BATCH_SIZE, len(self._asked))),
                0,
                1,
            )
            n_to_expand = 1
            while len(window):
                order = np.lexsort((min_angle, window))
                is_selected = (
                    concat_ranges(0, np.diff(find_run_offsets(window[order])))
                    < n_to_expand
                )
                top = order[is_selected]
                rest = order[~is_selected]
                frontier = [
                    (window[rest], node[rest], min_angle[rest]),
                    *self._open(window[top], node[top]),
                ]
                window, node, min_angle = map(np.concatenate, zip(*frontier))
                is_candidate = self._highest(window, min_angle) >= self._leaders.bar(
                    window
                )
                window = window[is_candidate]
                node = node[is_candidate]
                min_angle = min_angle[is_candidate]
                n_to_expand = min(2 * n_to_expand, len(self._centres))

    def _open(
        self, window: np.ndarray, node: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Expand each node for all windows that reached it: score its leaves and yield its candidate children."""
        order = np.argsort(node, kind="stable")
        for start, stop in pairwise(find_run_offsets(node[order])):
            node_id = node[order[start]]
            windows = window[order[start:stop]]
            leaves = self._tree["leaves"][
                self._first_leaf[node_id] : self._first_leaf[node_id + 1]
            ]
            for offset in range(0, len(leaves), _LEAF_BATCH_SIZE):
                self._verify(windows, leaves[offset : offset + _LEAF_BATCH_SIZE])
            if self._tree["n_children"][node_id]:
                yield self._bounded(windows, *self._first_child[node_id : node_id + 2])

    def _bounded(
        self, windows: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, ...]:
        """Return ``(window, node, min_angle)`` arrays for nodes whose score bounds overlap the window's range."""
        angles = _angles(self._directions[windows] @ self._centres[start:stop].T)
        radii = self._tree["radius"][start:stop] + _TOLERANCE
        column = windows[:, None]
        lower = -self._highest(column, np.pi - (angles + radii))
        upper = self._highest(column, angles - radii)
        row, child = np.nonzero(
            (upper >= self._windows["low"][column])
            & (lower <= self._windows["high"][column])
        )
        return windows[row], start + child, (angles - radii)[row, child]

    def _highest(self, window: np.ndarray, min_angle: np.ndarray) -> np.ndarray:
        return self._reach[window] * (np.cos(np.maximum(min_angle, 0)) + _TOLERANCE)

    def _verify(self, windows: np.ndarray, leaves: np.ndarray) -> None:
        scores = (self._asked[windows] @ self._vectors[leaves].T).astype(np.int64)
        self.n_verified += scores.size
        low = np.maximum(self._windows["low"][windows], self._leaders.bar(windows))
        row, column = np.nonzero(
            (scores >= low[:, None]) & (scores <= self._windows["high"][windows, None])
        )
        window = windows[row]
        match = self._tree["vec_id"][leaves[column]]
        label = self._tree["label"][leaves[column]]
        has_valid_label = (label == self._windows["label"][window]) == self._windows[
            "wants_same"
        ][window]
        is_valid = has_valid_label & (match != self._windows["vec_id"][window])
        self._leaders.offer(
            window[is_valid], scores[row, column][is_valid], match[is_valid]
        )


def _project_to_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Scale vectors by the maximum norm and add a dimension. Return the resulting unit vectors and that norm.

    The extra component pads each vector to unit length. For a query whose extra component is zero, a larger
    inner product then corresponds to a smaller distance (Bachrach et al., 2014).
    """
    norms = np.linalg.norm(vectors, axis=1)
    max_norm = norms.max() or 1.0
    return (
        np.column_stack([vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]),
        max_norm,
    )


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _assign_centres(
    points: np.ndarray, members: np.ndarray, first_centre: int, radius: float
) -> np.ndarray:
    """Assign each member to a centre within ``radius``. Centres are members more than ``radius`` apart."""
    assignments = np.empty_like(members)
    unassigned = np.arange(len(members))
    centres = np.array([first_centre])
    while len(unassigned):
        cosines = points[members[unassigned]] @ points[centres].T
        is_covered = cosines.max(axis=1) >= math.cos(radius)
        assignments[unassigned[is_covered]] = centres[
            cosines[is_covered].argmax(axis=1)
        ]
        unassigned = unassigned[~is_covered]
        candidates = members[unassigned[:_PROPOSED_CENTRES]]
        centres = candidates[
            ~np.tril(
                points[candidates] @ points[candidates].T >= math.cos(radius), -1
            ).any(axis=1)
        ]
    return assignments
