"""A frequent-pattern tree (FP-tree) of documents (after Han, Pei and Yin, 2000), searched by branch and bound.

Each document is a path of its terms in descending frequency order, so documents with the same frequent terms share
a prefix. Non-branching path segments are compressed into a single node. Documents are numbered in path order, so
every subtree covers a contiguous range. The header table lists each term's documents in the same order, so
finding a term's highest ``tf`` in a subtree is a range maximum query.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from weftline.llm.batches import (
    binary_array,
    lengths_to_offsets,
    find_run_offsets,
    lengths_to_run_ids,
    concat_ranges,
    spans,
    sum_runs,
)
from weftline.llm.leaders import TopKMatches

# Queries run in lockstep, each popping this many nodes from its own stack per step.
_NODES_PER_STEP = 4
_SEARCH_BATCH_SIZE = 256
_TERM_BATCH_SIZE = 1 << 14

# Maps ``(term, tf, m)`` to a score contribution. Must be non-decreasing in ``tf`` and non-increasing in ``m``.
TermScorer = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class TermLists(NamedTuple):
    """Concatenated term ids of several texts, ascending within each text. More frequent terms have smaller ids."""

    lengths: np.ndarray
    terms: np.ndarray


class SparseTable:
    """Answers range maximum queries using precomputed maxima of all ranges of power-of-two length."""

    def __init__(self, values: np.ndarray, longest: int):
        self._table = np.tile(values, (max(longest.bit_length(), 1), 1))
        for level in range(1, len(self._table)):
            half = 1 << level - 1
            previous = self._table[level - 1]
            np.maximum(
                previous[:-half], previous[half:], out=self._table[level, :-half]
            )

    def within(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the maximum of each range ``[start, stop)``. Ranges must be non-empty."""
        level = np.frexp(stop - start)[1] - 1
        return np.maximum(
            self._table[level, start], self._table[level, stop - (1 << level)]
        )


class DocumentTree:
    """FP-tree of documents that each have at least one term. Document nodes are numbered first, then the root.

    ``n_bounded`` counts node evaluations across all queries: upper bounds for subtrees and exact scores for documents.
    """

    def __init__(
        self, docs: TermLists, tfs: np.ndarray, m: np.ndarray, ids: np.ndarray
    ):
        offsets = lengths_to_offsets(docs.lengths)
        self._root = len(ids)
        order = pc.sort_indices(
            binary_array(docs.terms.astype(">u4").view(np.uint32), offsets)
        ).to_numpy()
        lengths = docs.lengths[order]
        postings = concat_ranges(offsets[order], lengths)
        terms, tfs = docs.terms[postings], tfs[postings]

        self.first, self.stop, parent = _build_internal_nodes(
            _common_prefix_lengths(terms, lengths)
        )
        self._children = np.argsort(parent, kind="stable")[1:]
        self._child_bounds = np.searchsorted(
            parent[self._children], np.arange(len(parent) + 1)
        )
        self._least_m, self._least_id = (
            ~SparseTable(~values[order], len(ids)).within(self.first, self.stop)
            for values in (m, ids)
        )
        header_keys = terms * len(ids) + lengths_to_run_ids(lengths)
        term_order = np.argsort(header_keys)
        self._header = np.append(header_keys[term_order], np.iinfo(np.int64).max)
        self._most_tf = SparseTable(
            tfs[term_order].astype(np.min_scalar_type(tfs.max())), len(ids)
        )
        self.n_bounded = 0

    def search(
        self, queries: TermLists, scorer: TermScorer, top_matches: TopKMatches
    ) -> None:
        """Update ``top_matches`` with every document that could rank in a query's top k.

        Each query runs depth-first, visiting the child with the highest upper bound first. A subtree is pruned if its
        bound is zero, is below the top-k threshold, or equals the threshold but loses the tie-break on id.
        """
        offsets = lengths_to_offsets(queries.lengths)
        for batch_start in range(0, len(queries.lengths), _SEARCH_BATCH_SIZE):
            query = np.arange(
                batch_start, min(batch_start + _SEARCH_BATCH_SIZE, len(queries.lengths))
            )
            # All stacks share one array of (query, node, bound) columns, grouped by query with the top entry first.
            stacks = np.stack(
                [
                    query,
                    np.full_like(query, self._root),
                    np.full_like(query, np.iinfo(np.int64).max),
                ]
            )
            while stacks.size:
                is_top = (
                    concat_ranges(0, np.diff(find_run_offsets(stacks[0])))
                    < _NODES_PER_STEP
                )
                query, node, _ = stacks[:, is_top]
                n_children = self._child_bounds[node + 1] - self._child_bounds[node]
                query = np.repeat(query, n_children)
                child = self._children[
                    concat_ranges(self._child_bounds[node], n_children)
                ]
                bound = self._bounds(
                    child, offsets[query], queries.lengths[query], queries.terms, scorer
                )

                is_match = (bound > 0) & (child < self._root)
                is_subtree = (bound > 0) & (child > self._root)
                top_matches.offer(
                    query[is_match], bound[is_match], self._least_id[child[is_match]]
                )
                to_push = np.flatnonzero(is_subtree)[
                    np.lexsort(
                        (-bound[is_subtree], lengths_to_run_ids(n_children)[is_subtree])
                    )
                ]
                stacks = np.hstack(
                    [np.stack([query, child, bound])[:, to_push], stacks[:, ~is_top]]
                )
                stacks = stacks[
                    :,
                    top_matches.admits(stacks[0], stacks[2], self._least_id[stacks[1]]),
                ]
                stacks = stacks[:, np.argsort(stacks[0], kind="stable")]

    def _bounds(
        self,
        nodes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        terms: np.ndarray,
        scorer: TermScorer,
    ) -> np.ndarray:
        """Upper-bound each node's score for its slice of query ``terms``, using its max ``tf`` and min ``m``."""
        self.n_bounded += len(nodes)
        bounds = np.zeros(len(nodes), np.int64)
        for start, stop in spans(lengths, _TERM_BATCH_SIZE):
            n_terms = lengths[start:stop]
            term = terms[concat_ranges(starts[start:stop], n_terms)]
            node = np.repeat(nodes[start:stop], n_terms)
            low = np.searchsorted(self._header, term * self._root + self.first[node])
            end_key = term * self._root + self.stop[node]
            present = np.flatnonzero(self._header[low] < end_key)
            tf = self._most_tf.within(
                low[present], np.searchsorted(self._header, end_key[present])
            ).astype(np.int64)
            term_scores = np.zeros(len(term), np.int64)
            term_scores[present] = scorer(
                term[present], tf, self._least_m[node[present]]
            )
            bounds[start:stop] = sum_runs(term_scores, n_terms)
        return bounds


def _common_prefix_lengths(terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each path and the next, or 0 for the last path."""
    offsets = lengths_to_offsets(lengths)
    lcp = np.append(np.minimum(lengths[:-1], lengths[1:]), 0)
    path = lengths_to_run_ids(lcp)
    depth = concat_ranges(0, lcp)
    is_mismatch = terms[offsets[path] + depth] != terms[offsets[path + 1] + depth]
    np.minimum.at(lcp, path[is_mismatch], depth[is_mismatch])
    return lcp


def _build_internal_nodes(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's document range ``[first, stop)`` and its parent (-1 for the root)."""
    n_docs = len(lcp)
    first = [*range(n_docs), 0]
    stop = [*range(1, n_docs + 1), n_docs]
    parent = [-1] * (n_docs + 1)
    stack = [(0, n_docs)]
    for doc, depth in enumerate(lcp.tolist()):
        node = doc
        while stack[-1][0] > depth:
            parent[node] = stack.pop()[1]
            node = parent[node]
            stop[node] = doc + 1
        if stack[-1][0] < depth:
            stack.append((depth, len(parent)))
            first.append(first[node])
            stop.append(n_docs)
            parent.append(-1)
        parent[node] = stack[-1][1]
    return np.array(first), np.array(stop), np.array(parent)
