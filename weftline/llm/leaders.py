"""Track the running top-k matches for many queries within a single task."""

import numpy as np

_INT64_MAX = np.iinfo(np.int64).max


class TopKMatches:
    """The ``k`` highest-scoring matches for each of ``n_queries`` queries, with ties broken by smallest id."""

    def __init__(self, n_queries: int, k: int, score_type: type = np.int64):
        self._vacant = -_INT64_MAX if score_type is np.int64 else -np.inf
        self._scores = np.full((n_queries, k), self._vacant, score_type)
        self._ids = np.full((n_queries, k), _INT64_MAX)

    def bar(self, query_indices: np.ndarray) -> np.ndarray:
        """Return each query's k-th best score, the threshold below which matches can be pruned."""
        return self._scores[query_indices, -1]

    def admits(
        self, query_indices: np.ndarray, scores: np.ndarray, match_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the matches that would enter their query's top k."""
        thresholds = self.bar(query_indices)
        return (scores > thresholds) | (
            (scores == thresholds) & (match_ids < self._ids[query_indices, -1])
        )

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, match_ids: np.ndarray
    ) -> None:
        """Merge candidate matches into each query's top k."""
        is_admitted = self.admits(query_indices, scores, match_ids)
        k = self._ids.shape[1]
        updated_queries = np.unique(query_indices[is_admitted])
        query_indices = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[is_admitted]]
        )
        scores = np.concatenate(
            [self._scores[updated_queries].ravel(), scores[is_admitted]]
        )
        match_ids = np.concatenate(
            [self._ids[updated_queries].ravel(), match_ids[is_admitted]]
        )
        order = np.lexsort((match_ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self._scores[updated_queries], self._ids[updated_queries] = (
            scores[top_indices],
            match_ids[top_indices],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, score and id of every retained match."""
        is_filled = self._scores > self._vacant
        return np.nonzero(is_filled)[0], self._scores[is_filled], self._ids[is_filled]
