"""Numerical routines for deleted interpolation (Jelinek and Mercer, 1980) on one block of tokenised documents."""

import numpy as np
import pandas as pd

from weftline.llm.batches import lengths_to_offsets, lengths_to_run_ids
from weftline.llm.words import HASH_MULTIPLIER

MAX_ORDER = 5
# Number of buckets per context length: one for each power of two the context count can reach.
LEVELS = 64

_START = np.uint64(1)
# To fit the weights, probabilities are quantised to one byte on a log scale, with this many steps per factor of two.
_STEPS = 2
_ZERO = 255
_TOLERANCE = 1e-6


class TokenisedDocuments:
    """Documents stored as ``tokens``, which index into the hashed ``vocabulary``. Each ends with the end token."""

    def __init__(
        self,
        vocabulary: np.ndarray,
        tokens: np.ndarray,
        lengths: np.ndarray,
        is_training: np.ndarray,
    ):
        self.vocabulary = vocabulary
        self.tokens = tokens
        self.lengths = lengths
        self.starts = lengths_to_offsets(lengths)[:-1]
        self.document = lengths_to_run_ids(lengths)
        self.is_training = is_training[self.document]

    def ngrams(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position. N-grams never cross document boundaries."""
        word_hashes = hashes = self.vocabulary[self.tokens]
        for _ in range(length - 1):
            hashes = self.before(hashes, _START) * HASH_MULTIPLIER + word_hashes
        return hashes

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one position within each document, using ``fill_value`` at the start."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def within_document(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Count how often the n-gram at each position occurs in its own document."""
        counts = np.bincount(ngram_ids)[ngram_ids]
        repeated = np.flatnonzero(counts > 1)
        pair_ids = pd.factorize(
            ngram_ids[repeated].astype(np.int64) * len(self.lengths)
            + self.document[repeated]
        )[0]
        counts[repeated] = np.bincount(pair_ids)[pair_ids]
        return counts

    def estimates(
        self, counts: list[np.ndarray], n_tokens: np.ndarray | int, n_documents: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum-likelihood estimates per order and position, and each position's bucket.

        A context's count is the count of the (n-1)-gram ending at the previous position. The bucket
        encodes the length and log-scaled count of the longest observed context.
        """
        contexts = [np.broadcast_to(n_tokens, len(self.tokens))]
        contexts += [
            self.before(lower_order_counts, n_documents)
            for lower_order_counts in counts[:-1]
        ]
        buckets = np.zeros(len(self.tokens), np.int64)
        for length, context in enumerate(contexts, 1):
            buckets = np.where(
                context > 0, length * LEVELS + np.frexp(context)[1] - 1, buckets
            )
        return (
            np.stack(
                [
                    count / np.maximum(context, 1)
                    for count, context in zip(counts, contexts)
                ]
            ),
            buckets,
        )


def encode_events(estimates: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Pack each event into one integer: its bucket followed by one byte per quantised estimate."""
    encoded = buckets
    for estimate in estimates:
        quantised = np.rint(
            -_STEPS * np.log2(np.maximum(estimate, 2.0 ** (-_ZERO / _STEPS)))
        )
        encoded = encoded << 8 | quantised.astype(np.int64)
    return encoded


def decode_estimates(encoded: np.ndarray, order: int) -> np.ndarray:
    """Decode the quantised estimates packed by :func:`encode_events`."""
    quantised = np.stack(
        [encoded >> 8 * byte_index & 0xFF for byte_index in reversed(range(order))]
    )
    return np.where(quantised == _ZERO, 0.0, 2.0 ** (-quantised / _STEPS))


def expectation_maximisation(
    component_probs: np.ndarray, n_events: np.ndarray
) -> np.ndarray:
    """Fit mixture weights with EM, given the probability each component assigns to each event.

    Add-one smoothing keeps every weight above 0.
    """
    weights = np.full(len(component_probs), 1 / len(component_probs))
    while True:
        expected_counts = (
            weights * (component_probs @ (n_events / (weights @ component_probs))) + 1
        )
        previous = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous).max() < _TOLERANCE:
            return weights


def build_weight_table(
    learned_weights: dict[int, np.ndarray], order: int
) -> np.ndarray:
    """Build the table of weights per bucket, with the uniform component first.

    An unseen bucket falls back to the nearest learned bucket with the same context length.
    """
    table = np.zeros(((order + 1) * LEVELS, order + 1))
    for bucket, weights in enumerate(table):
        n_components = bucket // LEVELS + 1
        candidates = sorted(
            other for other in learned_weights if other // LEVELS == bucket // LEVELS
        )
        nearest = min(candidates, key=lambda other: abs(other - bucket), default=None)
        weights[:n_components] = (
            1 / n_components if nearest is None else learned_weights[nearest]
        )
    return table
