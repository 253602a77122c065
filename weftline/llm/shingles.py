"""Task-local steps of the n-gram Jaccard join: shingling, MinHash signatures and brute-force bucket comparison."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weftline.llm.batches import lengths_to_offsets, find_run_offsets
from weftline.llm.words import hash_strings, split_words, hash_ngrams

N_HASHES = 128
# Bytes of text to shingle per batch.
SHINGLING_BYTES = 1 << 19

_MULTIPLIERS = hash_strings(pa.array(map(str, range(N_HASHES)))) | np.uint64(1)


def compute_shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's lowercased word n-grams. A shorter text is one n-gram."""
    vocabulary, word_ids, lengths = split_words(pc.utf8_lower(texts))
    shingle_sets = []
    for word_hashes in np.split(
        hash_strings(vocabulary)[word_ids], lengths_to_offsets(lengths)[1:-1]
    ):
        shingles = np.sort(
            hash_ngrams(word_hashes, max(min(ngram_size, len(word_hashes)), 1))
        )
        shingle_sets.append(shingles[find_run_offsets(shingles)[:-1]])
    return shingle_sets


def signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute a MinHash signature of ``N_HASHES`` values for each set.

    Two signatures match at a given position with probability equal to the Jaccard similarity of their sets.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    tokens = np.concatenate(shingle_sets)
    tokens ^= tokens >> np.uint64(32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    signature_matrix = np.zeros((len(shingle_sets), N_HASHES), np.uint32)
    min_hashes = np.stack(
        [
            np.minimum.reduceat(tokens * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ],
        axis=1,
    )
    signature_matrix[sizes > 0] = min_hashes >> np.uint64(8)
    return signature_matrix


def find_candidate_pairs(
    buckets: np.ndarray, sketches: np.ndarray, min_matches: int
) -> np.ndarray:
    """Return the row pairs within each bucket whose sketches match in at least ``min_matches`` positions.

    Rows of the same bucket must be contiguous.
    """
    offsets = find_run_offsets(buckets)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    rows = np.arange(len(buckets))
    pairs = [np.empty((0, 2), np.int64)]
    for distance in range(1, int(np.diff(offsets).max(initial=0))):
        rows = rows[rows + distance < ends[rows]]
        matched = rows[
            (sketches[rows] == sketches[rows + distance]).sum(axis=1, dtype=np.uint8)
            >= min_matches
        ]
        pairs.append(np.stack([matched, matched + distance], axis=1))
    return np.concatenate(pairs)


def min_matching_hashes(threshold: float, max_miss_rate: float) -> int:
    """Return the match count cutoff that rejects a pair at the threshold with probability at most ``max_miss_rate``."""
    return int(
        np.searchsorted(
            np.cumsum(_match_count_probabilities(threshold)), max_miss_rate, "right"
        )
    )


def recall_bound(threshold: float, min_matches: int, depths: list[int]) -> float:
    """Return a lower bound on recall at the threshold, assuming a pair must survive to each run's maximum depth.

    The paths shared by two sets form a branching process: a node samples ``1 / threshold`` hashes
    on average, and each one keeps the pair in the same bucket if both sets match on it.
    """
    frac_part, int_part = math.modf(1 / threshold)
    match_rate = np.arange(N_HASHES + 1) / N_HASHES
    miss_prob = np.ones(N_HASHES + 1)
    for depth in depths:
        extinction_prob = np.zeros(N_HASHES + 1)
        for _ in range(depth):
            branch_failure_prob = 1 - match_rate * (1 - extinction_prob)
            extinction_prob = branch_failure_prob**int_part * (
                1 - frac_part + frac_part * branch_failure_prob
            )
        miss_prob *= extinction_prob
    return float(
        (_match_count_probabilities(threshold) * (1 - miss_prob))[min_matches:].sum()
    )


def _match_count_probabilities(similarity: float) -> np.ndarray:
    counts = range(N_HASHES + 1)
    return np.array(
        [
            math.comb(N_HASHES, n) * similarity**n * (1 - similarity) ** (N_HASHES - n)
            for n in counts
        ]
    )
