"""Task-local steps of suffix array deduplication: suffix partitioning, sorting and longest previous factors."""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from weftline.llm.batches import find_run_offsets, lengths_to_run_ids, concat_ranges
from weftline.llm.words import HASH_MULTIPLIER


def find_minimiser_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Split each text's suffixes into runs that share a minimiser, the smallest byte n-gram hash in their prefix.

    Only suffixes of at least ``depth`` bytes are considered, and only their first ``depth`` bytes, so equal
    prefixes get the same minimiser. Returns each run's text index, first suffix offset, suffix count and minimiser,
    and whether the minimiser may repeat within the run, which it must if two of the run's suffixes have equal prefixes.
    """
    window_size = depth - ngram_size + 1
    ngram_hashes = (
        _rolling_reduce(data.astype(np.uint64), ngram_size, _combine_hashes)
        * HASH_MULTIPLIER
    )
    minimisers = _rolling_reduce(
        ngram_hashes, window_size, lambda left, right, _: np.minimum(left, right)
    )

    ends = np.maximum(offsets[1:] - depth + 1, offsets[:-1])
    run_offsets = np.union1d(
        find_run_offsets(minimisers), np.concatenate([offsets, ends])
    )
    text_ids = np.searchsorted(offsets, run_offsets[:-1], "right") - 1
    lengths = np.diff(run_offsets) * (run_offsets[:-1] < ends[text_ids])
    n_parts = -(-lengths // depth)
    run_ids = lengths_to_run_ids(n_parts)
    part_offsets = concat_ranges(0, n_parts) * depth
    starts = run_offsets[run_ids] + part_offsets
    counts = np.minimum(lengths[run_ids] - part_offsets, depth)

    minimiser_positions = np.flatnonzero(
        ngram_hashes
        == _rolling_reduce(
            np.pad(minimisers, window_size - 1),
            window_size,
            lambda a, b, _: np.maximum(a, b),
        )
    )
    is_repeated = (np.diff(ngram_hashes[minimiser_positions]) == 0) & (
        np.diff(minimiser_positions) < depth
    )
    hashes = minimisers[starts]
    return (
        text_ids[run_ids],
        starts - offsets[text_ids[run_ids]],
        counts,
        hashes,
        np.isin(hashes, ngram_hashes[minimiser_positions[1:][is_repeated]]),
    )


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, as indices into ``starts``, and its longest common prefix (LCP) array.

    Suffixes are compared on their first ``depth`` bytes and must all be at least that long.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the length of each sorted suffix's longest match at an earlier position, or 0 if below ``min_length``.

    Among all earlier suffixes, the best matches are the nearest in suffix order: the previous and the next
    suffix with a smaller position (Crochemore and Ilie, 2008).
    """
    previous_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    return np.maximum(previous_lcp, next_lcp[::-1])


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the previous suffix at a smaller position, using vectorized pointer jumping."""
    previous = np.arange(len(positions)) - 1
    match_len = lcp.copy()
    active = np.arange(len(positions))
    while len(
        active := active[
            (match_len[active] >= min_length)
            & (positions[previous[active]] > positions[active])
        ]
    ):
        skipped = previous[active]
        match_len[active], previous[active] = (
            np.minimum(match_len[active], match_len[skipped]),
            previous[skipped],
        )
    return np.where(match_len >= min_length, match_len, 0)


def _rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the covered span at each step."""
    span = 1
    while span < window_size:
        shift = min(span, window_size - span)
        values = combine(values[:-shift], values[shift:], shift)
        span += shift
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    combined = left * np.uint64(pow(int(HASH_MULTIPLIER), shift, 1 << 64))
    combined += right
    return combined
