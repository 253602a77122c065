"""Compute exact Jaccard similarities between two tiles of shingle sets within a task.

Each set is encoded as its tile's centre plus a sparse delta: +1 for each added shingle and -1 for each missing one.
The intersection size is the dot product of two such sums. Only the dot product of the two deltas depends on both
sets, and it is zero unless the deltas overlap.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from weftline.llm.batches import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    spans,
)

_PAIRS_AT_ONCE = 1 << 19
# Use dense multiplication for shingles that appear in more than 1 / _DENSE_ONE_IN of the deltas in each tile.
_DENSE_ONE_IN = 32


class Tile:
    """A tile's sets as deltas from its ``centre``. Each entry in ``shingles`` has a set index (``holder``) and a ``sign``."""

    def __init__(self, row: pa.StructScalar):
        self.sets = row["sets"].values
        self.centre = row["centre"].values.to_numpy()
        deltas = self.sets.field("difference")
        self.shingles = deltas.flatten().to_numpy()
        self.holder = lengths_to_run_ids(deltas.value_lengths().to_numpy())
        self.sign = np.where(np.isin(self.shingles, self.centre), -1.0, 1.0)

    def __len__(self) -> int:
        return len(self.sets)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.sets.field(name).to_numpy()

    def gains_in(self, centre: np.ndarray) -> np.ndarray:
        """Return each set's intersection size with ``centre``, minus that of this tile's own centre."""
        return np.bincount(
            self.holder, self.sign * np.isin(self.shingles, centre), len(self)
        )


def similarities(left: Tile, right: Tile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``left`` row indices with their Jaccard similarity to every set in ``right``.

    When a tile is compared with itself, entries on and below the diagonal are set to 0.
    """
    left_overlap = (
        left.gains_in(right.centre) + np.isin(left.centre, right.centre).sum()
    )
    right_overlap_delta = right.gains_in(left.centre)
    left_size = left["n_shingles"]
    right_size = right["n_shingles"]
    for rows, intersection in _products(left, right):
        intersection += left_overlap[rows, None] + right_overlap_delta
        jaccard = intersection / (left_size[rows, None] + right_size - intersection)
        yield rows, np.triu(jaccard, rows[0] + 1) if left is right else jaccard


def merge_components(
    root: np.ndarray, rows: np.ndarray, columns: np.ndarray, is_link: np.ndarray
) -> np.ndarray:
    """Merge linked components and return each node's ``root``. Each iteration applies one link per row and column."""
    while (is_link := is_link & (root[rows, None] != root[columns])).any():
        row_has_link = is_link.any(axis=1)
        column_has_link = is_link.any(axis=0)
        src = np.concatenate(
            [rows[row_has_link], rows[is_link.argmax(axis=0)[column_has_link]]]
        )
        dst = np.concatenate(
            [columns[is_link.argmax(axis=1)[row_has_link]], columns[column_has_link]]
        )
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while not np.array_equal(next_root := root[root], root):
            root = next_root
    return root


def _products(left: Tile, right: Tile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of delta dot products, using dense matrices for frequent shingles and sparse updates for rare ones."""
    tokens, unique_shingles = pd.factorize(
        np.concatenate([left.shingles, right.shingles])
    )
    left_token, right_token = np.split(tokens, [len(left.shingles)])
    n_left, n_right = (
        np.bincount(token, minlength=len(unique_shingles))
        for token in (left_token, right_token)
    )
    is_shared = n_left * n_right > (left is right)
    is_dense = (
        is_shared
        & (n_left * _DENSE_ONE_IN > len(left))
        & (n_right * _DENSE_ONE_IN > len(right))
    )
    left_matrix = _to_dense_matrix(left, left_token, is_dense)
    right_matrix = _to_dense_matrix(right, right_token, is_dense)
    sparse_idx = np.flatnonzero((is_shared & ~is_dense)[left_token])
    token_order = np.argsort(right_token) if len(sparse_idx) else sparse_idx
    token_offsets = lengths_to_offsets(n_right)

    batch_size = -(-_PAIRS_AT_ONCE // len(right))
    for row_start in range(0, len(left), batch_size):
        products = (
            left_matrix[row_start : row_start + batch_size] @ right_matrix.T
        ).astype(np.float64)
        batch_entries = sparse_idx[
            slice(
                *np.searchsorted(
                    left.holder[sparse_idx], [row_start, row_start + batch_size]
                )
            )
        ]
        for start, stop in spans(n_right[left_token[batch_entries]], _PAIRS_AT_ONCE):
            token = left_token[batch_entries[start:stop]]
            left_idx = np.repeat(batch_entries[start:stop], n_right[token])
            right_idx = token_order[concat_ranges(token_offsets[token], n_right[token])]
            flat_idx = (left.holder[left_idx] - row_start) * len(right) + right.holder[
                right_idx
            ]
            np.add.at(
                products.reshape(-1),
                flat_idx,
                left.sign[left_idx] * right.sign[right_idx],
            )
        yield np.arange(row_start, row_start + len(products)), products


def _to_dense_matrix(tile: Tile, token: np.ndarray, is_dense: np.ndarray) -> np.ndarray:
    n_columns = int(is_dense.sum())
    dense_mask = is_dense[token]
    # float32 represents integers exactly up to 2^24.
    matrix = np.zeros(
        (len(tile), n_columns), np.float32 if n_columns < 1 << 24 else np.float64
    )
    matrix[tile.holder[dense_mask], (np.cumsum(is_dense) - 1)[token[dense_mask]]] = (
        tile.sign[dense_mask]
    )
    return matrix
