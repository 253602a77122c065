"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Each task packs its documents in pools of a few hundred sequences, so no shuffle is needed and a failed task
can simply be retried.
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from weftline.llm.batches import (
    binary_array,
    rebatch_by_size,
    lengths_to_offsets,
    lengths_to_run_ids,
    configure_arrow_batch_size,
    concat_ranges,
)
from weftline.llm.keys import with_row_key
from weftline.llm.tokenizing import SharedTokenizer

_PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_POOL_BYTES = 6 << 20
_SEQUENCES_PER_TASK = 1 << 32
_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize documents, split them into chunks and pack the chunks into sequences of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``start`` (within the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, not consecutive), ``offset`` (within the sequence, without gaps) and ``ids``
    (little-endian 32-bit integers). ``end_id`` is appended to each document, so a null or empty text yields
    only that token. Every row is packed, including duplicates and rows with a null id.

    Documents are split only at multiples of ``capacity``, unless the pool would then exceed the minimum number
    of sequences by more than the fraction ``max_padding``. A very long text therefore fills whole sequences.

    The packing depends on how ``docs`` is partitioned, and each partition can leave one sequence partly
    empty. This is negligible for partitions of a few megabytes or more; coalesce smaller ones first.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive and max_padding must not be negative"
        )
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for pool in rebatch_by_size(batches, "text", _POOL_BYTES):
            token_ids, doc_tokens = tokenizer.encode(pool["text"])
            doc_idx, start, length, window = plan_pool(
                doc_tokens, capacity, max_padding
            )
            yield pa.record_batch(
                {
                    "doc_id": pool["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "sequence_id": next_sequence_id + window,
                    "offset": _offsets_within_windows(length, window),
                    "ids": binary_array(token_ids, lengths_to_offsets(length)),
                }
            )
            next_sequence_id += int(window.max()) + 1

    return (
        with_row_key(docs).select("doc_id", "text").mapInArrow(pack_partition, _PIECES)
    )


def build_padded_sequences(
    chunks: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into ``sequence_id, n_tokens, piece_lengths, ids`` rows for a data loader.

    Each sequence is padded to ``capacity``, unless its token count is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = call_function(
        "rpad",
        concatenated,
        padded_length * _ID_BYTES,
        lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("piece_lengths"),
        padded.alias("ids"),
    )


def plan_pool(
    doc_tokens: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, ...]:
    """Return each chunk's document index, start, length and window, halving the chunk size to meet ``max_padding``."""
    max_windows = math.ceil(int(doc_tokens.sum()) * (1 + max_padding) / capacity)
    chunk_size = capacity
    while True:
        n_chunks = -(-doc_tokens // chunk_size)
        doc_idx = lengths_to_run_ids(n_chunks)
        start = concat_ranges(0, n_chunks) * chunk_size
        length = np.minimum(doc_tokens[doc_idx] - start, chunk_size)
        is_full = length == capacity
        window = np.cumsum(is_full) - 1
        window[~is_full] = is_full.sum() + assign_windows(length[~is_full], capacity)
        if window.max() < max_windows:
            return doc_idx, start, length, window
        chunk_size //= 2


def assign_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item to a window, starting with the minimum window count and adding more until none overflows."""
    window = np.zeros(len(sizes), np.int64)
    n_windows, overflow = 0, int(sizes.sum())
    while overflow:
        n_windows += -(-overflow // capacity)
        window = difference(sizes.tolist(), n_windows)
        overflow = int(np.maximum(np.bincount(window, sizes) - capacity, 0).sum())
    return window


def difference(sizes: list[int], n_windows: int) -> np.ndarray:
    """Partition sizes into windows with nearly equal sums, using the largest differencing method.

    Each item starts as its own partial partition. The two partitions with the largest gap between their
    maximum and minimum load are merged, pairing the fullest windows of one with the emptiest of the other,
    until one remains. A partition is a min-heap of its non-empty windows as ``(load, representative item)``.
    """
    parent = list(range(len(sizes)))
    queue = [(-size, item, size, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tie_breaker, max_load, windows = heapq.heappop(queue)
        _, _, other_max_load, other_windows = heapq.heappop(queue)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_load = max(max_load, other_max_load)
        n_merges = len(windows) + len(other_windows) - n_windows
        to_merge = [heapq.heappop(windows) for _ in range(n_merges)]
        other_to_merge = [heapq.heappop(other_windows) for _ in range(n_merges)]
        for (load, item), (other_load, other_item) in zip(
            to_merge, reversed(other_to_merge)
        ):
            parent[other_item] = item
            other_windows.append((load + other_load, item))
            max_load = max(max_load, load + other_load)
        for window in other_windows:
            heapq.heappush(windows, window)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(queue, (min_load - max_load, tie_breaker, max_load, windows))

    root = np.array(parent)
    while not np.array_equal(next_root := root[root], root):
        root = next_root
    return np.unique(root, return_inverse=True)[1]


def _offsets_within_windows(length: np.ndarray, window: np.ndarray) -> np.ndarray:
    order = np.argsort(window, kind="stable")
    offset = np.empty_like(length)
    offset[order] = lengths_to_offsets(length[order])[:-1]
    return (
        offset
        - lengths_to_offsets(np.bincount(window, length).astype(np.int64))[window]
    )
