"""Helpers for processing Arrow batches inside a task."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from weftline import session

BLOCK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that batches of empty strings are still bounded.
_ROW_BYTES = 32


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since several copies of each batch are held in memory."""
    session.apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BLOCK_BYTES)}
    )


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks and would otherwise retain it in later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values over consecutive runs of the given lengths."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of rows with equal values in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def spans(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive spans whose total weight, excluding the last row, is below ``limit``."""
    return pairwise(
        find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    )


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes, along with their offsets. The strings must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per run of numeric values."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    large_array = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )
    return large_array.cast(pa.binary())


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` in ``column`` to bound task memory usage."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(_byte_sizes(batch[column]) + _ROW_BYTES)
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            buffered.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)
    release_memory()


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no group spans two batches. The input must be sorted by ``key``."""
    buffered = []
    for batch in batches:
        last_group_start = int(find_run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
    release_memory()


def _byte_sizes(column: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string or numeric list."""
    if pa.types.is_list(column.type):
        return column.value_lengths().to_numpy() * column.type.value_type.byte_width
    return pc.binary_length(column).to_numpy()
