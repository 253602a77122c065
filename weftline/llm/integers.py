"""Compact binary encoding for arrays of small integers, used to store a whole block in a single row."""

import numpy as np
import zstandard


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers using the narrowest dtype that fits them."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    return bytes([width]) + zstandard.compress(values.astype(f"<u{width}").tobytes(), 1)


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_integers` into an int64 array."""
    return np.frombuffer(
        zstandard.decompress(memoryview(packed)[1:]), f"<u{packed[0]}"
    ).astype(np.int64)
