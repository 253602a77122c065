"""Static range asymmetric numeral system (rANS) coder, with interleaved states for NumPy vectorization."""

import zlib

import numpy as np

from weftline.llm.batches import lengths_to_offsets

# States stay in [2^31, 2^63) and are renormalized 32 bits at a time.
_STATE_LOWER_BOUND = 1 << 31
_WORD_BITS = 32
# Each lane stores an 8-byte final state, a negligible overhead when amortized over this many symbols.
_SYMBOLS_PER_LANE = 512
_SLOTS_PER_SYMBOL = 16


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Every observed symbol gets a nonzero frequency."""
    n_slots = _SLOTS_PER_SYMBOL << max(len(counts).bit_length(), 12)
    is_used = counts > 0
    frequencies = (counts / max(counts.sum(), 1) * (n_slots - is_used.sum())).astype(
        np.int64
    ) + is_used
    frequencies[counts.argmax()] += n_slots - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes symbols with a fixed frequency table from :func:`normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self.checksum = zlib.crc32(frequencies.astype("<u4"))
        self._frequencies = frequencies.astype(np.int64)
        self._first_slots = lengths_to_offsets(self._frequencies)
        self._bits = int(self._first_slots[-1]).bit_length() - 1
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_of_slot = np.repeat(symbols, self._frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols and return each lane's final state and the emitted words in decoding order."""
        n_lanes = max(len(symbols) // _SYMBOLS_PER_LANE, 1)
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.int64)
        words = [np.empty(0, np.uint32)]
        for start in reversed(range(0, len(symbols), n_lanes)):
            lane_symbols = symbols[start : start + n_lanes].astype(np.intp)
            frequency = self._frequencies[lane_symbols]
            if not frequency.all():
                raise ValueError("a symbol is missing from the frequency table")
            state = states[: len(lane_symbols)]
            overflow_lanes = np.flatnonzero(state >> (63 - self._bits) >= frequency)
            words.append(state[overflow_lanes].astype(np.uint32))
            state[overflow_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._bits) + remainder + self._first_slots[lane_symbols]
            )
        return states, np.concatenate(words[::-1])

    def decode(
        self, states: np.ndarray, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Decode the output of :meth:`encode` back into the original symbols."""
        states = states.astype(np.int64)
        symbols = np.empty(n_symbols, "<u4")
        n_read = 0
        for start in range(0, n_symbols, len(states)):
            state = states[: n_symbols - start]
            slot = state & ((1 << self._bits) - 1)
            lane_symbols = self._symbol_of_slot[slot].astype(np.intp)
            symbols[start : start + len(lane_symbols)] = lane_symbols
            state[:] = (
                self._frequencies[lane_symbols] * (state >> self._bits)
                + slot
                - self._first_slots[lane_symbols]
            )
            underflow_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[underflow_lanes] = (
                state[underflow_lanes] << _WORD_BITS
                | words[n_read : n_read + len(underflow_lanes)]
            )
            n_read += len(underflow_lanes)
        if n_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("the coded stream does not end in its initial state")
        return symbols
