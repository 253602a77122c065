"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word per worker.

Texts are split into segments where a word-based tokenizer always has a boundary: before the last space or
newline preceding a word, and between a letter and sentence punctuation. Concatenating the segments' token
ids gives the same result as encoding the full text, and most segments are cache hits.
"""

import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from weftline.llm.batches import binary_array, lengths_to_offsets, raw_bytes, spans

# Bytes of text per encoding batch. Larger batches have fewer distinct segments per byte but use more memory.
ENCODING_BYTES = 8 << 20

_CACHE_BYTES = 48 << 20
_PIECES_PER_CALL = 256
# Splitting is disabled for a tokenizer if it changes the token ids of this probe text.
_PROBE = "It's one, two.\nThree!\n\n  Four;five:6.5?  été \t x...\r\n(y), 'll www.a.com  z 中文 .\n"


def _build_byte_mask(*groups: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), [value for group in groups for value in group])


_BLANK = _build_byte_mask(b" \n")
_STOP = _build_byte_mask(b".,;:!?")
_LETTER = _build_byte_mask(string.ascii_letters.encode())
# Leading bytes of UTF-8 characters that cannot be whitespace.
_VISIBLE = _build_byte_mask(range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5))


class SharedTokenizer:
    """A tokenizer broadcast to the executors. Each worker reuses its segment cache across tasks."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        self._state = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
        )
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and each text's token count."""
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = CachingTokenizer(Tokenizer.from_str(state["definition"]))
        id_batches, lengths = [], []
        for start, stop in spans(pc.binary_length(texts).to_numpy(), ENCODING_BYTES):
            ids, offsets = state["encoder"].encode(texts[start:stop])
            id_batches.append(np.insert(ids.astype("<u4"), offsets[1:], self._end_id))
            lengths.append(np.diff(offsets) + 1)
        pa.default_memory_pool().release_unused()
        return np.concatenate(id_batches), np.concatenate(lengths, dtype=np.int64)


class CachingTokenizer:
    """A tokenizer with a size-bounded cache of encoded segments."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._pieces = pa.array([], pa.binary())
        self._id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self._id_type)))
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # Avoid splitting whitespace before an added token, since it is encoded as if the text ended there.
        self._opens_word = _VISIBLE & ~_build_byte_mask(
            *(token.encode()[:1] for token in added_tokens)
        )
        self._may_cut = True
        probe = f"{_PROBE}{' '.join(added_tokens)} a"
        expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
        self._may_cut = self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, text_offsets = raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
            precedes_word = (
                _BLANK[data[candidates]]
                & self._opens_word[data[candidates + 1]]
                & ~is_boundary[candidates + 1]
            )
            is_boundary[
                candidates[
                    precedes_word
                    | (_STOP[data[candidates]] & _LETTER[data[candidates - 1]])
                ]
            ] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = binary_array(data, segment_offsets).dictionary_encode()
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(segment_offsets, text_offsets)],
        )

    def _ids_of(self, distinct_segments: pa.Array) -> pa.Array:
        while self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half, since the segments seen first tend to be the most frequent.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._pieces, distinct_segments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[input_indices[hits]] = hits

        misses = distinct_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        batches = (
            misses[start : start + _PIECES_PER_CALL]
            for start in range(0, len(misses), _PIECES_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_each, batches)])
        self._pieces, self._ids = pa.concat_arrays([self._pieces, misses]), ids
        return ids.take(cache_indices)

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        words = segments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(encoding.ids, self._id_type)
        )
