"""Tokenize text and hash words to 64 bits. A word is a run of characters other than ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from weftline.llm.batches import sum_runs

WHITE_SPACE = " \t\n\v\f\r"
# The odd number closest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return the vocabulary, each word's vocabulary index, and the word count per text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_trim(texts, WHITE_SPACE))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        sum_runs(is_word, token_lists.value_lengths().to_numpy()),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across tasks."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` consecutive word hashes, indexed by start position."""
    n_windows = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:n_windows].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + n_windows]
    return ngram_hashes
