"""Text statistics used by the quality rules, computed per batch."""

import unicodedata
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from weftline.llm.batches import (
    lengths_to_offsets,
    find_run_offsets,
    lengths_to_run_ids,
    concat_ranges,
    sum_runs,
)
from weftline.llm.words import WHITE_SPACE, hash_strings, split_words, hash_ngrams

CHAR_CLASSES = [
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "punctuation",
    "emphasis",
    "markup",
    "symbol",
    "unprintable",
]

# Sentinel histogram bins for symbol-only words and consecutive duplicate words. They cannot collide with real words.
SIGNS, ECHO = SPECIAL_WORDS = ["", " "]

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_CLASS_BY_CHARACTER = (
    dict.fromkeys(WHITE_SPACE, "space")
    | dict.fromkeys("#*$%&|<>", "markup")
    | dict.fromkeys("!?¡¿", "emphasis")
    | {"�": "unprintable"}
)
# Keyed by Unicode general category or its first letter.
_CLASS_BY_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
    "Z": "punctuation",
    "S": "symbol",
    "C": "unprintable",
}


class TextProfiles:
    """Word, character and repetition counts for each text in a batch. Texts must be non-null."""

    def __init__(self, texts: pa.Array):
        self.vocabulary, self.words, self.n_words = split_words(texts)
        self.text_of_word = lengths_to_run_ids(self.n_words)
        self.classes = _count_char_classes(texts)
        self.word_chars = (
            self.classes.sum(axis=1) - self.classes[:, CHAR_CLASSES.index("space")]
        )
        self.n_symbols = self.classes[:, CHAR_CLASSES.index("markup")].copy()
        self.n_dup_lines = np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist()),
            np.int64,
        )
        self.n_repeat_words = sum_runs(self._in_repeated_window(), self.n_words)
        self.base_failed = (self.n_words < MIN_WORDS) | (
            100 * self.n_repeat_words > MAX_REPEAT_PERCENT * self.n_words
        )

    @cached_property
    def plain_words(self) -> tuple[pa.Array, np.ndarray]:
        """The lowercased vocabulary and each word's index into it.

        Words with no letters or digits map to ``SIGNS``, and words equal to the previous word map to ``ECHO``.
        """
        has_alphanumeric = pc.match_substring_regex(self.vocabulary, r"[\p{L}\p{N}]")
        normalized = pc.if_else(has_alphanumeric, pc.utf8_lower(self.vocabulary), SIGNS)
        encoded = pa.concat_arrays(
            [normalized, pa.array([ECHO], normalized.type)]
        ).dictionary_encode()
        word_ids = np.full(len(self.words), len(normalized))
        run_starts = find_run_offsets(self.text_of_word, self.words)[:-1]
        word_ids[run_starts] = self.words[run_starts]
        return encoded.dictionary, encoded.indices.to_numpy()[word_ids]

    def word_counts(self, target_words: list[str], rows: np.ndarray) -> np.ndarray:
        """Count each target word in the :attr:`plain_words` of the given rows. The last bin counts all other words."""
        n_bins = len(target_words) + 1
        vocabulary, word_ids = self.plain_words
        bins = pc.index_in(vocabulary, pa.array(target_words, pa.string())).fill_null(
            len(target_words)
        )
        lengths = self.n_words[rows]
        flat_indices = (
            lengths_to_run_ids(lengths) * n_bins
            + bins.to_numpy()[
                word_ids[concat_ranges(lengths_to_offsets(self.n_words)[rows], lengths)]
            ]
        )
        return np.bincount(flat_indices, minlength=len(rows) * n_bins).reshape(
            -1, n_bins
        )

    def _in_repeated_window(self) -> np.ndarray:
        ngram_hashes = hash_ngrams(
            hash_strings(self.vocabulary)[self.words], REPEAT_WINDOW
        )
        starts = np.flatnonzero(
            self.text_of_word[: len(ngram_hashes)]
            == self.text_of_word[REPEAT_WINDOW - 1 :]
        )
        per_text_hashes = ngram_hashes[starts] + self.text_of_word[starts].astype(
            np.uint64
        )
        is_repeat_start = np.zeros(len(self.words) + REPEAT_WINDOW - 1, bool)
        is_repeat_start[
            starts[pd.Index(per_text_hashes).duplicated(keep=False)] + REPEAT_WINDOW - 1
        ] = True
        prefix_sums = lengths_to_offsets(is_repeat_start)
        return prefix_sums[REPEAT_WINDOW:] > prefix_sums[:-REPEAT_WINDOW]


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's Jensen-Shannon distance to ``reference``, from 0 (same distribution) to 1 (disjoint)."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = reference / reference.sum()

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2,
            0,
            1,
        )
    )


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    is_present = np.bincount(code_points) > 0
    classes = np.zeros(len(is_present), np.uint8)
    classes[is_present] = [
        _classify_character(chr(code_point))
        for code_point in np.flatnonzero(is_present)
    ]
    flat_indices = (
        np.repeat(
            np.arange(len(strings)) * len(CHAR_CLASSES), [len(text) for text in strings]
        )
        + classes[code_points]
    )
    return np.bincount(
        flat_indices, minlength=len(strings) * len(CHAR_CLASSES)
    ).reshape(-1, len(CHAR_CLASSES))


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    return CHAR_CLASSES.index(
        _CLASS_BY_CHARACTER.get(character)
        or _CLASS_BY_CATEGORY.get(category)
        or _CLASS_BY_CATEGORY[category[0]]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
