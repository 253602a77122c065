"""Term and word tokenizers, and other string expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    when,
)

# Characters that separate index terms, written as the body of a regex character class.
TERM_SEPARATORS = r" \r\n"
# Characters that separate words: ASCII whitespace and punctuation.
WORD_SEPARATORS = r""" \t\n\x0B\f\r*$&#/"',.:;?!\[\](){}<>~\-_"""


def terms(
    text: Column | str, keep_empty: bool = False, separators: str = TERM_SEPARATORS
) -> Column:
    """Split ``text`` into lowercase terms, by default on spaces and line breaks but not tabs or punctuation.

    With ``keep_empty``, consecutive separators produce an empty term. Trailing empty terms are always dropped.
    """
    tokens = split(lower(coalesce(text, lit(""))), f"[{separators}]")
    if not keep_empty:
        return array_remove(tokens, "")
    last_non_empty = array_max(
        transform(
            tokens, lambda token, index: when(token != "", index + 1).otherwise(0)
        )
    )
    return F.slice(tokens, 1, last_non_empty)


def words(line: Column | str, letter_initial: bool = True) -> Column:
    """Split ``line`` into lowercase words on whitespace and punctuation.

    With ``letter_initial``, keep only tokens that start with a-z; otherwise keep every non-empty token.
    """
    text = coalesce(line, lit(""))
    word_char = f"[^{WORD_SEPARATORS}]"
    # Capital sigma is the only letter whose lowercase form depends on context across punctuation.
    normalized = when(
        text.contains("Σ"), regexp_replace(text, f"[{WORD_SEPARATORS}]", " ")
    ).otherwise(text)
    pattern = (
        f"(?<!{word_char})[a-z]{word_char}*" if letter_initial else f"{word_char}+"
    )
    return regexp_extract_all(lower(normalized), lit(pattern), 0)


def lines(text: Column | str) -> Column:
    """Split ``text`` on CRLF, CR or LF, keeping empty lines."""
    return split(text, r"\r\n|\r|\n")


def letter_triples(term: Column | str) -> Column:
    """Return the distinct code point trigrams of ``term``, after padding it with one space at each end."""
    trigrams = regexp_extract_all(
        concat(lit(" "), term, lit(" ")), lit("(?s)(?=(...))."), 1
    )
    return array_distinct(trigrams)


def is_integer(text: Column) -> Column:
    """Check whether ``text`` is an optional sign followed by ASCII digits, with no length limit."""
    return text.rlike(r"^[+-]?[0-9]+\z")


def parse_long(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if it is malformed, whitespace-padded or out of range."""
    return when(is_integer(text), text.try_cast("bigint"))


def id_sort_key(identifier: Column) -> Column:
    """Build a sort key for string ids: integers of any length sort numerically, and all other ids tie for last."""
    digits = when(is_integer(identifier), ltrim(identifier, lit("+-0")))
    is_negative = identifier.startswith("-")
    signed_length = when(is_negative, -length(digits)).otherwise(length(digits))
    sortable_digits = when(
        is_negative, translate(digits, "0123456789", "9876543210")
    ).otherwise(digits)
    return struct(digits.isNull(), signed_length, sortable_digits)
