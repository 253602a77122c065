"""Tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import at, frame
from weftline.functions import arrays, numbers, text, times


def apply(spark, column_fn, values, data_type="string"):
    input_df = frame(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in input_df.select(column_fn(col("x"))).collect()]


def test_terms_split_at_spaces_and_line_breaks_only(spark):
    texts = ["A  b\r\nÉ, c\td\xa0e ", "", None]
    assert apply(spark, text.terms, texts) == [["a", "b", "é,", "c\td\xa0e"], [], []]


def test_empty_terms_can_be_kept(spark):
    terms = apply(
        spark, lambda x: text.terms(x, keep_empty=True), [" a   b  ", "  ", "a b"]
    )
    assert terms == [["", "a", "", "", "b"], [], ["a", "b"]]


def test_words_start_with_ascii_letter_by_default(spark):
    line = "The cat's re-use\va\\b x@y 100th b2 École café"
    assert apply(spark, text.words, [line, None]) == [
        ["the", "cat", "s", "re", "use", "a\\b", "x@y", "b2", "café"],
        [],
    ]
    assert apply(
        spark, lambda x: text.words(x, letter_initial=False), ["100th, École"]
    ) == [["100th", "école"]]


def test_words_are_lowercased_after_tokenization(spark):
    assert apply(spark, text.words, ["aΣ.b"]) == [["aΣ".lower(), "b"]]


def test_character_trigrams_use_code_points(spark):
    assert apply(spark, text.letter_triples, ["a😀b", "aaaa", "x"]) == [
        [" a😀", "a😀b", "😀b "],
        [" aa", "aaa", "aa "],
        [" x "],
    ]


def test_integers_are_parsed_strictly(spark):
    valid = {"+7": 7, "007": 7, "-9223372036854775808": -(2**63), "0" * 30 + "1": 1}
    invalid = [
        "9223372036854775808",
        "1.0",
        "1e3",
        " 1",
        "1\t",
        "1\n",
        "",
        "+",
        "１",
        "null",
        "1L",
    ]
    assert apply(spark, text.parse_long, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_ids_sort_numerically_then_lexicographically(spark):
    expected = f"{-(10**30)} -12 -11 -2 +0 -0 0 +2 02 2 10 {10**30} - 1a b".split()
    ids = frame(
        spark, [(value,) for value in sorted(expected, reverse=True)], "id string"
    )
    assert [
        row.id for row in ids.orderBy(text.id_sort_key(col("id")), "id").collect()
    ] == expected


def test_as_set_drops_nulls_and_duplicates(spark):
    assert apply(
        spark, arrays.as_set, [[3, None, 1, 3], [None], None], "array<bigint>"
    ) == [[1, 3], [], []]


def test_fingerprints_distinguish_arrays_with_same_string_representation(spark):
    first, second = apply(
        spark, arrays.fingerprint, [["a, b"], ["a", "b"]], "array<string>"
    )
    assert first != second


def test_ratios_round_half_up(spark):
    assert apply(
        spark, lambda x: numbers.rounded_ratio(x, lit(640)), [41, 0, 640], "int"
    ) == [0.064063, 0.0, 1.0]


@pytest.mark.parametrize("threshold", [0, -0.1, 1.01, float("nan")])
def test_pruning_bound_rejects_invalid_thresholds(threshold):
    with pytest.raises(ValueError):
        numbers.pruning_bound(threshold)


def test_lift_comparison_avoids_64_bit_overflow(spark):
    large_count = 10**15

    def meets_min_lift(count):
        return numbers.lift_at_least(
            count, lit(large_count), lit(large_count), large_count, 2
        )

    assert apply(
        spark, meets_min_lift, [2 * large_count, 2 * large_count - 1], "bigint"
    ) == [True, False]


def test_day_boundaries_use_utc(spark):
    assert apply(spark, times.utc_day, [at(23.99), at(24)], "timestamp") == [
        date(2025, 3, 1),
        date(2025, 3, 2),
    ]
