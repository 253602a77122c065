"""Tests for the quality rules: exact counts, and filtering of synthetic and labelled documents."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.samples import INTERNAL_COLUMN_NAMES, documents, random_prose
from weftline.llm import quality, queries
from weftline.llm.text_profiles import (
    ECHO,
    SIGNS,
    TextProfiles,
    jensen_shannon_distance,
)

LANGUAGE_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
TEXT_FRAGMENTS = [
    "a",
    "b",
    "é#",
    "<\xa0>",
    " ",
    " ",
    "\n",
    "\r\n",
    "\x0b",
    "a b a b a b a b a ",
    "😀",
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300)
def test_counts_match_brute_force(texts):
    profiles = TextProfiles(pa.array(texts))
    columns = [
        getattr(profiles, name).tolist() for name in [*quality.COUNTS, "base_failed"]
    ]
    assert list(zip(*columns)) == [brute_force.base_counts(text) for text in texts]


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[5, 0], [0, 5], [5, 5]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_drops_low_quality_text_and_keeps_prose_for_any_language_label(spark):
    clean = [
        (doc_id, random_prose(doc_id, 30 + 9 * doc_id), "en") for doc_id in range(40)
    ]
    clean += [
        (40, random_prose(40, 50_000), "en"),
        (41, random_prose(41, 200), None),
        (42, random_prose(42, 200), "rare"),
    ]
    clean += [(None, random_prose(43, 99), "en"), clean[0]]
    words = random_prose(50, 300).split()
    low_quality = [
        " ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words if len(word) > 4),
    ]
    low_quality += [" ".join(map(str, range(300))), "spam " * 99, "too short", "", None]
    docs = documents(
        spark,
        clean + [(100 + i, text, "en") for i, text in enumerate(low_quality)],
        LANGUAGE_DOCS_SCHEMA,
    )
    assert rows(quality.keep_good(docs)) == rows(
        documents(spark, clean, LANGUAGE_DOCS_SCHEMA)
    )
    assert quality.keep_good(docs).columns[3:] == INTERNAL_COLUMN_NAMES


def test_repeated_words_are_not_counted_across_documents():
    profiles = TextProfiles(pa.array(["a a a b A", "A b -- b", ""]))
    counts = profiles.word_counts([ECHO, SIGNS, "a"], np.arange(3))
    assert counts.tolist() == [[2, 0, 2, 1], [0, 1, 1, 2], [0, 0, 0, 0]]
    assert TextProfiles(pa.array([""])).word_counts([ECHO], np.arange(1)).tolist() == [
        [0, 0]
    ]


def test_drops_short_texts_with_repeated_words_even_if_reference_has_none(spark):
    def make_repeated_text(seed, n_words, times):
        return " ".join(
            word
            for word, _ in groupby(random_prose(seed, n_words).split())
            for _ in range(times)
        )

    reference_docs = [
        (doc_id, make_repeated_text(doc_id, 200, times=1), "en") for doc_id in range(20)
    ]
    references = quality.fit_reference_profiles(
        documents(spark, reference_docs, LANGUAGE_DOCS_SCHEMA)
    )
    docs = documents(
        spark,
        [
            (times, make_repeated_text(times, 60 // times, times), "en")
            for times in (1, 3, 5)
        ],
        LANGUAGE_DOCS_SCHEMA,
    )
    verdicts = quality.judge_quality(docs, references).select(
        "doc_id", "base_failed", "kept"
    )
    assert rows(verdicts) == [(1, False, True), (3, False, False), (5, False, False)]


def test_falls_back_to_base_rules_without_reference_profiles(spark):
    empty_references = quality.fit_reference_profiles(
        documents(spark, [], LANGUAGE_DOCS_SCHEMA)
    )
    verdicts = quality.judge_quality(
        documents(
            spark,
            [(1, random_prose(1, 40), None), (2, None, "en")],
            LANGUAGE_DOCS_SCHEMA,
        ),
        empty_references,
    )
    assert rows(verdicts.select("doc_id", "char_distance", "kept")) == [
        (1, None, True),
        (2, None, False),
    ]


def to_synthetic_language(lang_index, text):
    """Append a language-specific suffix to each word so that synthetic languages share no vocabulary."""
    return " ".join(f"{word}{chr(ord('а') + lang_index)}" for word in text.split())


def test_keeps_clean_texts_regardless_of_language_count_and_sample_size(spark):
    doc_counts = [1, 2, 9, 10, *range(11, 27)]
    labelled = [
        (n, to_synthetic_language(lang, random_prose(n, 150)), str(lang))
        for lang, n_docs in enumerate(doc_counts)
        for n in range(n_docs)
    ]
    references = quality.fit_reference_profiles(
        documents(spark, labelled, LANGUAGE_DOCS_SCHEMA)
    )
    unlabelled = [
        (100 + lang, to_synthetic_language(lang, random_prose(99, 400)), None)
        for lang in range(len(doc_counts) + 1)
    ]
    docs = [
        *labelled,
        *unlabelled,
        (200, unlabelled[-1][1], "unknown"),
        (201, unlabelled[4][1], "5"),
    ]
    verdicts = quality.judge_quality(
        documents(spark, docs, LANGUAGE_DOCS_SCHEMA), references
    )
    assert rows(verdicts.where("NOT kept").select("doc_id")) == [
        (100 + len(doc_counts),),
        (201,),
    ]


@pytest.mark.parametrize("n_languages", [0, 2])
def test_distances_and_verdicts_match_brute_force_with_and_without_lang_column(
    spark, n_languages
):
    def make_noisy_text(seed):
        tokens = random_prose(seed, 15 + 7 * seed).split()
        noise_fraction = seed % 8 / 8 * (seed % 3 == 0)
        corrupt = [str.upper, "{0} {0}".format, "{} #!".format, "{}42".format][seed % 4]
        return " ".join(
            corrupt(word) if pos < noise_fraction * len(tokens) else word
            for pos, word in enumerate(tokens)
        )

    n_groups, expected = max(n_languages, 1), {}
    texts = [
        to_synthetic_language(seed % n_groups, make_noisy_text(seed))
        for seed in range(60)
    ]
    for lang in range(n_groups):
        distances = brute_force.language_profile_distances(texts[lang::n_groups])
        for doc_id, (char_distance, word_distance) in zip(
            range(lang, 60, n_groups), distances
        ):
            n_words, n_chars, *_, base_failed = brute_force.base_counts(texts[doc_id])
            is_outlier = (
                n_chars >= 80 and char_distance**2 > 0.17**2 + 25 / n_chars
            ) or word_distance**2 > 0.3**2 + 4 / n_words
            expected[doc_id] = pytest.approx(
                (
                    doc_id,
                    char_distance,
                    word_distance,
                    not base_failed and not is_outlier,
                )
            )
    docs = documents(
        spark,
        [(doc_id, text, str(doc_id % n_groups)) for doc_id, text in enumerate(texts)],
        LANGUAGE_DOCS_SCHEMA,
    )
    verdicts = quality.judge_quality(docs if n_languages else docs.drop("lang"))
    actual = rows(verdicts.select("doc_id", "char_distance", "word_distance", "kept"))
    assert actual == [expected[doc_id] for doc_id in range(60)]
    assert 40 < sum(kept for *_, kept in actual) < 58


def test_verdicts_agree_with_held_out_labels(spark, data_dir):
    sf_dir = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    verdicts = queries.quality_verdicts(spark, sf_dir).join(labels, "doc_id").toPandas()
    assert verdicts.query("quality == 1 and not base_failed").kept.mean() >= 0.99
    assert verdicts.query("quality == 0").kept.mean() <= 0.05


def test_empty_input(spark):
    assert rows(quality.judge_quality(documents(spark, [], LANGUAGE_DOCS_SCHEMA))) == []
