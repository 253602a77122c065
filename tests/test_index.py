"""Tests for building and searching the inverted index."""

import random
from collections import Counter
from itertools import combinations
from math import hypot, log10

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from tests.helpers import TEXTS_SCHEMA, frame, rows, settings
from weftline.operators.text import cosine, estimates, index, search

RECORDS = [
    (1, "Red fox red"),
    (1, "red hen"),
    (2, "fox\nHEN hen hen"),
    (10, "owl"),
    (11, ""),
    (12, None),
]
SEARCHES_SCHEMA = "search_id bigint, text string, without_text string"


@pytest.fixture
def docs(spark):
    return index.tokenize(frame(spark, RECORDS, TEXTS_SCHEMA))


def test_records_with_same_id_merge_for_term_frequency_but_not_document_frequency(
    docs, any_size
):
    expected_counts = [
        ("fox", 1, 1, 2),
        ("fox", 2, 1, 2),
        ("hen", 1, 1, 2),
        ("hen", 2, 3, 2),
        ("owl", 10, 1, 1),
        ("red", 1, 3, 2),
    ]
    expected = [
        (*row, pytest.approx(row[2] * log10(6 / row[3]))) for row in expected_counts
    ]
    assert rows(index.tf_idf(docs)) == expected
    assert rows(index.compute_tf_idf_weights(index.posting_counts(docs), 6)) == expected


def test_term_in_every_record_is_retained_with_zero_weight(spark):
    postings = index.tf_idf(
        index.tokenize(frame(spark, [(1, "a"), (2, "a b")], TEXTS_SCHEMA))
    )
    assert rows(postings.where("term = 'a'").select("doc_id", "weight")) == [
        (1, 0.0),
        (2, 0.0),
    ]


def test_term_positions_are_one_based_per_record(docs):
    doc1_terms = [
        (1, 1, "red"),
        (1, 1, "red"),
        (1, 2, "fox"),
        (1, 2, "hen"),
        (1, 3, "red"),
    ]
    doc2_terms = [(2, 1, "fox"), (2, 2, "hen"), (2, 3, "hen"), (2, 4, "hen")]
    assert rows(index.document_terms(docs)) == [
        *doc1_terms,
        *doc2_terms,
        (10, 1, "owl"),
    ]


def test_term_dictionary(docs):
    expected = [("fox", 2, 2), ("hen", 2, 4), ("owl", 1, 1), ("red", 2, 3)]
    assert rows(index.term_dictionary(docs)) == [
        (*row, pytest.approx(log10(6 / row[1]))) for row in expected
    ]


def test_keyword_ranking_breaks_ties_by_term(docs):
    keywords = index.document_keywords(index.tf_idf(docs), k=2).drop("weight")
    assert rows(keywords) == [
        (1, 1, "red"),
        (1, 2, "fox"),
        (2, 1, "hen"),
        (2, 2, "fox"),
        (10, 1, "owl"),
    ]


def test_corpus_statistics(docs):
    assert rows(index.corpus_size(docs)) == [(6,)]
    assert rows(index.corpus_statistics(docs)) == [(6, 5, 2, 10, 4, 6, 4)]
    assert rows(index.corpus_statistics(docs.limit(0))) == [(0,) * 7]


def test_index_keeps_each_term_in_one_sorted_partition(docs):
    partitioned_rows = (
        index.inverted_index(index.tf_idf(docs), 3)
        .select(spark_partition_id(), "term", "doc_id")
        .collect()
    )
    assert partitioned_rows == sorted(partitioned_rows)
    assert len({row[:2] for row in partitioned_rows}) == 4


def test_only_skewed_terms_are_split_across_partitions(spark, as_if_large):
    docs = index.tokenize(
        frame(
            spark,
            [(doc_id, f"common t{doc_id % 20}") for doc_id in range(400)],
            TEXTS_SCHEMA,
        )
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitioned_rows = (
            index.partition_by_term(index.tf_idf(docs))
            .select("term", spark_partition_id())
            .collect()
        )
    n_partitions = Counter(term for term, _ in set(partitioned_rows))
    assert (
        len(partitioned_rows) == 800
        and n_partitions.pop("common") > 1
        and set(n_partitions.values()) == {1}
    )


def test_posting_blocks_for_term_in_every_document(spark):
    docs = index.tokenize(
        frame(spark, [(i * 3, "common") for i in range(100)], TEXTS_SCHEMA)
    )
    blocks = rows(index.posting_blocks(index.tf_idf(docs), block_size=16))
    assert [block[2] for block in blocks] == [16] * 6 + [4]
    assert [doc_id for block in blocks for doc_id in block[5]] == list(range(0, 300, 3))


def test_boolean_search(spark, docs):
    searches = [
        (1, "FOX hen fox", None),
        (2, "fox", "red"),
        (3, "fox", "fox"),
        (4, " ", "owl"),
        (5, "fox cat", None),
    ]
    assert rows(
        search.boolean_search(docs, frame(spark, searches, SEARCHES_SCHEMA))
    ) == [(1, 1), (1, 2), (2, 2)]


def test_phrase_matches_can_overlap_and_span_lines_but_not_records(
    spark, docs, any_size
):
    searches = [
        (1, "hen hen", None),
        (2, "fox hen", None),
        (3, "red red", None),
        (4, "red", None),
        (5, None, None),
    ]
    result_df = search.phrase_search(docs, frame(spark, searches, SEARCHES_SCHEMA))
    assert rows(result_df) == [(1, 2, 2, 2), (2, 2, 1, 1), (4, 1, 3, 1)]


def test_ranked_search_breaks_ties_by_id(spark, docs, any_size):
    result_df = search.ranked_search(
        docs, frame(spark, [(1, "fox fox owl", None)], SEARCHES_SCHEMA), k=2
    )
    assert rows(result_df.drop("score")) == [(1, 1, 10, 1), (1, 2, 1, 1)]


@pytest.mark.parametrize("threshold", [0.5, 1.0])
def test_cosine_pairs_match_brute_force(spark, any_size, threshold):
    rng = random.Random(1)
    texts = [
        ["the"] + [f"t{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(8))]
        for _ in range(60)
    ]
    doc_freq = Counter(term for text in texts for term in set(text))
    vectors = [
        {term: tf * log10(60 / doc_freq[term]) for term, tf in Counter(text).items()}
        for text in texts
    ]
    expected = []
    for (id_a, vector_a), (id_b, vector_b) in combinations(enumerate(vectors), 2):
        dot = sum(weight * vector_b.get(term, 0) for term, weight in vector_a.items())
        score = dot and dot / hypot(*vector_a.values()) / hypot(*vector_b.values())
        if round(score, 6) >= threshold:
            expected.append((id_a, id_b, pytest.approx(score)))
    docs = index.tokenize(frame(spark, enumerate(map(" ".join, texts)), TEXTS_SCHEMA))
    assert expected
    assert rows(cosine.similar_documents(index.tf_idf(docs), threshold)) == expected


def test_vocabulary_overlap_from_fixed_size_signatures(spark):
    term_ids_by_feed = {
        "a": range(30_000),
        "b": range(10_000, 40_000),
        "c": range(30_000),
        "d": range(-5, 0),
        "e": (),
        None: [1],
    }
    vocabularies = [
        (feed, [str(term_id) for term_id in term_ids])
        for feed, term_ids in term_ids_by_feed.items()
    ]
    feeds = frame(spark, vocabularies, "feed string, terms array<string>")
    signatures = estimates.vocabulary_signatures(feeds, "feed")
    assert signatures.agg(F.max(size("signature"))).first()[0] <= 4096
    approx_half = pytest.approx(0.5, abs=0.035)
    expected = [
        ("a", "b", approx_half),
        ("a", "c", 1.0),
        ("a", "d", 0.0),
        ("b", "c", approx_half),
        ("b", "d", 0.0),
        ("c", "d", 0.0),
    ]
    assert rows(estimates.signature_overlap(signatures, "feed")) == expected
