"""Test search results against brute force, and join sizes when a term occurs in every document."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.brute_force import jaccard
from tests.helpers import TEXTS_SCHEMA, frame, spy_row_counts, rows, settings
from weftline.operators.text import index, search
from weftline.plans.sizing import TASK_ROWS_SETTING

SEARCHES_SCHEMA = "search_id bigint, text string, without_text string"

_rng = random.Random(7)
CORPUS = [
    ["the"] + [f"t{int(_rng.paretovariate(0.4))}" for _ in range(_rng.randrange(12))]
    for _ in range(300)
]
QUERY_TERMS = [
    sorted({f"t{int(_rng.paretovariate(0.4))}" for _ in range(n % 4)} | {"the"})
    for n in range(24)
] + [["?"], []]
TERM_COUNTS = list(map(Counter, CORPUS))
DOC_FREQUENCIES = Counter(term for counts in TERM_COUNTS for term in counts)


def tables(spark, corpus=CORPUS, queries=QUERY_TERMS):
    searches = [
        (search_id, " ".join(terms), None) for search_id, terms in enumerate(queries)
    ]
    return index.tokenize(
        frame(spark, enumerate(map(" ".join, corpus)), TEXTS_SCHEMA)
    ), frame(spark, searches, SEARCHES_SCHEMA)


def tf_idf(counts, term):
    return counts[term] * math.log10(len(CORPUS) / DOC_FREQUENCIES[term])


def bm25(counts, term):
    relative_length = counts.total() * len(CORPUS) / sum(map(len, CORPUS))
    idf = math.log(
        1 + (len(CORPUS) - DOC_FREQUENCIES[term] + 0.5) / (DOC_FREQUENCIES[term] + 0.5)
    )
    return (
        idf
        * 2.2
        * counts[term]
        / (counts[term] + 1.2 * (0.25 + 0.75 * relative_length))
    )


def best(search_id, scores, k):
    ranked_keys = sorted(scores, key=lambda key: (-round(scores[key], 6), key))
    return [
        (search_id, rank, key, pytest.approx(scores[key]))
        for rank, key in enumerate(ranked_keys[:k], 1)
    ]


def reference_top_k(search_id, weight_fn, k):
    matches = (
        (doc_id, counts, counts.keys() & QUERY_TERMS[search_id])
        for doc_id, counts in enumerate(TERM_COUNTS)
    )
    return best(
        search_id,
        {
            i: sum(weight_fn(counts, term) for term in terms)
            for i, counts, terms in matches
            if terms
        },
        k,
    )


def test_ranked_search(spark, any_size):
    expected = [
        row
        for search_id in range(len(QUERY_TERMS))
        for row in reference_top_k(search_id, tf_idf, 5)
    ]
    assert rows(search.ranked_search(*tables(spark), k=5).drop("n_matched")) == expected


def test_bm25_search(spark, any_size):
    expected = [
        row
        for search_id in range(len(QUERY_TERMS))
        for row in reference_top_k(search_id, bm25, 5)
    ]
    assert rows(search.bm25_search(*tables(spark), k=5)) == expected


def test_search_expansion(spark):
    expected = []
    for search_id, terms in enumerate(QUERY_TERMS):
        scores = defaultdict(float)
        for _, _, doc_id, _ in reference_top_k(search_id, tf_idf, 4):
            for term in TERM_COUNTS[doc_id].keys() - terms:
                scores[term] += tf_idf(TERM_COUNTS[doc_id], term)
        expected += best(search_id, scores, 3)
    assert rows(search.search_expansion(*tables(spark), n_documents=4, k=3)) == expected


def test_spelling_suggestions(spark, any_size):
    def get_trigrams(term):
        return {f" {term} "[i : i + 3] for i in range(len(term))}

    rng = random.Random(8)
    terms = sorted(
        {"".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(400)}
    )
    unknown_terms = terms[::10]
    vocabulary = sorted(set(terms) - set(unknown_terms))
    expected = []
    for term in unknown_terms:
        scores = {
            other: sim
            for other in vocabulary
            if (sim := jaccard(get_trigrams(term), get_trigrams(other))) >= 0.3
        }
        expected += [(*row, 1) for row in best(term, scores, 50)]
    assert (
        rows(
            search.spelling_suggestions(
                *tables(spark, [vocabulary], [unknown_terms]), k=50
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "kind", ["ranked_search", "bm25_search", "boolean_search", "phrase_search"]
)
def test_term_in_every_document_does_not_cause_join_explosion(spark, monkeypatch, kind):
    """Joining searches to documents on the shared term would produce 200,000 rows."""
    join_row_counts = spy_row_counts(monkeypatch, search, "pair_join")
    corpus = [["the", f"t{doc_id % 100}"] for doc_id in range(2000)]
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        assert (
            getattr(search, kind)(*tables(spark, corpus, corpus[:100])).count() >= 1000
        )
    assert sum(join_row_counts) <= 2000
