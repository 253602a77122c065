"""Tests for document trees and BM25 ranking, checked against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import in_order, rows
from tests.llm import brute_force
from tests.llm.samples import ITEMS_SCHEMA, documents, random_prose
from weftline.llm import lexical_search
from weftline.llm.document_trees import DocumentTree, TermLists
from weftline.llm.leaders import TopKMatches
from weftline.llm.lexical_search import Bm25, rank_documents

TERM_COUNTS = st.dictionaries(
    st.integers(0, 6), st.sampled_from([1, 1, 2, 300]), min_size=1
)


def make_term_lists(term_sets):
    return TermLists(
        np.array([len(terms) for terms in term_sets]),
        np.array([term for terms in term_sets for term in sorted(terms)], int),
    )


def gain(term, tf, m):
    return term * (100 * tf // (tf + m))


def build_and_search_tree(docs, queries, k):
    """Build a tree from (term counts, ``m``) pairs and return it with the top-k matches. Document IDs descend from 0."""
    term_counts, m = zip(*docs)
    tfs = np.array([tf for counts in term_counts for _, tf in sorted(counts.items())])
    tree = DocumentTree(
        make_term_lists(term_counts), tfs, np.array(m), -np.arange(len(m))
    )
    top_k = TopKMatches(len(queries), k)
    tree.search(make_term_lists(queries), gain, top_k)
    return tree, list(zip(*top_k.found()))


@given(
    st.lists(st.tuples(TERM_COUNTS, st.integers(0, 3)), min_size=1, max_size=60),
    st.lists(st.sets(st.integers(0, 8)), min_size=1, max_size=4),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=200)
def test_branch_and_bound_matches_brute_force(docs, queries, k):
    expected = []
    for query_index, query_terms in enumerate(queries):
        scores = [
            sum(gain(term, tf, m) for term, tf in counts.items() if term in query_terms)
            for counts, m in docs
        ]
        top_k = sorted(
            (-score, -doc_index) for doc_index, score in enumerate(scores) if score
        )[:k]
        expected += [(query_index, -neg_score, doc_id) for neg_score, doc_id in top_k]
    assert build_and_search_tree(docs, queries, k)[1] == expected


def test_documents_with_common_prefix_share_nodes():
    tree, _ = build_and_search_tree(
        [(dict.fromkeys(terms, 1), 1) for terms in ([0, 1, 2], [3], [0, 4], [0, 1, 5])],
        [{1}],
        1,
    )
    assert sorted(zip(tree.first[4:], tree.stop[4:])) == [(0, 2), (0, 3), (0, 4)]


def test_rare_term_search_prunes_most_nodes():
    rng = random.Random(8)
    docs = [
        ({int(1000 ** rng.random()): rng.randint(1, 3) for _ in range(15)}, 2)
        for _ in range(5000)
    ]
    tree, matches = build_and_search_tree(
        docs, [{1, 2, 400 + n, 700 + n} for n in range(20)], 3
    )
    assert len(matches) == 60 and tree.n_bounded < 0.25 * 20 * 5000


def test_sharded_ranking_with_duplicate_documents_matches_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lexical_search, "_TREE_BYTES", 2000)
    docs = [
        (n, random_prose(n * (n % 3), 5 + n * (n % 3) % 90)) for n in range(400)
    ] + [(400, random_prose(1, 60_000))]
    items = [(f"item {n}", random_prose(n, 3 + 3 * n)) for n in range(10)]
    input_dfs = documents(spark, docs), documents(
        spark, items, "item_id string, text string"
    )
    ranked = rank_documents(
        *input_dfs, k=4, scoring=Bm25(k1_tenths=12, b_percent=75), block_terms=80
    )
    assert rows(ranked) == sorted(brute_force.bm25_top_k(docs, items, 4, 12, 75))


def test_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Fox_hen\x00É"),
        (None, "fox hen é"),
        (5, "fox\xa0hen ΑΣ 4"),
    ]
    docs += [(6, "hen, FOX é")] * 2
    items = [
        (1, "fox fox"),
        (2, "é"),
        (2, "4"),
        (None, "É ας"),
        (3, None),
        (4, ""),
        (5, "unknown"),
        (1, "fox fox"),
    ]
    ranked = rows(
        rank_documents(documents(spark, docs), documents(spark, items, ITEMS_SCHEMA))
    )
    assert ranked == in_order(brute_force.bm25_top_k(docs, items))
    assert [doc_id for item_id, _, doc_id, _ in ranked if item_id == 1] == [
        4,
        6,
        6,
        None,
    ]


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "if(id = 9, 'the fox', 'the') AS text"
    )
    ranked = rank_documents(
        docs, documents(spark, [(1, "the"), (2, "the fox")], ITEMS_SCHEMA)
    )
    assert rows(ranked.drop("score")) == [(2, 1, 9)]


@pytest.mark.parametrize("docs, items", [([], [(1, "fox")]), ([(1, "fox")], [])])
def test_empty_inputs(spark, docs, items):
    ranked = rank_documents(
        documents(spark, docs), documents(spark, items, ITEMS_SCHEMA)
    )
    assert rows(ranked) == [] and ranked.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]
