"""Tests for the corpus queries, run with production parameters on the smallest sample tables."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import pytest

from tests.comparison import assert_same_rows, connect
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.samples import token_ids
from weftline.llm import queries, queries_sql


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture
def docs(folder):
    return (
        connect(folder)
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )


@pytest.fixture
def pages(folder):
    return (
        connect(folder)
        .sql("SELECT page_id, html FROM pages ORDER BY page_id")
        .fetchall()
    )


def test_packed_pieces(spark, folder, docs, word_tokenizer):
    doc_ids, texts = zip(*docs)
    tokens_by_doc = dict(zip(doc_ids, token_ids(word_tokenizer, texts)))
    pieces = queries.packed_pieces(spark, folder).collect()
    assert sum(4 * piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        )
        assert piece.offset + piece.length <= 4096


def test_repeated_passages(spark, folder, docs):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (_, text), (doc_id, spans, deduped) in zip(
            docs, brute_force.remove_repeats(docs, 200, keep_first=False)
        )
    ]
    assert rows(queries.repeated_passages(spark, folder)) == expected


def test_quality_verdicts(spark, folder, docs):
    expected = [(doc_id, *brute_force.base_counts(text)) for doc_id, text in docs]
    assert [
        row[:7] for row in rows(queries.quality_verdicts(spark, folder))
    ] == expected


def test_page_texts(spark, folder, pages):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = [
        (page_id, extract_article(markup), len(extract_article(markup)))
        for page_id, markup in pages
    ]
    assert (
        rows(queries.page_texts(spark, folder).select("page_id", "text", "n_chars"))
        == expected
    )


def test_stored_token_ids(spark, folder, docs, byte_tokenizer):
    doc_ids, texts = zip(*docs)
    encoded_docs = token_ids(byte_tokenizer, texts)
    lengths = [len(encoded) // 4 for encoded in encoded_docs]
    expected = list(
        zip(
            doc_ids,
            accumulate(lengths, initial=0),
            lengths,
            map(zlib.crc32, encoded_docs),
        )
    )
    assert rows(queries.stored_token_ids(spark, folder)) == expected


def test_archived_pages(spark, folder, pages):
    assert rows(queries.archived_pages(spark, folder)) == brute_force.archive_records(
        pages
    )


def test_near_duplicate_classes(spark, folder, docs):
    assert rows(
        queries.near_duplicate_classes(spark, folder)
    ) == brute_force.duplicate_classes(docs)


def test_language_model_scores(spark, folder, docs):
    expected = brute_force.laplace_scores(
        docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    actual = rows(queries.language_model_scores(spark, folder))
    assert [row[:6] for row in actual] == [pytest.approx(row) for row in expected]
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0


def test_benchmark_overlap(spark, folder):
    assert_same_rows(
        queries.benchmark_overlap(spark, folder).toArrow(),
        connect(folder),
        queries_sql.BENCHMARK_OVERLAP,
    )


def test_nearest_vectors(spark, folder):
    embeddings = (
        connect(folder).sql("SELECT vec_id, embedding FROM embeddings").fetchall()
    )
    expected = brute_force.nearest_neighbours(
        embeddings, lambda vec_id: vec_id % 20 == 0, k=20
    )
    actual = rows(queries.nearest_vectors(spark, folder))
    assert len(actual) == len(expected) and len(
        set(actual) & set(expected)
    ) >= 0.9 * len(expected)


def test_best_documents(spark, folder):
    assert_same_rows(
        queries.best_documents(spark, folder).toArrow(),
        connect(folder),
        queries_sql.BEST_DOCUMENTS,
    )
