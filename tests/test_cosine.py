"""Tests that the cosine similarity join prunes candidate pairs before the shuffle."""

from tests.helpers import TEXTS_SCHEMA, frame, spy_row_counts, rows
from weftline.operators.text import cosine, index


def test_join_prunes_document_pairs_sharing_one_term(spark, monkeypatch):
    """Each of 60 documents shares one of its 20 terms with each of 20 others. A 61st is a near-duplicate of the first."""
    aggregated_row_counts = spy_row_counts(monkeypatch, cosine, "_summed_up")
    texts = [
        " ".join(
            f"t{n}+{offset} t{(n - offset) % 60}+{offset}" for offset in range(1, 11)
        )
        for n in range(60)
    ]
    docs_df = index.tokenize(
        frame(spark, enumerate([*texts, f"{texts[0]} more"]), TEXTS_SCHEMA)
    )
    assert rows(
        cosine.similar_documents(index.tf_idf(docs_df), 0.8).drop("cosine")
    ) == [(0, 60)]
    assert max(aggregated_row_counts) < 10
