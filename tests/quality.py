"""Model evaluation metrics, computed outside Spark from a directory of tables."""

import numpy as np
import pandas as pd

from tests.comparison import connect
from weftline.queries.fragments_sql import (
    HISTORY_END_LITERAL,
    pairs_ctes,
    postings_ctes,
)
from weftline.queries.learning_sql import CURRENT_RATINGS


def table(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a SQL query on the tables in ``data_dir`` and return a pandas DataFrame."""
    return connect(data_dir).sql(sql).to_arrow_table().to_pandas()


def relative_rmse(data_dir: str, predictions: pd.DataFrame) -> float:
    """Return the ratio of the model's RMSE to that of a baseline that always predicts the training mean."""
    train_mean = table(data_dir, CURRENT_RATINGS).query("trains").stars.mean()
    return np.linalg.norm(predictions.stars - predictions.predicted) / np.linalg.norm(
        predictions.stars - train_mean
    )


def hits_relative_to_popularity(data_dir: str, recommendations: pd.DataFrame) -> float:
    """Return the ratio of held-out positives in the recommendations to those in a top-10 popularity baseline."""
    ratings = table(data_dir, CURRENT_RATINGS)
    train_ratings = ratings.query("trains")
    test_positives = ratings.query("not trains and stars >= 4")
    ranked_items = (
        train_ratings.item_id.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    items_by_user = train_ratings.groupby("user_id").item_id
    baseline_pairs = [
        (user, item)
        for user, rated in items_by_user
        for item in ranked_items[~ranked_items.isin(rated)][:10]
    ]
    baseline = pd.DataFrame(baseline_pairs, columns=["user_id", "item_id"])
    return len(recommendations.merge(test_positives)) / len(
        baseline.merge(test_positives)
    )


def train_test_edges(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split edges by first arrival time, keeping only test edges with both endpoints in the training graph."""
    train_predicate = f"min(arrived_at) < {HISTORY_END_LITERAL}"
    edges = table(
        data_dir,
        f"SELECT src, dst, {train_predicate} AS is_old FROM graph_edges WHERE src != dst GROUP BY ALL",
    )
    train_edges = edges[edges.is_old]
    train_vertices = pd.concat([train_edges.src, train_edges.dst])
    return (
        train_edges,
        edges[
            ~edges.is_old
            & edges.src.isin(train_vertices)
            & edges.dst.isin(train_vertices)
        ],
    )


def modularity(data_dir: str, vertices: pd.DataFrame) -> float:
    """Return the fraction of intra-community edges minus the fraction expected by chance."""
    edges = table(
        data_dir,
        "SELECT DISTINCT least(src, dst) a, greatest(src, dst) b FROM graph_edges WHERE src != dst",
    )
    communities = edges.apply(
        lambda endpoints: endpoints.map(vertices.set_index("vertex_id").community_id)
    )
    return (communities.a == communities.b).mean() - (
        communities.stack().value_counts(normalize=True) ** 2
    ).sum()


def cluster_purity(data_dir: str, documents: pd.DataFrame, cluster_col: str) -> float:
    """Return the fraction of labelled documents that have their cluster's most frequent label."""
    labels = table(
        data_dir,
        "SELECT doc_id, min(topic) AS label FROM corpus_docs WHERE topic IS NOT NULL GROUP BY ALL",
    )
    labelled_docs = documents.merge(labels)
    return pd.crosstab(labelled_docs[cluster_col], labelled_docs.label).max(
        axis=1
    ).sum() / len(labelled_docs)


def top_eigenvalue_sum(data_dir: str, rank: int) -> float:
    """Return the sum of the ``rank`` largest eigenvalues of the document cosine similarity matrix."""
    postings = table(
        data_dir,
        f"WITH {postings_ctes('corpus_docs')} SELECT * FROM postings WHERE weight > 0",
    )
    doc_indices, doc_ids = pd.factorize(postings.doc_id)
    weights = postings.weight.to_numpy()
    normalized = weights / np.sqrt(np.bincount(doc_indices, weights**2))[doc_indices]
    similarities = np.zeros((len(doc_ids), len(doc_ids)))
    for term_rows in postings.groupby("term").indices.values():
        similarities[
            np.ix_(doc_indices[term_rows], doc_indices[term_rows])
        ] += np.outer(normalized[term_rows], normalized[term_rows])
    return np.linalg.eigvalsh(similarities)[-rank:].sum()


def associated_pair_recall(data_dir: str, embeddings: pd.DataFrame) -> float:
    """Return the fraction of strongly associated word pairs with cosine similarity above the all-pairs median."""
    associated_pairs = table(
        data_dir,
        f"""WITH {pairs_ctes("text_lines")} SELECT w1, w2 FROM pairs
        QUALIFY w1 != w2 AND pair_count >= 5 AND pair_count * sum(pair_count) OVER ()
            >= 4 * sum(pair_count) OVER (PARTITION BY w1) * sum(pair_count) OVER (PARTITION BY w2)""",
    )
    vectors = np.stack(embeddings.vector)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    w1_idx, w2_idx = (
        pd.Index(embeddings.word).get_indexer(associated_pairs[column])
        for column in ("w1", "w2")
    )
    in_vocab = (w1_idx >= 0) & (w2_idx >= 0)
    return np.mean(
        similarities[w1_idx[in_vocab], w2_idx[in_vocab]]
        > np.median(similarities[np.triu_indices(len(similarities), 1)])
    )
