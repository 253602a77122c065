"""Rank documents against query items by BM25, using integer arithmetic.

One pass reduces every document to its length and its frequencies of the query terms. Spark aggregates the corpus
statistics from those vectors. Each task then indexes its own vectors in trees and searches them, so only the top-k
documents per query and task are shuffled.

Queries are processed in blocks with a bounded number of terms, and nothing else is broadcast. Each block costs one
pass over the texts.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    nullif,
    struct,
    zeroifnull,
)

from weftline.functions.numbers import integer_divide
from weftline.llm.batches import (
    binary_array,
    rebatch_by_size,
    lengths_to_offsets,
    lengths_to_run_ids,
    configure_arrow_batch_size,
    raw_bytes,
)
from weftline.llm.document_trees import DocumentTree, TermLists
from weftline.llm.keys import MAX_ID, sortable_id
from weftline.llm.leaders import TopKMatches
from weftline.llm.words import split_words
from weftline.plans.joins import lookup
from weftline.plans.ranking import top_k, with_prefix_sum
from weftline.plans.snapshots import advance_snapshot, snapshot

BLOCK_TERMS = 1 << 19

# Byte normalisation table: lowercases A to Z and maps non-alphanumeric ASCII to a space.
_READ_AS = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_READ_AS[list(string.ascii_uppercase.encode())] = list(string.ascii_lowercase.encode())
# Bytes of term ids per tree, which bounds each tree's memory usage.
_TREE_BYTES = 1 << 19


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation ``k1`` in tenths, and length normalisation ``b`` in percent.

    Given ``N`` documents with ``L`` terms in total, document frequency ``df``, document length ``n`` and term
    frequency ``tf``::

        w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
        m = 100 - b_percent + (b_percent * n * N) div L
        score = the sum of w * ((10^9 * tf) div (1000 * tf + k1_tenths * m)) over the query's distinct terms
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative and b must be a percentage, unlike in {self}"
            )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the top ``k`` documents of each query in ``items``.

    Only scores above 0 are returned. Ties are broken by document id, with nulls last.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Texts are never
    truncated. A null or empty text has no terms: such a document does not count towards ``N``, and such a query
    returns no rows. ``docs`` is not deduplicated, so a duplicate row can be ranked twice. Rows of ``items`` that
    share an ``item_id``, including null, form one query with the union of their terms. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"at least one document must be asked for, not {k}")
    configure_arrow_batch_size(docs.sparkSession)
    texts = items.select(
        struct("item_id").alias("item"), coalesce("text", lit("")).alias("text")
    )
    item_terms = snapshot(
        texts.mapInArrow(_item_terms, texts.toDF("item", "term").schema).distinct()
    )
    term_counts = item_terms.grouped("item", n_terms=count("*"))
    # An item's cumulative term offset serves as its query id and also determines its block.
    item_offsets = snapshot(
        with_prefix_sum(term_counts, [], ["item"], col("n_terms"), "search"),
        last=zeroifnull(F.max("search")),
    )
    query_terms = lookup(item_terms, item_offsets, "item", load="n_terms").select(
        "search", "term"
    )

    rankings = []
    for start in range(0, item_offsets.metrics["last"] + 1, block_terms):
        block = query_terms.where(
            col("search").between(start, start + block_terms - 1)
        ).toArrow()
        if block.num_rows or not rankings:
            rankings.append(_rank_for_block(docs, block, k, scoring))
    ranked = lookup(reduce(DataFrame.union, rankings), item_offsets, "search")
    return ranked.select("item.item_id", "rank", "doc_id", "score")


def _rank_for_block(
    docs: DataFrame, block: pa.Table, k: int, scoring: Bm25
) -> DataFrame:
    """Return ``search, rank, doc_id, score`` for one block of distinct ``search, term`` rows."""
    sc = docs.sparkSession.sparkContext
    encoded_terms = block["term"].combine_chunks().dictionary_encode()
    vocabulary = sc.broadcast(encoded_terms.dictionary)
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )
    vectors = snapshot(
        texts.mapInArrow(
            partial(_restrict, vocabulary),
            "doc_id bigint, n bigint, terms array<int>, tfs array<int>",
        ),
        n_docs=count_if(col("n") > 0),
        n_terms=zeroifnull(F.sum("n")),
        has_null_id=bool_or(col("doc_id").isNull()),
    )
    n_docs = vectors.metrics["n_docs"]
    n_terms = vectors.metrics["n_terms"]

    doc_counts = (
        vectors.frame.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    df = np.zeros(len(encoded_terms.dictionary), np.int64)
    df[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    plan = sc.broadcast(
        _build_search_plan(
            block["search"].to_numpy(), encoded_terms.indices.to_numpy(), df, n_docs
        )
    )

    relative_length = integer_divide(
        col("n").cast("decimal(19)") * (scoring.b_percent * n_docs), max(n_terms, 1)
    )
    length_norm = (100 - scoring.b_percent + relative_length).alias("m")
    # Sort so that documents of similar length share a tree, making each subtree's minimum ``m`` a tight bound.
    sorted_vectors = vectors.frame.select(
        sortable_id("doc_id"), length_norm, "terms", "tfs"
    ).sortWithinPartitions(desc("m"))
    candidates = sorted_vectors.mapInArrow(
        partial(_search, plan, k, scoring.k1_tenths),
        "search bigint, doc_id bigint, score bigint",
    )
    top_matches = top_k(candidates, ["search"], [desc("score"), "doc_id"], k)
    if vectors.metrics["has_null_id"]:
        top_matches = top_matches.withColumn("doc_id", nullif("doc_id", lit(MAX_ID)))
    ranking = advance_snapshot(vectors, top_matches)
    vocabulary.destroy()
    plan.destroy()
    return ranking.frame


def _build_search_plan(
    search: np.ndarray, term: np.ndarray, df: np.ndarray, n_docs: int
) -> tuple[np.ndarray, ...]:
    """Return the term ranks, the IDF weights by rank, and each query's id, length and sorted term ranks.

    Terms are ranked by descending document frequency. The plan uses plain arrays because workers without this
    package installed cannot deserialise its classes from a broadcast.
    """
    terms_by_frequency = np.argsort(-df, kind="stable")
    term_ranks = np.argsort(terms_by_frequency)
    idf = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for n in df[terms_by_frequency].tolist()
    ]
    query_ids, lengths = np.unique(search, return_counts=True)
    return (
        term_ranks,
        np.array(idf, np.int64),
        query_ids,
        lengths,
        term_ranks[term][np.lexsort((term_ranks[term], search))],
    )


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(texts)
    return split_words(binary_array(_READ_AS[data], offsets).view(pa.string()))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_size(batches, "text"):
        distinct_terms, term_ids, lengths = _split_terms(block["text"])
        yield pa.record_batch(
            {
                "item": block["item"].take(lengths_to_run_ids(lengths)),
                "term": distinct_terms.take(term_ids),
            }
        )


def _restrict(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's length ``n`` and its term frequencies, restricted to the query vocabulary."""
    query_terms = vocabulary.value
    for block in rebatch_by_size(batches, "text"):
        distinct_terms, local_ids, doc_lengths = _split_terms(block["text"])
        # Query terms missing from this block map to index -1, so reserve an extra slot at the end for them.
        local_to_term_id = np.full(len(distinct_terms) + 1, -1)
        local_to_term_id[
            pc.index_in(query_terms, distinct_terms).fill_null(-1).to_numpy()
        ] = np.arange(len(query_terms))
        term = local_to_term_id[local_ids]
        doc_term_keys, tfs = np.unique(
            (lengths_to_run_ids(doc_lengths) * len(query_terms) + term)[term >= 0],
            return_counts=True,
        )
        doc_indices, term = np.divmod(doc_term_keys, len(query_terms))
        offsets = lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(doc_lengths))
        ).astype(np.int32)
        terms, tfs = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (term, tfs)
        )
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "n": doc_lengths, "terms": terms, "tfs": tfs}
        )


def _search(
    plan: Broadcast, k: int, k1_tenths: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build and search one tree at a time, using each query's running top k to prune later trees."""
    term_ranks, idf, query_ids, *query_terms = plan.value
    top_matches = TopKMatches(len(query_ids), k)

    def score_term(
        term: np.ndarray, tf: np.ndarray, length_norm: np.ndarray
    ) -> np.ndarray:
        return idf[term] * (10**9 * tf // (1000 * tf + k1_tenths * length_norm))

    matching_batches = (
        batch.filter(pc.greater(batch["terms"].value_lengths(), 0)) for batch in batches
    )
    for block in rebatch_by_size(matching_batches, "terms", _TREE_BYTES):
        lengths = block["terms"].value_lengths().to_numpy().astype(np.int64)
        terms = term_ranks[block["terms"].flatten().to_numpy()]
        order = np.argsort(lengths_to_run_ids(lengths) * len(term_ranks) + terms)
        tfs, length_norm, ids = (
            block["tfs"].flatten().to_numpy()[order],
            block["m"].to_numpy(),
            block["_id"].to_numpy(),
        )
        DocumentTree(TermLists(lengths, terms[order]), tfs, length_norm, ids).search(
            TermLists(*query_terms), score_term, top_matches
        )
    query_indices, scores, doc_ids = top_matches.found()
    yield pa.record_batch(
        {"search": query_ids[query_indices], "doc_id": doc_ids, "score": scores}
    )
