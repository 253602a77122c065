"""Queries on word co-occurrence within lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from weftline.functions.arrays import with_pushdown_barrier, join_as_string
from weftline.operators.graph.centrality import weighted_pagerank
from weftline.operators.text import cooccurrence, estimates, ngrams
from weftline.queries.inputs import read_document_lines, text_lines


def line_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokenized lines of ``documents``, dropping lines with no words."""
    lines = with_pushdown_barrier(
        read_document_lines(spark, folder), "words", col("words")
    ).where(size("words") > 0)
    return lines.select(
        "doc_id",
        "line_no",
        size("words").alias("n_words"),
        join_as_string("words", " ").alias("words"),
    )


def word_marginals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the same-line pairs that start with each word in ``documents``."""
    return cooccurrence.compute_word_marginals(read_document_lines(spark, folder))


def word_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sparse co-occurrence matrix by counting ordered word pairs within lines."""
    return cooccurrence.compute_pair_counts(text_lines(spark, folder))


def relative_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word's followers with their relative frequencies, most frequent first."""
    frequencies = cooccurrence.relative_frequency(text_lines(spark, folder))
    return cooccurrence.sort_followers(frequencies.select("w1", "w2", "rel_freq"))


def top_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word's five most frequent followers with their cumulative relative frequency."""
    return cooccurrence.top_followers(text_lines(spark, folder), k=5)


def window_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Build a symmetric co-occurrence matrix of words at most five positions apart, weighted by inverse distance."""
    return cooccurrence.window_cooccurrence(text_lines(spark, folder), max_distance=5)


def word_association(spark: SparkSession, folder: str) -> DataFrame:
    """Return same-line word pairs with a lift of at least 2, and their pointwise mutual information (PMI)."""
    return cooccurrence.word_association(
        text_lines(spark, folder), min_count=5, min_lift=2
    )


def ngram_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return repeated n-grams of one to three words, with the last word's relative frequency given its context."""
    return ngrams.ngram_frequencies(text_lines(spark, folder), max_order=3, min_count=2)


def similar_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find distributionally similar words by comparing their sets of strongly associated next words."""
    return ngrams.similar_words(text_lines(spark, folder), threshold=0.5)


def approx_distinct_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct followers per word, to size the matrix before building it."""
    return estimates.distinct_followers(text_lines(spark, folder))


def approx_heavy_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter pairs (at least 1 in 2,000 occurrences) without keeping a count for every pair."""
    return estimates.heavy_pairs(
        text_lines(spark, folder), one_in=2000
    ).withColumnRenamed("pair_count", "estimate")


def word_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Rank words by weighted PageRank, using their followers' relative frequencies as transition probabilities."""
    word_edges = cooccurrence.compute_pair_counts(
        text_lines(spark, folder), with_lines=False
    ).toDF("src", "dst", "weight")
    return weighted_pagerank(word_edges, iterations=10).withColumnRenamed(
        "vertex_id", "word"
    )
