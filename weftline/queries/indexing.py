"""Queries that build, inspect and search TF-IDF indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weftline.functions.arrays import join_as_string
from weftline.functions.times import utc_day
from weftline.jobs import file_jobs
from weftline.operators.tables.subtotals import cube
from weftline.operators.text import cosine, estimates, index, search
from weftline.plans import sizing
from weftline.plans.snapshots import scratch_folder
from weftline.queries.inputs import read_corpus
from weftline.sources.store import publish
from weftline.sources.tables import read_table


def document_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return every term occurrence with its position, as the basis for a positional index."""
    return index.document_terms(read_corpus(spark, folder))


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each term in each document."""
    return index.term_frequency(read_corpus(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records that contain each term."""
    return index.document_frequency(read_corpus(spark, folder))


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records in the corpus (N in the IDF formula)."""
    return index.corpus_size(read_table(spark, folder, "corpus_docs"))


def inverse_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the inverse document frequency (IDF) used to weight each term's counts."""
    return index.inverse_document_frequency(read_corpus(spark, folder))


def term_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document frequency, total frequency and IDF of each term."""
    return index.term_dictionary(read_corpus(spark, folder))


def corpus_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return size statistics for the corpus and its index."""
    return index.corpus_statistics(read_corpus(spark, folder))


def corpus_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count records, ids, occurrences and terms by feed, topic and UTC day, with all subtotals and the grand total."""
    dimensions = ["feed", "topic", "day"]
    docs = read_corpus(spark, folder).withColumn("day", utc_day("posted_at"))
    return index.corpus_subtotals(docs, dimensions, cube(dimensions))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build TF-IDF postings, partitioned and sorted by term. Very frequent terms are split to limit skew."""
    return index.partition_by_term(index.tf_idf(read_corpus(spark, folder)))


def tf_idf_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the TF-IDF weights of the long, multi-line ``documents`` as a table sorted by term."""
    postings = index.partition_by_term(
        index.tf_idf(read_corpus(spark, folder, "documents"))
    )
    return publish(scratch_folder(spark, "tf-idf").path, {"postings": postings}).read(
        "postings"
    )


def index_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the corpus index as sorted text files and look up the terms of all saved searches."""
    path = scratch_folder(spark, "index").path
    docs = read_table(spark, folder, "corpus_docs", spread=True)
    file_jobs.publish_index(docs, path, num_files=max(sizing.parallelism(spark), 2))
    postings = file_jobs.look_up(
        spark, path, read_table(spark, folder, "saved_searches")
    )
    return postings.withColumn("doc_id", col("doc_id").cast("bigint"))


def posting_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Split each term's posting list into blocks of 128, with the bounds needed for block skipping."""
    return index.posting_blocks(
        index.tf_idf(read_corpus(spark, folder)), 128
    ).withColumn("doc_ids", join_as_string("doc_ids"))


def document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five terms of each document by TF-IDF weight."""
    return index.document_keywords(index.tf_idf(read_corpus(spark, folder)), k=5)


def similar_documents_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Find all document pairs whose TF-IDF vectors have a cosine similarity of at least 0.8."""
    return cosine.similar_documents(index.tf_idf(read_corpus(spark, folder)), 0.8)


def approx_feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the vocabulary overlap of each pair of feeds from stored signatures."""
    signatures = estimates.vocabulary_signatures(read_corpus(spark, folder), "feed")
    published = publish(scratch_folder(spark, "feeds").path, {"signatures": signatures})
    return estimates.signature_overlap(published.read("signatures"), "feed")


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents for each saved search by summed TF-IDF weight."""
    return search.ranked_search(*_read_corpus_and_searches(spark, folder), k=10)


def bm25_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents for each saved search by BM25, which normalises for document length."""
    return search.bm25_search(*_read_corpus_and_searches(spark, folder), k=10)


def boolean_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that contain all required terms and no excluded terms of each saved search."""
    return search.boolean_search(*_read_corpus_and_searches(spark, folder))


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact phrase matches for each saved search."""
    return search.phrase_search(*_read_corpus_and_searches(spark, folder))


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to three indexed terms for each out-of-vocabulary search term."""
    return search.spelling_suggestions(
        *_read_corpus_and_searches(spark, folder), threshold=0.3, k=3
    )


def search_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Return five query expansion terms for each saved search, taken from its top ten documents."""
    return search.search_expansion(
        *_read_corpus_and_searches(spark, folder), n_documents=10, k=5
    )


def _read_corpus_and_searches(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_corpus(spark, folder), read_table(spark, folder, "saved_searches")
