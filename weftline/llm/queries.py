"""Queries that run the corpus operators with production parameters on a directory of Parquet tables.

Every query takes ``(spark, data_dir)``. Where an operator's output is large, the query returns its length
and digest instead. Tokenizer files are loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from weftline.llm import (
    decontamination,
    language_model,
    lexical_search,
    line_dedup,
    near_duplicates,
    neighbours,
    packing,
    quality,
    site_templates,
    suffix_dedup,
    token_files,
    warc,
)
from weftline.plans.snapshots import scratch_folder
from weftline.sources.tables import repartition_if_small

END_ID = 2
SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
STORAGE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. By default, small tables are repartitioned to use every core."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    return repartition_if_small(df, path) if spread else df


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing lines within edit distance 1 of an earlier line."""
    return line_dedup.dedup_lines(
        read_corpus_table(spark, data_dir, "documents"), max_edits=1
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=False)
    chunks = packing.pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and return per-document counts and a digest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return suffix_dedup.remove_repeats(docs, min_bytes=200, keep_first=False).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, quality flags and distances from its language's reference profile."""
    metrics = quality.judge_quality(read_corpus_table(spark, data_dir, "documents"))
    return metrics.select(
        "doc_id",
        *quality.COUNTS,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = site_templates.extract_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_template_blocks",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and return a summary of each document."""
    path = scratch_folder(spark, "tokens").path
    docs = read_corpus_table(spark, data_dir, "documents", spread=False)
    token_files.write_token_files(docs, path, tokenizer_file(STORAGE_TOKENIZER), END_ID)
    stored_tokens = token_files.read_token_files(spark, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, read them back and return a summary of each record."""
    path = scratch_folder(spark, "archives").path
    warc.write_warc(
        read_corpus_table(spark, data_dir, "pages", spread=False),
        path,
        min_revisit_bytes=0,
    )
    return warc.read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    config = near_duplicates.SimilarityConfig(threshold=0.8, n_words=5)
    return near_duplicates.duplicate_classes(
        read_corpus_table(spark, data_dir, "documents"), config
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram language model, holding out one seventh of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(
        read_corpus_table(spark, data_dir, "documents"), is_held_out, order=3
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 10-gram overlap with the benchmark, with a count and digest of the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark", spread=False)
    return decontamination.contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings", spread=False)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.where("vec_id % 20 = 0"), k=20
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark", spread=False)
    return lexical_search.rank_documents(
        docs, benchmark, k=10, scoring=lexical_search.Bm25(k1_tenths=8, b_percent=90)
    )
