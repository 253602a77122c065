"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is written
to Parquet and read back by the next stage. Every stage except the last preserves its input columns.

All stages process texts without truncation and return an empty table for empty input. Columns other than
``doc_id``, ``text``, ``lang`` and ``n_chars`` pass through unchanged, including nulls, regardless of their names.

    spark-submit corpus_pipeline.py TABLES OUTPUT [--stages FOLDER]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, crc32, length, xxhash64

from weftline.llm.decontamination import drop_contaminated
from weftline.llm.line_dedup import drop_repeated_lines
from weftline.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from weftline.llm.packing import pack_documents
from weftline.llm.quality import keep_good
from weftline.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_corpus_table,
    tokenizer_file,
)
from weftline.llm.shards import commit_table
from weftline.llm.text_profiles import MIN_WORDS
from weftline.plans.snapshots import scratch_folder, scratch_scope, write_snapshot
from weftline.session import get_session
from weftline.sources import files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Documents with a null ``lang`` are evaluated against the closest language. Duplicate rows get the same result,
    and long texts are evaluated without truncation.
    """
    return keep_good(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and recompute ``n_chars`` if present.

    A document is dropped if this reduces it below the minimum word count of the quality rules. Null and empty
    texts have no lines to remove and are kept. Null ids sort last, duplicate rows are not deduplicated against
    each other, and long lines are compared without truncation.
    """
    deduped_df = drop_repeated_lines(docs, max_edits=1, min_words=MIN_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and one copy of duplicate rows.

    Null ids sort last, null and empty texts never match, and long texts are compared on all of their n-grams.
    """
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, n_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts never match, duplicate rows get the same result, and long texts are searched in full.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark", spread=False), window=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its segments with their token ids and positions in the packed sequences.

    A null or empty text yields only the EOS token, and a long text spans multiple sequences. Duplicate rows and
    null ids are packed like any other row. All other input columns are dropped.
    """
    packed_df = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Scratch storage holds only the current stage's input and working data."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_snapshot = None
    for name, stage in STAGES:
        snapshot_dir = scratch_folder(spark, name)
        with scratch_scope(spark):
            snapshot = write_snapshot(stage(spark, docs, sf_dir), snapshot_dir)
        if previous_snapshot:
            previous_snapshot.release()
        docs, previous_snapshot = snapshot.frame, snapshot
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``checkpoint_dir`` and skip completed stages.

    Checkpoints are keyed by a fingerprint of the input files, so changing the input triggers a full rerun.
    Use a new directory after changing a stage or the tokenizer.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    run_dir = f"{checkpoint_dir}/{_fingerprint(spark, sf_dir)}"
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{run_dir}/{stage_number}-{name}"
        if not files.exists(spark, path):
            with scratch_scope(spark):
                commit_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


def _fingerprint(spark: SparkSession, sf_dir: str) -> str:
    table_paths = [f"{sf_dir}/documents.parquet", f"{sf_dir}/benchmark.parquet"]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--stages",
        help="keep each stage's result here, so that a stopped run can be continued",
    )
    args = parser.parse_args()
    spark = get_session("corpus-pipeline")
    if files.exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    packed_df = (
        run_with_checkpoints(spark, args.tables, args.stages)
        if args.stages
        else run(spark, args.tables)
    )
    commit_table(packed_df, args.output)


if __name__ == "__main__":
    main()
