"""Schemas and readers for the Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from weftline.plans import sizing
from weftline.sources import files

_FILE_LINES_SCHEMA = "line_id bigint, file_name string, line string"
_SET_RECORDS_SCHEMA = "record_id bigint, tokens array<bigint>, arrived_at timestamp"

SCHEMAS = {
    "corpus_docs": (
        "doc_id bigint, text string, feed string, topic string, posted_at timestamp, arrived_at timestamp"
    ),
    "doc_edits": (
        "edit_id bigint, doc_id bigint, edit_kind string, text string, edited_at timestamp, arrived_at timestamp"
    ),
    "doc_files": _FILE_LINES_SCHEMA,
    "documents": "doc_id bigint, text string",
    "edge_files": _FILE_LINES_SCHEMA,
    "events": "event_id bigint, props string",
    "graph_edges": "edge_id bigint, src bigint, dst bigint, created_at timestamp, arrived_at timestamp",
    "left_sets": _SET_RECORDS_SCHEMA,
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "right_sets": _SET_RECORDS_SCHEMA,
    "saved_searches": "search_id bigint, text string, without_text string",
    "set_files": "line_id bigint, side string, file_name string, line string",
    "text_lines": "line_id bigint, work_id bigint, line string, written_at timestamp, arrived_at timestamp",
    "user_ratings": (
        "rating_id bigint, user_id bigint, item_id bigint, stars int, rated_at timestamp, arrived_at timestamp"
    ),
    "watched_vertices": "vertex_id bigint, reason string",
}


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Set ``spread`` to repartition small inputs before expensive per-row work."""
    path = f"{folder}/{name}.parquet"
    df = read_batch(spark, path, name)
    return repartition_if_small(df, path) if spread else df


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores, unless its source files at ``path`` already provide a split per core."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_bytes, n_files = files.get_size_and_file_count(spark, path)
    if n_files < cores and n_bytes < cores * sizing.byte_setting(
        spark, "spark.sql.files.maxPartitionBytes"
    ):
        return df.repartition(cores)
    return df


def read_batch(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land under ``path`` using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
