"""Readers that load input tables with the schemas the operators expect."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from weftline.functions.arrays import join_as_string
from weftline.operators.text.cooccurrence import tokenize_lines, split_lines
from weftline.operators.text.index import tokenize
from weftline.sources.tables import read_table

# Events before this cutoff are training history; the rest are new or held-out data.
HISTORY_END = datetime(2025, 3, 24, tzinfo=timezone.utc)


def read_corpus(
    spark: SparkSession, folder: str, table: str = "corpus_docs"
) -> DataFrame:
    """Read a document table, replacing its text with tokenized ``terms``."""
    return tokenize(read_table(spark, folder, table, spread=True))


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``text_lines``, replacing each line with tokenized ``words``."""
    return tokenize_lines(read_table(spark, folder, "text_lines", spread=True))


def read_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``documents`` as one ``doc_id, line_no, words`` row per line."""
    return tokenize_lines(
        split_lines(read_table(spark, folder, "documents", spread=True))
    )


def edges(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``graph_edges`` table."""
    return read_table(spark, folder, "graph_edges")


def collection(spark: SparkSession, folder: str, table: str = "left_sets") -> DataFrame:
    """Read a table of sets as ``id, tokens, arrived_at``."""
    return read_table(spark, folder, table).withColumnRenamed("record_id", "id")


def read_collections(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the left and right collections."""
    return collection(spark, folder, "left_sets"), collection(
        spark, folder, "right_sets"
    )


def format_records(records: DataFrame) -> DataFrame:
    """Format records as ``side, record_id, n_tokens, tokens``, with the tokens joined into a string."""
    n_tokens = size("tokens").cast("bigint")
    return records.select("side", "id", n_tokens, join_as_string("tokens")).toDF(
        "side", "record_id", "n_tokens", "tokens"
    )
