"""Input validation reports to review before a run: valid and invalid line counts per file, and JSON profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from weftline.operators.tables.json_profile import JsonProfile, profile_json
from weftline.plans.snapshots import scratch_scope, snapshot
from weftline.sources import text_input
from weftline.sources.store import publish
from weftline.sources.text_input import Paths

PARSERS = {
    "docs": text_input.parse_documents,
    "edges": text_input.parse_edges,
    "sets": text_input.parse_sets,
}


def build_line_report(lines: DataFrame, kind: str) -> DataFrame:
    """Aggregate ``line_id, file_name, line`` rows into ``kind, file_name, status, n_lines, first_line_id``."""
    trimmed_lines = lines.withColumn("line", text_input.without_line_end(col("line")))
    return _tally(trimmed_lines, kind)


def build_file_report(spark: SparkSession, source: Paths, kind: str) -> DataFrame:
    """Build the same report as :func:`build_line_report` from text files, numbering each file's lines from 1.

    Large files are read in multiple splits. Each split is aggregated with local line numbers, which are
    then offset by the line count of the preceding splits, so the lines themselves are never shuffled.
    """
    lines = text_input.read_lines(spark, source).select(
        "*",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_id"),
    )
    split_counts = snapshot(_tally(lines, kind, "split")).frame
    file_window = Window.partitionBy("file_name").orderBy("split")
    n_preceding_lines = zeroifnull(
        F.sum("n_lines").over(file_window.rangeBetween(Window.unboundedPreceding, -1))
    )
    offset_in_split = col("first_line_id") - F.min("first_line_id").over(
        file_window.rangeBetween(0, 0)
    )
    return (
        split_counts.withColumn(
            "first_line_id", n_preceding_lines + offset_in_split + 1
        )
        .groupBy("kind", "file_name", "status")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_line_id").alias("first_line_id"),
        )
    )


def publish_json_profile(df: DataFrame, column: str, root: str) -> JsonProfile:
    """Profile a JSON string column and atomically publish the ``paths`` and ``quarantine`` tables to ``root``."""
    with scratch_scope(df.sparkSession):
        profile = profile_json(df, column)
        published = publish(
            root, {"paths": profile.paths, "quarantine": profile.malformed}
        )
    return JsonProfile(published.read("paths"), published.read("quarantine"))


def _tally(lines: DataFrame, kind: str, *extra_keys: str) -> DataFrame:
    grouped = PARSERS[kind](lines).groupBy(
        lit(kind).alias("kind"), "file_name", "status", *extra_keys
    )
    return grouped.agg(
        count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )
