"""Writers and readers for the line-based result formats.

    inverted index       term<TAB>doc_id,weight
    relative frequency   w1 w2 rel_freq
    similar pairs        (r_id,s_id)<TAB>sim

Numbers are written with enough precision to round-trip. Writers never overwrite existing output.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    left,
    length,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    split,
    struct,
    substring_index,
)

from weftline.functions.numbers import integer_divide
from weftline.functions.text import id_sort_key
from weftline.operators.text.cooccurrence import sort_followers
from weftline.plans.snapshots import Snapshot, snapshot
from weftline.plans.sweeps import SLICE, RangeSlices, min_slice_rows
from weftline.sources import files
from weftline.sources.index_files import LAYOUT_FILE

_LINES_PER_PIECE = 1024


@contextmanager
def staged_output(
    spark: SparkSession, path: str, replace: bool = False
) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``path`` on success.

    An interrupted run leaves no partial output at ``path``. With ``replace``, an existing directory
    is backed up alongside it as ``_<name>.previous-<id>``.
    """
    if not replace and files.exists(spark, path):
        raise FileExistsError(f"the output folder {path} already exists")
    parent, name = files.split_path(spark, path)
    staging = files.OwnedFolder(spark, parent, f"_{name}.staging")
    try:
        yield staging.path
        if replace and files.exists(spark, path):
            files.move(spark, path, f"{parent}/_{name}.previous-{uuid.uuid4().hex}")
        files.move(spark, staging.path, path)
    except BaseException:
        staging.remove()
        raise


def write_inverted_index(
    postings: DataFrame, path: str, num_partitions: int, n_docs: int | None = None
) -> None:
    """Write at most ``num_partitions`` files, hash-partitioned by term and sorted by term and numeric id.

    Skewed terms are sorted in parallel range slices, so the writing task only concatenates presorted chunks.
    Skew detection is skipped if the document count ``n_docs`` is too small for any term to need slicing.

    Terms may contain tabs, so the last tab on a line is the separator. Tabs within an id are encoded as
    spaces, which cannot occur in ids read from a document file.
    """
    if num_partitions < 1:
        raise ValueError(f"at least one partition is needed, not {num_partitions}")
    spark = postings.sparkSession
    doc_id = col("doc_id")
    sort_key = (
        struct(id_sort_key(doc_id), doc_id)
        if dict(postings.dtypes)["doc_id"] == "string"
        else doc_id
    )
    line = _format_line(
        col("term"),
        "\t",
        F.replace(doc_id.cast("string"), lit("\t"), lit(" ")),
        ",",
        col("weight"),
    )
    chunks = postings.select(
        "term", "doc_id", "weight", lit(None).cast("string").alias("lines")
    )
    if n_docs is None or n_docs > min_slice_rows(spark):
        chunks = _with_sorted_pieces(snapshot(chunks), sort_key, line)

    partition_id = pmod(crc32("term"), lit(num_partitions)).cast("int")
    # Project the sort key so it is computed once per row rather than in every comparison.
    partitioned = chunks.repartitionById(num_partitions, partition_id).withColumn(
        "place", sort_key
    )
    text = partitioned.sortWithinPartitions("term", "place").select(
        coalesce("lines", line)
    )
    text.write.option("maxRecordsPerFile", 0).text(path, compression="none")
    files.write_text(
        spark, f"{path}/{LAYOUT_FILE}", json.dumps({"files": num_partitions})
    )


def write_relative_frequency(frequencies: DataFrame, path: str) -> None:
    """Write each word's followers by descending relative frequency, globally sorted in filename order."""
    _write(
        sort_followers(frequencies),
        path,
        col("w1"),
        " ",
        col("w2"),
        " ",
        col("rel_freq"),
    )


def write_similar_pairs(pairs: DataFrame, path: str) -> None:
    """Write pairs globally sorted by ``r_id`` and then ``s_id``, in filename order."""
    sorted_pairs = pairs.orderBy("r_id", "s_id", "sim")
    _write(sorted_pairs, path, "(", col("r_id"), ",", col("s_id"), ")\t", col("sim"))


def read_inverted_index(spark: SparkSession, path: str) -> DataFrame:
    """Read ``term, doc_id, weight`` from the output of :func:`write_inverted_index`."""
    line = col("value")
    posting = substring_index(line, "\t", -1)
    weight = substring_index(line, ",", -1)
    return _read_completed_output(spark, path).select(
        _before(line, posting).alias("term"),
        F.replace(_before(posting, weight), lit(" "), lit("\t")).alias("doc_id"),
        weight.cast("double").alias("weight"),
    )


def read_relative_frequency(spark: SparkSession, path: str) -> DataFrame:
    """Read ``w1, w2, rel_freq`` from the output of :func:`write_relative_frequency`."""
    fields = split("value", " ")
    return _read_completed_output(spark, path).select(
        fields[0].alias("w1"),
        fields[1].alias("w2"),
        fields[2].cast("double").alias("rel_freq"),
    )


def read_similar_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``r_id, s_id, sim`` from the output of :func:`write_similar_pairs`."""
    fields = split("value", r"[(,)\t]+")
    return _read_completed_output(spark, path).select(
        fields[1].cast("bigint").alias("r_id"),
        fields[2].cast("bigint").alias("s_id"),
        fields[3].cast("double").alias("sim"),
    )


def _with_sorted_pieces(postings: Snapshot, place: Column, line: Column) -> DataFrame:
    """Collapse each skewed term's postings into sorted chunks of formatted ``lines``, keyed by their first id."""
    with_sort_key = postings.select("*", place.alias("place"))
    slices = RangeSlices(with_sort_key, ["term"], ["place"])
    if not slices:
        return postings.frame
    sliced = slices.number(with_sort_key.frame)
    chunk_id = integer_divide(
        row_number().over(Window.partitionBy("term", SLICE).orderBy("place")),
        _LINES_PER_PIECE,
    )
    lines = array_join(
        sort_array(collect_list(struct("place", line.alias("line"))))["line"], "\n"
    )
    by_chunk = (
        sliced.where(col(SLICE).isNotNull())
        .withColumn("piece", chunk_id)
        .groupBy("term", SLICE, "piece")
    )
    chunks = by_chunk.agg(
        min_by("doc_id", "place").alias("doc_id"), lines.alias("lines")
    )
    unsliced = sliced.where(col(SLICE).isNull())
    return unsliced.unionByName(chunks, allowMissingColumns=True).select(
        postings.frame.columns
    )


def _format_line(*parts: Column | str) -> Column:
    return concat(*(lit(part).cast("string") for part in parts))


def _write(rows: DataFrame, path: str, *parts: Column | str) -> None:
    rows.select(_format_line(*parts)).write.text(path)


def _read_completed_output(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no finished result")
    return spark.read.text(path, lineSep="\n")


def _before(text: Column, suffix: Column) -> Column:
    """Strip ``suffix`` and the preceding one-character separator from ``text``."""
    return left(text, length(text) - length(suffix) - 1)
