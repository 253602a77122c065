"""The TF-IDF inverted index and its derived tables.

Operators take ``docs`` with ``doc_id`` and ``terms``, as returned by :func:`tokenize`. Each row is one
record. Records that share an id are merged into one document for ``tf``, but count separately for ``df`` and
for the corpus size N. A posting's weight is ``tf * log10(N / df)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    log10,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from weftline.functions import text
from weftline.functions.arrays import explode_with_counts, elements
from weftline.functions.numbers import integer_divide, round_score
from weftline.operators.tables.subtotals import Groupings, subtotals
from weftline.plans import sizing
from weftline.plans.joins import SaltedPartitioning, lookup
from weftline.plans.ranking import top_k, with_position
from weftline.plans.snapshots import Snapshot, as_frame, snapshot


def tokenize(texts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Replace column ``text`` with its ``terms``, in order."""
    return texts.withColumn("terms", text.terms("text", keep_empty)).drop("text")


def document_terms(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, pos, term`` for every occurrence, with 1-based positions within each record."""
    return elements(docs, "terms", "term").select(
        "doc_id", (col("index") + 1).alias("pos"), "term"
    )


def term_frequency(docs: DataFrame) -> DataFrame:
    """Return ``term, doc_id, tf`` as raw counts, not normalized by document length."""
    return (
        elements(docs, "terms", "term")
        .groupBy("term", "doc_id")
        .agg(count("*").alias("tf"))
    )


def record_postings(docs: DataFrame) -> DataFrame:
    """Return ``term, doc_id, tf`` per record. Records that share an id can produce duplicate rows."""
    return explode_with_counts(
        docs.select("doc_id", "terms"), "terms", "term", "tf"
    ).select("term", "doc_id", "tf")


def document_frequency(docs: DataFrame) -> DataFrame:
    """Return ``term, df``: the number of records that contain each term."""
    return (
        elements(docs, array_distinct("terms"), "term")
        .groupBy("term")
        .agg(count("*").alias("df"))
    )


def corpus_size(docs: DataFrame) -> DataFrame:
    """Return one row with the record count ``n_docs``, including records without terms."""
    return docs.agg(count("*").alias("n_docs"))


def idf(n_docs: Column | int) -> Column:
    """Compute the unsmoothed inverse document frequency from column ``df``."""
    return log10(lit(n_docs) / col("df"))


def inverse_document_frequency(docs: DataFrame, n_docs: int | None = None) -> DataFrame:
    """Return ``term, df, idf``. Counts the records unless ``n_docs`` is provided."""
    return document_frequency(docs).withColumn(
        "idf", idf(corpus_size(docs).scalar() if n_docs is None else n_docs)
    )


def term_mentions(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, term, is_occurrence``: one row per occurrence, plus one per record and distinct term.

    Counting both kinds with :func:`count_mentions` gives ``tf`` and ``df`` in one pass over the text.
    """
    with_length = docs.select("doc_id", "terms", size("terms").alias("length"))
    mentions = elements(with_length, concat("terms", array_distinct("terms")), "term")
    return mentions.select(
        "doc_id", "term", (col("index") < col("length")).alias("is_occurrence")
    )


def count_mentions(mentions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate :func:`term_mentions` by ``keys`` into the occurrence count ``tf`` and record count ``n_records``."""
    return mentions.groupBy(*keys).agg(
        count_if("is_occurrence").alias("tf"),
        count_if(~col("is_occurrence")).alias("n_records"),
    )


def term_dictionary(docs: DataFrame) -> DataFrame:
    """Return ``term, df, n_occurrences, idf`` for each term."""
    counts = count_mentions(term_mentions(docs), "term")
    dictionary = counts.select(
        "term", col("n_records").alias("df"), col("tf").alias("n_occurrences")
    )
    return dictionary.withColumn("idf", idf(corpus_size(docs).scalar()))


def tf_idf(docs: DataFrame, n_docs: int | None = None) -> DataFrame:
    """Return the postings ``term, doc_id, tf, df, weight``. A term found in every record is kept, with weight 0.

    If the dictionary is too large to broadcast, the aggregation and the join share a single shuffle.
    """
    dictionary = snapshot(
        inverse_document_frequency(docs, n_docs), n_postings=zeroifnull(F.sum("df"))
    )
    if dictionary.is_small:
        return _with_weight(lookup(term_frequency(docs), dictionary, "term"))
    partitioning = SaltedPartitioning(
        dictionary.frame, "term", col("df"), dictionary.metrics["n_postings"]
    )
    occurrences = partitioning.deal(document_terms(docs).drop("pos"), by="doc_id")
    term_counts = occurrences.groupBy(*partitioning.keys, "doc_id").agg(
        count("*").alias("tf")
    )
    return _with_weight(
        term_counts.join(
            partitioning.copy(dictionary.frame).hint("merge"), partitioning.keys
        )
    )


def posting_counts(docs: DataFrame) -> DataFrame:
    """Return ``term, doc_id, tf, n_records``. These counts are independent of other documents, so they suit storage."""
    return count_mentions(term_mentions(docs), "term", "doc_id")


def compute_tf_idf_weights(
    counts: DataFrame | Snapshot, n_docs: Column | int
) -> DataFrame:
    """Convert :func:`posting_counts` to :func:`tf_idf` postings. The input must include all rows for each term."""

    def build_dictionary(counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.groupBy("term")
            .agg(F.sum("n_records").alias("df"))
            .withColumn("idf", idf(n_docs))
        )

    dictionary = (
        counts.summary(build_dictionary)
        if isinstance(counts, Snapshot)
        else build_dictionary(counts)
    )
    return _with_weight(
        lookup(
            as_frame(counts).select("term", "doc_id", "tf"),
            dictionary,
            "term",
            load="df",
        )
    )


def inverted_index(postings: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``term, doc_id, weight`` with each term in one partition, sorted by term and numeric id.

    A common term's posting list is sorted by a single task, which can spill. Neither
    :func:`partition_by_term` nor the text index writer has that limitation.
    """
    if num_partitions < 1:
        raise ValueError(f"at least one partition is needed, not {num_partitions}")
    by_term = postings.select("term", "doc_id", "weight").repartition(
        num_partitions, "term"
    )
    if dict(postings.dtypes)["doc_id"] != "string":
        return by_term.sortWithinPartitions("term", "doc_id")
    # Add the sort key as a column so it is computed once per row rather than in every comparison.
    with_sort_key = by_term.withColumn("_id_order", text.id_sort_key(col("doc_id")))
    return with_sort_key.sortWithinPartitions("term", "_id_order", "doc_id").drop(
        "_id_order"
    )


def partition_by_term(postings: DataFrame) -> DataFrame:
    """Return ``term, doc_id, weight`` partitioned and locally sorted by term, salting terms too large for one task.

    When stored as Parquet, a filter on ``term`` skips pages using their min/max statistics.
    """
    n_salts = ceil(col("df") / sizing.max_rows_per_task(postings.sparkSession))
    salted = postings.select(
        "term", "doc_id", "weight", pmod(xxhash64("doc_id"), n_salts).alias("slice")
    )
    return (
        salted.repartition("term", "slice")
        .drop("slice")
        .sortWithinPartitions("term", "doc_id")
    )


def corpus_statistics(docs: DataFrame) -> DataFrame:
    """Return one row of exact counts (records, ids, empty records, occurrences, terms, postings) and max record length."""
    position = col("place")
    has_term = col("term").isNotNull()
    occurrences = docs.select(
        "doc_id", posexplode_outer("terms").alias("place", "term")
    )
    postings = occurrences.groupBy("term", "doc_id").agg(
        count("term").alias("tf"),
        count_if(position.isNull() | (position == 0)).alias("n_starts"),
        F.max(position + 1).alias("last_place"),
    )
    aggregates = {
        "n_docs": F.sum("n_starts"),
        "n_ids": count_distinct(when(col("n_starts") > 0, col("doc_id"))),
        "n_empty": F.sum(when(~has_term, col("n_starts"))),
        "n_occurrences": F.sum("tf"),
        "n_terms": count_distinct("term"),
        "n_postings": count("term"),
        "max_length": F.max("last_place"),
    }
    return postings.agg(
        *(
            zeroifnull(expr).cast("bigint").alias(name)
            for name, expr in aggregates.items()
        )
    )


def corpus_subtotals(
    docs: DataFrame, dimensions: Sequence[str], groupings: Groupings
) -> DataFrame:
    """Return ``level``, the dimensions and exact ``n_docs, n_ids, n_occurrences, n_terms`` over the grouping sets."""
    totals = subtotals(
        docs, dimensions, groupings, ids=array("doc_id"), terms=col("terms")
    )
    return totals.toDF(
        "level", *dimensions, "n_docs", "n_ids", "n_occurrences", "n_terms"
    )


def posting_blocks(postings: DataFrame, block_size: int = 128) -> DataFrame:
    """Split each term's sorted ``doc_ids`` into blocks, with id and weight bounds for block skipping."""
    ranked = with_position(
        postings.select("term", "doc_id", "weight"), ["term"], ["doc_id"]
    )
    return ranked.groupBy(
        "term", integer_divide(col("place"), block_size).alias("block_no")
    ).agg(
        count("*").cast("int").alias("n_postings"),
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        sort_array(collect_list("doc_id")).alias("doc_ids"),
        F.max("weight").alias("max_weight"),
    )


def document_keywords(postings: DataFrame, k: int = 5) -> DataFrame:
    """Return ``doc_id, rank, term, weight`` for the top ``k`` terms of each document by weight."""
    rounded = postings.select(
        "doc_id", "term", "weight", round_score("weight").alias("level")
    )
    top_terms = top_k(rounded, ["doc_id"], [desc("level"), "term"], k)
    return top_terms.select("doc_id", "rank", "term", "weight")


def _with_weight(postings: DataFrame) -> DataFrame:
    return postings.select(
        "term", "doc_id", "tf", "df", (col("tf") * col("idf")).alias("weight")
    )
