"""Queries on the collections in ``left_sets`` and ``right_sets``, and on other data modelled as sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from weftline.functions.arrays import join_as_string
from weftline.operators.sets import (
    grouped,
    linkage,
    minhash,
    patterns,
    similarity,
    tokens,
)
from weftline.plans.snapshots import scratch_folder
from weftline.queries.inputs import (
    collection,
    read_collections,
    read_corpus,
    format_records,
)
from weftline.sources.store import publish
from weftline.sources.tables import read_table


def token_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records that contain each token, per collection."""
    return tokens.count_token_frequencies(*read_collections(spark, folder))


def ordered_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Sort each record's tokens by ascending frequency, using one global order for both collections."""
    return format_records(tokens.order_tokens(*read_collections(spark, folder)))


def prefix_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index each record by the shortest prefix of its rarest tokens that finds all matches at threshold 0.8."""
    entries = tokens.build_prefix_index(
        tokens.order_tokens(*read_collections(spark, folder)), 0.8
    )
    return entries.select(
        "side", col("id").alias("record_id"), "token", "pos", "n_tokens"
    )


def prefix_filter_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the prefix index and join sizes at each threshold, to size a run in advance."""
    return tokens.estimate_prefix_filter_cost(
        *read_collections(spark, folder), percents=range(30, 101, 10)
    )


def candidate_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all candidate pairs that share a prefix token at threshold 0.8 and flag the matches."""
    return tokens.find_prefix_candidates(
        *read_collections(spark, folder), 0.8
    ).withColumn("is_match", col("sim") >= 0.8)


def token_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules between tokens of the left collection, with confidence and lift."""
    return patterns.mine_association_rules(
        collection(spark, folder), min_count=5, min_confidence=0.5
    )


def frequent_token_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine itemsets of up to four tokens that occur in at least 1% of the left records, and in at least five."""
    itemsets = patterns.mine_frequent_itemsets(
        collection(spark, folder), max_size=4, min_count=5, min_share=0.01
    )
    return itemsets.select(
        join_as_string("tokens").alias("tokens"),
        size("tokens").alias("n_tokens"),
        "support",
    )


def similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find all pairs of left and right ids whose records have a Jaccard similarity of at least 0.5."""
    return similarity.similarity_join(*read_collections(spark, folder), 0.5)


def similarity_self_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find all similar pairs within the left collection."""
    return similarity.similarity_self_join(collection(spark, folder), 0.5)


def nearest_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most similar right ids for each left id, or a row with rank 0 if it has no match."""
    return similarity.nearest_sets(*read_collections(spark, folder), 0.5, k=3)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pairs and matched ids at each threshold, for threshold tuning."""
    return similarity.threshold_sweep(
        *read_collections(spark, folder), percents=range(50, 101, 10)
    )


def containment_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs where the right record contains at least 80% of the left record's tokens."""
    return similarity.containment_join(*read_collections(spark, folder), 0.8)


def weighted_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs with an IDF-weighted Jaccard similarity of at least 0.6."""
    return similarity.weighted_similarity_join(*read_collections(spark, folder), 0.6)


def approx_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find similar pairs using MinHash. May miss a few pairs, but returns no false positives."""
    return minhash.approx_similarity_join(*read_collections(spark, folder), 0.5)


def similarity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the ids of both collections into entities, as connected components of the similarity graph."""
    return linkage.cluster_by_similarity(
        *read_collections(spark, folder), 0.5
    ).withColumnRenamed("id", "record_id")


def similarity_merge_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the single-linkage merge tree down to threshold 0.5, so that it can be cut at any level."""
    merges = linkage.build_merge_tree(*read_collections(spark, folder), 0.5)
    return publish(scratch_folder(spark, "merges").path, {"merges": merges}).read(
        "merges"
    )


def one_to_one_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily match each id to at most one other, in descending order of similarity."""
    return linkage.match_one_to_one(*read_collections(spark, folder), 0.5)


def basket_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of orders whose sets of parts have a Jaccard similarity of at least 0.5."""
    order_lines = (
        read_table(spark, folder, "lineitem")
        .select("l_orderkey", "l_partkey")
        .toDF("id", "token")
    )
    return grouped.find_similar_groups(order_lines, 0.5).toDF(
        "order_a", "order_b", "n_shared", "sim"
    )


def document_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of rows in ``documents`` whose term sets have a Jaccard similarity of at least 0.8."""
    term_sets = (
        read_corpus(spark, folder, "documents")
        .select("doc_id", "terms")
        .toDF("id", "tokens")
    )
    return (
        similarity.similar_records(term_sets, 0.8)
        .drop("n_shared")
        .toDF("doc_a", "doc_b", "sim")
    )
