"""Corpus statistics from sketches and summaries much smaller than the co-occurrence matrix or vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    collect_list,
    greatest,
    hll_sketch_agg,
    least,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from weftline.functions.arrays import elements
from weftline.functions.sketches import distinct_estimate
from weftline.operators.text import cooccurrence
from weftline.plans.joins import lookup
from weftline.plans.ranking import explode_positions, with_position
from weftline.plans.snapshots import snapshot


def distinct_followers(lines: DataFrame, precision: int = 12) -> DataFrame:
    """Return ``w1, total, estimate``: each word's pair count and approximate number of distinct followers.

    Instead of pairs, each task shuffles one HyperLogLog sketch per word, of at most ``2 ** precision`` registers.
    """
    sketches = (
        cooccurrence.compute_partial_pair_counts(lines)
        .groupBy("w1")
        .agg(
            F.sum("pair_count").alias("total"),
            hll_sketch_agg("w2", precision).alias("followers"),
        )
    )
    return sketches.select(
        "w1", "total", least(distinct_estimate("followers"), "total").alias("estimate")
    )


def heavy_pairs(lines: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return ``w1, w2, pair_count`` for heavy hitters: pairs with at least ``1 / one_in`` of all occurrences.

    A pair's count cannot exceed the marginal count of either word, and at most ``one_in`` words can
    meet the threshold in each position. Filtering lines to those words bounds the number of
    counters regardless of corpus size and keeps the counts exact.
    """
    line_snapshot = cooccurrence.snapshot_lines(lines)
    min_count = max(1, -(-line_snapshot.metrics["n_pairs"] // one_in))
    word_stats = cooccurrence.compute_word_stats(line_snapshot).where(
        greatest("as_first", "as_second") >= min_count
    )
    frequent_words = [row.word for row in word_stats.select("word").collect()]
    filtered_lines = line_snapshot.select(
        F.filter("words", lambda word: word.isin(frequent_words)).alias("words"),
        "copies",
    )
    return cooccurrence.compute_pair_counts(filtered_lines, with_lines=False).where(
        col("pair_count") >= min_count
    )


def vocabulary_signatures(docs: DataFrame, group: str, n_bins: int = 4096) -> DataFrame:
    """Compute a one-permutation MinHash ``signature`` of the terms of each ``group``.

    Terms are hashed into bins and each bin keeps its minimum hash, so a signature has at most
    ``n_bins`` values regardless of vocabulary size.
    """
    hashed = elements(docs.where(col(group).isNotNull()), "terms", "term").withColumn(
        "hash", xxhash64("term")
    )
    binned = hashed.withColumn("bin", pmod("hash", lit(n_bins)).cast("int"))
    min_hashes = binned.groupBy(group, "bin").agg(F.min("hash").alias("hash"))
    return min_hashes.groupBy(group).agg(
        sort_array(collect_list("hash")).alias("signature"),
        sort_array(collect_list("bin")).alias("bins"),
    )


def signature_overlap(signatures: DataFrame, group: str) -> DataFrame:
    """Return ``<group>_a, <group>_b, estimate``: the estimated Jaccard similarity of each pair of vocabularies.

    The result has one row per pair of groups, so each group is joined to all groups that sort before it.
    """
    ranked = snapshot(with_position(signatures, [], [group]))
    signatures_b = ranked.select(
        name_b=group, signature_b="signature", bins_b="bins", n_earlier="place"
    )
    signatures_a = ranked.select(
        name_a=group, signature_a="signature", bins_a="bins", place="place"
    )
    pairs = lookup(
        explode_positions(signatures_b.frame, col("n_earlier")), signatures_a, "place"
    )
    estimate = size(array_intersect("signature_a", "signature_b")) / size(
        array_union("bins_a", "bins_b")
    )
    return pairs.select("name_a", "name_b", estimate).toDF(
        f"{group}_a", f"{group}_b", "estimate"
    )
