"""Association rule and frequent itemset mining over a collection's ``tokens`` column.

Duplicate records are aggregated, and infrequent tokens are pruned before combinations are generated.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from weftline.functions.arrays import after, as_set, elements, fingerprint
from weftline.functions.numbers import integer_divide
from weftline.plans.joins import lookup, pair_join
from weftline.plans.snapshots import Snapshot, snapshot

# For records with more tokens than this, token pairs are only generated if they could affect a rule.
LONG_RECORD_TOKENS = 128


def mine_association_rules(
    collection: DataFrame,
    min_count: int = 5,
    min_confidence: float = 0.5,
    long_record_tokens: int = LONG_RECORD_TOKENS,
) -> DataFrame:
    """Return ``token_a, token_b, n_both, confidence, lift`` for association rules ``token_a -> token_b``.

    If an antecedent occurs in too few long records to support a rule on their own, each of its rules must
    also occur in a short record. Its long records are then checked only for those candidate rules.
    """
    sets = _deduplicate_sets(collection)
    is_long = size("tokens") > long_record_tokens
    n_long = F.sum(when(is_long, col("copies")).otherwise(0)).alias("n_long")
    frequent = _filter_by_support(
        elements(sets.frame, "tokens", "token"), "token", min_count, n_long
    )
    antecedents = frequent.select("n_long", token_a="token", n_a="support")
    min_conf = Fraction(str(min_confidence))
    min_support = greatest(
        lit(min_count),
        integer_divide(col("n_a") * min_conf.numerator - 1, min_conf.denominator) + 1,
    )
    is_deferred = col("n_long") < min_support

    long_tokens = elements(sets.frame.where(is_long), "tokens", "token_a").select(
        "set_key", "copies", "token_a"
    )
    long_antecedents = snapshot(
        lookup(long_tokens, antecedents, "token_a", load="n_long")
    )
    long_consequents = long_antecedents.select("set_key", token_b="token_a")
    long_pairs = pair_join(
        long_antecedents.where(~is_deferred), long_consequents, "set_key"
    )
    short_tokens = elements(
        _prune_infrequent_tokens(sets.where(~is_long), frequent), "tokens", "token_a"
    )
    short_pairs = short_tokens.select(
        "token_a", explode("tokens").alias("token_b"), "copies"
    )
    partial_counts = _sum_pair_counts(short_pairs, long_pairs).where(
        "token_a != token_b"
    )
    max_support = col("copies") + when(is_deferred, col("n_long")).otherwise(0)
    candidates = snapshot(
        lookup(partial_counts, antecedents, "token_a", load="n_a").where(
            max_support >= min_support
        )
    )

    deferred_probes = pair_join(
        candidates.select("token_a", "token_b"),
        long_antecedents.where(is_deferred),
        "token_a",
    )
    deferred_pairs = lookup(
        deferred_probes, long_consequents, ["set_key", "token_b"], "semi"
    )
    rules = _sum_pair_counts(candidates.frame, deferred_pairs, "n_a").where(
        col("copies") >= min_support
    )
    confidence = col("copies") / col("n_a")
    lift = confidence * float(sets.metrics["n_records"]) / col("n_b")
    return lookup(
        rules, frequent.select(token_b="token", n_b="support"), "token_b", load="n_b"
    ).select(
        "token_a",
        "token_b",
        col("copies").alias("n_both"),
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def mine_frequent_itemsets(
    collection: DataFrame,
    max_size: int = 4,
    min_count: int = 5,
    min_share: float = 0.01,
) -> DataFrame:
    """Return ``tokens, support`` for itemsets of up to ``max_size`` tokens that meet the minimum support.

    The search is level-wise, as in Apriori: within a record, only itemsets known to be frequent are extended.
    """
    sets = _deduplicate_sets(collection)
    min_support = max(
        min_count, math.ceil(Fraction(str(min_share)) * sets.metrics["n_records"])
    )
    frequent = _filter_by_support(
        elements(sets.frame, "tokens", "token"), "token", min_support
    )
    baskets = snapshot(
        _prune_infrequent_tokens(sets, frequent)
        .groupBy("tokens")
        .agg(F.sum("copies").alias("copies"))
    )

    levels = [frequent.select(array("token").alias("tokens"), "support")]
    candidates = _extended(
        baskets.spread().selectExpr(
            "slice(tokens, 1, 0) AS tokens", "tokens AS later", "copies"
        )
    )
    while len(levels) < max_size and levels[-1].n_rows > len(levels):
        candidates = _extended(candidates)
        levels.append(_filter_by_support(candidates, "tokens", min_support))
        candidates = lookup(candidates, levels[-1], "tokens", "semi", load="support")
    return reduce(Snapshot.union, levels).frame


def _deduplicate_sets(collection: DataFrame) -> Snapshot:
    set_counts = collection.groupBy(as_set("tokens").alias("tokens")).agg(
        count("*").alias("copies")
    )
    return snapshot(
        set_counts.withColumn("set_key", fingerprint("tokens")),
        n_records=zeroifnull(F.sum("copies")),
    )


def _filter_by_support(
    df: DataFrame, key: str, min_support: int, *extra_aggs: Column
) -> Snapshot:
    support_counts = df.groupBy(key).agg(F.sum("copies").alias("support"), *extra_aggs)
    return snapshot(support_counts.where(col("support") >= min_support))


def _prune_infrequent_tokens(sets: Snapshot, frequent: Snapshot) -> DataFrame:
    """Return ``tokens, copies`` with only the ``frequent`` tokens, dropping sets left with fewer than two."""
    set_tokens = elements(sets.frame, "tokens", "token").select(
        "set_key", "copies", "token"
    )
    return (
        lookup(set_tokens, frequent, "token", "semi", load="support")
        .groupBy("set_key", "copies")
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .where(size("tokens") > 1)
        .drop("set_key")
    )


def _sum_pair_counts(
    first: DataFrame, second: DataFrame, *extra_keys: str
) -> DataFrame:
    combined = first.unionByName(second, allowMissingColumns=True)
    return combined.groupBy("token_a", "token_b", *extra_keys).agg(
        F.sum("copies").alias("copies")
    )


def _extended(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset in ``tokens`` by one token, producing a row for each token in ``later``."""
    extended = array_append("tokens", col("token"))
    remaining = after("later", col("index"))
    return elements(itemsets, "later", "token").select(
        extended.alias("tokens"), remaining.alias("later"), "copies"
    )
