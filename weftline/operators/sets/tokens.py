"""The stages of a prefix-filter join, exposed as separate tables for inspection and downstream tools.

A collection has ``id`` and ``tokens``. Each row is a record, even if ids repeat, and its set consists of
its distinct non-null tokens. Both collections are ordered by their combined token frequencies, because
the prefix filter can miss pairs unless both use the same global token order.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from weftline.functions.arrays import elements
from weftline.functions.numbers import pruning_bound
from weftline.operators.sets.catalog import LEFT, RIGHT, SetCatalog, union_sides
from weftline.plans.joins import lookup, pair_join
from weftline.plans.snapshots import snapshot


def count_token_frequencies(r: DataFrame, s: DataFrame) -> DataFrame:
    """Count the records containing each token, per side and in total, as ``token, freq_r, freq_s, freq``."""
    return (
        elements(union_sides(r, s), "tokens", "token")
        .groupBy("token")
        .agg(
            count_if(col("side") == LEFT).alias("freq_r"),
            count_if(col("side") == RIGHT).alias("freq_s"),
            count("*").alias("freq"),
        )
    )


def order_tokens(r: DataFrame, s: DataFrame) -> DataFrame:
    """Return ``side, id, tokens`` for every record, with tokens sorted by ascending frequency and then by value."""
    catalog = SetCatalog(union_sides(r, s))
    ordered = lookup(
        catalog.records,
        _sort_set_tokens(catalog).drop("side"),
        "set_key",
        "left",
        load="n_records",
    )
    return ordered.select("side", "id", coalesce("tokens", array()).alias("tokens"))


def build_prefix_index(ordered: DataFrame, threshold: float) -> DataFrame:
    """Explode ordered ``tokens`` into one row per prefix ``token``, with its ``pos`` and the set's ``n_tokens``.

    Two sets whose Jaccard similarity is at least ``threshold`` share a prefix token.
    """
    with_size = ordered.withColumn("n_tokens", F.size("tokens").cast("bigint"))
    prefixes = elements(
        with_size, F.slice("tokens", 1, _prefix_length(threshold)), "token"
    )
    return prefixes.withColumn("pos", col("index") + 1).drop("tokens", "index")


def find_prefix_candidates(r: DataFrame, s: DataFrame, threshold: float) -> DataFrame:
    """Return ``r_id, s_id, sim`` for records whose prefixes share a token, including pairs below ``threshold``."""
    catalog = SetCatalog(union_sides(r, s))
    prefixes = snapshot(
        build_prefix_index(_sort_set_tokens(catalog), threshold).select(
            "side", "set_key", "token"
        )
    )
    candidates = pair_join(
        prefixes.where(col("side") == LEFT).select("token", a_key="set_key"),
        prefixes.where(col("side") == RIGHT).select("token", b_key="set_key"),
        "token",
    )
    return catalog.best_per_id_pair(
        catalog.with_jaccard(candidates.select("a_key", "b_key").distinct())
    )


def estimate_prefix_filter_cost(
    r: DataFrame, s: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate the cost of a basic prefix-filter join at each threshold without running the join.

    Returns ``threshold_pct, n_entries, n_meetings, most_per_token``. ``n_entries`` is the size of the prefix
    index, ``n_meetings`` is the number of left-right entry pairs that share a token, and ``most_per_token``
    is the maximum number of such pairs for a single token.
    """
    lengths = [
        struct(lit(pct).alias("threshold_pct"), _prefix_length(pct / 100).alias("n"))
        for pct in percents
    ]
    per_threshold = _sort_set_tokens(SetCatalog(union_sides(r, s))).select(
        "*", inline(array(*lengths))
    )
    entries = elements(per_threshold, F.slice("tokens", 1, col("n")), "token")
    n_left, n_right = (
        F.sum(when(col("side") == side, col("n_records")).otherwise(0))
        for side in (LEFT, RIGHT)
    )
    return (
        entries.groupBy("threshold_pct", "token")
        .agg(
            F.sum("n_records").alias("n_entries"),
            (n_left * n_right).alias("n_meetings"),
        )
        .groupBy("threshold_pct")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            F.sum("n_meetings").alias("n_meetings"),
            F.max("n_meetings").alias("most_per_token"),
        )
    )


def compute_jaccard_scores(pairs: DataFrame, r: DataFrame, s: DataFrame) -> DataFrame:
    """Return ``r_id, s_id, sim`` for the given id pairs, using the maximum similarity over their non-empty records."""
    catalog = SetCatalog(union_sides(r, s))
    with_left = pair_join(
        pairs.select("r_id", "s_id").distinct(), catalog.left_ids, "r_id"
    )
    scored = catalog.with_jaccard(pair_join(with_left, catalog.right_ids, "s_id"))
    return scored.groupBy("r_id", "s_id").agg(F.max("sim").alias("sim"))


def _sort_set_tokens(catalog: SetCatalog) -> DataFrame:
    frequencies = snapshot(
        catalog.held_tokens().groupBy("token").agg(F.sum("n_records").alias("freq"))
    )
    return (
        lookup(
            catalog.held_tokens(by_set=frequencies.is_small),
            frequencies,
            "token",
            load="freq",
        )
        .groupBy("side", "set_key", "n_records")
        .agg(sort_array(collect_list(struct("freq", "token")))["token"].alias("tokens"))
    )


def _prefix_length(threshold: float) -> Column:
    """Compute ``n - ceil(n * threshold) + 1`` in decimal arithmetic; with doubles, 25 * 0.28 would round up to 8."""
    pruning_bound(threshold)
    size = F.size("tokens")
    return (size - ceil(size * lit(Decimal(str(threshold)))) + 1).cast("int")
