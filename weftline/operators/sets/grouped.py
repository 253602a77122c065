"""Similarity self-join for sets stored as one row per element, such as order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, greatest, least

from weftline.functions.numbers import jaccard, pruning_bound
from weftline.operators.sets.similarity import similar_records
from weftline.plans.joins import lookup, pair_join
from weftline.plans.snapshots import snapshot

# Sets with more tokens than this are never collected into an array.
MAX_ARRAY_TOKENS = 50_000


def find_similar_groups(
    memberships: DataFrame,
    threshold: float,
    min_size: int = 1,
    max_array_tokens: int = MAX_ARRAY_TOKENS,
) -> DataFrame:
    """Return ``id_a, id_b, n_shared, sim`` for groups of ``id, token`` rows with similar token sets.

    Groups with fewer than ``min_size`` tokens are skipped. A group too large for an array can only be
    similar to another large group; those few are compared exactly by joining on token and counting matches.
    """
    bound = pruning_bound(threshold)
    non_null_rows = memberships.select("id", "token").dropna()
    if (
        non_null_rows.groupBy("id").count().agg(F.max("count")).first()[0] or 0
    ) <= max_array_tokens:
        return _compare_as_arrays(non_null_rows, threshold, min_size)

    rows = snapshot(non_null_rows.distinct())
    size = col("size")
    large_group_sizes = snapshot(
        rows.frame.groupBy("id")
        .agg(count("*").alias("size"))
        .where(size >= max(min_size, bound * max_array_tokens))
    )
    regular_rows = lookup(
        rows,
        large_group_sizes.where(size > max_array_tokens),
        "id",
        "anti",
        load="size",
    )
    large_group_rows = snapshot(lookup(rows, large_group_sizes, "id", load="size"))
    sizes = col("a_size"), col("b_size")
    large_pairs = (
        pair_join(
            large_group_rows.select("token", id_a="id", a_size="size"),
            large_group_rows.select("token", id_b="id", b_size="size"),
            "token",
        )
        .where(col("id_a") < col("id_b"))
        .where(
            (greatest(*sizes) > max_array_tokens)
            & (least(*sizes) >= bound * greatest(*sizes))
        )
        .groupBy("id_a", "id_b", *sizes)
        .agg(count("*").alias("n_shared"))
        .select(
            "id_a", "id_b", "n_shared", jaccard(col("n_shared"), *sizes).alias("sim")
        )
    )
    return _compare_as_arrays(regular_rows, threshold, min_size).unionByName(
        large_pairs.where(col("sim") >= threshold)
    )


def _compare_as_arrays(
    memberships: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    sets = (
        memberships.groupBy("id")
        .agg(collect_set("token").alias("tokens"))
        .where(F.size("tokens") >= min_size)
    )
    return similar_records(snapshot(sets).frame, threshold)
