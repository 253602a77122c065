"""Exact percentiles for groups of any size, without a full sort (based on Floyd and Rivest, 1975).

Spark's built-in exact percentile holds all distinct values of a group in one task. Here a sketch first brackets each
percentile with a lower and upper bound. A second scan counts the values below the bracket and keeps only those inside
it (under 1% of a group by default) for an ordered running count. If a bracket misses its percentile, it is widened
and retried, so the sketch's randomness affects only the cost, not the result.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    count,
    expr,
    inline,
    kll_sketch_get_quantile_bigint,
    lit,
    monotonically_increasing_id,
    struct,
)

from weftline.functions.columns import check_disjoint_columns, named
from weftline.operators.tables import quantiles
from weftline.plans.joins import lookup
from weftline.plans.snapshots import Snapshot, snapshot
from weftline.plans.sweeps import running

# A bracket's initial half-width is ``_MARGIN / k`` in normalized rank. It grows by this factor on each retry.
_MARGIN = 4
_SOUGHT = ["group", "percentile"]


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    wanted: Sequence[float],
    k: int = quantiles.DEFAULT_K,
) -> DataFrame:
    """Return the keys and ``percentile, n_rows, value`` per key and percentile in ``wanted`` (0 to 100).

    Uses the nearest-rank method: the smallest integer in ``value`` with at least that percentage of the key's rows
    at or below it. Null values are ignored, and null keys are grouped like any other key.
    """
    quantiles.validate_percentiles(wanted)
    check_disjoint_columns(keys, ["percentile", "n_rows", "value"])
    group_key = struct(
        lit(0).alias("all"),
        *(named(key).alias(f"key{i}") for i, key in enumerate(keys)),
    )
    non_null = rows.select(
        group_key.alias("group"), named(value).cast("bigint").alias("value")
    ).dropna()
    # The materialized row ID lets a join spread a skewed group across tasks even if all its values are equal.
    values = snapshot(non_null.withColumn("number", monotonically_increasing_id()))
    pending = snapshot(quantiles.summarise(values.frame, ["group"], "value", k))
    percents = sorted(set(wanted))
    margin = _MARGIN / k
    results = []
    while True:
        selected = snapshot(_select_within_brackets(values, pending, percents, margin))
        if selected.n_rows == pending.n_rows * len(percents):
            break
        resolved_groups = selected.grouped("group", n_found=count("*")).where(
            f"n_found = {len(percents)}"
        )
        results.append(lookup(selected, resolved_groups, "group", "semi"))
        pending = snapshot(lookup(pending, resolved_groups, "group", "anti"))
        margin = margin * _MARGIN
    key_columns = (col(f"group.key{i}").alias(key) for i, key in enumerate(keys))
    return reduce(DataFrame.unionByName, results, selected.frame).select(
        *key_columns, "percentile", "n_rows", "value"
    )


def _select_within_brackets(
    values: Snapshot, summaries: Snapshot, percents: list[float], margin: float
) -> DataFrame:
    """Return ``group, percentile, n_rows, value`` for the percentiles within ``margin`` of their estimated rank."""

    def estimate_bounds(offset: float, fallback_col: str) -> Column:
        fractions = [percent / 100 + offset for percent in percents]
        estimates = kll_sketch_get_quantile_bigint(
            "sketch", lit([min(max(fraction, 0.0), 1.0) for fraction in fractions])
        )
        return array(
            *(
                estimates[i] if 0 < fraction < 1 else col(fallback_col)
                for i, fraction in enumerate(fractions)
            )
        )

    low = estimate_bounds(-margin, "smallest").alias("low")
    high = estimate_bounds(margin, "largest").alias("high")
    ranks = array(
        *(
            ceil(col("n_rows") * lit(Decimal(str(percent)) / 100))
            for percent in percents
        )
    )
    brackets = arrays_zip(
        lit(percents).alias("percentile"),
        ranks.cast("array<bigint>").alias("rank"),
        low,
        high,
    )
    group_brackets = snapshot(
        summaries.frame.select("group", "n_rows", brackets.alias("brackets"))
    )
    joined = lookup(values, group_brackets, "group", load="n_rows").select(
        "group", "n_rows", "value", inline("brackets")
    )
    # Collapse all values below the bracket into a single null, which sorts first in the running count.
    candidates = joined.where("value <= high").withColumn(
        "value", expr("if(value >= low, value, NULL)")
    )
    counts = snapshot(candidates.groupBy(*_SOUGHT, "n_rows", "rank", "value").count())
    at_or_above_rank = running(counts, _SOUGHT, ["value"], {"count": F.sum}).where(
        "count >= rank"
    )
    min_values = at_or_above_rank.groupBy(*_SOUGHT, "n_rows").agg(
        F.min(struct("value")).alias("first")
    )
    return min_values.select(*_SOUGHT, "n_rows", "first.value").dropna()
