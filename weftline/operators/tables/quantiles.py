"""Approximate quantiles from summaries that can be stored and merged.

A *summary* holds the exact ``n_rows``, ``smallest`` and ``largest`` of a group of integers, plus a KLL ``sketch``
(Karnin, Lang and Liberty, 2016). The sketch retains about ``3 * k`` values regardless of input size. An estimate
is always an input value, and its normalized rank error is below ``2.8 / k`` with 99% confidence. The sketch is
randomized, so two summaries of the same rows may differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    kll_sketch_get_rank_bigint,
    lit,
)

DEFAULT_K = 1000
# The maximum sketch size that Spark allows. Merging at this size adds negligible error.
LARGEST_K = 65_535


def summarise(
    rows: DataFrame, keys: Sequence[str], value: str, k: int = DEFAULT_K
) -> DataFrame:
    """Build one summary per key from the non-null integers in ``value``. Only summaries are shuffled."""
    non_null = rows.where(col(value).isNotNull())
    return _aggregate_summaries(
        non_null,
        keys,
        count("*"),
        F.min(value),
        F.max(value),
        kll_sketch_agg_bigint(value, k),
    )


def merge(summaries: DataFrame, keys: Sequence[str], k: int = LARGEST_K) -> DataFrame:
    """Merge ``summaries`` into one summary per key."""
    aggregates = (
        F.sum("n_rows"),
        F.min("smallest"),
        F.max("largest"),
        kll_merge_agg_bigint("sketch", k),
    )
    return _aggregate_summaries(summaries, keys, *aggregates)


def percentiles(
    summaries: DataFrame, keys: Sequence[str], wanted: Sequence[float]
) -> DataFrame:
    """Return the keys and ``percentile, n_rows, estimate`` per summary and percentile in ``wanted`` (0 to 100).

    Estimates are monotonically non-decreasing, and are exact for percentiles 0 and 100.
    """
    validate_percentiles(wanted)
    estimates = kll_sketch_get_quantile_bigint(
        "sketch", lit([percent / 100 for percent in wanted])
    )
    pairs = arrays_zip(
        lit(list(wanted)).alias("percentile"), estimates.alias("estimate")
    )
    estimate = expr(
        "CASE percentile WHEN 0 THEN smallest WHEN 100 THEN largest ELSE estimate END AS estimate"
    )
    return summaries.select("*", inline(pairs)).select(
        *keys, "percentile", "n_rows", estimate
    )


def validate_percentiles(wanted: Sequence[float]) -> None:
    """Raise ``ValueError`` if ``wanted`` is empty or contains a percentile outside 0 to 100."""
    if not wanted or not all(0 <= percent <= 100 for percent in wanted):
        raise ValueError(f"percentiles from 0 to 100 are needed, not {list(wanted)}")


def approx_cdf(threshold: int) -> Column:
    """Estimate the fraction of a summary's values that are at most ``threshold``."""
    return kll_sketch_get_rank_bigint("sketch", lit(threshold).cast("bigint"))


def _aggregate_summaries(
    rows: DataFrame, keys: Sequence[str], *parts: Column
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(*parts)
        .toDF(*keys, "n_rows", "smallest", "largest", "sketch")
        .where("n_rows > 0")
    )
