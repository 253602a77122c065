"""Exact arithmetic for scores that are compared with thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Scores are compared after rounding half-up to this many decimal places.
DECIMAL_PLACES = 6
_SCALE = 10**DECIMAL_PLACES


def round_score(score: Column | str) -> Column:
    """Round ``score`` to the precision used for thresholds and ties."""
    return F.round(score, DECIMAL_PLACES)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, rounded half-up in integer arithmetic so that ties are exact."""
    numerator = numerator.cast("bigint")
    denominator = denominator.cast("bigint")
    return (
        integer_divide(
            numerator * (2 * _SCALE) + denominator, greatest(denominator, lit(1)) * 2
        )
        / _SCALE
    )


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Compute the rounded Jaccard similarity of two sets from their sizes and intersection size."""
    return rounded_ratio(intersection_size, size_a + size_b - intersection_size)


def pruning_bound(threshold: float) -> float:
    """Validate a similarity threshold and return a lower bound on the scores that round up to it."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return max(threshold - 1 / _SCALE, 0.0)


def lift_at_least(
    pair_count: Column, count_a: Column, count_b: Column, total: int, min_lift: int
) -> Column:
    """Check ``pair_count * total >= min_lift * count_a * count_b``, using decimals to avoid overflow."""
    decimal_type = "decimal(19,0)"
    return pair_count.cast(decimal_type) * lit(total).cast(decimal_type) >= (
        count_a * min_lift
    ).cast(decimal_type) * count_b.cast(decimal_type)


def uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
