"""Column expressions for arrays, including arrays used as sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    explode_outer,
    get,
    inline,
    lit,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)


def as_set(tokens: Column | str) -> Column:
    """Return the distinct non-null elements in ascending order, treating a null array as empty."""
    return sort_array(array_except(coalesce(tokens, array()), array(lit(None))))


def join_as_string(array_col: Column | str, separator: str = ",") -> Column:
    """Cast the elements to strings and join them with ``separator``."""
    column = col(array_col) if isinstance(array_col, str) else array_col
    return array_join(column.cast("array<string>"), separator)


def after(array_col: Column | str, index: Column) -> Column:
    """Return the elements after the zero-based ``index``."""
    return F.slice(array_col, index + 2, size(array_col))


def fingerprint(*columns: Column | str) -> Column:
    """Hash the values with SHA-256 truncated to 128 bits, giving a content-based id without a shuffle."""
    return unhex(substring(sha2(to_json(struct(*columns)), 256), 1, 32))


def group_fingerprint(*columns: str) -> Column:
    """Aggregate a group of distinct rows into an order-independent 128-bit hash."""
    return struct(
        *(
            bit_xor(xxhash64(lit(half), *columns)).alias(half)
            for half in ("high", "low")
        )
    )


def elements(df: DataFrame, array_col: Column | str, element_col: str) -> DataFrame:
    """Explode ``array_col`` to one row per non-null element, adding ``element_col`` and a zero-based ``index``.

    An inner ``explode`` makes Spark infer a filter on the array, which evaluates the array expression
    twice. An outer explode followed by a filter on the element returns the same rows without that cost.
    """
    return df.select(
        "*", posexplode_outer(array_col).alias("index", element_col)
    ).where(col(element_col).isNotNull())


def explode_with_counts(
    df: DataFrame, array_col: str, element_col: str, count_col: str
) -> DataFrame:
    """Replace a null-free array with one row per distinct element and its occurrence count in ``count_col``.

    Each array is sorted and run-length encoded, so no row key or shuffle is needed.
    """
    run_ends = transform(
        array_col,
        lambda value, index: when(
            ~value.eqNullSafe(get(array_col, index + 1)), index + 1
        ),
    )
    runs_df = with_pushdown_barrier(
        with_pushdown_barrier(df, array_col, sort_array(array_col)),
        "_ends",
        array_compact(run_ends),
    )

    def encode_run(end: Column, run_index: Column) -> Column:
        length = end - zeroifnull(get("_ends", run_index - 1))
        return struct(
            get(array_col, end - 1).alias(element_col),
            length.cast("bigint").alias(count_col),
        )

    return runs_df.select("*", inline(transform("_ends", encode_run))).drop(
        array_col, "_ends"
    )


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Set an expensive column and block predicate pushdown so downstream filters do not re-evaluate it."""
    return df.withColumn(col_name, explode_outer(array(expr)))
