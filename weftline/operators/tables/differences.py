"""Multiset operations on tables: intersection, diff and patch.

Rows are compared on all columns, matched by name, with null-safe equality. Duplicate rows are allowed. They are
counted before the shuffle and represented as a single row with ``n_copies``, however many there are.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    least,
    lit,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)

from weftline.functions.columns import check_disjoint_columns, named
from weftline.plans.ranking import explode_positions

ADDED = "added"
REMOVED = "removed"

_OWN_COLUMNS = ["n_old", "n_new", "change", "n_copies"]
_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def compare_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row of either table with its occurrence counts, ``n_old`` and ``n_new``."""
    check_disjoint_columns(old.columns, _OWN_COLUMNS)
    combined = old.withColumn("_is_new", lit(False)).unionByName(
        new.withColumn("_is_new", lit(True))
    )
    counts = count_if(~col("_is_new")).alias("n_old"), count_if("_is_new").alias(
        "n_new"
    )
    return combined.groupBy(*map(named, old.columns)).agg(*counts)


def find_common_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row of ``INTERSECT ALL`` with its count in ``n_copies``."""
    counts = compare_row_counts(old, new).withColumn(
        "n_copies", least("n_old", "n_new")
    )
    return counts.where("n_copies > 0").drop("n_old", "n_new")


def change_set(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with ``change`` and ``n_copies``: a two-way ``EXCEPT ALL`` in one shuffle."""
    delta = col("n_new") - col("n_old")
    change_columns = {
        "change": when(delta > 0, ADDED).otherwise(REMOVED),
        "n_copies": F.abs(delta),
    }
    return (
        compare_row_counts(old, new)
        .where(delta != 0)
        .withColumns(change_columns)
        .drop("n_old", "n_new")
    )


def patch(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a :func:`change_set`. The job fails if it removes more copies of a row than exist."""
    columns = [named(name) for name in old.columns]
    totals = (
        _union_with_changes(old, changes).groupBy(*columns).agg(F.sum("_n").alias("_n"))
    )
    error_message = concat(
        lit("the changes remove a row that is not there: "), to_json("row")
    )
    n_copies = when(col("_n") < 0, raise_error(error_message)).otherwise(col("_n"))
    return explode_positions(
        totals.select(struct(*columns).alias("row"), "_n"), n_copies
    ).select("row.*")


def verify_changes(old: DataFrame, changes: DataFrame, new: DataFrame) -> bool:
    """Return whether applying ``changes`` to ``old`` yields ``new``, without shuffling either table.

    Two 64-bit hashes of every row are summed at full precision, with negative weights for removed rows and the rows
    of ``new``. The checksums are zero if the tables match, and otherwise only in the event of a hash collision.
    """
    weighted = _union_with_changes(old, changes).unionByName(
        new.withColumn("_n", lit(-1))
    )
    # Spark's hash functions skip nulls, even inside arrays. Serializing to JSON keeps null positions distinguishable.
    row_json = to_json(struct(*map(named, old.columns)), _EXACT_TIMES)
    serialized = weighted.select(
        col("_n").cast("decimal(18)"), row_json.alias("content")
    )
    checksums = (
        F.sum(col("_n") * xxhash64(lit(salt), "content").cast("decimal(19)"))
        for salt in range(2)
    )
    return not any(serialized.agg(F.sum("_n"), *checksums).first())


def _union_with_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Union ``old`` and ``changes``, with each row's signed count in ``_n``."""
    signed_count = when(col("change") == ADDED, col("n_copies")).otherwise(
        -col("n_copies")
    )
    return old.withColumn("_n", lit(1)).unionByName(
        changes.withColumn("_n", signed_count).drop("change", "n_copies")
    )
