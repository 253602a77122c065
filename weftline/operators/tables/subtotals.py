"""Exact counts and distinct counts for multiple grouping sets in a single scan.

Distinct counts are not additive, so each grouping set needs the values themselves, and a plain cube shuffles
every value once per grouping set. Here values are first counted per *cell*, the finest-grained group. Values that
occur in only one cell, like most IDs and rare terms, are additive, so only their counts are carried forward.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    grouping_id,
    lit,
    posexplode,
    shiftright,
    when,
    zeroifnull,
)

Groupings = Sequence[Sequence[str]]


def cube(dimensions: Sequence[str]) -> Groupings:
    """Return the ``CUBE`` grouping sets: every subset of the dimensions."""
    return [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]


def rollup(dimensions: Sequence[str]) -> Groupings:
    """Return the ``ROLLUP`` grouping sets: every prefix of the dimensions."""
    return [tuple(dimensions[:size]) for size in range(len(dimensions) + 1)]


def subtotals(
    df: DataFrame, dimensions: Sequence[str], groupings: Groupings, **values: Column
) -> DataFrame:
    """Return ``level``, the dimensions, and ``n_<name>, n_distinct_<name>`` for each array in ``values``.

    There is one row per grouping set and observed combination of dimension values, including nulls. Dimensions
    outside the grouping set are null and flagged in the ``level`` bitmask, with the first dimension as the most
    significant bit. This distinguishes subtotals from actual nulls. Null array elements are not counted. The grand
    total, if requested, is returned even for an empty table.
    """
    grouping_sets = {frozenset(grouping) for grouping in groupings}
    if (
        not values
        or not grouping_sets
        or not all(grouping <= set(dimensions) for grouping in grouping_sets)
    ):
        raise ValueError(
            f"something to count and groupings within {list(dimensions)} are needed"
        )
    arrays = F.array(*(array.cast("array<string>") for array in values.values()))
    measures = df.select(*dimensions, posexplode(arrays).alias("_measure", "_values"))
    cells = measures.withColumn("_value", explode_outer("_values")).groupBy(
        *dimensions, "_measure", "_value"
    )
    # A value has at most one row per cell, so no window partition is larger than the result.
    is_shared = F.count("*").over(Window.partitionBy("_measure", "_value")) > 1
    cell_counts = cells.agg(F.count("_value").alias("_n")).withColumn(
        "_shared", when(is_shared, col("_value"))
    )

    common_keys = ["_measure", "_shared"]
    per_value = cell_counts.groupingSets(
        [[*grouping, *common_keys] for grouping in grouping_sets],
        *dimensions,
        *common_keys,
    ).agg(
        shiftright(grouping_id(), len(common_keys)).cast("int").alias("level"),
        F.sum("_n").alias("_n"),
        F.count("_value").alias("_n_cells"),
    )
    if frozenset() in grouping_sets:
        grand_total = df.sparkSession.range(0, 1, 1, 1).select(
            lit((1 << len(dimensions)) - 1).alias("level")
        )
        per_value = per_value.unionByName(grand_total, allowMissingColumns=True)

    counts = {
        "n": col("_n"),
        "n_distinct": when(col("_shared").isNull(), col("_n_cells")).otherwise(1),
    }
    totals = [
        zeroifnull(F.sum(when(col("_measure") == i, count))).alias(f"{prefix}_{name}")
        for i, name in enumerate(values)
        for prefix, count in counts.items()
    ]
    return per_value.groupBy("level", *dimensions).agg(*totals)
