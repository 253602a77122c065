"""Ordered per-group scans and running aggregates that tolerate skewed groups.

Spark evaluates each window partition in a single task. Groups that exceed a task's share are therefore
split into consecutive range slices, each seeded with the aggregate of the preceding slices. Other groups
are not split, and all rows are shuffled only once.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    get,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from weftline.functions.arrays import with_pushdown_barrier
from weftline.plans import sizing
from weftline.plans.snapshots import Snapshot, snapshot

SLICE = "_slice"

# Number of sampled rows between consecutive slice boundaries in a group.
_SAMPLES_PER_SLICE = 32


def min_slice_rows(spark: SparkSession) -> float:
    """Return the group size up to which splitting is not worthwhile: a tenth of the per-task row limit."""
    return max(sizing.max_rows_per_task(spark) / 10, 1)


class RangeSlices:
    """Range boundaries that split the large groups of ``rows`` by the columns in ``order``.

    The boundaries come from a sample whose size depends only on the task count. There are about two per
    task, so they can always be broadcast. They are materialized, so retried tasks use the same boundaries.
    """

    def __init__(self, rows: Snapshot, keys: Sequence[str], order: Sequence[str]):
        spark = rows.frame.sparkSession
        # With no keys, use a zero that Spark cannot constant-fold as the join key, to avoid a nested loop join.
        self._group = struct(*keys) if keys else pmod(F.hash(order[0]), lit(1))
        self._place = struct(*order)
        self._most_cuts = 0
        slice_size = max(
            rows.n_rows / (2 * sizing.parallelism(spark)), min_slice_rows(spark)
        )
        if rows.n_rows <= slice_size:
            return
        n_samples = min(_SAMPLES_PER_SLICE, int(slice_size))
        sample_df = rows.frame.sample(n_samples / slice_size, seed=0).select(
            self._group.alias("_group"), self._place.alias("cut")
        )
        ranked_df = sample_df.withColumn(
            "number", row_number().over(Window.partitionBy("_group").orderBy("cut"))
        )
        grouped = ranked_df.where(col("number") % n_samples == 0).groupBy("_group")
        boundaries = snapshot(
            grouped.agg(sort_array(collect_set("cut")).alias("_cuts")),
            most=F.max(size("_cuts")),
        )
        self._cuts = boundaries.frame
        self._most_cuts = boundaries.metrics["most"] or 0

    def __bool__(self) -> bool:
        """Return whether any group is split."""
        return self._most_cuts > 0

    def number(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE``, the 0-based slice index found by binary search. It is null for groups that are not split."""
        if not self:
            return rows.withColumn(SLICE, lit(None).cast("int"))
        sliced_df = rows.join(
            broadcast(self._cuts), self._group == col("_group"), "left"
        )
        sliced_df = sliced_df.withColumn(SLICE, when(col("_cuts").isNotNull(), 0))
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = col(SLICE) + (1 << bit)
            reaches_boundary = get("_cuts", candidate - 1) <= self._place
            sliced_df = sliced_df.withColumn(
                SLICE, when(reaches_boundary, candidate).otherwise(col(SLICE))
            )
        return with_pushdown_barrier(
            sliced_df.drop("_group", "_cuts"), SLICE, col(SLICE)
        )


def running(
    rows: Snapshot,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate per group, including the current row and ties.

    Each aggregate function must be able to merge its own partial results, such as ``sum`` or ``min``.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}

    slices = RangeSlices(rows, keys, order)
    sliced_df = slices.number(rows.frame)
    scan_df = sliced_df.withColumn("_is_row", lit(True))
    if slices:
        agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
        totals_df = (
            sliced_df.where(col(SLICE).isNotNull())
            .groupBy(*keys, SLICE)
            .agg(*agg_exprs)
        )
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Each slice's seed row has null ordering columns, so it sorts before the slice's data rows.
        scan_df = scan_df.unionByName(
            totals_df.withColumns(aggregate_over(preceding_window)),
            allowMissingColumns=True,
        )
    running_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    return (
        scan_df.withColumns(aggregate_over(running_window))
        .where("_is_row")
        .drop(SLICE, "_is_row")
    )
