"""Ranking within groups, without shuffling an entire large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from weftline.plans import sizing
from weftline.plans.snapshots import Snapshot, as_frame, snapshot

Order = Sequence[Column | str]

# Inputs up to this fraction of the per-task row limit are too small for any group to need splitting.
_SMALL_INPUT_FRACTION = 0.1
# Long integer sequences are generated in chunks of this length.
_RUN_LENGTH = 4096


def top_k(rows: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark pushes a window group limit of this form (up to 1,000) below the shuffle, so a large group
    shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).where(col("rank") <= k)


def with_prefix_sum(
    rows: DataFrame | Snapshot,
    keys: Sequence[str],
    order: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` within each group.

    Unless the input is known to be small, it is range-partitioned by (group, order) and summed within
    each partition. Only a partition's first group can start in an earlier partition, so the offsets
    table has at most one row per partition and is safe to broadcast.
    """

    def prefix_sum(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    df = as_frame(rows)
    if (
        isinstance(rows, Snapshot)
        and rows.n_rows
        <= sizing.max_rows_per_task(df.sparkSession) * _SMALL_INPUT_FRACTION
    ):
        return df.withColumn(output_col, prefix_sum(*keys))

    partitioned_df = df.repartitionByRange(
        sizing.parallelism(df.sparkSession), *keys, *order
    )
    materialized_df = snapshot(
        partitioned_df.withColumn("_range", spark_partition_id())
    ).frame
    offset_window = Window.partitionBy(*keys).orderBy("_range")
    offsets_df = (
        materialized_df.groupBy("_range", *keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            "_range",
            *keys,
            (F.sum("_total").over(offset_window) - col("_total")).alias("_carried")
        )
        .where(col("_carried") != 0)
    )
    return (
        materialized_df.withColumn("_local", prefix_sum("_range", *keys))
        .join(broadcast(offsets_df), ["_range", *keys], "left")
        .select(*df.columns, (col("_local") + zeroifnull("_carried")).alias(output_col))
    )


def with_position(
    rows: DataFrame | Snapshot, keys: Sequence[str], order: Order
) -> DataFrame:
    """Add ``place``, each row's 0-based position within its group. Scales to groups of any size."""
    return with_prefix_sum(rows, keys, order, lit(1), "place")


def explode_positions(rows: DataFrame, count: Column) -> DataFrame:
    """Explode each row over ``place`` 0 to ``count - 1``, for joining to the output of :func:`with_position`."""
    nonempty_df = rows.withColumn("_last", count.cast("bigint") - 1).where(
        col("_last") >= 0
    )
    chunks_df = nonempty_df.withColumn(
        "_first", explode(sequence(lit(0), "_last", lit(_RUN_LENGTH)))
    )
    positions = sequence("_first", least("_last", col("_first") + (_RUN_LENGTH - 1)))
    return chunks_df.repartition(sizing.parallelism(rows.sparkSession)).select(
        *rows.columns, explode(positions).alias("place")
    )
