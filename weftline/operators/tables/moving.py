"""Aggregates over a sliding time window.

Spark's ``RANGE BETWEEN`` frame sends all rows of a key to one task and recomputes the aggregate for each row.
Here time is split into blocks of the window length, so every window is a suffix of one block plus a prefix of
the next (van Herk, 1992). One sweep in each direction computes the two partial aggregates. The cost is independent
of the number of rows per window, and since no subtraction is needed, the method supports min and max as well as sum.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, pmod, try_add

from weftline.functions.columns import check_disjoint_columns, named
from weftline.functions.numbers import integer_divide
from weftline.functions.times import to_numeric_time, to_time_units
from weftline.operators.tables.asof import FORWARD, Aggregate, asof_aggregates
from weftline.plans.snapshots import Snapshot, as_frame, as_snapshot

# Functions that merge a window's two partial aggregates, either of which may be null.
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: coalesce(a + b, a, b),
    F.min: least,
    F.max: greatest,
}


def moving_aggregates(
    left: DataFrame | Snapshot,
    right: DataFrame | Snapshot,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    length: timedelta | int,
    aggregates: Mapping[str, Aggregate],
    inclusive: bool = True,
) -> DataFrame:
    """Add sum, min or max columns to each left row, over same-key right rows in a trailing window of ``length``.

    A right row exactly ``length`` earlier is included, and one at the same time is included if ``inclusive``. An
    aggregate is null if the window contains no values, which is always the case for a null key or time.
    """
    width = to_time_units(length)
    if width < 1:
        raise ValueError(f"a frame needs a positive length, not {length}")
    if unsupported := [
        name
        for name, aggregate in aggregates.items()
        if aggregate.combine not in _MERGE_FUNCTIONS
    ]:
        raise ValueError(
            f"{', '.join(unsupported)} must be combined by sum, min or max"
        )
    columns = as_frame(left).columns
    check_disjoint_columns(columns, [*aggregates, "_block", "_offset"])

    def assign_blocks(df: DataFrame, time_col: str) -> DataFrame:
        time = to_numeric_time(df, time_col)
        block = integer_divide(time, width) - (time % width < 0).cast("int")
        return df.withColumns({"_block": block, "_offset": pmod(time, lit(width))})

    def alias_aggregates(prefix: str) -> dict[str, Aggregate]:
        return {
            f"{prefix}{i}": aggregate for i, aggregate in enumerate(aggregates.values())
        }

    left_blocks = as_snapshot(left).view(lambda df: assign_blocks(df, left_time))
    current_block = as_snapshot(right).view(lambda df: assign_blocks(df, right_time))
    previous_block = current_block.view(
        lambda df: df.withColumn("_block", try_add("_block", lit(1)))
    )
    keys = [*on, "_block"]
    current_aggs = alias_aggregates("_late")
    previous_aggs = alias_aggregates("_early")
    with_current = asof_aggregates(
        left_blocks,
        current_block,
        keys,
        "_offset",
        "_offset",
        current_aggs,
        inclusive=inclusive,
    )
    partials = asof_aggregates(
        with_current, previous_block, keys, "_offset", "_offset", previous_aggs, FORWARD
    )
    merged_columns = (
        _MERGE_FUNCTIONS[aggregate.combine](col(a), col(b)).alias(name)
        for (name, aggregate), a, b in zip(
            aggregates.items(), previous_aggs, current_aggs
        )
    )
    return partials.select(*map(named, columns), *merged_columns)
