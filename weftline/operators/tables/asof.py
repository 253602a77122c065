"""As-of (point-in-time) joins and aggregates.

Both tables are unioned into one timeline per key, and each left row takes a running aggregate of the
preceding right rows. Row pairs are never generated, so the cost is that of a sort, even for a key with many
rows on both sides. Times are timestamps, dates or integers. A row with a null key or time matches nothing.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bitwise_not,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from weftline.functions.columns import (
    all_not_null,
    check_disjoint_columns,
    named,
    stable_hash,
)
from weftline.functions.times import to_numeric_time, to_time_units
from weftline.plans.snapshots import Snapshot, as_frame, as_snapshot
from weftline.plans.sweeps import running

BACKWARD = "backward"
FORWARD = "forward"
NEAREST = "nearest"


class Aggregate(NamedTuple):
    """An aggregate function ``combine``, such as ``sum``, ``min`` or ``max``, and its input expression ``value``."""

    combine: Callable[[str], Column]
    value: Column


def asof_join(
    left: DataFrame | Snapshot,
    right: DataFrame | Snapshot,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    direction: str = BACKWARD,
    inclusive: bool = True,
    tolerance: timedelta | int | None = None,
) -> DataFrame:
    """Add to each left row the non-key columns of the nearest right row with the same key, or nulls if unmatched.

    ``BACKWARD`` matches the latest preceding row and ``FORWARD`` the earliest following row. Equal times
    match only if ``inclusive``, and rows further away than ``tolerance`` never match. Ties on time resolve
    to the smallest row, compared column by column with nulls first.

    ``NEAREST`` searches both directions, at the cost of a second sweep. Ties on distance resolve to the earlier row.
    """
    right_cols = [name for name in as_frame(right).columns if name not in on]
    check_disjoint_columns(as_frame(left).columns, right_cols)
    joined, right, gaps = left, as_snapshot(right), {}
    for sweep_dir in (BACKWARD, FORWARD) if direction == NEAREST else (direction,):
        sort_key, match_col = (
            bitwise_not(_sweep_position(right.frame, right_time, sweep_dir)),
            f"_{sweep_dir}",
        )
        candidate = struct(sort_key.alias("_lead"), *map(named, right_cols))
        joined = asof_aggregate(
            joined,
            right,
            on,
            left_time,
            right_time,
            F.min,
            candidate,
            match_col,
            sweep_dir,
            inclusive,
        )
        gaps[match_col] = _sweep_position(joined, left_time, sweep_dir).cast(
            "decimal(20)"
        ) - bitwise_not(col(match_col)["_lead"])
    min_gap = array_min(array(*gaps.values()))
    match = coalesce(
        *(when(gap == min_gap, col(match_col)) for match_col, gap in gaps.items())
    )
    if tolerance is not None:
        match = when(min_gap <= to_time_units(tolerance), match)
    return joined.select(
        *map(named, as_frame(left).columns),
        *(match[name].alias(name) for name in right_cols),
    )


def asof_aggregate(
    left: DataFrame | Snapshot,
    right: DataFrame | Snapshot,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    combine: Callable[[str], Column],
    value: Column,
    output_col: str,
    direction: str = BACKWARD,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``output_col`` to each left row as ``combine(value)`` over all preceding right rows with the same key.

    ``combine`` is ``sum``, ``min``, ``max`` or another aggregate that can merge its own partial results.
    The result is null if no rows match. ``direction`` and ``inclusive`` are as in :func:`asof_join`.
    """
    aggregates = {output_col: Aggregate(combine, value)}
    return asof_aggregates(
        left, right, on, left_time, right_time, aggregates, direction, inclusive
    )


def asof_aggregates(
    left: DataFrame | Snapshot,
    right: DataFrame | Snapshot,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    aggregates: Mapping[str, Aggregate],
    direction: str = BACKWARD,
    inclusive: bool = True,
) -> DataFrame:
    """Compute several named as-of aggregates in a single sweep. See :func:`asof_aggregate`."""
    if direction not in (BACKWARD, FORWARD):
        raise ValueError(f"the direction is {BACKWARD} or {FORWARD}, not {direction}")
    keys = {f"_key{i}": named(key) for i, key in enumerate(on)}
    aggs_by_alias = {
        f"_value{i}": aggregate for i, aggregate in enumerate(aggregates.values())
    }
    values = {alias: aggregate.value for alias, aggregate in aggs_by_alias.items()}
    agg_funcs = {alias: aggregate.combine for alias, aggregate in aggs_by_alias.items()}

    def to_timeline(df: DataFrame, time_col: str, **columns: Column) -> DataFrame:
        columns = keys | {"_at": _sweep_position(df, time_col, direction)} | columns
        return df.select(*(column.alias(alias) for alias, column in columns.items()))

    def prepare_left(df: DataFrame) -> DataFrame:
        return to_timeline(
            df,
            left_time,
            _is_after=lit(inclusive),
            _tie=stable_hash(df),
            _row=struct("*"),
        )

    def prepare_right(df: DataFrame) -> DataFrame:
        valid_df = df.where(all_not_null(*on, right_time))
        return to_timeline(
            valid_df,
            right_time,
            _is_after=lit(not inclusive),
            _tie=stable_hash(df),
            **values,
        )

    left_events = as_snapshot(left).view(prepare_left)
    right_events = as_snapshot(right).view(prepare_right)
    merged = left_events.frame.unionByName(right_events.frame, allowMissingColumns=True)
    timeline = Snapshot(
        merged,
        left_events.n_rows + right_events.n_rows,
        left_events.n_bytes + right_events.n_bytes,
    )
    # The hash tiebreaker does not affect the result. It lets rows with the same time be split across slices.
    aggregated = running(timeline, list(keys), ["_at", "_is_after", "_tie"], agg_funcs)
    result_cols = (
        col(alias).alias(name) for alias, name in zip(aggs_by_alias, aggregates)
    )
    return aggregated.where(col("_is_after") == inclusive).select(
        "_row.*", *result_cols
    )


def _sweep_position(df: DataFrame, time_col: str, direction: str) -> Column:
    """Return a numeric sort key that increases in sweep order for the given ``direction``."""
    return (
        to_numeric_time(df, time_col)
        if direction == BACKWARD
        else bitwise_not(to_numeric_time(df, time_col))
    )
