"""Skew-resistant equi-joins.

A side is broadcast only if its measured size allows. Otherwise both sides are shuffled, and each key
that would cost more than half the average task load is salted across several tasks. The average load is
a fixed fraction of the total, so there are at most twice as many hot keys as tasks, and the hot key table
can always be broadcast. Salts are row hashes, so they are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from weftline.plans import sizing
from weftline.plans.snapshots import Snapshot, as_frame, as_snapshot, snapshot

Keys = str | Sequence[str]

# Key counts are estimated from a sample of this many rows, or this fraction of the rows if that is larger.
_SAMPLE_ROWS = 20_000
_SAMPLE_FRACTION = 0.01
# Minimum target size of a salt bucket, as a fraction of the per-task row limit.
_MIN_SLICE_FRACTION = 0.001
# Multiplier on the per-task row limit for tasks that keep only partial sums in memory.
_ROWS_PER_SUM = 4
_SALT_COLUMNS = ["_left_salt", "_right_salt"]


def lookup(
    rows: DataFrame | Snapshot,
    table: DataFrame | Snapshot,
    on: Keys,
    how: str = "inner",
    load: str | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row, or a small bounded number of rows, per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. If the table's keys are unique, ``load`` may name
    a column of it holding the approximate number of ``rows`` per key, which avoids counting them.
    ``n_tasks`` optionally sets the partition count of a shuffle join whose output fans out downstream.
    """
    keys = _as_list(on)
    table = as_snapshot(table)
    if table.is_small:
        return as_frame(rows).join(broadcast(table.frame), keys, how)
    if load:
        salting = _Salting(table.frame, keys, col(load))
        return salting.join(salting.left(as_frame(rows), n_tasks), table.frame, how)
    rows = as_snapshot(rows)
    if rows.is_small and how == "inner":
        return broadcast(rows.frame).join(table.frame, keys)
    if rows.is_small:
        matched_df = table.frame.join(broadcast(rows.frame.select(*keys)), keys, "semi")
        return rows.frame.join(matched_df, keys, how)
    salting = _Salting(_estimate_key_counts(keys, n=rows), keys, col("n"))
    return salting.join(salting.left(rows.frame, n_tasks), table.frame, how)


def adaptive_lookup(
    rows: DataFrame | Snapshot,
    table: DataFrame | Snapshot,
    on: Keys,
    how: str = "inner",
) -> DataFrame:
    """Run a :func:`lookup` that relies on AQE skew join handling instead of materializing and measuring ``rows``.

    Spark splits skewed partitions only if the next step does not group or join by the same key.
    """
    table = as_snapshot(table)
    return as_frame(rows).join(
        broadcast(table.frame) if table.is_small else table.frame.hint("merge"), on, how
    )


def colocated_lookup(
    rows: DataFrame | Snapshot, table: Snapshot, on: Keys, by: str
) -> DataFrame:
    """Run an inner :func:`lookup` of wide values that will then be summed over small groups keyed by ``by``.

    A shuffle join spreads each group across all tasks, so partial aggregation would barely reduce the
    row count. The result is therefore repartitioned by group first, into partitions of bounded size. The
    join output is sorted by join key, so the repeated values compress very well in that shuffle.
    """
    if table.is_small:
        return lookup(rows, table, on)
    rows = as_snapshot(rows)
    spark = rows.frame.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        rows.n_rows // (_ROWS_PER_SUM * sizing.max_rows_per_task(spark)),
    )
    return lookup(rows, table, on).repartition(n_tasks, by)


def filter_by_keys(
    rows: Snapshot, table: DataFrame | Snapshot, on: Keys, how: str = "semi"
) -> Snapshot:
    """Filter ``rows`` with a ``semi`` or ``anti`` :func:`lookup`, returning a view with the same size bounds."""
    return rows.view(lambda _: lookup(rows, table, on, how).select(rows.frame.columns))


def pair_join(
    left: DataFrame | Snapshot,
    right: DataFrame | Snapshot,
    on: Keys,
    n_tasks: int | None = None,
) -> DataFrame:
    """Run a many-to-many inner join.

    A key's cost is the product of its row counts on both sides, which Spark's skew handling ignores.
    Hot keys are salted on both sides, so each left bucket is joined to each right bucket. Spark sizes tasks by
    their input, so ``n_tasks`` can set the partition count of a shuffle join whose output is much larger.
    """
    keys = _as_list(on)
    right = as_snapshot(right)
    if right.is_small and not isinstance(left, Snapshot):
        repartitioned_df = left.repartition(
            sizing.parallelism(left.sparkSession), *_deterministic_columns(left)
        )
        return repartitioned_df.join(broadcast(right.frame), keys)
    left = as_snapshot(left)
    if left.is_small and (left.n_rows < right.n_rows or not right.is_small):
        return broadcast(left.frame).join(right.spread(), keys)
    if right.is_small:
        return left.spread().join(broadcast(right.frame), keys)
    salting = _Salting(
        _estimate_key_counts(keys, n_left=left, n_right=right),
        keys,
        col("n_left"),
        col("n_right"),
    )
    return salting.join(salting.left(left.frame, n_tasks), right.frame)


def expand_pairs(
    pairs: DataFrame | Snapshot, left: Snapshot, right: Snapshot, max_group_size: int
) -> DataFrame:
    """Expand group pairs into member pairs by joining ``left`` on ``a_key`` and ``right`` on ``b_key``."""
    has_low_fanout = (
        max_group_size**2
        <= sizing.max_rows_per_task(left.frame.sparkSession) * _MIN_SLICE_FRACTION
    )
    join = adaptive_lookup if has_low_fanout else pair_join
    return join(join(pairs, left, "a_key").drop("a_key"), right, "b_key").drop("b_key")


def expand_unordered_pairs(
    pairs: DataFrame, members: Snapshot, max_group_size: int
) -> DataFrame:
    """Apply :func:`expand_pairs` to a single ``key, id`` table, returning pairs with ``id_a < id_b``.

    Each group pair must appear once, in either order. A group may be paired with itself.
    """
    expanded_df = expand_pairs(
        pairs.withColumn("_is_one_group", col("a_key") == col("b_key")),
        members.select(a_key="key", _first="id"),
        members.select(b_key="key", _second="id"),
        max_group_size,
    )
    return expanded_df.where(
        "_first < _second OR (_first > _second AND NOT _is_one_group)"
    ).selectExpr(
        "least(_first, _second) AS id_a",
        "greatest(_first, _second) AS id_b",
        *pairs.drop("a_key", "b_key").columns,
    )


class RepeatedLookup:
    """Inner joins of the same ``rows`` to successive lookup tables, for iterative algorithms.

    When a table is too large to broadcast, the rows are salted, partitioned and sorted once and stay
    cached until the ``with`` block exits, so each iteration shuffles only its lookup table. Partitions
    lost to executor failure are recomputed from the snapshot.
    """

    def __init__(self, rows: Snapshot, on: Keys):
        self._rows = rows
        self._keys = _as_list(on)
        self._salting: _Salting | None = None
        self._cached: DataFrame | None = None

    def __enter__(self) -> RepeatedLookup:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    def join(self, table: Snapshot) -> DataFrame:
        """Inner join the rows to ``table``."""
        if table.is_small:
            return self._rows.frame.join(broadcast(table.frame), self._keys)
        if self._cached is None:
            self._salting = _Salting(
                _estimate_key_counts(self._keys, n=self._rows), self._keys, col("n")
            )
            salted_df = self._salting.left(self._rows.frame)
            keys = self._salting.keys
            partitioned_df = salted_df.repartition(
                sizing.parallelism(salted_df.sparkSession), *keys
            )
            self._cached = partitioned_df.sortWithinPartitions(*keys).persist()
        return self._salting.join(self._cached, table.frame)


class SaltedPartitioning:
    """A reusable partitioning by ``key`` that splits hot keys into salt buckets, identified by ``lane``.

    ``key_counts`` has one row per key, with ``load`` proportional to the key's share of roughly ``n_rows`` rows.
    Steps that group, rank or join by :attr:`keys` plus any other columns need no additional shuffle.
    """

    def __init__(self, key_counts: DataFrame, key: str, load: Column, n_rows: int):
        self._key = key
        self.n_tasks = sizing.tasks_for(key_counts.sparkSession, n_rows)
        self._hot = _Salting(key_counts, [key], load, n_tasks=self.n_tasks).hot
        self.keys = [key] if self._hot is None else [key, "lane"]

    def deal(self, rows: DataFrame, by: str) -> DataFrame:
        """Assign each row to one salt bucket (``lane``) of its key by hashing column ``by``, then repartition."""
        salted_df = (
            self._with_n_lanes(rows)
            .withColumn("lane", pmod(xxhash64(by), "n_lanes"))
            .drop("n_lanes")
        )
        return salted_df.repartition(self.n_tasks, *self.keys)

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to all ``n_lanes`` salt buckets (``lane``) of its key, then repartition."""
        replicated_df = self._with_n_lanes(rows).withColumn(
            "lane", explode(sequence(lit(0), col("n_lanes") - 1))
        )
        return replicated_df.repartition(self.n_tasks, *self.keys)

    def _with_n_lanes(self, rows: DataFrame) -> DataFrame:
        if self._hot is None:
            return rows.withColumn("n_lanes", lit(1))
        joined_df = rows.join(broadcast(self._hot), self._key, "left")
        return joined_df.select(
            *rows.columns, coalesce("_left_slices", lit(1)).alias("n_lanes")
        )


def deal(rows: Snapshot, key: str, n_tasks: int) -> DataFrame:
    """Add a ``task`` column from 0 to ``n_tasks - 1``. Rows with the same key share a task unless the key is hot."""
    if n_tasks == 1:
        return rows.frame.withColumn("task", lit(0))
    salting = _Salting(
        _estimate_key_counts([key], n=rows), [key], col("n"), n_tasks=n_tasks
    )
    task = pmod(xxhash64(*salting.keys), lit(n_tasks))
    return salting.left(rows.frame).select(*rows.frame.columns, task.alias("task"))


class _Salting:
    """A salting plan for the hot keys of a join, built from ``key_counts``, which has one row per key.

    Without ``n_right`` only the left side is split into buckets, as outer, semi and anti joins require.
    ``keys`` holds the join keys, including the salt columns if any key is hot.
    """

    def __init__(
        self,
        key_counts: DataFrame,
        on: list[str],
        n_left: Column,
        n_right: Column | None = None,
        n_tasks: int | None = None,
    ):
        spark = key_counts.sparkSession
        n_right = lit(1) if n_right is None else n_right
        cost = n_left.cast("double") * n_right
        total_cost, max_cost = key_counts.agg(
            zeroifnull(F.sum(cost)), zeroifnull(F.max(cost))
        ).first()
        avg_task_cost = total_cost / (n_tasks or sizing.parallelism(spark))
        target_cost = max(
            avg_task_cost / 2, sizing.max_rows_per_task(spark) * _MIN_SLICE_FRACTION, 1
        )

        self._on = self.keys = on
        self.hot = None
        if max_cost > target_cost:
            n_splits = ceil(cost / target_cost)
            right_slices = greatest(
                lit(1),
                floor(least(sqrt(n_splits * n_right / n_left), n_splits, n_right)),
            )
            slice_counts = ceil(n_splits / right_slices).alias(
                "_left_slices"
            ), right_slices.alias("_right_slices")
            self.hot = snapshot(
                key_counts.where(n_splits > 1).select(*on, *slice_counts)
            ).frame
            self.keys = on + _SALT_COLUMNS

    def left(self, rows: DataFrame, n_tasks: int | None = None) -> DataFrame:
        """Salt the left side for :meth:`join`, repartitioning it into ``n_tasks`` partitions if given."""
        salted_df = self._salted(rows, own="_left", other="_right")
        return salted_df.repartition(n_tasks, *self.keys) if n_tasks else salted_df

    def join(
        self, salted_left: DataFrame, right: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run the salted sort-merge join. The hint stops Spark from broadcasting based on a size estimate alone."""
        salted_right = self._salted(right, own="_right", other="_left")
        return salted_left.join(salted_right.hint("merge"), self.keys, how).drop(
            *_SALT_COLUMNS
        )

    def _salted(self, df: DataFrame, own: str, other: str) -> DataFrame:
        """Assign each row a salt for its own side and replicate it for every salt of the other side."""
        if self.hot is None:
            return df
        own_slices = col(f"{own}_slices")
        own_salt = when(
            own_slices > 1, pmod(xxhash64(*_deterministic_columns(df)), own_slices)
        ).otherwise(0)
        other_salts = sequence(lit(0), coalesce(f"{other}_slices", lit(1)) - 1)
        return df.join(broadcast(self.hot), self._on, "left").select(
            *df.columns,
            own_salt.alias(f"{own}_salt"),
            explode(other_salts).alias(f"{other}_salt"),
        )


def _estimate_key_counts(keys: list[str], **sides: Snapshot) -> DataFrame:
    """Estimate each side's row count per key from a sample. This only guides salting; the join reads every row."""
    combined_df, estimates = None, []
    for name, rows in sides.items():
        fraction = min(1.0, max(_SAMPLE_FRACTION, _SAMPLE_ROWS / max(rows.n_rows, 1)))
        sample_df = rows.frame.select(*keys, lit(name).alias("_side")).sample(
            fraction, seed=0
        )
        combined_df = sample_df if combined_df is None else combined_df.union(sample_df)
        # Most keys sampled only once are rare, so the first occurrence is not scaled up.
        estimates.append(
            expr(
                f"greatest(count_if(_side = '{name}') - 1, 0) / {fraction}D + 1 AS {name}"
            )
        )
    return combined_df.groupBy(*keys).agg(*estimates)


def _deterministic_columns(rows: DataFrame) -> list[str]:
    """Return the columns that are safe to partition by. A recomputed floating-point sum may differ in its last bit."""
    return [
        name
        for name, dtype in rows.dtypes
        if "double" not in dtype and "float" not in dtype
    ]


def _as_list(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
