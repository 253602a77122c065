"""Intermediate results materialized in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, lets several consumers reuse it, protects it from executor
loss and gives its actual size, which the joins use to decide whether to broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from weftline import session
from weftline.plans import sizing
from weftline.sources import files

_scratch_by_application: dict[str, files.OwnedFolder] = {}
_scope: ContextVar[files.OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession, prefix: str) -> files.OwnedFolder:
    """Return a new folder in shared storage, deleted when the :func:`scratch_scope` or the application exits."""
    if scope := _scope.get():
        return files.OwnedFolder(spark, scope.path, prefix)
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_by_application:
        root = files.OwnedFolder(spark, _scratch_root(spark), "weftline")
        root.remove_at_exit()
        _scratch_by_application[app_id] = root
    return files.OwnedFolder(spark, _scratch_by_application[app_id].path, prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit. Write any results you need elsewhere first."""
    folder = scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@dataclass(frozen=True, eq=False)
class Snapshot:
    """A materialized DataFrame with its measured size. For a view of a snapshot, the sizes are upper bounds."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    n_files: int = 1
    metrics: Mapping[str, Any] = field(default_factory=dict)
    folder: files.OwnedFolder | None = None

    @property
    def is_small(self) -> bool:
        """Whether the snapshot can be broadcast. Also checks the row count, since Parquet can compress very well."""
        spark = self.frame.sparkSession
        return self.n_bytes <= sizing.broadcast_threshold_bytes(
            spark
        ) and self.n_rows <= sizing.max_rows_per_task(spark)

    def spread(self) -> DataFrame:
        """Return the DataFrame for a fan-out step, repartitioned if it has too few files for good parallelism."""
        n_tasks = sizing.parallelism(self.frame.sparkSession)
        return (
            self.frame
            if 2 * self.n_files > n_tasks
            else self.frame.repartition(n_tasks)
        )

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> Snapshot:
        """Apply ``transform``, keeping the size bounds. It must not add rows or significantly widen them."""
        return replace(self, frame=transform(self.frame), folder=None)

    def summary(self, aggregate: Callable[[DataFrame], DataFrame]) -> Snapshot:
        """Apply ``aggregate``, materializing and measuring the result unless the input is already small."""
        return (
            replace(self.view(aggregate), n_files=1)
            if self.is_small
            else snapshot(aggregate(self.frame))
        )

    def distinct(self, *columns: str) -> Snapshot:
        """Return a :meth:`summary` with the distinct values of ``columns``."""
        return self.summary(lambda frame: frame.select(*columns).distinct())

    def grouped(self, keys: str | list[str], **aggregates: Column) -> Snapshot:
        """Return a :meth:`summary` with the named ``aggregates`` grouped by ``keys``."""
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.summary(lambda frame: frame.groupBy(keys).agg(*agg_exprs))

    def select(self, *columns: Column | str, **aliases: str) -> Snapshot:
        """Return a view with the selected columns. Rename columns with ``new_name="old_name"``."""
        aliased_cols = [expr(f"`{old}` AS `{new}`") for new, old in aliases.items()]
        return self.view(lambda frame: frame.select(*columns, *aliased_cols))

    def where(self, condition: Column | str, n_rows: int | None = None) -> Snapshot:
        """Return a filtered view. A known result count ``n_rows`` tightens the size bounds, assuming uniform row width."""
        filtered = self.view(lambda frame: frame.where(condition))
        if n_rows is None:
            return filtered
        return replace(
            filtered,
            n_rows=n_rows,
            n_bytes=self.n_bytes * n_rows // max(self.n_rows, 1),
        )

    def union(self, other: Snapshot) -> Snapshot:
        """Return a view that unions both snapshots by column name."""
        n_files = max(self, other, key=lambda side: side.n_rows).n_files
        union_df = self.frame.unionByName(other.frame)
        return Snapshot(
            union_df, self.n_rows + other.n_rows, self.n_bytes + other.n_bytes, n_files
        )

    def in_session(self, spark: SparkSession) -> Snapshot:
        """Read the same files in another session, using that session's settings."""
        return replace(
            self, frame=spark.read.schema(self.frame.schema).parquet(self.folder.path)
        )

    def release(self) -> None:
        """Delete the files early; call only once nothing reads them. A no-op for views, which own no files."""
        if self.folder:
            self.folder.remove()


def write_snapshot(
    frame: DataFrame, folder: files.OwnedFolder, **metrics: Column
) -> Snapshot:
    """Write ``frame`` to ``folder``, computing the aggregates in ``metrics`` in the same pass."""
    spark = frame.sparkSession
    observation = Observation()
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    session.apply_default_settings(spark, session.FINE_PARTITIONS)
    with session.discarding_shuffles(spark):
        frame.observe(
            observation, expr("count(1) AS n_rows"), *agg_exprs
        ).write.parquet(folder.path)
    observed = observation.get
    stored_df = spark.read.schema(frame.schema).parquet(folder.path)
    return Snapshot(
        stored_df,
        observed.pop("n_rows"),
        *files.get_size_and_file_count(spark, folder.path),
        observed,
        folder,
    )


def snapshot(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Eagerly materialize ``frame`` in scratch storage."""
    return write_snapshot(
        frame, scratch_folder(frame.sparkSession, "snapshot"), **metrics
    )


def as_snapshot(rows: DataFrame | Snapshot) -> Snapshot:
    """Materialize ``rows`` unless it is already a snapshot."""
    return rows if isinstance(rows, Snapshot) else snapshot(rows)


def as_frame(rows: DataFrame | Snapshot) -> DataFrame:
    """Return ``rows`` as a DataFrame, unwrapping it if it is a snapshot."""
    return rows.frame if isinstance(rows, Snapshot) else rows


def advance_snapshot(
    previous: Snapshot, frame: DataFrame, **metrics: Column
) -> Snapshot:
    """Materialize the next iteration's state, then release the previous snapshot."""
    next_snapshot = snapshot(frame, **metrics)
    previous.release()
    return next_snapshot
