"""Base class and helpers for jobs that maintain stored tables incrementally."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.plans.joins import lookup
from weftline.plans.snapshots import Snapshot, as_frame, scratch_scope
from weftline.sources.store import TableStore, Transaction, Version


class MergeOnReadTables:
    """Merge-on-read tables in the store at ``root``.

    Each batch writes only its own changes, which avoids the cost of rewriting existing data.
    :meth:`fold` defines how changes are merged. It is applied on read and whenever the store
    compacts its parts. The ``settings`` that the tables depend on are persisted with them, and
    reopening the store with different settings raises ``ValueError``.
    """

    schemas: ClassVar[Mapping[str, str]]

    def __init__(self, spark: SparkSession, root: str, **settings: Any):
        self.spark = spark
        self.store = TableStore(spark, root, self.schemas)
        self._settings = settings
        stored_settings = self.store.latest().properties.get("settings", settings)
        if stored_settings != settings:
            raise ValueError(
                f"{root} was built with {stored_settings}, not with {settings}"
            )

    @contextmanager
    def transaction(
        self, source: str | None = None, batch_id: int = 0
    ) -> Iterator[Transaction]:
        """Open a store transaction that records the settings and cleans up scratch data on exit."""
        with scratch_scope(self.spark), self.store.transaction(
            source, batch_id
        ) as transaction:
            transaction.properties["settings"] = self._settings
            yield transaction

    def fold(self, name: str, df: DataFrame, version: Version) -> DataFrame:
        """Merge some or all of the stored rows of table ``name``. The default returns them unchanged."""
        return df

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """Return the merged contents of a table at ``version``, which defaults to the latest."""
        version = version or self.store.latest()
        return self.fold(name, version.read(name), version)

    def compact(self) -> None:
        """Rewrite every table in merged form to minimise its size and read time."""
        with self.transaction() as transaction:
            for name in self.schemas:
                transaction.replace(name, self.read(name, transaction))

    def _append(
        self, transaction: Transaction, name: str, df: DataFrame, **metrics: Column
    ) -> Snapshot:
        return transaction.append(
            name,
            df,
            lambda stored_df: self.fold(name, stored_df, transaction),
            **metrics,
        )


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def drop_superseded(
    rows: DataFrame | Snapshot, changes: Snapshot, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key appears in ``changes`` with a later ``version``."""
    if not changes.n_rows:
        return as_frame(rows)
    latest_changes = changes.grouped(list(keys), changed_in=F.max("version"))
    current_df = lookup(rows, latest_changes, keys, "left").where(
        "changed_in IS NULL OR changed_in <= version"
    )
    return current_df.select(as_frame(rows).columns)
