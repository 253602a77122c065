"""A versioned store of Parquet tables that are updated together in one atomic commit per batch.

Data files are immutable. A batch writes new parts and then publishes a small numbered manifest
that lists the parts of every table and the batches applied so far. Readers use the latest
manifest, so they never see a partial batch, and replayed batches can be detected. The store assumes
a single writer; if two writers race, the later commit fails.
"""

from __future__ import annotations

import json
import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from weftline.plans.snapshots import Snapshot, write_snapshot
from weftline.sources import files

# A table's newest parts are compacted when an append would exceed this many parts.
MAX_PARTS = 12


class Version:
    """The tables of a store as of one commit."""

    def __init__(self, store: TableStore, manifest: dict[str, Any]):
        self._store = store
        self._manifest = manifest

    @property
    def number(self) -> int:
        """The version number: the count of commits up to and including this one."""
        return self._manifest["number"]

    @property
    def properties(self) -> dict[str, Any]:
        """Small JSON values that are committed together with the tables."""
        return self._manifest["properties"]

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether this version includes ``batch_id`` or a later batch from ``source``."""
        return self._manifest["applied"].get(source, -1) >= batch_id

    def table(self, name: str) -> Snapshot:
        """Return a snapshot of all stored rows of a table, with size statistics."""
        return self._read_parts(name, self._manifest["parts"].get(name, []))

    def read(self, name: str) -> DataFrame:
        """Return all stored rows of a table as a DataFrame."""
        return self.table(name).frame

    def part_names(self) -> set[str]:
        """Return the names of the folders under ``data`` that this version references."""
        return {
            part["name"] for parts in self._manifest["parts"].values() for part in parts
        }

    def _read_parts(self, name: str, parts: list[dict[str, Any]]) -> Snapshot:
        spark = self._store.spark
        if not parts:
            if name not in self._store.schemas:
                raise FileNotFoundError(f"{self._store.root} holds no table {name}")
            schema = StructType.fromDDL(self._store.schemas[name])
            columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return Snapshot(spark.range(1).select(*columns).limit(0), 0, 0)
        reader = spark.read.schema(StructType.fromJson(self._manifest["schemas"][name]))
        df = reader.parquet(
            *(f"{self._store.root}/data/{part['name']}" for part in parts)
        )
        return Snapshot(
            df,
            *(sum(part[stat] for part in parts) for stat in ("rows", "bytes", "files")),
        )


class Transaction(Version):
    """The next, uncommitted version of a store. Reads see the transaction's own writes."""

    def __init__(self, store: TableStore, manifest: dict[str, Any]):
        super().__init__(store, manifest)
        self.written: list[files.OwnedFolder] = []

    def append(
        self,
        name: str,
        rows: DataFrame,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        **metrics: Column,
    ) -> Snapshot:
        """Append ``rows`` to a table and return a snapshot of the written rows.

        If the table has reached ``MAX_PARTS``, its newest parts are compacted first. ``fold`` may reduce the
        compacted rows, for example by summing counts; it must preserve the table's logical contents.
        """
        parts = self._manifest["parts"].setdefault(name, [])
        if len(parts) >= MAX_PARTS:
            start = _compaction_start_index([part["rows"] for part in parts])
            merged = self._read_parts(name, parts[start:]).frame
            parts[start:] = [
                _part_metadata(self._write(name, fold(merged) if fold else merged))
            ]
        new_part = self._write(name, rows, **metrics)
        if new_part.n_rows or not parts:
            parts.append(_part_metadata(new_part))
        return new_part.select("*")

    def replace(self, name: str, rows: DataFrame, **metrics: Column) -> Snapshot:
        """Overwrite a table with ``rows`` and return a snapshot of the written rows."""
        new_part = self._write(name, rows, **metrics)
        self._manifest["parts"][name] = [_part_metadata(new_part)]
        return new_part.select("*")

    def _write(self, name: str, rows: DataFrame, **metrics: Column) -> Snapshot:
        if name in self._store.schemas:
            schema = StructType.fromDDL(self._store.schemas[name])
            rows = rows.select(
                *(col(field.name).cast(field.dataType) for field in schema)
            )
        folder = files.OwnedFolder(self._store.spark, f"{self._store.root}/data", name)
        self.written.append(folder)
        self._manifest["schemas"][name] = rows.schema.jsonValue()
        return write_snapshot(rows, folder, **metrics)


class TableStore:
    """The versioned tables under ``root``. Tables declared in ``schemas`` read as empty until they are written.

    A long-running writer deletes its own parts once they have been superseded for the ``reader_grace``
    retention period. Parts left by earlier runs are never deleted; :meth:`superseded` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str] | None = None,
        reader_grace: timedelta = timedelta(hours=24),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas or {}
        self.reader_grace = reader_grace
        self._own_parts: list[files.OwnedFolder] = []
        self._retired: list[tuple[float, files.OwnedFolder]] = []

    def latest(self) -> Version:
        """Return the latest committed version."""
        return Version(self, self._latest_manifest())

    @contextmanager
    def transaction(
        self, source: str | None = None, batch_id: int = 0
    ) -> Iterator[Transaction]:
        """Atomically commit the changes made in the block, recording the batch as applied if ``source`` is given."""
        manifest = self._latest_manifest()
        manifest["number"] += 1
        if source is not None:
            manifest["applied"][source] = batch_id
        transaction = Transaction(self, manifest)
        try:
            yield transaction
        except BaseException:
            for folder in transaction.written:
                folder.remove()
            raise
        staging_path = f"{self.root}/versions/_draft-{uuid.uuid4().hex}"
        files.write_text(self.spark, staging_path, json.dumps(manifest))
        files.move(self.spark, staging_path, self._manifest_path(transaction.number))
        self._retire_own_parts(transaction)

    def superseded(self) -> list[str]:
        """List the data folders that the latest version does not reference.

        They are retained for readers of earlier versions and can be expired while no batch is running.
        """
        live_parts = self.latest().part_names()
        names = files.list_names(self.spark, f"{self.root}/data")
        return [f"{self.root}/data/{name}" for name in names if name not in live_parts]

    def _retire_own_parts(self, committed: Transaction) -> None:
        now = time.monotonic()
        live_parts = committed.part_names()
        owned_folders = self._own_parts + committed.written
        self._own_parts = [
            folder for folder in owned_folders if folder.name in live_parts
        ]
        self._retired += [
            (now, folder) for folder in owned_folders if folder.name not in live_parts
        ]
        while (
            self._retired
            and now - self._retired[0][0] >= self.reader_grace.total_seconds()
        ):
            self._retired.pop(0)[1].remove()

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:012d}.json"

    def _latest_manifest(self) -> dict[str, Any]:
        """Load the latest manifest. Version numbers are contiguous, so a binary search avoids a directory listing."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        if not latest:
            return {
                "number": 0,
                "applied": {},
                "properties": {},
                "schemas": {},
                "parts": {},
            }
        return json.loads(files.read_text(self.spark, self._manifest_path(latest)))


def publish(root: str, tables: Mapping[str, DataFrame], **properties: Any) -> Version:
    """Atomically overwrite the given tables in the store at ``root``, creating the store if needed."""
    store = TableStore(next(iter(tables.values())).sparkSession, root)
    with store.transaction() as transaction:
        for name, df in tables.items():
            transaction.replace(name, df)
        transaction.properties.update(properties)
    return store.latest()


def _part_metadata(part: Snapshot) -> dict[str, Any]:
    return {
        "name": part.folder.name,
        "rows": part.n_rows,
        "bytes": part.n_bytes,
        "files": part.n_files,
    }


def _compaction_start_index(sizes: list[int]) -> int:
    """Return where compaction starts: the newer half, extended while the preceding part is at most its total size."""
    start = len(sizes) // 2
    while start and sizes[start - 1] <= sum(sizes[start:]):
        start -= 1
    return start
