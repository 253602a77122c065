"""Streaming jobs on edge events with columns ``edge_id, src, dst, created_at, arrived_at``."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    shiftright,
    when,
)

from weftline.functions.times import to_micros
from weftline.operators.graph.cycles import validate_cycle_length, canonicalize_cycle
from weftline.operators.graph.incremental import find_incremental_cycles
from weftline.plans.joins import lookup
from weftline.plans.ranking import with_prefix_sum
from weftline.plans.snapshots import Snapshot
from weftline.sources.store import Transaction, Version
from weftline.streaming.job import StreamJob

_MICROS_PER_DAY = to_micros(timedelta(days=1))
_HAS_ENDPOINTS = "src IS NOT NULL AND dst IS NOT NULL"


class EdgeTableUpdates(StreamJob):
    """Maintain one row per edge with its distinct event count and first and last creation times.

    Seen events are held in keyed state, so a batch only accesses its own keys. The state never
    expires because a duplicate may arrive at any time.
    """

    schemas = {
        "edges": "src bigint, dst bigint, n_events bigint, first_created timestamp, last_created timestamp",
        "quarantine": "edge_id bigint, src bigint, dst bigint, created_at timestamp, arrived_at timestamp",
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        # A duplicate event does not increase the count, but may still carry a new timestamp.
        first_seen = (
            stream.where(_HAS_ENDPOINTS)
            .select("edge_id", "src", "dst")
            .distinct()
            .withColumn("n_events", lit(1))
        )
        return stream.withColumn("n_events", lit(0)).unionByName(
            first_seen, allowMissingColumns=True
        )

    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        timestamp_cols = dict.fromkeys(
            ["first_created", "last_created"], col("created_at")
        )
        events = batch.frame.where(_HAS_ENDPOINTS).withColumns(timestamp_cols)
        self._append(transaction, "edges", self.fold("edges", events, transaction))
        self._append(
            transaction, "quarantine", batch.frame.where(f"NOT ({_HAS_ENDPOINTS})")
        )

    def fold(self, name: str, df: DataFrame, version: Version) -> DataFrame:
        if name != "edges":
            return df
        return df.groupBy("src", "dst").agg(
            F.sum("n_events").alias("n_events"),
            F.min("first_created").alias("first_created"),
            F.max("last_created").alias("last_created"),
        )

    def result(self) -> DataFrame:
        """Return ``src, dst, n_events, first_created, last_created`` for each edge."""
        return self.read("edges")


class CycleAlerts(StreamJob):
    """Emit one alert per directed cycle of ``k`` vertices, in the batch that completes the cycle."""

    schemas = {
        "edges": "src bigint, dst bigint, arrived_at timestamp",
        "alerts": "cycle array<bigint>, closed_at timestamp",
    }

    def __init__(self, spark: SparkSession, root: str, k: int = 3):
        validate_cycle_length(k)
        super().__init__(spark, root, k=k)
        self.k = k

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where("src != dst").select("src", "dst", "arrived_at")

    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        stored_edges = transaction.table("edges")
        batch_edges = batch.frame.groupBy("src", "dst").agg(
            F.min("arrived_at").alias("arrived_at")
        )
        new_edges = self._append(
            transaction,
            "edges",
            lookup(batch_edges, stored_edges, ["src", "dst"], "anti"),
        )
        new_cycles = find_incremental_cycles(stored_edges, new_edges, self.k).select(
            canonicalize_cycle("cycle"), "arrived_at"
        )
        self._append(transaction, "alerts", new_cycles.toDF("cycle", "closed_at"))

    def result(self) -> DataFrame:
        """Return each ``cycle``, starting at its smallest id, and ``closed_at``, when its last edge first arrived."""
        return self.read("alerts")


class RecentCounts(StreamJob):
    """Estimate sliding-window counts of incoming events per vertex using exponential histograms.

    Events are aggregated into buckets, each at most a fixed fraction of the vertex's newer events (Datar,
    Gionis, Indyk and Motwani, 2002). A window boundary splits at most one bucket, which bounds the error,
    and a vertex with n events needs O(log n) buckets. Batches must be in arrival order.
    """

    schemas = {"buckets": "vertex_id bigint, earliest bigint, latest bigint, n bigint"}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        horizon_days: int = 14,
        max_error: float = 0.08,
    ):
        super().__init__(spark, root, horizon_days=horizon_days, max_error=max_error)
        self.horizon_days = horizon_days
        self._log_growth = math.log1p(2 * max_error)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where("dst IS NOT NULL").selectExpr(
            "dst AS vertex_id", "unix_micros(arrived_at) AS latest"
        )

    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        min_arrival, max_arrival = batch.frame.agg(
            F.min("latest"), F.max("latest")
        ).first()
        if min_arrival < transaction.properties.get("now", min_arrival):
            raise ValueError("events must be read in the order of arrived_at")
        transaction.properties["now"] = max_arrival
        new_buckets = batch.grouped(
            ["vertex_id", "latest"], earliest=col("latest"), n=count("*")
        )
        self._append(
            transaction, "buckets", self.fold("buckets", new_buckets, transaction)
        )

    def fold(self, name: str, df: DataFrame | Snapshot, version: Version) -> DataFrame:
        """Drop expired buckets and merge those whose events fall in the same log-scale bin of recency rank."""
        unexpired = df.where(
            col("latest")
            > version.properties.get("now", 0) - self.horizon_days * _MICROS_PER_DAY
        )
        ranked = with_prefix_sum(
            unexpired,
            ["vertex_id"],
            [desc("latest"), desc("earliest")],
            col("n"),
            "n_later",
        )
        log_bins = (
            floor(log(col("n_later") + offset) / self._log_growth)
            for offset in (1, col("n"))
        )
        merged = ranked.groupBy("vertex_id", *log_bins).agg(
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
            F.sum("n").alias("n"),
        )
        return merged.select("vertex_id", "earliest", "latest", "n")

    def result(self, window_days: Sequence[int] = (1, 7, 14)) -> DataFrame:
        """Return ``vertex_id, window_days, estimate`` for windows ending at the latest arrival time."""
        if max(window_days) > self.horizon_days:
            raise ValueError(f"events are only remembered for {self.horizon_days} days")
        version = self.store.latest()
        window_start = version.properties.get("now", 0) - col("window_days") * lit(
            _MICROS_PER_DAY
        )
        n_in_window = when(col("earliest") > window_start, col("n")).otherwise(
            shiftright("n", 1)
        )
        return (
            version.read("buckets")
            .withColumn("window_days", explode(lit(list(window_days))))
            .where(col("latest") > window_start)
            .groupBy("vertex_id", "window_days")
            .agg(F.sum(n_in_window).alias("estimate"))
        )
