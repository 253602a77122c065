"""Streaming jobs on records with columns ``id, tokens, arrived_at``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    lit,
    size,
    timestamp_micros,
    unix_micros,
)

from weftline.functions.numbers import pruning_bound
from weftline.functions.times import to_micros, period_number
from weftline.operators.sets.catalog import LEFT, RIGHT, union_sides
from weftline.operators.sets.incremental import find_incremental_pairs
from weftline.operators.sets.membership import SetFilter
from weftline.plans.joins import lookup
from weftline.plans.snapshots import Snapshot
from weftline.sources.store import Transaction, Version
from weftline.streaming.job import StreamJob


class WindowedSimilarityJoin(StreamJob):
    """Join similar records from two streams that arrive at most ``window`` apart.

    Each stream must be in arrival order, but one may lag the other. A record is evicted once the
    other stream has advanced more than ``window`` past it.
    """

    schemas = {
        "recent": "side string, id bigint, tokens array<bigint>, arrived_at timestamp",
        "matches": "r_id bigint, s_id bigint, sim double, matched_at timestamp",
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        threshold: float = 0.5,
        window: timedelta = timedelta(hours=48),
    ):
        pruning_bound(threshold)
        super().__init__(
            spark, root, threshold=threshold, window=window.total_seconds()
        )
        self.threshold = threshold
        self.window = window

    def prepare(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return union_sides(left, right, "arrived_at")

    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        arrival_micros = unix_micros("arrived_at")
        window_micros = to_micros(self.window)
        time_ranges = (
            batch.frame.groupBy("side")
            .agg(
                F.min(arrival_micros).alias("earliest"),
                F.max(arrival_micros).alias("latest"),
            )
            .collect()
        )
        progress = transaction.properties.setdefault("progress", {})
        for time_range in time_ranges:
            if time_range.earliest < progress.get(time_range.side, time_range.earliest):
                raise ValueError(
                    f"records of side {time_range.side} must be read in the order of arrived_at"
                )
            progress[time_range.side] = time_range.latest

        recent = transaction.table("recent")
        period = period_number(
            arrival_micros, max(self.window, timedelta.resolution)
        ).alias("period")
        matches = (
            find_incremental_pairs(
                recent.select("*", period),
                batch.select("*", period),
                self.threshold,
                "period",
            )
            .where(
                F.abs(unix_micros("r_arrived_at") - unix_micros("s_arrived_at"))
                <= window_micros
            )
            .select(
                "r_id",
                "s_id",
                "sim",
                greatest("r_arrived_at", "s_arrived_at").alias("matched_at"),
            )
            .distinct()
        )
        # Duplicate rows can span two batches, so deduplicate against the matches already stored.
        batch_start = timestamp_micros(
            lit(min(time_range.earliest for time_range in time_ranges))
        )
        stored_matches = transaction.table("matches").where(
            col("matched_at") >= batch_start
        )
        self._append(
            transaction,
            "matches",
            lookup(matches, stored_matches, matches.columns, "anti"),
        )

        retained = recent.frame.unionByName(batch.frame).where(size("tokens") > 0)
        for side, other_side in ((LEFT, RIGHT), (RIGHT, LEFT)):
            if other_side in progress:
                retained = retained.where(
                    (col("side") != side)
                    | (arrival_micros >= progress[other_side] - window_micros)
                )
        transaction.replace("recent", retained)

    def result(self) -> DataFrame:
        """Return ``r_id, s_id, sim, matched_at``, where ``matched_at`` is the later of the two arrival times."""
        return self.read("matches")


class MembershipFlags(StreamJob):
    """Flag streamed records whose token set is probably in a known collection. Call :meth:`summarise` first."""

    schemas = {
        "summary": "word_no bigint, bits bigint",
        "flags": "id bigint, maybe_known boolean",
    }

    def summarise(self, collection: DataFrame) -> None:
        """Build and store a Bloom filter of the known collection, replacing any existing filter."""
        bloom_filter = SetFilter.build(collection)
        with self.transaction() as transaction:
            transaction.replace("summary", bloom_filter.words.frame)
            transaction.properties["n_words"] = bloom_filter.n_words

    def prepare(self, stream: DataFrame) -> DataFrame:
        if "n_words" not in self.store.latest().properties:
            raise ValueError("the known collection has not been summarised yet")
        return stream.select("id", "tokens")

    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        bloom_filter = SetFilter(
            transaction.table("summary"), transaction.properties["n_words"]
        )
        self._append(transaction, "flags", bloom_filter.test(batch.frame))

    def fold(self, name: str, df: DataFrame, version: Version) -> DataFrame:
        return (
            df.groupBy("id").agg(bool_or("maybe_known").alias("maybe_known"))
            if name == "flags"
            else df
        )

    def result(self) -> DataFrame:
        """Return ``id, maybe_known``; the flag is true if any record with that id matched the Bloom filter."""
        return self.read("flags")
