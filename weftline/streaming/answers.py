"""Detect edge events not reciprocated within a timeout, using a self anti join on recent events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    unix_micros,
)

from weftline.functions.times import to_micros, period_number
from weftline.operators.graph.activity import find_unreciprocated_events
from weftline.plans.snapshots import Snapshot
from weftline.sources.store import Transaction, Version
from weftline.sources.tables import SCHEMAS
from weftline.streaming.event_time import (
    QUARANTINE_TABLE,
    FINALIZED_TABLE,
    EdgeEventJob,
)

PENDING_TABLE = "waiting"

# Number of time buckets that the reply timeout is divided into.
_SLOTS = 24


class UnansweredEdges(EdgeEventJob):
    """Emit ``src, dst, created_at, due_at`` for events with no reply from ``dst`` to ``src`` within ``patience``.

    Events are deduplicated on ``src, dst, created_at``. A reply may be created from ``created_at`` to ``due_at``
    inclusive, and may arrive first. Each event is emitted once, when the watermark rules out any reply.
    Until the stream passes its ``due_at``, an event is excluded from the result.
    Invalid edges are quarantined as ``missing_end`` or ``self_loop``.

    Spark state is used only for deduplication. Events are buffered in the ``waiting`` table and evaluated in
    one join per batch. They are then evicted, since an event cannot be a reply to a later one.

    Replies are pre-aggregated to the first and last of each time bucket. An event therefore joins one row per
    bucket regardless of traffic between its vertices, at the cost of up to one bucket of latency. The join key
    is the vertex pair, which spreads high-degree vertices across tasks. If a single pair is too large for a
    task, increase ``lanes`` to salt its events; replies are replicated to every salt value.
    """

    schemas = {
        FINALIZED_TABLE: "src bigint, dst bigint, created_at timestamp, due_at timestamp",
        QUARANTINE_TABLE: f"{SCHEMAS['graph_edges']}, reason string",
        PENDING_TABLE: "src bigint, dst bigint, created_at timestamp",
    }
    merges_empty_batches = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        patience: timedelta = timedelta(hours=24),
        max_delay: timedelta = timedelta(hours=24),
        lanes: int = 1,
    ):
        if patience < timedelta(seconds=1) or lanes < 1:
            raise ValueError(
                f"a second of patience and one lane are needed, not {patience} and {lanes}"
            )
        super().__init__(
            spark, root, max_delay, patience=patience.total_seconds(), lanes=lanes
        )
        self.patience = patience
        self.lanes = lanes
        self._slot = patience / _SLOTS

    def settle(self, events: DataFrame) -> DataFrame:
        return events.select("src", "dst", "created_at")

    def record(self, output_df: DataFrame, transaction: Transaction) -> None:
        self._append(transaction, PENDING_TABLE, output_df)

    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        super().merge(batch, transaction)
        # Later batches still accept events newer than this batch's starting watermark.
        watermark = self._watermark(transaction.properties["clock"]["before"])
        if watermark <= transaction.properties.get("judged_by", 0):
            return
        transaction.properties["judged_by"] = watermark
        buffered = transaction.read(PENDING_TABLE)
        event_micros = unix_micros("created_at")
        is_expired = event_micros <= watermark - to_micros(self.patience + self._slot)
        if not buffered.where(is_expired).isEmpty():
            unreciprocated = self._without_answer(
                buffered.where(is_expired), buffered.where(event_micros <= watermark)
            )
            self._append(transaction, FINALIZED_TABLE, unreciprocated)
            transaction.replace(PENDING_TABLE, buffered.where(~is_expired))

    def pending(self, version: Version) -> DataFrame:
        """Return overdue events for which a delayed reply may still arrive.

        A reply is never older than its event, so any reply to a buffered event is also in the buffer.
        """
        return find_unreciprocated_events(
            version.read(PENDING_TABLE), self.patience
        ).where(col("due_at") < self._now(version))

    def _without_answer(self, candidates: DataFrame, events: DataFrame) -> DataFrame:
        """Return the ``candidates`` that have no reply in ``events``, with their ``due_at``."""
        requests = candidates.withColumn("due_at", col("created_at") + self.patience)
        replies = (
            events.groupBy(
                "src", "dst", period_number(unix_micros("created_at"), self._slot)
            )
            .agg(
                F.min("created_at").alias("first_answer"),
                F.max("created_at").alias("last_answer"),
            )
            .withColumnsRenamed({"src": "answerer", "dst": "asker"})
            .withColumn("lane", explode(lit(list(range(self.lanes)))))
        )
        join_conditions = [
            expr("src = asker AND dst = answerer"),
            pmod(F.hash("created_at"), lit(self.lanes)) == col("lane"),
            greatest("created_at", "first_answer") <= least("due_at", "last_answer"),
        ]
        return requests.join(replies.hint("merge"), join_conditions, "anti")
