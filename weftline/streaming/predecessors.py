"""As-of self-join on a stream of edge events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from weftline.operators.graph.activity import join_predecessors
from weftline.plans.joins import filter_by_keys
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import Snapshot, snapshot
from weftline.sources.store import Transaction, Version
from weftline.sources.tables import SCHEMAS
from weftline.streaming.event_time import (
    QUARANTINE_TABLE,
    FINALIZED_TABLE,
    EdgeEventJob,
)

LATEST_TABLE = "latest"

_EVENT_COLUMNS = ["src", "dst", "created_at"]


class EdgePredecessors(EdgeEventJob):
    """Enrich each event with ``prev_src, prev_created_at`` from the latest strictly earlier event into its source.

    Ties are broken by lowest source id, and both columns are null if there is no match. A predecessor may
    arrive after the event it precedes and may be arbitrarily old, which a stream-stream join cannot support.

    Spark state only buffers each event until the watermark passes it. It is keyed by the whole event, so
    high-degree vertices are spread across tasks. Batches are thus emitted in event-time order, and only each
    vertex's last incoming event is needed from earlier ones. These are kept in ``latest``, scanned once per batch.
    """

    schemas = {
        FINALIZED_TABLE: "src bigint, dst bigint, created_at timestamp, prev_src bigint, prev_created_at timestamp",
        QUARANTINE_TABLE: f"{SCHEMAS['graph_edges']}, reason string",
        LATEST_TABLE: "src bigint, dst bigint, created_at timestamp",
    }

    def __init__(
        self, spark: SparkSession, root: str, max_delay: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, root, max_delay)

    def settle(self, events: DataFrame) -> DataFrame:
        return events.groupBy(_EVENT_COLUMNS).count()

    def record(self, output_df: DataFrame, transaction: Transaction) -> None:
        events = snapshot(output_df.select(_EVENT_COLUMNS))
        self._append(
            transaction, FINALIZED_TABLE, _with_predecessors(events, transaction)
        )
        self._append(
            transaction,
            LATEST_TABLE,
            self.fold(LATEST_TABLE, events.frame, transaction),
        )

    def fold(self, name: str, df: DataFrame, version: Version) -> DataFrame:
        return (
            top_k(df, ["dst"], [desc("created_at"), "src"], 1).drop("rank")
            if name == LATEST_TABLE
            else df
        )

    def pending(self, version: Version) -> DataFrame:
        """Return buffered events with their provisional predecessors, which delayed events may still change."""
        return _with_predecessors(
            snapshot(self._state(version, "stateStoreSave").select("key.*")), version
        )


def _with_predecessors(events: Snapshot, version: Version) -> DataFrame:
    prior_events = filter_by_keys(
        version.table(LATEST_TABLE), events.distinct("src").select(dst="src"), "dst"
    )
    return join_predecessors(events, events.union(snapshot(prior_events.frame)))
