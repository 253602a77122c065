"""Base class for streaming jobs that commit one store transaction per micro-batch."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weftline.jobs.maintained import MergeOnReadTables
from weftline.plans.snapshots import Snapshot, scratch_scope, snapshot
from weftline.sources.store import Transaction

_SOURCE = "stream"


class StreamJob(MergeOnReadTables, ABC):
    """Merge a stream into the store at ``root``, which also holds the stream's checkpoint.

    The batch id is committed atomically with the batch's changes. Replaying a batch after a restart
    is therefore idempotent, so no row is lost or counted twice. :meth:`result` can be read at any
    time and reflects only fully committed batches.
    """

    # Whether to process the no-data micro-batches that Spark runs after the watermark advances.
    merges_empty_batches: ClassVar[bool] = False

    @property
    def checkpoint(self) -> str:
        """The checkpoint directory for the stream's offsets and state."""
        return f"{self.store.root}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations, such as deduplication, before :meth:`merge`."""
        return stream

    @abstractmethod
    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        """Write a batch's changes. The batch is non-empty unless ``merges_empty_batches`` is set."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, or if omitted, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch unless it is already committed."""
        with scratch_scope(self.spark):
            # Materialize replayed batches too, or upstream stateful operators would not commit their state.
            batch = snapshot(batch_df).in_session(self.spark)
            if (
                batch.n_rows or self.merges_empty_batches
            ) and not self.store.latest().has_applied(_SOURCE, batch_id):
                with self.transaction(_SOURCE, batch_id) as transaction:
                    transaction.properties["batch_id"] = batch_id
                    self.merge(batch, transaction)
