"""Base classes for event-time streaming jobs with Spark-managed state and watermark-based eviction."""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from weftline.functions.times import to_interval_string, to_micros
from weftline.plans.snapshots import Snapshot
from weftline.sources.store import Transaction, Version
from weftline.streaming.job import StreamJob

FINALIZED_TABLE = "settled"
QUARANTINE_TABLE = "set_aside"

# Spark tracks watermarks at this precision, and drops rows that fall exactly on the watermark.
_TICK = timedelta(milliseconds=1)


class EventTimeJob(StreamJob):
    """Append each result to the ``settled`` table once no future input can change it.

    A row may arrive up to ``max_delay`` after its event time. If rows are read in ``arrived_at`` order,
    such rows never fall behind the watermark, and results are independent of batch boundaries.
    Every row is processed, dropped as a duplicate, or quarantined in ``set_aside`` with a ``reason``:

    - ``undated``: its event time or arrival time is null.
    - ``early`` or ``late``: it arrived before its event time, or more than ``max_delay`` after it.
    - ``overtaken``: it arrived on time, but was read after later rows had advanced the watermark past it.
    - Any reason returned by :meth:`flaw`.
    """

    # The event-time column, and the other columns that make up the deduplication key.
    event_time: ClassVar[str]
    identity: ClassVar[Sequence[str]]

    def __init__(
        self, spark: SparkSession, root: str, max_delay: timedelta, **settings: Any
    ):
        if max_delay < timedelta(0):
            raise ValueError(f"the longest delay cannot be negative, as {max_delay} is")
        super().__init__(spark, root, max_delay=max_delay.total_seconds(), **settings)
        self.max_delay = max_delay
        self._lag = (max_delay // _TICK + 1) * _TICK

    def flaw(self) -> Column:
        """Return the reason a row is invalid regardless of arrival time, or null if it is valid."""
        return lit(None)

    @abstractmethod
    def settle(self, events: DataFrame) -> DataFrame:
        """Apply the stateful transformation to deduplicated, watermarked events, producing rows for :meth:`record`."""

    @abstractmethod
    def pending(self, version: Version) -> DataFrame:
        """Return the additional rows that the state would emit if the stream ended now."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = unix_micros("arrived_at") - unix_micros(self.event_time)
        is_late = delay > to_micros(self.max_delay)
        timing_reason = (
            when(delay.isNull(), "undated")
            .when(delay < 0, "early")
            .when(is_late, "late")
        )
        flagged = stream.withColumn("reason", coalesce(self.flaw(), timing_reason))
        flagged = flagged.select(
            *StructType.fromDDL(self.schemas[QUARANTINE_TABLE]).names
        )
        valid_df = flagged.where("reason IS NULL").withWatermark(
            self.event_time, to_interval_string(self._lag)
        )
        output_df = self.settle(
            valid_df.dropDuplicates([*self.identity, self.event_time])
        )
        # Union input and output in one query so a batch's results and quarantined rows commit atomically.
        input_df = flagged.select(struct("*").alias("received"))
        return input_df.unionByName(
            output_df.select(struct("*").alias(FINALIZED_TABLE)),
            allowMissingColumns=True,
        )

    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        input_df, output_df = (
            batch.frame.where(col(column).isNotNull()).select(f"{column}.*")
            for column in ("received", FINALIZED_TABLE)
        )
        event_micros = unix_micros(self.event_time)
        batch_id = transaction.properties["batch_id"]
        clock = transaction.properties.get(
            "clock", {"batch_id": -1, "before": 0, "now": 0}
        )
        # Spark filters late rows using the previous batch's starting watermark.
        prior_max = (
            clock["before"] if clock["batch_id"] == batch_id - 1 else clock["now"]
        )
        watermark = self._watermark(prior_max)
        flagged = input_df.withColumn(
            "reason", coalesce("reason", when(event_micros <= watermark, "overtaken"))
        )
        max_valid_time = F.max(when(col("reason").isNull(), event_micros))
        n_input, n_quarantined, batch_max = flagged.agg(
            count("*"), count("reason"), zeroifnull(max_valid_time)
        ).first()

        transaction.properties["clock"] = {
            "batch_id": batch_id,
            "before": clock["now"],
            "now": max(batch_max, clock["now"]),
        }
        if n_quarantined:
            self._append(
                transaction, QUARANTINE_TABLE, flagged.where("reason IS NOT NULL")
            )
        if n_input < batch.n_rows:
            self.record(output_df, transaction)

    def record(self, output_df: DataFrame, transaction: Transaction) -> None:
        """Store one batch of output from :meth:`settle`."""
        self._append(transaction, FINALIZED_TABLE, output_df)

    def result(self) -> DataFrame:
        """Return the finalized and :meth:`pending` rows, equivalent to a batch run over the input so far."""
        version = self.store.latest()
        finalized = version.read(FINALIZED_TABLE)
        return (
            finalized.unionByName(self.pending(version))
            if "clock" in version.properties
            else finalized
        )

    def _watermark(self, max_event_time: int) -> int:
        """Compute Spark's watermark from ``max_event_time``, both in microseconds."""
        return max(
            max_event_time - max_event_time % to_micros(_TICK) - to_micros(self._lag), 0
        )

    def _now(self, version: Version) -> Column:
        """Return the maximum event time among accepted rows."""
        return timestamp_micros(lit(version.properties["clock"]["now"]))

    def _state(self, version: Version, operator_name: str, **options: str) -> DataFrame:
        """Read ``key, value`` from an operator's state store as of the version's last batch."""
        operators = self.spark.read.load(self.checkpoint, "state-metadata")
        (operator_id,) = (
            operators.where(col("operatorName") == operator_name)
            .select("operatorId")
            .first()
        )
        batch_id = version.properties["batch_id"]
        return self.spark.read.load(
            self.checkpoint,
            "statestore",
            batchId=batch_id,
            operatorId=operator_id,
            **options,
        )


class EdgeEventJob(EventTimeJob):
    """Base class that deduplicates on ``src, dst, created_at`` and quarantines ``missing_end`` and ``self_loop`` rows."""

    event_time = "created_at"
    identity = ["src", "dst"]

    def flaw(self) -> Column:
        is_self_loop = col("src") == col("dst")
        return when(is_self_loop.isNull(), "missing_end").when(
            is_self_loop, "self_loop"
        )
