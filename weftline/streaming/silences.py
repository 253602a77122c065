"""Inactivity alerts for items that stop receiving ratings, triggered by event-time timeouts.

An item's ratings are sessionized into *bursts* separated by inactivity gaps. Each burst holds the timestamps of
its ``first`` and ``last`` rating in microseconds, and its rating count ``n``.
"""

import sys
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from weftline.functions.times import to_micros
from weftline.sources.store import Version
from weftline.sources.tables import SCHEMAS
from weftline.streaming.event_time import (
    QUARANTINE_TABLE,
    FINALIZED_TABLE,
    EventTimeJob,
)

_BURST_COLUMNS = ["item_id", "first", "last", "n"]
_STATE_SCHEMA = "first array<bigint>, last array<bigint>, n array<bigint>"


class ItemInactivityAlerts(EventTimeJob):
    """Emit ``item_id, last_rated, alert_at, n_ratings`` when an item has no rating for longer than ``silence``.

    The alert is written as soon as no late rating can fall within the gap, whether or not the item is ever
    rated again, and the burst is then evicted from state. ``n_ratings`` counts the item's ratings since its
    previous alert. Ratings are deduplicated by ``rating_id`` and counted regardless of user and stars. Alerts
    are excluded from the result until the stream has passed their ``alert_at``.

    Each task pre-aggregates its ratings into bursts before the shuffle. This limits skew, since the task for
    a hot item receives only a few rows from each upstream task.
    """

    schemas = {
        FINALIZED_TABLE: "item_id bigint, last_rated timestamp, alert_at timestamp, n_ratings bigint",
        QUARANTINE_TABLE: f"{SCHEMAS['user_ratings']}, reason string",
    }
    event_time = "rated_at"
    identity = ["rating_id"]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        silence: timedelta = timedelta(hours=48),
        max_delay: timedelta = timedelta(hours=24),
    ):
        if silence <= timedelta(0):
            raise ValueError(f"the silence must be positive, not {silence}")
        super().__init__(spark, root, max_delay, silence=silence.total_seconds())
        self.silence = silence

    def flaw(self) -> Column:
        return when(col("item_id").isNull(), "no_item")

    def settle(self, events: DataFrame) -> DataFrame:
        micros = unix_micros("rated_at")
        unit_bursts = events.select(
            "item_id", micros, micros, lit(1).cast("bigint"), "rated_at"
        ).toDF(*_BURST_COLUMNS, "rated_at")
        # Reusing the schema preserves the watermark metadata on ``rated_at``, which event-time timeouts require.
        bursts = unit_bursts.mapInArrow(
            partial(_merge_partition_bursts, to_micros(self.silence)),
            unit_bursts.schema,
        )
        closed_bursts = bursts.groupBy("item_id").applyInPandasWithState(
            partial(_update_item_state, to_micros(self.silence)),
            "item_id bigint, last bigint, n bigint",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        return self._alerts(closed_bursts)

    def pending(self, version: Version) -> DataFrame:
        """Return provisional alerts for gaps that exceed ``silence`` but may still receive a late rating."""
        state = self._state(version, "applyInPandasWithState").select(
            "key.item_id", "value.groupState.*"
        )
        bursts = state.select("item_id", inline(arrays_zip("last", "n")))
        return self._alerts(bursts).where(col("alert_at") < self._now(version))

    def _alerts(self, bursts: DataFrame) -> DataFrame:
        last_rated = timestamp_micros("last")
        alerts = bursts.select("item_id", last_rated, last_rated + self.silence, "n")
        return alerts.toDF("item_id", "last_rated", "alert_at", "n_ratings")


def _merge_bursts(silence: int, bursts: np.ndarray) -> np.ndarray:
    """Merge each item's bursts that are at most ``silence`` apart, and return them sorted by item and time.

    The array has one row per field of ``_BURST_COLUMNS``.
    """
    item_ids, starts, _, counts = bursts[:, np.lexsort(bursts[[1, 0]])]
    # Starts and ends are sorted independently, so a start after the previous end is after all earlier ends.
    ends = bursts[2, np.lexsort(bursts[[2, 0]])]
    offsets = np.flatnonzero(
        np.r_[
            True, (item_ids[1:] != item_ids[:-1]) | (starts[1:] - ends[:-1] > silence)
        ]
    )
    return np.stack(
        [
            item_ids[offsets],
            starts[offsets],
            np.maximum.reduceat(ends, offsets),
            np.add.reduceat(counts, offsets),
        ]
    )


def _merge_partition_bursts(
    silence: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        item_ids, starts, ends, counts = _merge_bursts(
            silence, np.stack([batch[name].to_numpy() for name in _BURST_COLUMNS])
        )
        yield pa.record_batch(
            [item_ids, starts, ends, counts, pa.array(ends, batch["rated_at"].type)],
            batch.schema,
        )


def _update_item_state(
    silence: int, key: tuple[int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new bursts into an item's state, emit closed bursts, and set a timeout for the earliest open one."""
    burst_arrays = [pdf[_BURST_COLUMNS].to_numpy(np.int64).T for pdf in pdf_iter]
    if state.exists:
        burst_arrays.append(
            np.array([[key[0]] * len(state.get[0]), *state.get], np.int64)
        )
    item_ids, starts, ends, counts = _merge_bursts(silence, np.hstack(burst_arrays))
    is_open = ends + silence >= 1000 * state.getCurrentWatermarkMs()
    if is_open.any():
        state.update(tuple(field[is_open].tolist() for field in (starts, ends, counts)))
        state.setTimeoutTimestamp(max(int(ends[is_open][0] + silence) // 1000, 1))
    else:
        state.remove()
    if not is_open.all():
        yield pd.DataFrame(
            {
                "item_id": item_ids[~is_open],
                "last": ends[~is_open],
                "n": counts[~is_open],
            }
        )


# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
