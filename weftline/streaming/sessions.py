"""Sessionize a stream of ratings by user."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window, when

from weftline import session
from weftline.functions.times import to_interval_string
from weftline.sources.store import Version
from weftline.sources.tables import SCHEMAS
from weftline.streaming.event_time import (
    QUARANTINE_TABLE,
    FINALIZED_TABLE,
    EventTimeJob,
)

# Merge sessions locally before the shuffle, so a skewed user's task receives sessions rather than raw ratings.
_LOCAL_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class RatingSessions(EventTimeJob):
    """Emit ``user_id, first_rated, last_rated, n_ratings`` per session of consecutive ratings at most ``gap`` apart.

    Session length is unbounded, and a delayed rating can merge two sessions. A session is finalized and
    evicted from state once no rating can be added to it. Each ``rating_id`` counts once, regardless of its stars.
    Ratings with a null user are quarantined as ``anonymous``.
    """

    schemas = {
        FINALIZED_TABLE: "user_id bigint, first_rated timestamp, last_rated timestamp, n_ratings bigint",
        QUARANTINE_TABLE: f"{SCHEMAS['user_ratings']}, reason string",
    }
    event_time = "rated_at"
    identity = ["rating_id"]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = timedelta(minutes=30),
        max_delay: timedelta = timedelta(hours=24),
    ):
        if gap <= timedelta(0):
            raise ValueError(f"the gap must be positive, not {gap}")
        super().__init__(spark, root, max_delay, gap=gap.total_seconds())
        self.gap = gap

    def flaw(self) -> Column:
        return when(col("user_id").isNull(), "anonymous")

    def settle(self, events: DataFrame) -> DataFrame:
        session.apply_default_settings(self.spark, _LOCAL_MERGE_SETTINGS)
        sessions = events.groupBy(
            "user_id", session_window("rated_at", to_interval_string(self.gap))
        ).agg(
            F.min("rated_at").alias("first_rated"),
            F.max("rated_at").alias("last_rated"),
            count("*").alias("n_ratings"),
        )
        return sessions.drop("session_window")

    def pending(self, version: Version) -> DataFrame:
        """Return the sessions that are still open."""
        return self._state(version, "sessionWindowStateStoreSaveExec").selectExpr(
            "key.user_id",
            "value.min AS first_rated",
            "value.max AS last_rated",
            "value.count AS n_ratings",
        )
