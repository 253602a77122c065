"""Tumbling and sliding windows over a stream of ratings, using pane-based aggregation (Li et al., 2005)."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from weftline.functions.times import to_interval_string
from weftline.sources.store import Version
from weftline.sources.tables import SCHEMAS
from weftline.streaming.event_time import (
    QUARANTINE_TABLE,
    FINALIZED_TABLE,
    EventTimeJob,
)

_METRIC_COLUMNS = ["n_ratings", "total_stars", "min_stars", "max_stars"]


class RatingWindowAggregator(EventTimeJob):
    """Compute the count, sum, min and max of each item's stars per epoch-aligned ``pane``.

    A rating updates a single pane in state, however many windows contain it, and partial aggregation before the
    shuffle limits skew from hot items. A pane is written and evicted from state once the watermark passes its end.
    Use :meth:`windows` afterwards to roll panes up into windows of any length. Ratings whose stars are null or
    outside 1 to 5 are quarantined with reason ``unrated``.
    """

    schemas = {
        FINALIZED_TABLE: "item_id bigint, pane timestamp, n_ratings bigint, total_stars bigint, min_stars int, max_stars int",
        QUARANTINE_TABLE: f"{SCHEMAS['user_ratings']}, reason string",
    }
    event_time = "rated_at"
    identity = ["rating_id"]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        pane: timedelta = timedelta(days=1),
        max_delay: timedelta = timedelta(hours=24),
    ):
        if pane <= timedelta(0):
            raise ValueError(f"a pane needs a positive length, not {pane}")
        super().__init__(spark, root, max_delay, pane=pane.total_seconds())
        self.pane = pane

    def flaw(self) -> Column:
        return when(~col("stars").between(1, 5).eqNullSafe(True), "unrated")

    def settle(self, events: DataFrame) -> DataFrame:
        panes = events.groupBy(
            "item_id", F.window("rated_at", to_interval_string(self.pane))
        )
        pane_metrics = panes.agg(
            count("*"), F.sum("stars"), F.min("stars"), F.max("stars")
        )
        return pane_metrics.withColumn("window", col("window.start")).toDF(
            "item_id", "pane", *_METRIC_COLUMNS
        )

    def pending(self, version: Version) -> DataFrame:
        """Return the panes that are still open in the state store."""
        metric_cols = (f"value.{name}" for name in ("count", "sum", "min", "max"))
        open_panes = self._state(version, "stateStoreSave").select(
            "key.item_id", "key.window.start", *metric_cols
        )
        return open_panes.toDF("item_id", "pane", *_METRIC_COLUMNS)

    def windows(self, length: timedelta, slide: timedelta | None = None) -> DataFrame:
        """Return ``item_id, opened_at, closed_at, n_ratings, min_stars, max_stars, mean_stars`` per non-empty window.

        A window starts every ``slide``, which defaults to ``length`` (tumbling windows). ``closed_at`` is exclusive.
        Both ``length`` and ``slide`` must be multiples of the pane duration.
        """
        slide = length if slide is None else slide
        if (
            not timedelta(0) < slide <= length
            or length % self.pane
            or slide % self.pane
        ):
            raise ValueError(
                f"windows of {length} every {slide} cannot be made of panes of {self.pane}"
            )
        window = F.window("pane", to_interval_string(length), to_interval_string(slide))
        agg_exprs = (
            agg_fn(name).alias(name)
            for agg_fn, name in zip((F.sum, F.sum, F.min, F.max), _METRIC_COLUMNS)
        )
        window_metrics = self.result().groupBy("item_id", window).agg(*agg_exprs)
        bounds = ("window.start AS opened_at", "window.end AS closed_at")
        mean = "total_stars / n_ratings AS mean_stars"
        return window_metrics.selectExpr(
            "item_id", *bounds, "n_ratings", "min_stars", "max_stars", mean
        )
