"""Event arrival delay statistics for any date range, computed from one stored quantile sketch per day."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
)

from weftline.functions.times import period_number, utc_day
from weftline.jobs.maintained import MergeOnReadTables
from weftline.operators.tables import quantiles
from weftline.operators.tables.selection import exact_percentiles
from weftline.sources.store import Version

PERCENTILES = (50, 90, 95, 99)

_SECOND = timedelta(seconds=1)


class ArrivalDelays(MergeOnReadTables):
    """Quantile sketches of the delay between event time and arrival time, keyed by UTC arrival ``day``.

    Delays are rounded down to whole seconds and may be negative. Counts are exact. With the default ``k``,
    each day takes about 20 kB regardless of event volume, and the rank error is below 0.3%.
    """

    schemas = {
        "days": "day date, n_rows bigint, smallest bigint, largest bigint, sketch binary"
    }

    def __init__(self, spark: SparkSession, root: str, k: int = quantiles.DEFAULT_K):
        super().__init__(spark, root, k=k)
        self.k = k

    def add(
        self, events_df: DataFrame, batch: str, event_time_col: str = "created_at"
    ) -> None:
        """Add rows with non-null ``arrived_at`` and ``event_time_col``, unless ``batch`` was already applied.

        Batches may arrive in any order, and several may cover the same day.
        """
        if self.store.latest().has_applied(f"events/{batch}"):
            return
        delays_df = _extract_daily_delays(events_df, event_time_col)
        with self.transaction(f"events/{batch}") as transaction:
            self._append(
                transaction,
                "days",
                quantiles.summarise(delays_df, ["day"], "delay", self.k),
            )

    def fold(self, name: str, df: DataFrame, version: Version) -> DataFrame:
        return quantiles.merge(df, ["day"], self.k)

    def between(
        self,
        start_date: date,
        end_date: date,
        percentiles: Sequence[float] = PERCENTILES,
    ) -> DataFrame:
        """Return ``percentile, n_rows, delay_seconds`` for an inclusive date range, or no rows if it has no events."""
        return _estimate_delay_percentiles(
            self._period(start_date, end_date), [], percentiles
        )

    def trailing(
        self,
        window_days: Sequence[int] = (1, 7, 28),
        percentiles: Sequence[float] = PERCENTILES,
    ) -> DataFrame:
        """Return ``day, window_days, percentile, n_rows, delay_seconds`` for each stored day's trailing windows."""
        if min(window_days, default=0) < 1:
            raise ValueError(
                f"windows of at least one day are needed, not {list(window_days)}"
            )
        daily_df = self.store.latest().read("days")
        window_sizes_df = daily_df.withColumn(
            "window_days", explode(lit(sorted(set(window_days))))
        )
        windowed_df = window_sizes_df.withColumn(
            "day", explode(sequence("day", date_add("day", col("window_days") - 1)))
        )
        keys = ["day", "window_days"]
        return _estimate_delay_percentiles(
            quantiles.merge(
                windowed_df.join(daily_df.select("day"), "day", "semi"), keys
            ),
            keys,
            percentiles,
        )

    def coverage(
        self,
        thresholds: Sequence[timedelta],
        start_date: date = date.min,
        end_date: date = date.max,
    ) -> DataFrame:
        """Estimate the fraction of events that arrived within each delay threshold, to help choose a watermark.

        Returns ``wait_seconds, n_rows, share_in_time``.
        """
        threshold_seconds = [threshold // _SECOND for threshold in thresholds]
        cdf_points = [
            struct(
                lit(n).cast("bigint").alias("wait_seconds"),
                quantiles.approx_cdf(n).alias("share_in_time"),
            )
            for n in threshold_seconds
        ]
        coverage_df = self._period(start_date, end_date).select(
            "n_rows", inline(array(*cdf_points))
        )
        return coverage_df.select("wait_seconds", "n_rows", "share_in_time")

    def _period(self, start_date: date, end_date: date) -> DataFrame:
        daily_df = (
            self.store.latest()
            .read("days")
            .where(f"day BETWEEN DATE '{start_date}' AND DATE '{end_date}'")
        )
        return quantiles.merge(daily_df, [])


def exact_daily_delays(
    events_df: DataFrame,
    percentiles: Sequence[float] = PERCENTILES,
    event_time_col: str = "created_at",
) -> DataFrame:
    """Return ``day, percentile, n_rows, delay_seconds``, the exact daily values :class:`ArrivalDelays` estimates."""
    percentiles_df = exact_percentiles(
        _extract_daily_delays(events_df, event_time_col), ["day"], "delay", percentiles
    )
    return percentiles_df.withColumnRenamed("value", "delay_seconds")


def _extract_daily_delays(events_df: DataFrame, event_time_col: str) -> DataFrame:
    delay = period_number(
        unix_micros("arrived_at") - unix_micros(event_time_col), _SECOND
    )
    return events_df.select(utc_day("arrived_at").alias("day"), delay.alias("delay"))


def _estimate_delay_percentiles(
    sketches_df: DataFrame, keys: Sequence[str], percentiles: Sequence[float]
) -> DataFrame:
    return quantiles.percentiles(sketches_df, keys, percentiles).withColumnRenamed(
        "estimate", "delay_seconds"
    )
