"""Spark session setup with defaults tuned for these jobs. The operators work in any session."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# AQE coalesces partitions to at least 1 MB by default, giving one task many narrow rows that are about to fan out.
FINE_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "96k"}

PREFERRED_SETTINGS = FINE_PARTITIONS | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_scopes: Counter[SparkSession] = Counter()
_lock = threading.Lock()


def get_session(app_name: str = "weftline") -> SparkSession:
    """Get or create a session. Master, memory and shuffle partition count are left to ``spark-submit``."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    apply_default_settings(spark, PREFERRED_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply any settings that are not already configured. They persist for the rest of the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in the block, unless the session already configures it.

    The setting is temporary because a DataFrame that is collected twice reuses its shuffle files.
    Blocks may overlap across threads: the setting stays enabled until the last one exits.
    """
    with _lock:
        owns_setting = (
            spark in _active_scopes or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if owns_setting:
            _active_scopes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            if owns_setting:
                _active_scopes[spark] -= 1
                if not _active_scopes[spark]:
                    del _active_scopes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP)
