"""Session settings that control partitioning and broadcasting. None of them affects query results."""

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.weftline.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# First letters of Spark's size suffixes; each letter's index is its power of 1024.
_SIZE_UNITS = "bkmgtp"


def byte_setting(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as ``10MB`` or ``-1`` into bytes."""
    value = spark.conf.get(key).strip().lower()
    digits = value.rstrip(_SIZE_UNITS)
    unit = value[len(digits) :][:1] or "b"
    return int(digits) * 1024 ** _SIZE_UNITS.index(unit)


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk size to broadcast, or a negative value if broadcasting is disabled."""
    return byte_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows that a single task or broadcast should hold in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def parallelism(spark: SparkSession) -> int:
    """Return the task count for expensive stages: the larger of default parallelism and the shuffle partition count."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Return a task count for ``n_rows`` that uses the whole cluster and respects the per-task row limit."""
    return max(parallelism(spark), -(-n_rows // max_rows_per_task(spark)))
