"""Shared Spark session and configuration fixtures."""

import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.helpers import LARGE_DATA_CONF, get_physical_plan, settings


@pytest.fixture(scope="session")
def spark():
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.log.level", "ERROR")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def as_if_large(spark):
    """Treat every table as too large to broadcast or to fit in a single task."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    """Run the test with both the small-table and the large-table query plans."""
    with settings(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield
