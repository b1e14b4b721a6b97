"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import builders
from tests.large import plans_of_large_inputs

# Tests run thousands of tiny Spark jobs, whose runtime is dominated by code compilation and bookkeeping.
LOW_OVERHEAD_SPARK_CONF = {
    "spark.broadcast.blockSize": "256k",
    "spark.broadcast.compress": "false",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms3g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.compress": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in a time zone with daylight saving time to expose time zone dependencies."""
    spark_conf = {
        **LOW_OVERHEAD_SPARK_CONF,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.log.level": "FATAL",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Run one test with the query plans used for large inputs."""
    with plans_of_large_inputs(spark):
        yield


@pytest.fixture(scope="session")
def tables() -> str:
    """Return a data directory with about 3,000 finished jobs."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data directory with ties, nulls, invalid values and edge-case strings."""
    return builders.write_edge_case_folder(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which every table except ``split_ranges`` is empty."""
    return builders.write_folder(tmp_path_factory.mktemp("empty"))
