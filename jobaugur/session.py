"""SparkSession factories for commands and for steps that need an isolated configuration."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# In local mode, runtime is dominated by compiling wide aggregates and launching many small boosting jobs.
LOCAL_SETTINGS = {
    # Every stage broadcasts its task, and each broadcast allocates at least one whole block.
    "spark.broadcast.blockSize": "256k",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms2g",
    "spark.driver.memory": "4g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With one class loader, generated code is compiled once and shared by all tasks and streams.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# Telemetry is about 40x larger in memory than on disk, so a task cannot sort a default 128 MB split.
COPY_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    # Keeping one writer open per partition avoids sorting rows before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active or ``spark-submit`` session, or create one with :data:`LOCAL_SETTINGS`."""
    builder = SparkSession.builder.appName(app_name)
    is_configured = (
        SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ
    )
    return (
        builder if is_configured else builder.config(map=LOCAL_SETTINGS)
    ).getOrCreate()


def create_bulk_copy_session(spark: SparkSession) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus :data:`COPY_SETTINGS`, for writing full readings.

    A separate session is needed because changing these settings could break a write already planned by another thread.
    """
    copy_session = spark.newSession()
    inherited_conf = copy_session.conf.getAll
    for key, value in (spark.conf.getAll | COPY_SETTINGS).items():
        if inherited_conf.get(key) != value:
            copy_session.conf.set(key, value)
    return copy_session
