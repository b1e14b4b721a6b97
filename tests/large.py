"""Helpers for exercising large-input code paths on small test data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from jobaugur.operators import joins


@contextmanager
def plans_of_large_inputs(spark: SparkSession) -> Iterator[None]:
    """Temporarily make groups span multiple range partitions and use salted joins instead of broadcast joins."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with patch.multiple(joins, MAX_BROADCAST_BYTES=-1, ROWS_PER_SALT=20):
            yield
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
