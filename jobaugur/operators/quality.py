"""Validation and deduplication of raw readings."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobaugur.functions.identity import file_name
from jobaugur.functions.labels import label_rule_name
from jobaugur.functions.numbers import is_finite
from jobaugur.settings import DEFAULT_RULES, Rules

ACCEPTED = "ok"


def validate_readings(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a ``verdict`` column with the first validation rule that each reading fails, or ``ok``."""
    start = F.col("start_time")
    invalid_signal_conditions = [
        ~is_finite(F.col(signal)) | (F.col(signal) < 0) for signal in rules.signals
    ]
    verdict = (
        F.when(_is_null_or_empty("jid"), "no_jid")
        .when(F.col("time").isNull(), "no_time")
        .when(start.isNull(), "no_start")
        .when(F.col("timelimit").isNull() | (F.col("timelimit") <= 0), "bad_limit")
        .when(_is_null_or_empty("host"), "no_host")
        .when(label_rule_name(rules).isin("missing", "unlisted"), "unknown_state")
        .when(
            (F.col("submit_time") > start) | (F.col("end_time") < start), "time_order"
        )
        .when(reduce(or_, invalid_signal_conditions, F.lit(False)), "bad_signal")
        .otherwise(ACCEPTED)
    )
    return readings.withColumn("verdict", verdict)


def count_verdicts(validated_readings: DataFrame) -> DataFrame:
    """Count readings and distinct source files per segment and verdict."""
    return validated_readings.groupBy("segment", "verdict").agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("source_file").alias("n_files"),
    )


def has_complete_key() -> Column:
    """Return whether a reading's job id, host and time are all non-null."""
    return (
        F.col("jid").isNotNull() & F.col("host").isNotNull() & F.col("time").isNotNull()
    )


def deduplicate(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the record from the latest file for each job, host and time, breaking ties by larger signal values.

    Uses an aggregate rather than a window, so duplicates are reduced to one row per key and task before the shuffle.
    """
    record = F.struct(
        file_name(F.col("source_file")).alias("file_name"), *rules.signals
    )
    return (
        readings.filter(has_complete_key())
        .groupBy("time", "host", "jid", "segment")
        .agg(F.max(record).alias("winner"), F.count("*").alias("n_copies"))
        .select("segment", "jid", "host", "time", "winner.*", "n_copies")
    )


def _is_null_or_empty(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name) == "")
