"""Telemetry volume and completeness metrics by month, file and hour."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobaugur.functions.early import within_time_limit_pct
from jobaugur.functions.identity import file_hour
from jobaugur.functions.numbers import integer_divide
from jobaugur.functions.timestamps import month_of
from jobaugur.operators.splits import SplitRanges, range_bound
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources.inputs import create_segments_df

# 2^14 HyperLogLog registers give a standard error below 1%.
SKETCH_PRECISION = 14

_SKETCHED = {"jobs": "jid", "hosts": "host", "accounts": "account", "users": "username"}


def with_month(readings: DataFrame) -> DataFrame:
    """Add a ``month`` column based on each reading's event time, regardless of its source file."""
    return readings.withColumn("month", month_of(F.col("time")))


def build_monthly_inventory(readings: DataFrame) -> DataFrame:
    """Compute the reading count, distinct job count and time range per segment and month."""
    return (
        with_month(readings)
        .groupBy("segment", "month")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("jid").alias("n_jobs"),
            *_time_range_aggs(),
        )
    )


def build_partition_inventory(compacted_readings: DataFrame) -> DataFrame:
    """Count readings, source files and distinct jobs in each segment and month partition of a compacted table."""
    file_job_counts = compacted_readings.groupBy(
        "segment", "month", "source_file", "jid"
    ).count()
    return file_job_counts.groupBy("segment", "month").agg(
        F.sum("count").alias("n_readings"),
        F.count_distinct("source_file").alias("n_source_files"),
        F.count_distinct("jid").alias("n_jobs"),
    )


def build_file_inventory(readings: DataFrame) -> DataFrame:
    """Compute each hourly file's reading count, time range and count of late arrivals (taken before the file's hour)."""
    is_late = F.col("time") < file_hour(F.col("source_file"))
    return readings.groupBy("source_file", "segment").agg(
        F.count("*").alias("n_readings"),
        *_time_range_aggs(),
        F.count_if(is_late).alias("n_late"),
    )


def build_segment_inventory(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute per-segment metrics for verifying that counts, timestamps and the optional GPU signal were ingested."""
    return readings.groupBy("segment").agg(
        F.count("*").alias("n_readings"),
        F.count("value_gpu").alias("n_gpu_values"),
        F.count_if(within_time_limit_pct(rules.window_pct)).alias("n_early"),
        F.max("ncores").alias("max_ncores"),
        F.max("time").alias("last_time"),
    )


def find_missing_hours(readings: DataFrame, split_ranges: SplitRanges) -> DataFrame:
    """Find gaps in hourly file coverage over each segment's training and validation period.

    Gaps are detected between consecutive file hours, with one sentinel hour on either side of the period. Each window
    partition therefore has at most one row per hour.
    """
    one_hour = F.lit(timedelta(hours=1))
    hour = F.col("hour")
    start_sentinel = (
        range_bound(split_ranges, lambda dates: dates.train_start) - one_hour
    )
    end_sentinel = range_bound(
        split_ranges, lambda dates: dates.val_end + timedelta(days=1)
    )
    files = readings.select("segment", "source_file").distinct()
    # Clamp out-of-range hours to the sentinels. A filter would be pushed down and parse the file name for every reading.
    clamped_hour = F.least(
        F.greatest(file_hour(F.col("source_file")), start_sentinel), end_sentinel
    )
    file_hours = files.select("segment", clamped_hour.alias("hour"))
    segments = create_segments_df(readings.sparkSession, split_ranges)
    sentinels = segments.select(
        "segment", F.explode(F.array(start_sentinel, end_sentinel)).alias("hour")
    )
    hours = file_hours.union(sentinels).filter(start_sentinel < end_sentinel).distinct()

    gaps = hours.select(
        "segment",
        (hour + one_hour).alias("first_hour"),
        (
            F.lead(hour).over(Window.partitionBy("segment").orderBy(hour)) - one_hour
        ).alias("last_hour"),
    )
    n_hours = integer_divide(F.col("last_hour") - F.col("first_hour"), one_hour) + 1
    return gaps.withColumn("n_hours", n_hours).filter(F.col("n_hours") > 0)


def monthly_sketches(readings: DataFrame) -> DataFrame:
    """Build row counts and mergeable HyperLogLog sketches of jobs, hosts, accounts and users per segment and month."""
    # Sketches ignore empty strings, which are valid values here. The prefix ensures they are counted.
    sketch_aggs = [
        F.hll_sketch_agg(F.concat(F.lit("="), column), SKETCH_PRECISION).alias(name)
        for name, column in _SKETCHED.items()
    ]
    return (
        with_month(readings)
        .groupBy("segment", "month")
        .agg(F.count("*").alias("n_readings"), *sketch_aggs)
    )


def estimate_distinct_in_range(
    sketches: DataFrame, start_month: str, end_month: str
) -> DataFrame:
    """Merge sketches to estimate distinct counts per segment over an inclusive range of ``yyyy-MM`` months."""
    return (
        sketches.filter(F.col("month").between(start_month, end_month))
        .groupBy("segment")
        .agg(*_sketch_estimate_aggs())
    )


def estimate_distinct_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per segment and month, plus a rollup row per segment with the month ``all``."""
    period_sketches = sketches.withColumn(
        "month", F.explode(F.array("month", F.lit("all")))
    )
    return period_sketches.groupBy("segment", "month").agg(*_sketch_estimate_aggs())


def _sketch_estimate_aggs() -> list[Column]:
    distinct_aggs = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCHED
    ]
    return [F.sum("n_readings").alias("n_readings"), *distinct_aggs]


def _time_range_aggs() -> list[Column]:
    return [F.min("time").alias("first_time"), F.max("time").alias("last_time")]
