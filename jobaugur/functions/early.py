"""Expressions for the early window: the readings available when a job's outcome is predicted.

Each predicate uses only the reading's own values, with an inclusive upper bound at microsecond precision and no lower
bound. Null inputs evaluate to null, so filters exclude those rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobaugur.functions.numbers import clamp
from jobaugur.functions.timestamps import micros_between

MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)

# Schedulers encode "unlimited" as a huge number, so cap durations well below the overflow limit.
_MAX_DURATION = timedelta(days=10_000_000)


def percent_as_duration(amount: Column, unit: timedelta, pct: float) -> Column:
    """Return ``pct`` percent of an integer number of time units as a duration."""
    scaled_unit = unit * pct / 100
    max_amount = _MAX_DURATION // max(scaled_unit, timedelta.resolution)
    return F.lit(scaled_unit) * clamp(amount, -max_amount, max_amount)


def elapsed_since_start() -> Column:
    """Return the time elapsed between the job's start and the reading."""
    return F.lit(timedelta(microseconds=1)) * micros_between(
        F.col("start_time"), F.col("time")
    )


def within_time_limit_pct(pct: float) -> Column:
    """Check whether a reading falls within the first ``pct`` percent of its job's time limit."""
    return elapsed_since_start() <= percent_as_duration(F.col("timelimit"), MINUTE, pct)


def within_minutes(minutes: float) -> Column:
    """Check whether a reading falls within the first ``minutes`` of its job, regardless of the time limit."""
    return elapsed_since_start() <= F.lit(MINUTE * minutes)


def early_window_end(pct: float) -> Column:
    """Return the end of a feature row's early window, which is its decision time."""
    return F.col("start_time") + percent_as_duration(
        F.col("timelimit_min"), MINUTE, pct
    )
