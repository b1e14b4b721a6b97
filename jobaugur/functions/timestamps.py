"""Date and time arithmetic on ``timestamp_ntz`` columns.

``timestamp_diff``, ``date_trunc`` and ``date_format`` convert these values through the session time zone, which shifts
any that fall in a daylight saving gap. The expressions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` as an exact number of microseconds."""
    return _epoch_micros(end) - _epoch_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def calendar_days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days from ``start`` to ``end``."""
    return F.datediff(end.cast("date"), start.cast("date")).cast("long")


def month_of(timestamp: Column) -> Column:
    """Return the month as ``yyyy-MM``, or ``unknown`` for null."""
    return F.coalesce(
        F.substring(timestamp.cast("date").cast("string"), 1, 7), F.lit("unknown")
    )


def hour_of(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def _epoch_micros(timestamp: Column) -> Column:
    """Return the underlying epoch microseconds, avoiding the per-row calendar conversion of timestamp subtraction.

    With any format argument, ``to_timestamp_ltz`` only reinterprets a ``timestamp_ntz`` value. Without one, it applies
    the session time zone.
    """
    return F.unix_micros(F.to_timestamp_ltz(timestamp, F.lit("yyyy")))
