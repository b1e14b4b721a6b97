"""Numeric expressions that treat NaN and infinity as missing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature values closer than this differ by floating-point noise only.
FLOAT_TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Check whether a value is finite, preserving nulls. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(is_finite(value), value)


def round_probability(probability: Column) -> Column:
    """Round a probability or fraction to 12 decimal places so that summation order cannot break ties."""
    return F.rint(probability * 1e12) / 1e12


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integers or two durations using exact arithmetic, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def floor_log2(value: Column) -> Column:
    """Compute ``floor(log2(value))`` for ``value >= 1`` without floating-point logarithm error."""
    return F.length(F.bin(F.floor(value))) - 1


def power_of_two(exponent: Column) -> Column:
    """Return ``2 ** exponent`` as a long."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent)
