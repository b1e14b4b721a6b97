"""Per-job signal statistics computed in a single aggregation, as streaming state requires.

Results do not depend on row order. For batch jobs, :mod:`jobaugur.operators.summaries` computes the same values faster.

The aggregates use Spark SQL strings because building dozens of them as ``Column`` objects takes thousands of JVM calls.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobaugur.functions.timestamps import micros_between, start_of_day
from jobaugur.settings import Rules

_ORIGIN = date(2020, 1, 1)

# Cycle lengths in microseconds (about 1 ms and 3 hours). Both are prime so cycles don't align with minute boundaries.
_SHORT_CYCLE, _LONG_CYCLE = 1_009, 10_000_000_019


def reading_time_micros() -> Column:
    """Return a reading's time as integer microseconds since a fixed origin."""
    return micros_between(start_of_day(_ORIGIN), F.col("time"))


def time_axis_columns() -> dict[str, Column]:
    """Return the time columns that the aggregates depend on. Add them to the readings before aggregating."""
    micros = reading_time_micros()
    return {
        "_micros": micros,
        "_in_short_cycle": F.pmod(micros, F.lit(_SHORT_CYCLE)).cast("double"),
        "_in_long_cycle": F.pmod(micros, F.lit(_LONG_CYCLE)).cast("double"),
    }


def signal_statistics(rules: Rules) -> list[Column]:
    """Build a ``<signal>_<statistic>`` aggregate for each configured pair. Non-finite results become null."""
    return [
        _build_aggregate(signal, statistic)
        for signal in rules.signals
        for statistic in rules.statistics
    ]


def _build_aggregate(signal: str, statistic: str) -> Column:
    agg_sql = _AGGREGATES[statistic](f"`{signal}`")
    return F.expr(
        f"if(abs({agg_sql}) < double('inf'), {agg_sql}, NULL) AS `{signal}_{statistic}`"
    )


def _latest_reading_sql(value: str) -> str:
    """Build SQL for the latest non-null reading, breaking ties by the largest value.

    Hosts report at the same timestamp, so ``max_by`` would be nondeterministic.
    """
    return f"max(if({value} IS NULL, NULL, struct(_micros, {value} AS value)))"


def _slope_sql(value: str) -> str:
    """Build SQL for the least-squares slope per second, which is null with fewer than two distinct timestamps.

    A double cannot represent the mean of absolute timestamps precisely enough for closely spaced readings. Time is
    therefore taken modulo the shortest cycle that contains all the readings, which shifts the origin without a second
    pass; in the short cycle, values are small enough for plain sums. Distinct timestamps are checked explicitly because
    merging partial aggregates can produce a tiny nonzero variance when the true variance is zero.
    """
    first_time = f"min(if({value} IS NULL, NULL, _micros))"
    last_time = f"{_latest_reading_sql(value)}._micros"
    x = f"if({value} IS NULL, NULL, _in_short_cycle)"
    slope_from_sums = f"""try_divide(
        count({value}) * sum({x} * {value}) - sum({x}) * sum({value}),
        count({value}) * sum({x} * {x}) - sum({x}) * sum({x}))"""
    return f"""1e6 * CASE
        WHEN {first_time} = {last_time} THEN NULL
        WHEN pmod({first_time}, {_SHORT_CYCLE}) + {last_time} - {first_time} < {_SHORT_CYCLE} THEN {slope_from_sums}
        WHEN pmod({first_time}, {_LONG_CYCLE}) + {last_time} - {first_time} < {_LONG_CYCLE} THEN regr_slope({value}, _in_long_cycle)
        ELSE regr_slope({value}, _micros)
    END"""


_AGGREGATES: dict[str, Callable[[str], str]] = {
    "mean": "avg({})".format,
    "max": "max({})".format,
    "min": "min({})".format,
    "std": "stddev_samp({})".format,
    "last": lambda value: f"{_latest_reading_sql(value)}.value",
    "slope": _slope_sql,
}
