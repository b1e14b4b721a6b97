"""Aggregate early-window readings into per-job features and labels.

Jobs are keyed by ``segment`` and ``jid``. Within a segment, readings with a null ``jid`` are grouped as one job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from jobaugur.errors import LeakageError, SettingsError
from jobaugur.functions.early import within_time_limit_pct, within_minutes
from jobaugur.functions.labels import has_eligible_state, label
from jobaugur.functions.timestamps import seconds_between
from jobaugur.operators.summaries import summarize_readings
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources.schemas import feature_schema

# Job-level columns, which should be constant across all readings of a job.
REQUEST_ATTRIBUTES = (
    "start_time",
    "submit_time",
    "timelimit",
    "nhosts",
    "ncores",
    "account",
    "queue",
)
STATIC_ATTRIBUTES = ("exitcode", *REQUEST_ATTRIBUTES)

# Default window sizes for a sweep, as percentages of the time limit.
SWEEP_PERCENTS = (5, 10, 15, 20)


def filter_early_readings(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the readings available at prediction time, keeping their signals and dropping outcome columns."""
    return readings.filter(within_time_limit_pct(rules.window_pct)).select(
        "segment",
        "jid",
        "host",
        "time",
        seconds_between(F.col("start_time"), F.col("time")).alias(
            "seconds_since_start"
        ),
        *rules.signals,
    )


def build_scoring_features(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one feature row per job with an early reading, regardless of its final state."""
    jobs = _summarize_jobs(
        readings.filter(within_time_limit_pct(rules.window_pct)), rules, (), ()
    )
    return _validate_features(
        jobs.select(*feature_schema(rules, labeled=False).names), rules
    )


def labeled_features(
    readings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    window: Column | None = None,
    by: Sequence[str] = (),
    smallest: Sequence[str] = (),
    extra: Mapping[str, Column] | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Build one feature row per finished job that has an early reading and a final state that maps to a label.

    Args:
        window: Predicate on readings that overrides the default window, a percentage of the time limit.
        by: Additional grouping columns, placed first in the output. For an array column, a reading counts once per
            element.
        smallest: Additional reading columns to aggregate with ``min`` and include in the output.
        extra: Derived columns by name, computed from the aggregated row and ``last_time``, its latest reading time.
        sizes: Precomputed ``count_readings`` over a superset of the early readings. Avoids a scan of ``readings``.
    """
    extra = extra or {}
    window = within_time_limit_pct(rules.window_pct) if window is None else window
    jobs = _summarize_jobs(
        readings.filter(has_eligible_state(rules) & window),
        rules,
        by,
        ["exitcode", *smallest],
        sizes,
    )
    labeled = jobs.withColumns({"label": label(rules), **extra}).filter(
        F.col("label").isNotNull()
    )
    return _validate_features(
        labeled.select(*by, *feature_schema(rules).names, *smallest, *extra), rules
    )


def window_sweep_features(
    readings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Build labeled features for several window sizes at once, identified by ``window_pct``.

    Each reading is shuffled only once, even if it falls in multiple windows.
    """
    if not percents:
        raise SettingsError("a window sweep needs at least one percentage")
    window_pcts = F.array(
        *[F.when(within_time_limit_pct(pct), pct) for pct in sorted(set(percents))]
    )
    # With a negative time limit, the smallest percentage gives the widest window.
    in_any_window = within_time_limit_pct(max(percents)) | within_time_limit_pct(
        min(percents)
    )
    return labeled_features(
        readings.withColumn("window_pct", window_pcts),
        rules,
        window=in_any_window,
        by=["window_pct"],
    )


def build_fixed_horizon_features(
    readings: DataFrame, rules: Rules = DEFAULT_RULES, minutes: float = 15
) -> DataFrame:
    """Build labeled features over a fixed window, adding the seconds from job start to the last reading within it."""
    last_seen_sec = seconds_between(F.col("start_time"), F.col("last_time"))
    return labeled_features(
        readings,
        rules,
        window=within_minutes(minutes),
        extra={"last_seen_sec": last_seen_sec},
    )


def select_feature_inputs(
    readings: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Prune readings ahead of a join to the rows and columns needed for labeled features, plus ``keep`` columns."""
    columns = [
        "segment",
        "jid",
        "host",
        "time",
        *STATIC_ATTRIBUTES,
        *rules.signals,
        *keep,
    ]
    return readings.filter(has_eligible_state(rules)).select(*columns)


def with_request_features(jobs: DataFrame) -> DataFrame:
    """Add features derived from :data:`REQUEST_ATTRIBUTES`, which must already be aggregated per job with ``min``.

    The attributes repeat on every reading. Taking the minimum keeps the result deterministic when values conflict.
    """
    wait_time_sec = seconds_between(F.col("submit_time"), F.col("start_time"))
    return jobs.withColumns(
        {"timelimit_min": F.col("timelimit"), "wait_time_sec": wait_time_sec}
    )


def get_numeric_feature_columns(features: DataFrame) -> list[str]:
    """Return the names of a feature table's numeric columns, excluding the label."""
    numeric_cols = [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name != "label"]


def unpivot_features(
    features: DataFrame,
    id_cols: Sequence[str],
    feature_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot features to long format: ``id_cols``, ``feature`` and ``value``. Defaults to all numeric features."""
    feature_cols = (
        get_numeric_feature_columns(features)
        if feature_cols is None
        else list(feature_cols)
    )
    double_cols = [
        F.nanvl(F.col(name).cast("double"), F.lit(None)).alias(name)
        for name in feature_cols
    ]
    return features.select(*id_cols, *double_cols).unpivot(
        list(id_cols), feature_cols, "feature", "value"
    )


def validate_no_leakage(
    columns: Iterable[str], banned_cols: Iterable[str], context: str
) -> None:
    """Raise ``LeakageError`` if any column is banned. Matching is case-insensitive, like Spark's name resolution."""
    banned_lower = {name.lower() for name in banned_cols}
    if leaked_cols := [name for name in columns if name.lower() in banned_lower]:
        raise LeakageError(
            f"{leaked_cols} would reveal the outcome and may not be in {context}"
        )


def _validate_features(features: DataFrame, rules: Rules) -> DataFrame:
    """Check for leakage. ``exitcode`` is allowed as the label's source; model inputs are validated separately."""
    validate_no_leakage(
        features.columns, set(rules.banned_columns) - {"exitcode"}, "a feature table"
    )
    return features


def _summarize_jobs(
    readings: DataFrame,
    rules: Rules,
    by: Sequence[str],
    extra_attributes: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Aggregate windowed readings per job.

    Without signal statistics or extra grouping columns, use a plain aggregation so Spark can prune an unused host count.
    """
    keys = ["jid", "segment", *by]
    attributes = [*REQUEST_ATTRIBUTES, *extra_attributes]
    if rules.statistic_columns or by:
        return with_request_features(
            summarize_readings(readings, keys, attributes, rules, sizes)
        )
    count_aggs = F.count("*").alias("n_rows_in_window"), F.count_distinct("host").alias(
        "n_hosts_in_window"
    )
    min_aggs = [F.min(name).alias(name) for name in attributes]
    return with_request_features(
        readings.groupBy(*keys).agg(
            *min_aggs, *count_aggs, F.max("time").alias("last_time")
        )
    )
