"""Jobs that build features from telemetry readings, using the standard early window or an alternative."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobaugur.operators import features, history, keys, signals
from jobaugur.plans import stages
from jobaugur.plans.dataset import Dataset
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources.tables import write_table


def labeled_features(
    spark: SparkSession,
    data_dir: str,
    *,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate each finished job's early-window readings into one labeled row and write them to ``features``."""
    dataset = Dataset(spark, data_dir, rules, workdir)
    return stages.build_features(
        spark, dataset.path("telemetry"), dataset.output("features"), rules=rules
    )


def scoring_features(
    spark: SparkSession,
    data_dir: str,
    *,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build early-window features for jobs with unknown outcomes and write them to ``scoring_features``."""
    dataset = Dataset(spark, data_dir, rules, workdir)
    return stages.build_scoring_features(
        spark,
        dataset.path("scoring_telemetry"),
        dataset.output("scoring_features"),
        rules=rules,
    )


def early_window_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    window_pct: float | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Select the readings available at prediction time, for building further features without data leakage."""
    return features.filter_early_readings(
        Dataset(spark, data_dir, rules).telemetry, rules.override(window_pct=window_pct)
    )


def window_sweep_features(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: tuple[int, ...] = features.SWEEP_PERCENTS,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write labeled features for several window sizes to ``sweep_features``, partitioned by window size and segment."""
    dataset = Dataset(spark, data_dir, rules, workdir)
    sweep_features = features.window_sweep_features(dataset.telemetry, rules, percents)
    return write_table(
        sweep_features, dataset.output("sweep_features"), ["window_pct", "segment"]
    )


def fixed_horizon_features(
    spark: SparkSession,
    data_dir: str,
    *,
    minutes: float = 15,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build labeled features with a fixed cutoff after job start instead of a percentage of the time limit."""
    return features.build_fixed_horizon_features(
        Dataset(spark, data_dir, rules).telemetry, rules, minutes
    )


def cancelled_as_negative_features(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build labeled features that include cancelled jobs as negative (non-failure) examples."""
    return Dataset(spark, data_dir, rules.keeping_dropped_as_negative()).labeled_jobs(
        signals=True
    )


def resolved_key_features(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build labeled features per use of a job ID, for data in which the key audit finds reused IDs."""
    return keys.features_per_use(Dataset(spark, data_dir, rules).telemetry, rules)


def typical_runtime_profiles(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute runtime statistics for successful jobs by account, queue and core count."""
    return history.runtime_profiles(Dataset(spark, data_dir, rules).telemetry, rules)


def typical_runtime_window_features(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build labeled features with a window sized by the typical runtime of similar, previously completed jobs."""
    return history.typical_runtime_features(
        Dataset(spark, data_dir, rules).telemetry, rules
    )


def account_history_features(
    spark: SparkSession, data_dir: str, *, days: int = 30, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute point-in-time features from the account's recent failure history as of each run's start time."""
    return history.account_history(
        Dataset(spark, data_dir, rules).telemetry, rules, days
    )


def host_spread_features(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure signal dispersion across each job's hosts in the early window."""
    return signals.host_spread(Dataset(spark, data_dir, rules).telemetry, rules)


def early_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: int = signals.SEQUENCE_STEPS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Resample each labeled job's early window into fixed-length signal sequences for sequence models."""
    return signals.early_sequences(
        Dataset(spark, data_dir, rules).telemetry, rules, steps
    )
