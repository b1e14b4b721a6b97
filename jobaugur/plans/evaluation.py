"""Jobs that evaluate submitted scores against actual outcomes, using each model's latest valid score per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobaugur.operators import binned_precision, calibration, precision, scores
from jobaugur.operators.history import with_end_time
from jobaugur.plans.dataset import Dataset
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources.tables import write_table


def average_precision(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact, non-interpolated average precision per model and segment."""
    return precision.average_precision(Dataset(spark, data_dir, rules).backtest())


def macro_average_precision(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank models by the unweighted mean of their per-segment validation average precision."""
    dataset = Dataset(spark, data_dir, rules)
    return precision.build_leaderboard(
        dataset.validation_backtest(), dataset.backtest_scores, rules
    )


def precision_recall_curve(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute precision and recall at every distinct score, for choosing an alert threshold."""
    return precision.compute_precision_recall_curve(
        Dataset(spark, data_dir, rules).backtest()
    )


def sliced_average_precision(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute average precision by month, queue and account to show where a model underperforms or degrades."""
    return precision.compute_sliced_average_precision(
        Dataset(spark, data_dir, rules).backtest()
    )


def approx_running_average_precision(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each model's cumulative average precision by day, to within 0.01."""
    return binned_precision.running_average_precision(
        Dataset(spark, data_dir, rules).backtest()
    )


def average_precision_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = 1_000,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for validation average precision, to detect undersized validation sets."""
    scored_jobs = Dataset(spark, data_dir, rules).validation_backtest()
    return binned_precision.average_precision_interval(scored_jobs, resamples=resamples)


def score_calibration(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare scores with observed failure rates. Calibration matters when scores are ranked alongside base rates."""
    return calibration.reliability_curve(Dataset(spark, data_dir, rules).backtest())


def isotonic_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fit an isotonic map from scores to failure rates and write it to ``calibration`` for use on new scores."""
    dataset = Dataset(spark, data_dir, rules, workdir)
    return write_table(
        calibration.fit_isotonic(dataset.backtest()), dataset.output("calibration")
    )


def alert_threshold_savings(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the core hours saved by true positives and put at risk by false positives at each alert threshold."""
    dataset = Dataset(spark, data_dir, rules)
    jobs = with_end_time(dataset.labeled_jobs(signals=False), dataset.telemetry)
    return scores.estimate_alert_savings(
        scores.join_latest_scores(dataset.backtest_scores, jobs), rules
    )
