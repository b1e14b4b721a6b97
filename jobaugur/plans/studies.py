"""Jobs that analyze the feature table for label balance, leakage, redundancy and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobaugur.operators import correlation, distributions, outcomes
from jobaugur.plans import stages
from jobaugur.plans.dataset import Dataset
from jobaugur.settings import DEFAULT_RULES, Rules


def label_balance(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the overall and monthly failure rate per segment."""
    return outcomes.compute_label_balance(
        Dataset(spark, data_dir, rules).labeled_jobs(signals=False)
    )


def feature_correlation_study(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 15,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank numeric features by correlation with the failure label, flagging top features and suspected leakage."""
    dataset = Dataset(spark, data_dir, rules, workdir)
    stages.build_features(
        spark, dataset.path("telemetry"), dataset.output("features"), rules=rules
    )
    return stages.study_features(
        spark, dataset.output("features"), top=top, rules=rules
    )


def feature_redundancy(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute pairwise correlations of numeric features to find redundancy and proxies for suspected leakage."""
    return correlation.pair_correlations(
        Dataset(spark, data_dir, rules).labeled_jobs(signals=True)
    )


def early_termination_audit(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count jobs that terminate within their early window, where the termination can leak into their features."""
    dataset = Dataset(spark, data_dir, rules)
    return outcomes.count_early_terminations(
        dataset.labeled_jobs(signals=False), dataset.telemetry, rules
    )


def leakage_proxy_profile(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report failure rates per value bucket of each watch-list feature to reveal nonlinear relationships."""
    needs_signals = any(name in rules.statistic_columns for name in rules.watch_list)
    return outcomes.profile_leakage_proxies(
        Dataset(spark, data_dir, rules).labeled_jobs(signals=needs_signals), rules
    )


def feature_drift(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the distribution drift of each numeric feature between training and scoring jobs."""
    dataset = Dataset(spark, data_dir, rules)
    return distributions.compute_feature_drift(
        dataset.train(signals=True), dataset.scoring_jobs(signals=True)
    )


def approx_feature_bins(
    spark: SparkSession, data_dir: str, *, bins: int = 256, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute approximate quantile bin edges of each numeric training feature, for histograms and monitoring."""
    return distributions.feature_bins(
        Dataset(spark, data_dir, rules).train(signals=True), bins
    )
