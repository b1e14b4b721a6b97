"""Jobs that audit raw telemetry before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobaugur.operators import inventory, keys, outcomes, signals
from jobaugur.operators.features import SWEEP_PERCENTS
from jobaugur.plans import stages
from jobaugur.plans.dataset import Dataset
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources.tables import write_table


def key_reuse_audit(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check per segment whether ``jid`` is a safe grouping key, or whether reused ids would merge unrelated jobs."""
    return stages.audit_keys(
        spark, Dataset(spark, data_dir).path("telemetry"), rules=rules
    )


def job_key_spans(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each job id's first and last start time and submission count, to find reused ids and requeued jobs."""
    return keys.key_spans(Dataset(spark, data_dir, rules).telemetry, rules)


def reused_key_resolution(
    spark: SparkSession,
    data_dir: str,
    *,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Split each job id into its separate uses, writing the mapping from start time to use to ``key_uses``."""
    dataset = Dataset(spark, data_dir, rules, workdir)
    return keys.summarize_uses(
        write_table(
            keys.assign_uses(dataset.telemetry, rules), dataset.output("key_uses")
        )
    )


def static_attribute_conflicts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the jobs whose static attributes have conflicting values across readings."""
    return keys.attribute_conflicts(Dataset(spark, data_dir, rules).telemetry, rules)


def labeled_scoring_overlap(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the job ids in both the labeled and the scoring data, distinguishing shared jobs from reused ids."""
    dataset = Dataset(spark, data_dir, rules)
    return keys.shared_keys(
        dataset.telemetry, dataset.scoring_telemetry, dataset.required_ids
    )


def outcome_census(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the matching label rule and the reading and job counts for each raw final state."""
    return outcomes.summarize_outcomes(Dataset(spark, data_dir, rules).telemetry, rules)


def window_sweep_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: tuple[int, ...] = SWEEP_PERCENTS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report how many jobs have no readings, and therefore no features, at each window size."""
    return outcomes.compute_window_coverage(
        _union_labeled_and_scoring(Dataset(spark, data_dir, rules)),
        percents,
        by=["dataset"],
    )


def signal_profile(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Profile each signal in the labeled and the scoring data, to detect missing, constant or invalid values."""
    return signals.signal_profile(
        _union_labeled_and_scoring(Dataset(spark, data_dir, rules)),
        rules,
        by=["dataset"],
    )


def approx_signal_quantiles(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare signal percentiles inside and after the early window, to see how representative early readings are."""
    return signals.signal_quantiles(Dataset(spark, data_dir, rules).telemetry, rules)


def approx_distinct_census(
    spark: SparkSession,
    data_dir: str,
    *,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate distinct counts of jobs, hosts, accounts and users per month and overall.

    Writes mergeable sketches to ``monthly_sketches``, so counts for any range of months can be estimated later.
    """
    dataset = Dataset(spark, data_dir, rules, workdir)
    sketches = write_table(
        inventory.monthly_sketches(dataset.telemetry),
        dataset.output("monthly_sketches"),
    )
    return inventory.estimate_distinct_by_month(sketches)


def missing_file_hours(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find gaps in the hourly files over the training and validation period."""
    dataset = Dataset(spark, data_dir, rules)
    return inventory.find_missing_hours(dataset.telemetry, dataset.ranges)


def _union_labeled_and_scoring(dataset: Dataset) -> DataFrame:
    labeled = dataset.telemetry.select(
        *dataset.scoring_telemetry.columns, F.lit("labeled").alias("dataset")
    )
    return labeled.union(
        dataset.scoring_telemetry.withColumn("dataset", F.lit("scoring"))
    )
