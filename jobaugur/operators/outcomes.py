"""Reports on label distribution and target leakage in early-window features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobaugur.functions.early import early_window_end, within_time_limit_pct
from jobaugur.functions.labels import label_rule_name
from jobaugur.functions.numbers import floor_log2, power_of_two
from jobaugur.functions.timestamps import month_of
from jobaugur.operators.features import SWEEP_PERCENTS, unpivot_features
from jobaugur.operators.history import with_end_time
from jobaugur.settings import DEFAULT_RULES, Rules


def summarize_outcomes(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the matching label rule and the reading and job counts per segment and raw final state."""
    jobs = readings.groupBy("segment", "exitcode", "jid").agg(
        F.count("*").alias("n"),
        F.bool_or(within_time_limit_pct(rules.window_pct)).alias("early"),
    )
    return jobs.groupBy("segment", "exitcode").agg(
        label_rule_name(rules).alias("treatment"),
        F.sum("n").alias("n_readings"),
        F.count("jid").alias("n_jobs"),
        F.count(F.when(F.col("early"), F.col("jid"))).alias("n_early_jobs"),
    )


def compute_label_balance(jobs: DataFrame) -> DataFrame:
    """Compute the class balance per segment and start month, with segment totals under the month ``all``."""
    monthly = jobs.select(
        "segment",
        "label",
        F.explode(F.array(month_of(F.col("start_time")), F.lit("all"))),
    )
    return label_counts(monthly.withColumnRenamed("col", "month"), ["segment", "month"])


def label_counts(jobs: DataFrame, keys: Sequence[str] = ("segment",)) -> DataFrame:
    """Return the job, failure and success counts and the failure rate per group."""
    return jobs.groupBy(*keys).agg(
        F.count("*").alias("n_jobs"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
        F.avg("label").alias("failure_rate"),
    )


def compute_window_coverage(
    readings: DataFrame,
    percents: Sequence[int] = SWEEP_PERCENTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the jobs with a reading in the window, per segment and window size. Only these jobs can get features."""
    group_keys, percents = [*by, "segment"], sorted(set(percents))
    jobs = readings.groupBy(*group_keys, "jid").agg(
        F.array(*[F.count_if(within_time_limit_pct(pct)) for pct in percents]).alias(
            "inside"
        )
    )
    window_aggs = [
        F.struct(
            F.lit(pct).alias("window_pct"),
            F.count("jid").alias("n_jobs"),
            F.count(F.when(F.col("inside")[index] > 0, F.col("jid"))).alias(
                "n_covered"
            ),
            F.sum(F.col("inside")[index]).alias("n_readings_inside"),
        )
        for index, pct in enumerate(percents)
    ]
    coverage = (
        jobs.groupBy(*group_keys)
        .agg(F.array(*window_aggs).alias("windows"))
        .select(*group_keys, F.inline("windows"))
    )
    return coverage.withColumn(
        "uncovered_share", F.try_divide(F.col("n_jobs") - F.col("n_covered"), "n_jobs")
    )


def count_early_terminations(
    jobs: DataFrame, readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count jobs per final state by whether they end inside the early window, where row counts leak the end time."""
    end = F.col("end_time")
    end_category = (
        F.when(end.isNull() | (end < F.col("start_time")), "unknown")
        .when(end <= early_window_end(rules.window_pct), "inside")
        .otherwise("after")
    )
    counts = (
        with_end_time(jobs.filter(F.col("jid").isNotNull()), readings)
        .groupBy("segment", "exitcode", end_category.alias("ending"))
        .agg(
            F.count("*").alias("n_jobs"),
            F.avg(F.try_divide("n_rows_in_window", "n_hosts_in_window")).alias(
                "mean_rows_per_host"
            ),
        )
    )
    share = F.col("n_jobs") / F.sum("n_jobs").over(
        Window.partitionBy("segment", "exitcode")
    )
    return counts.select(
        "segment",
        "exitcode",
        "ending",
        "n_jobs",
        share.alias("share"),
        "mean_rows_per_host",
    )


def profile_leakage_proxies(jobs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the failure rate and lift per power-of-two bucket of each watch-list feature.

    Bucket 0 holds values below 1, and bucket -1 holds nulls.
    """
    value = F.col("value")
    bucket = (
        F.when(value.isNull(), -1)
        .when(value < 1, 0)
        .otherwise(power_of_two(floor_log2(value)))
    )
    bucket_counts = label_counts(
        unpivot_features(jobs, ["segment", "label"], rules.watch_list).withColumn(
            "bucket", bucket
        ),
        ["segment", "feature", "bucket"],
    )
    feature_window = Window.partitionBy("segment", "feature")
    lift = F.try_divide(
        "failure_rate",
        F.sum("n_positive").over(feature_window) / F.sum("n_jobs").over(feature_window),
    )
    return bucket_counts.select(
        "segment", "feature", "bucket", "n_jobs", "failure_rate", lift.alias("lift")
    )
