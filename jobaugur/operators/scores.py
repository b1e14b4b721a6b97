"""Validate and deduplicate model scores, join them to jobs, and estimate the impact of alerting on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobaugur.functions.early import early_window_end
from jobaugur.functions.identity import row_id
from jobaugur.functions.timestamps import seconds_between
from jobaugur.settings import DEFAULT_RULES, Rules

MODEL_AND_SEGMENT = ("model_name", "segment")


def is_valid_score() -> Column:
    """Return whether a score has a ``row_id`` and a probability in [0, 1]. The result is never null."""
    return F.col("row_id").isNotNull() & F.coalesce(
        F.col("failure_probability").between(0, 1), F.lit(False)
    )


def latest_score_agg() -> Column:
    """Return an aggregate that selects the ``scored_at`` and ``failure_probability`` of the latest score.

    A null timestamp sorts as the oldest, and ties go to the higher probability.
    """
    return F.max(F.struct("scored_at", "failure_probability"))


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid score for each model and ``row_id``."""
    return (
        scores.filter(is_valid_score())
        .groupBy("row_id", "model_name")
        .agg(latest_score_agg().alias("newest"))
        .select(
            "model_name", "row_id", "newest.failure_probability", "newest.scored_at"
        )
    )


def join_latest_scores(scores: DataFrame, jobs: DataFrame) -> DataFrame:
    """Inner join jobs to each model's latest valid score, dropping unmatched scores and jobs."""
    return jobs.withColumn("row_id", row_id()).join(get_latest_scores(scores), "row_id")


def get_top_risk_jobs(predictions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` jobs most likely to fail per model, segment and start date.

    Spark keeps only each task's ``top_n`` jobs per group before the shuffle, so a busy day is not a hot key.
    """
    partition_keys = [*MODEL_AND_SEGMENT, "start_date"]
    rank = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(
            F.desc("failure_probability"), "jid"
        )
    )
    return (
        predictions.withColumn("start_date", F.col("start_time").cast("date"))
        .select(
            *partition_keys,
            rank.alias("place"),
            "jid",
            "failure_probability",
            "account",
            "queue",
            "ncores",
        )
        .filter(F.col("place") <= top_n)
    )


def estimate_alert_savings(
    predictions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    threshold_pcts: Sequence[int] = range(10, 100, 10),
) -> DataFrame:
    """Sum the core hours that alerted jobs have remaining at decision time, per threshold.

    Hours count as saved for true positives and as risked for false positives. ``predictions`` holds labeled jobs with
    their scores and their ``end_time``.
    """
    remaining_hours = (
        seconds_between(early_window_end(rules.window_pct), F.col("end_time")) / 3600
    )
    core_hours = F.greatest("ncores", F.lit(0)) * F.greatest(
        remaining_hours, F.lit(0.0)
    )
    alerted = F.col("failure_probability") >= F.col("threshold_pct") / 100
    failed = F.col("label") == 1
    return (
        predictions.withColumn("core_hours", core_hours)
        .withColumn("threshold_pct", F.explode(F.lit(sorted(set(threshold_pcts)))))
        .groupBy(*MODEL_AND_SEGMENT, "threshold_pct")
        .agg(
            F.count_if(alerted).alias("n_alerts"),
            F.count_if(alerted & failed).alias("n_true"),
            F.sum(F.when(alerted & failed, F.col("core_hours")).otherwise(0.0)).alias(
                "saved_core_hours"
            ),
            F.sum(F.when(alerted & ~failed, F.col("core_hours")).otherwise(0.0)).alias(
                "risked_core_hours"
            ),
        )
    )


def compute_confusion_matrix(
    predictions: DataFrame, keys: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix per group, treating scores at or above ``threshold`` as predicted failures."""
    alerted = F.col("failure_probability") >= threshold
    failed = F.col("label") == 1
    return predictions.groupBy(*keys).agg(
        F.count_if(alerted & failed).alias("n_hits"),
        F.count_if(alerted & ~failed).alias("n_false_alarms"),
        F.count_if(~alerted & failed).alias("n_misses"),
        F.count_if(~alerted & ~failed).alias("n_quiet"),
    )
