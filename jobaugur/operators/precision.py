"""Exact precision, recall and step-wise average precision, for groups of any size.

Inputs have a ``failure_probability`` and a 0/1 ``label``. Tied scores form one step and nothing is interpolated, unlike
in MLlib's trapezoidal area under the curve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobaugur.functions.numbers import round_probability
from jobaugur.functions.timestamps import month_of
from jobaugur.operators.ordered import (
    with_cumulative_aggregates,
    group_sum,
    with_row_number,
    running_sum,
)
from jobaugur.operators.scores import MODEL_AND_SEGMENT
from jobaugur.settings import DEFAULT_RULES, Rules


def count_jobs_by_score(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count jobs (``n``) and ``positives`` per group and distinct ``score``, collapsing tied scores into one row."""
    return predictions.groupBy(*keys, F.col("failure_probability").alias("score")).agg(
        F.count("*").alias("n"), F.sum("label").alias("positives")
    )


def compute_threshold_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extend :func:`count_jobs_by_score` with the counts at or above each score and the group's ``all_positives``."""
    return with_cumulative_aggregates(
        count_jobs_by_score(predictions, keys),
        keys,
        [F.desc("score")],
        n_flagged=running_sum("n"),
        n_true=running_sum("positives"),
        all_positives=group_sum("positives"),
    )


def compute_precision_recall_curve(
    predictions: DataFrame, keys: Sequence[str] = MODEL_AND_SEGMENT
) -> DataFrame:
    """Compute precision and recall using each distinct score as an inclusive threshold."""
    return compute_threshold_counts(predictions, keys).select(
        *keys,
        F.col("score").alias("threshold"),
        "n_flagged",
        "n_true",
        (F.col("n_true") / F.col("n_flagged")).alias("precision_at"),
        F.try_divide("n_true", "all_positives").alias("recall_at"),
    )


def average_precision(
    predictions: DataFrame, keys: Sequence[str] = MODEL_AND_SEGMENT
) -> DataFrame:
    """Return ``n_jobs``, ``n_positive`` and ``average_precision`` (null unless both classes occur) per group."""
    return (
        compute_threshold_counts(predictions, keys)
        .groupBy(*keys)
        .agg(*average_precision_aggs())
    )


def average_precision_aggs() -> list[Column]:
    """Return the aggregates that reduce a group's :func:`compute_threshold_counts` to its :func:`average_precision`."""
    n_jobs = F.sum("n")
    n_positive = F.sum("positives")
    weighted_precision_sum = F.sum(
        F.col("positives") * (F.col("n_true") / F.col("n_flagged"))
    )
    avg_precision = F.when(
        n_positive < n_jobs,
        round_probability(F.try_divide(weighted_precision_sum, n_positive)),
    )
    return [
        n_jobs.alias("n_jobs"),
        n_positive.alias("n_positive"),
        avg_precision.alias("average_precision"),
    ]


def compute_sliced_average_precision(predictions: DataFrame) -> DataFrame:
    """Compute average precision for each start month, queue and account, and its lift over the slice's failure rate."""
    slices = (
        predictions.withColumn("month", month_of(F.col("start_time")))
        .unpivot(
            [*MODEL_AND_SEGMENT, "failure_probability", "label"],
            ["month", "queue", "account"],
            "dimension",
            "slice_value",
        )
        .filter(F.col("slice_value").isNotNull())
    )
    lift = F.try_divide("average_precision", F.col("n_positive") / F.col("n_jobs"))
    return average_precision(
        slices, [*MODEL_AND_SEGMENT, "dimension", "slice_value"]
    ).withColumn("lift", lift)


def build_leaderboard(
    predictions: DataFrame, models: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank every ``model_name`` in ``models`` by average precision, macro-averaged over segments.

    Segments are never pooled, so small and large sites have equal weight. ``macro_ap`` is null for a model that has no
    average precision in one of the segments.
    """
    ap_columns = {f"ap_{segment.lower()}": segment for segment in rules.segments}
    model_metrics = (
        average_precision(predictions)
        .unionByName(models.select("model_name").distinct(), allowMissingColumns=True)
        .groupBy("model_name")
        .agg(
            F.coalesce(F.sum("n_jobs"), F.lit(0)).alias("n_jobs"),
            *[
                F.max(
                    F.when(F.col("segment") == segment, F.col("average_precision"))
                ).alias(name)
                for name, segment in ap_columns.items()
            ],
        )
        .withColumn("macro_ap", sum(map(F.col, ap_columns)) / len(ap_columns))
    )
    ranked = with_row_number(
        model_metrics,
        [],
        [F.round("macro_ap", 9).desc_nulls_last(), "model_name"],
        "place",
    )
    return ranked.withColumn("place", F.col("place").cast("int"))
