"""Reliability curves and isotonic regression for probability calibration."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobaugur.operators.joins import SkewAwareLookup
from jobaugur.operators.ordered import (
    with_cumulative_aggregates,
    with_range_blocks,
    running_max,
)
from jobaugur.operators.precision import count_jobs_by_score
from jobaugur.operators.scores import MODEL_AND_SEGMENT

# Number of adjacent blocks that one task merges at each level of the tree reduction.
_FAN_IN = 64


def reliability_curve(
    scored: DataFrame, keys: Sequence[str] = MODEL_AND_SEGMENT, bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed failure rate and Brier score for each equal-width score bin."""
    score = F.col("failure_probability")
    label = F.col("label")
    score_bin = F.least(F.floor(score * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(*keys, score_bin.alias("score_bin")).agg(
        F.count("*").alias("n_jobs"),
        F.avg(score).alias("mean_probability"),
        F.avg(label).alias("failure_rate"),
        F.avg((score - label) * (score - label)).alias("brier"),
    )


def fit_isotonic(
    scored: DataFrame, keys: Sequence[str] = MODEL_AND_SEGMENT
) -> DataFrame:
    """Fit an isotonic regression per group and return the calibrated failure rate for each distinct score.

    The pool adjacent violators algorithm (PAVA) gives the same result in any merge order, so each block of scores is
    pooled independently and adjacent blocks are merged in a tree reduction. Pools have distinct rates, and ``n`` jobs
    allow only about ``n ** (2 / 3)`` distinct rates, so each level shrinks the input to the next.
    """
    blocks = with_range_blocks(count_jobs_by_score(scored, keys), keys, ["score"])
    pools = blocks
    max_block_id = blocks.agg(F.max("_block")).first()[0] or 0
    while True:
        pools = pools.groupBy(*keys, "_block").applyInPandas(
            _pool_adjacent_violators, blocks.schema
        )
        if max_block_id == 0:
            break
        pools = pools.withColumn(
            "_block", F.floor(F.col("_block") / _FAN_IN).cast("int")
        )
        max_block_id //= _FAN_IN

    steps = pools.select(
        *keys, "score", (F.col("positives") / F.col("n")).alias("calibrated")
    )
    return _look_up_steps(
        blocks.select(*keys, "score", F.col("n").alias("n_jobs")), steps, keys
    )


def calibrate(
    scores: DataFrame, isotonic_fit: DataFrame, keys: Sequence[str] = MODEL_AND_SEGMENT
) -> DataFrame:
    """Add a ``calibrated`` column to new scores using the output of :func:`fit_isotonic`.

    Each score maps to the value of the nearest fitted score at or below it, or to the lowest value if there is none.
    The result is null for null scores and for groups that were not fitted.
    """
    steps = isotonic_fit.groupBy(*keys, "calibrated").agg(F.min("score").alias("score"))
    lower_bounds = isotonic_fit.groupBy(*keys).agg(
        F.min("calibrated").alias("calibrated"), F.lit(float("-inf")).alias("score")
    )
    distinct_scores = (
        scores.select(*keys, F.col("failure_probability").alias("score"))
        .dropna(subset=["score"])
        .distinct()
    )
    calibrated_scores = _look_up_steps(
        distinct_scores, steps.unionByName(lower_bounds), keys
    )
    return SkewAwareLookup(calibrated_scores, [*keys, "score"]).attach(
        scores, [*keys, "failure_probability"]
    )


def _look_up_steps(
    scores: DataFrame, steps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """As-of join each score to the last step at or below it. Step values never decrease, so a running max suffices."""
    combined = scores.unionByName(
        steps.withColumnRenamed("calibrated", "_step"), allowMissingColumns=True
    )
    filled = with_cumulative_aggregates(
        combined,
        keys,
        ["score", F.asc_nulls_last("_step")],
        calibrated=running_max("_step"),
    )
    return filled.where(F.col("_step").isNull()).drop("_step")


def _pool_adjacent_violators(cells: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent pools until failure rates are strictly increasing. Each pool is keyed by its lowest score."""
    cells = cells.sort_values("score")
    pools: list[tuple[int, int, int]] = []
    for start_index, (n, positives) in enumerate(
        zip(cells["n"].tolist(), cells["positives"].tolist(), strict=True)
    ):
        while pools and pools[-1][2] * n >= positives * pools[-1][1]:
            start_index, pooled_n, pooled_positives = pools.pop()
            n = n + pooled_n
            positives = positives + pooled_positives
        pools.append((start_index, n, positives))
    start_indices, pool_sizes, positive_counts = map(list, zip(*pools, strict=True))
    return cells.iloc[start_indices].assign(n=pool_sizes, positives=positive_counts)
