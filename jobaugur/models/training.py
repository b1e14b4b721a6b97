"""Shared training utilities for identifying trainable segments and partitioning their data."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_JOBS_PER_TASK = 25_000
MAX_JOBS_PER_TASK = 500_000


@dataclass(frozen=True)
class LabelCounts:
    """The size and class balance of a segment's training set."""

    n_jobs: int
    n_positive: int

    @property
    def base_rate(self) -> float:
        """The fraction of jobs that failed."""
        return self.n_positive / self.n_jobs

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes are present, as required to train a classifier."""
        return 0 < self.n_positive < self.n_jobs

    @property
    def balancing_weight(self) -> float | None:
        """The class weight that gives failures the same total weight as successes, or None if there are no failures."""
        return (
            (self.n_jobs - self.n_positive) / self.n_positive
            if self.n_positive
            else None
        )


def count_labels(train_df: DataFrame) -> dict[str, LabelCounts]:
    """Return the label counts of each segment that has training jobs."""
    rows = train_df.groupBy("segment").agg(F.count("*"), F.sum("label")).collect()
    return {
        segment: LabelCounts(n_jobs, n_positive)
        for segment, n_jobs, n_positive in sorted(rows)
    }


def repartition_for_training(
    jobs_df: DataFrame,
    n_jobs: int,
    min_jobs_per_task: int = MIN_JOBS_PER_TASK,
    core_share: float = 1.0,
) -> DataFrame:
    """Repartition ``n_jobs`` jobs for iterative training: all cores for large inputs, few partitions for small ones.

    Rows are partitioned and sorted by a hash of ``jid``, which randomizes their order and keeps training reproducible.
    ``core_share`` is the fraction of cores to target when several fits run concurrently.
    """
    n_cores = math.ceil(
        jobs_df.sparkSession.sparkContext.defaultParallelism * core_share
    )
    n_partitions = max(
        min(math.ceil(n_jobs / min_jobs_per_task), n_cores),
        math.ceil(n_jobs / MAX_JOBS_PER_TASK),
        1,
    )
    return jobs_df.repartition(n_partitions, "jid").sortWithinPartitions(
        F.xxhash64("jid")
    )
