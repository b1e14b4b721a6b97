"""Compute average precision over many subsets of one scored dataset: cumulative daily windows or bootstrap resamples.

To avoid re-sorting the jobs for each subset, Spark sorts them once into score bins, and each subset is represented as
a histogram over those bins. A bin is either a single score, which is exact, or a score range that contains less than a
fraction ``e`` of the positives. Precision within such a range is bounded by its best-case and worst-case orderings,
which limits the error in average precision to about ``e * (1.5 + ln(1 / e))``. The bin count depends only on ``e``, so
the NumPy steps process a fixed amount of data regardless of the number of jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobaugur.functions.numbers import floor_log2, power_of_two, integer_divide
from jobaugur.operators.joins import SkewAwareLookup
from jobaugur.operators.ordered import with_cumulative_aggregates, running_sum
from jobaugur.operators.precision import (
    average_precision_aggs,
    count_jobs_by_score,
    compute_threshold_counts,
)
from jobaugur.operators.scores import MODEL_AND_SEGMENT
from jobaugur.workspace import checkpoint

# Resolution is 1 / e. These values keep the error below 0.01 for daily metrics and below 0.001 for resamples.
DAILY_RESOLUTION = 1_024
BOOTSTRAP_RESOLUTION = 16_384

# A bootstrap confidence interval is unreliable if either class has fewer jobs than this.
MIN_JOBS_PER_LABEL = 30


def running_average_precision(
    scores_df: DataFrame,
    keys: Sequence[str] = MODEL_AND_SEGMENT,
    resolution: int = DAILY_RESOLUTION,
) -> DataFrame:
    """For each job start date, compute the approximate average precision of all jobs started on or before it.

    Early days have few positives and need finer bins, so days are grouped into eras, each with its own bins. A new era
    starts whenever the cumulative positive count doubles. The result is exact below ``2 * resolution`` positives.
    """
    score_counts_df = checkpoint(
        count_jobs_by_score(
            scores_df.withColumn("as_of_date", F.col("start_time").cast("date")),
            [*keys, "as_of_date"],
        )
    )
    date_window = Window.partitionBy(*keys).orderBy("as_of_date")
    cumulative_positives = F.sum("positives").over(date_window)
    eras_df = (
        score_counts_df.groupBy(*keys, "as_of_date")
        .agg(F.sum("positives").alias("positives"))
        .select(
            *keys,
            "as_of_date",
            floor_log2(_bin_size(cumulative_positives, resolution)).alias("own_era"),
        )
        .withColumn("last_era", F.max("own_era").over(Window.partitionBy(*keys)))
    )
    era_counts_df = (
        SkewAwareLookup(eras_df, [*keys, "as_of_date"])
        .attach(score_counts_df)
        .withColumn("era", F.explode(F.sequence("own_era", "last_era")))
        # Counts carried forward into a later era get a null date, so they aggregate into that era's initial totals.
        .withColumn(
            "as_of_date", F.when(F.col("era") == F.col("own_era"), F.col("as_of_date"))
        )
    )
    era_keys = [*keys, "era"]
    ranked_df = with_cumulative_aggregates(
        era_counts_df,
        era_keys,
        [F.desc("score")],
        with_ties=True,
        n_true=running_sum("positives"),
    )
    positives_at_score = F.sum("positives").over(Window.partitionBy(*era_keys, "score"))
    binned_df = (
        ranked_df.withColumn(
            "bin",
            _bin_index(F.col("n_true"), positives_at_score, power_of_two(F.col("era"))),
        )
        .groupBy(*era_keys, "as_of_date", "bin")
        .agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
    )

    def compute_daily_ap(key: tuple, counts_pdf: pd.DataFrame) -> pd.DataFrame:
        return _daily_precision(counts_pdf).assign(
            **dict(zip(keys, key[:-1], strict=True))
        )

    metrics_ddl = (
        "as_of_date date, n_jobs long, n_positive long, approx_average_precision double"
    )
    return binned_df.groupBy(*era_keys).applyInPandas(
        compute_daily_ap, _keyed_schema(scores_df, keys, metrics_ddl)
    )


def average_precision_interval(
    scores_df: DataFrame,
    keys: Sequence[str] = MODEL_AND_SEGMENT,
    *,
    resamples: int = 1_000,
    seed: int = 42,
    resolution: int = BOOTSTRAP_RESOLUTION,
) -> DataFrame:
    """Compute exact average precision per group, with a 95% percentile bootstrap confidence interval.

    Sampling jobs with replacement is equivalent to one multinomial draw over bins and labels, so resampling does not
    rescan the jobs or depend on how they are partitioned.
    """
    thresholds_df = compute_threshold_counts(scores_df, keys)
    score_bin = _bin_index(
        F.col("n_true"),
        F.col("positives"),
        _bin_size(F.col("all_positives"), resolution),
    )
    binned_df = thresholds_df.groupBy(*keys, score_bin.alias("bin")).agg(
        F.sum("n").alias("n"), F.sum("positives").alias("positives")
    )

    def compute_interval(key: tuple, counts_pdf: pd.DataFrame) -> pd.DataFrame:
        low, high = _bootstrap_bounds(counts_pdf.sort_values("bin"), resamples, seed)
        return pd.DataFrame([(*key, low, high)], columns=[*keys, "ap_low", "ap_high"])

    bounds_df = binned_df.groupBy(*keys).applyInPandas(
        compute_interval,
        _keyed_schema(scores_df, keys, "ap_low double, ap_high double"),
    )
    return (
        thresholds_df.groupBy(*keys)
        .agg(*average_precision_aggs())
        .drop("n_positive")
        .join(bounds_df, list(keys), "left")
    )


def _bin_size(positives: Column, resolution: int) -> Column:
    return F.greatest(integer_divide(positives, F.lit(resolution)), F.lit(1))


def _bin_index(
    cumulative_positives: Column, positives_at_score: Column, size: Column
) -> Column:
    """Return a bin index in descending score order. A score reaching a multiple of ``size`` positives is its own bin."""
    return integer_divide(
        cumulative_positives - positives_at_score, size
    ) + integer_divide(cumulative_positives, size)


def _keyed_schema(df: DataFrame, keys: Sequence[str], metrics_ddl: str) -> StructType:
    return StructType([*df.select(*keys).schema, *StructType.fromDDL(metrics_ddl)])


def _binned_average_precision(bin_counts: np.ndarray, positives: np.ndarray) -> float:
    """Compute average precision from bins in descending score order, treating each bin as one threshold."""
    precision = positives.cumsum() / np.maximum(bin_counts.cumsum(), 1)
    return min(float((positives * precision).sum() / max(positives.sum(), 1)), 1.0)


def _daily_precision(counts_pdf: pd.DataFrame) -> pd.DataFrame:
    bins, bin_indices = np.unique(counts_pdf["bin"], return_inverse=True)
    counts = counts_pdf[["n", "positives"]].to_numpy()
    totals = np.zeros((len(bins), 2), dtype=np.int64)
    is_carried_forward = counts_pdf["as_of_date"].isna().to_numpy()
    totals[bin_indices[is_carried_forward]] = counts[is_carried_forward]
    results = []
    for day, row_indices in sorted(counts_pdf.groupby("as_of_date").indices.items()):
        totals[bin_indices[row_indices]] += counts[row_indices]
        n_jobs, n_positive = totals.sum(axis=0)
        results.append(
            (
                day,
                n_jobs,
                n_positive,
                (
                    _binned_average_precision(*totals.T)
                    if 0 < n_positive < n_jobs
                    else None
                ),
            )
        )
    return pd.DataFrame(
        results,
        columns=["as_of_date", "n_jobs", "n_positive", "approx_average_precision"],
    )


def _bootstrap_bounds(
    counts_pdf: pd.DataFrame, resamples: int, seed: int
) -> tuple[float | None, float | None]:
    label_counts = np.stack(
        [counts_pdf["positives"], counts_pdf["n"] - counts_pdf["positives"]]
    )
    if label_counts.sum(axis=1).min() < MIN_JOBS_PER_LABEL:
        return None, None
    rng = np.random.default_rng(seed)
    n_jobs = label_counts.sum()
    ap_samples = []
    for _ in range(resamples):
        positives, negatives = rng.multinomial(
            n_jobs, label_counts.ravel() / n_jobs
        ).reshape(label_counts.shape)
        ap_samples.append(_binned_average_precision(positives + negatives, positives))
    low, high = np.quantile(ap_samples, [0.025, 0.975])
    return float(low), float(high)
