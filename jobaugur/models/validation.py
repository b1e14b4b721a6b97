"""Evaluate models and compare model variants on the validation split."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobaugur.models.boosting import ModelSet, TrainingSet
from jobaugur.models.sequence import SequenceModels
from jobaugur.operators.precision import average_precision
from jobaugur.operators.splits import select_split
from jobaugur.settings import Rules


@dataclass(frozen=True)
class Trial:
    """One fitted variant in a model comparison.

    Attributes:
        variant: The values that identify this trial, keyed by output column name.
        split: The trial's jobs, with a ``split`` column that marks the training and validation rows.
    """

    variant: Mapping[str, int | str]
    split: DataFrame
    models: ModelSet | SequenceModels


def fit_screening_trial(
    variant: Mapping[str, int | str], split_df: DataFrame, rules: Rules
) -> Trial:
    """Fit the lightweight screening models used for comparisons on the training rows of ``split_df``."""
    return Trial(
        variant,
        split_df,
        TrainingSet(select_split(split_df, "train"), rules.screening, rules).fit(),
    )


def validation_scores(
    models: ModelSet | SequenceModels, split_df: DataFrame
) -> DataFrame:
    """Return the label and score of each validation job whose segment has a model."""
    return models.score(select_split(split_df, "val"), ["segment", "jid", "label"])


def validation_metrics(
    scores_df: DataFrame, keys: Sequence[str] = ("segment",)
) -> DataFrame:
    """Compute each group's average precision ``val_auprc`` and its baseline, the failure rate ``val_rate``."""
    return average_precision(scores_df, keys).select(
        *keys,
        (F.col("n_positive") / F.col("n_jobs")).alias("val_rate"),
        F.col("average_precision").alias("val_auprc"),
    )


def trial_scores(trials: Sequence[Trial]) -> DataFrame:
    """Union the :func:`validation_scores` of all trials, tagged with their variant columns."""
    return _union_trials(
        trials, lambda trial: validation_scores(trial.models, trial.split)
    )


def trial_summary(trials: Sequence[Trial], scores_df: DataFrame) -> DataFrame:
    """Compute ``n_train``, ``n_val``, ``val_rate`` and ``val_auprc`` for each variant and non-empty segment."""
    keys = ["segment", *trials[0].variant]
    split_col = F.col("split")
    split_stats_df = (
        _union_trials(
            trials, lambda trial: trial.split.select("segment", "split", "label")
        )
        .groupBy(*keys)
        .agg(
            F.count_if(split_col == "train").alias("n_train"),
            F.count_if(split_col == "val").alias("n_val"),
            F.avg(F.when(split_col == "val", F.col("label"))).alias("val_rate"),
        )
    )
    return split_stats_df.join(
        validation_metrics(scores_df, keys).drop("val_rate"), keys, "left"
    )


def mark_best(summary_df: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add ``is_best`` to flag each segment's highest ``val_auprc``, breaking ties by ascending ``tiebreakers``."""
    rank_window = Window.partitionBy("segment").orderBy(
        F.desc_nulls_last("val_auprc"), *tiebreakers
    )
    return summary_df.withColumn(
        "is_best",
        F.col("val_auprc").isNotNull() & (F.row_number().over(rank_window) == 1),
    )


def _union_trials(
    trials: Sequence[Trial], get_df: Callable[[Trial], DataFrame]
) -> DataFrame:
    tagged_dfs = [
        get_df(trial).withColumns(
            {name: F.lit(value) for name, value in trial.variant.items()}
        )
        for trial in trials
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
