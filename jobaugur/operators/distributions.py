"""Quantile binning and drift detection for numeric features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobaugur.functions.numbers import FLOAT_TOLERANCE, integer_divide
from jobaugur.operators.features import unpivot_features, get_numeric_feature_columns
from jobaugur.operators.ordered import compute_cumulative_counts, value_at
from jobaugur.operators.signals import QUANTILE_ACCURACY

# Clip bin fractions to this minimum so an empty bin does not make the population stability index infinite.
MIN_BIN_SHARE = 1e-4

_FEATURE = ["segment", "feature"]


def feature_bins(train: DataFrame, bins: int = 256) -> DataFrame:
    """Compute approximate cut points that split each feature's non-null values into ``bins`` equal-frequency bins."""
    quantiles = [i / bins for i in range(1, bins)]
    feature_cols = get_numeric_feature_columns(train)
    quantile_aggs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n_values"),
            F.percentile_approx(
                F.col(name).cast("double"),
                _double_array_literal(quantiles),
                QUANTILE_ACCURACY,
            ).alias("cuts"),
        )
        for name in feature_cols
    ]
    feature_stats = (
        train.groupBy("segment")
        .agg(F.array(*quantile_aggs).alias("all"))
        .select("segment", F.inline("all"))
    )
    cut_points = feature_stats.select(
        *_FEATURE, "n_values", F.posexplode("cuts").alias("index", "cut_value")
    )
    return cut_points.select(
        *_FEATURE, (F.col("index") + 1).alias("cut_no"), "n_values", "cut_value"
    )


def compute_feature_drift(
    train: DataFrame, scoring: DataFrame, bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) over exact training quantile bins plus a null bin."""
    feature_cols = get_numeric_feature_columns(train)
    quantile_ranks = [
        integer_divide(F.col("n_total") * i + (bins - 1), F.lit(bins))
        for i in range(1, bins)
    ]
    cut_points = (
        compute_cumulative_counts(
            unpivot_features(train, ["segment"], feature_cols), _FEATURE, "value"
        )
        .groupBy(*_FEATURE)
        .agg(F.array(*map(value_at, quantile_ranks)).alias("cuts"))
    )

    jobs = train.select("segment", *feature_cols, F.lit(True).alias("in_train")).union(
        scoring.select("segment", *feature_cols, F.lit(False))
    )
    value = F.col("value")
    bin_index = sum(
        F.when(value - F.col("cuts")[i] > FLOAT_TOLERANCE, 1).otherwise(0)
        for i in range(bins - 1)
    )
    # The cut points are safe to broadcast: there is only one row per segment and feature.
    bin_counts = (
        unpivot_features(jobs, ["segment", "in_train"], feature_cols)
        .join(F.broadcast(cut_points), _FEATURE, "left")
        .groupBy(*_FEATURE, F.when(value.isNotNull(), bin_index).alias("bin"))
        .agg(
            F.count_if("in_train").alias("train"),
            F.count_if(~F.col("in_train")).alias("scoring"),
        )
    )

    feature_window = Window.partitionBy(*_FEATURE)
    bin_fractions = bin_counts.withColumns(
        {
            subset: F.try_divide(subset, F.sum(subset).over(feature_window))
            for subset in ("train", "scoring")
        }
    )
    expected, actual = (
        F.greatest(subset, F.lit(MIN_BIN_SHARE)) for subset in ("train", "scoring")
    )
    return (
        bin_fractions.dropna(subset=["train", "scoring"])
        .groupBy(*_FEATURE)
        .agg(
            F.sum((actual - expected) * F.log(actual / expected)).alias("psi"),
            _null_fraction("train").alias("train_null_share"),
            _null_fraction("scoring").alias("scoring_null_share"),
        )
    )


def _null_fraction(subset: str) -> Column:
    return F.sum(F.when(F.col("bin").isNull(), F.col(subset)).otherwise(0.0))


def _double_array_literal(values: list[float]) -> Column:
    """Build an array literal from one SQL expression, since ``lit`` would make a JVM call per element."""
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")
