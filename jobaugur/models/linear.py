"""Per-segment L2-regularized logistic regression, used as an interpretable baseline."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobaugur.concurrency import map_concurrently
from jobaugur.functions.numbers import FLOAT_TOLERANCE
from jobaugur.models.training import count_labels, repartition_for_training
from jobaugur.operators.encoding import validate_model_inputs
from jobaugur.operators.features import unpivot_features, get_numeric_feature_columns
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.workspace import checkpoint


def fit_logistic_weights(
    train_df: DataFrame, rules: Rules = DEFAULT_RULES, l2_penalty: float = 0.005
) -> DataFrame:
    """Fit the intercept and weights that minimize mean log loss plus ``l2_penalty`` times the sum of squared weights.

    Features are standardized per segment so that weights are comparable, and missing values are imputed with the mean.
    Constant and all-missing features get weight 0. Segments without both classes produce no rows.
    """
    feature_cols = get_numeric_feature_columns(train_df)
    validate_model_inputs(feature_cols, rules)
    label_counts = {
        segment: counts
        for segment, counts in count_labels(train_df).items()
        if counts.has_both_labels
    }
    scaling_stats = _feature_scaling_stats(train_df)

    def build_zscore_sql(segment: str, name: str) -> str:
        if (segment, name) not in scaling_stats:
            return "0D"
        mean, stddev = scaling_stats[segment, name]
        return f"coalesce(nanvl((`{name}` - ({mean!r}D)) / {stddev!r}D, 0D), 0D)"

    def fit_segment(segment: str) -> list[tuple[str, str, int, float]]:
        n_jobs = label_counts[segment].n_jobs
        features = array_to_vector(
            F.expr(
                f"array({', '.join(build_zscore_sql(segment, name) for name in feature_cols)})"
            )
        )
        segment_df = repartition_for_training(
            train_df.filter(F.col("segment") == segment), n_jobs
        )
        # MLlib scales its L2 term by 1/2, so double the penalty.
        estimator = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-9, maxIter=500
        )
        model = estimator.fit(
            checkpoint(segment_df.select(features.alias("features"), "label"))
        )
        weights = {
            **dict(
                zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
            ),
            "intercept": model.intercept,
        }
        return [(segment, term, n_jobs, weight) for term, weight in weights.items()]

    spark = train_df.sparkSession
    rows = [
        row
        for segment_rows in map_concurrently(spark, fit_segment, label_counts)
        for row in segment_rows
    ]
    return spark.createDataFrame(
        rows, "segment string, term string, n_train long, weight double"
    )


def _feature_scaling_stats(
    train_df: DataFrame,
) -> dict[tuple[str, str], tuple[float, float]]:
    """Return the mean and standard deviation by segment and feature, excluding constant features."""
    stats_df = (
        unpivot_features(train_df, ["segment"])
        .groupBy("segment", "feature")
        .agg(
            F.avg("value"),
            F.stddev_samp("value"),
            (F.max("value") - F.min("value") > FLOAT_TOLERANCE).alias("varies"),
        )
    )
    return {
        (segment, name): (mean, stddev)
        for segment, name, mean, stddev, varies in stats_df.collect()
        if varies
    }
