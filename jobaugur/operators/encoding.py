"""Model input selection and categorical encoding of accounts and queues, fitted on training jobs only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobaugur.errors import SettingsError
from jobaugur.functions.identity import lookup_by_segment
from jobaugur.operators.features import get_numeric_feature_columns, validate_no_leakage
from jobaugur.operators.joins import SkewAwareLookup
from jobaugur.operators.ordered import with_row_number
from jobaugur.reporting import log
from jobaugur.settings import DEFAULT_RULES, Rules

CATEGORICAL_COLUMNS = ("account", "queue")
LEVEL_KEY = ("segment", "column_name", "level")

# Key, timestamp, outcome and split columns of a feature table.
NON_FEATURE_COLUMNS = (
    "segment",
    "jid",
    "exitcode",
    "start_time",
    "submit_time",
    "label",
    "split",
    "val_source",
    "subset",
)


def get_model_input_columns(
    columns: Sequence[str], rules: Rules = DEFAULT_RULES
) -> list[str]:
    """Return the columns not in :data:`NON_FEATURE_COLUMNS`, raising ``LeakageError`` if any of them is banned."""
    input_cols = [name for name in columns if name not in NON_FEATURE_COLUMNS]
    validate_model_inputs(input_cols, rules)
    return input_cols


def validate_model_inputs(
    input_cols: Sequence[str], rules: Rules = DEFAULT_RULES
) -> None:
    """Raise ``LeakageError`` if the model inputs include the label or a banned column."""
    validate_no_leakage(
        input_cols, [*rules.banned_columns, "label"], "the model inputs"
    )


def union_model_subsets(split_jobs: DataFrame, scoring: DataFrame) -> DataFrame:
    """Union the training, validation and scoring jobs, tagging each row with its ``subset``."""
    labeled = (
        split_jobs.filter(F.col("split").isin("train", "val"))
        .withColumnRenamed("split", "subset")
        .drop("val_source")
    )
    return labeled.unionByName(
        scoring.withColumn("subset", F.lit("scoring")), allowMissingColumns=True
    )


def count_jobs_by_level(train: DataFrame) -> DataFrame:
    """Compute ``n_jobs`` and ``n_failed`` per segment, categorical column and non-null level."""
    return (
        _unpivot_categories(train, ["segment", "label"])
        .groupBy(*LEVEL_KEY)
        .agg(F.count("*").alias("n_jobs"), F.sum("label").alias("n_failed"))
    )


def fit_category_codes(train: DataFrame) -> DataFrame:
    """Assign each level a zero-based ordinal ``code`` per segment and column, in Unicode code point order."""
    levels = with_row_number(
        count_jobs_by_level(train), ["segment", "column_name"], ["level"], "position"
    )
    return levels.select(
        *LEVEL_KEY, (F.col("position") - 1).cast("int").alias("code"), "n_jobs"
    )


def join_level_columns(jobs: DataFrame, level_lookup: SkewAwareLookup) -> DataFrame:
    """Left join a level lookup on each categorical column, adding ``account_<name>`` and ``queue_<name>`` columns."""
    for column in CATEGORICAL_COLUMNS:
        level = F.col(column) if column in jobs.columns else F.lit(None).cast("string")
        jobs = level_lookup.attach(
            jobs, ["segment", F.lit(column), level], prefix=f"{column}_"
        )
    return jobs


def build_model_matrix(
    jobs: DataFrame, levels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build ordinal-encoded model inputs from :func:`union_model_subsets`. Null and unseen levels get a null code."""
    input_cols = [
        f"{name}_code" if name in CATEGORICAL_COLUMNS else name
        for name in get_model_input_columns(jobs.columns, rules)
    ]
    encoded = join_level_columns(
        jobs, SkewAwareLookup(levels.select(*LEVEL_KEY, "code"), LEVEL_KEY)
    )
    return encoded.select("segment", "subset", "jid", "label", *input_cols)


def find_unseen_levels(jobs: DataFrame) -> DataFrame:
    """Return the levels in :func:`union_model_subsets` output not seen in training, with their share of each subset."""
    level_counts = (
        _unpivot_categories(jobs, ["segment", "subset", "start_time"])
        .groupBy(*LEVEL_KEY, "subset")
        .agg(F.count("*").alias("n_jobs"), F.min("start_time").alias("first_start"))
    )
    is_train = F.col("subset") == "train"
    unseen_levels = level_counts.filter(~is_train).join(
        level_counts.filter(is_train), list(LEVEL_KEY), "left_anti"
    )
    subset_counts = jobs.groupBy("segment", "subset").agg(
        F.count("*").alias("n_subset")
    )
    share = (F.col("n_jobs") / F.col("n_subset")).alias("share")
    return (
        SkewAwareLookup(subset_counts, ["segment", "subset"])
        .attach(unseen_levels)
        .select(
            "segment", "subset", "column_name", "level", "n_jobs", share, "first_start"
        )
    )


def fit_rate_encodings(train: DataFrame, smoothing: float = 20) -> DataFrame:
    """Fit a target encoding (``rate``) and a frequency encoding (``frequency``) for each level.

    Failure rates are smoothed towards the segment's base rate, with ``smoothing`` as the pseudo-count. The row with a
    null level holds the defaults for null and unseen levels.
    """
    segment_stats = train.groupBy("segment").agg(
        F.count("*").alias("n_train"), F.avg("label").alias("base_rate")
    )
    priors = SkewAwareLookup(segment_stats, ["segment"])
    level_encodings = priors.attach(count_jobs_by_level(train)).select(
        *LEVEL_KEY,
        (
            (F.col("n_failed") + smoothing * F.col("base_rate"))
            / (F.col("n_jobs") + smoothing)
        ).alias("rate"),
        (F.col("n_jobs") / F.col("n_train")).alias("frequency"),
    )
    default_encodings = priors.table.select(
        "segment",
        F.explode(F.lit(list(CATEGORICAL_COLUMNS))).alias("column_name"),
        F.col("base_rate").alias("rate"),
        F.lit(0.0).alias("frequency"),
    )
    return level_encodings.unionByName(default_encodings, allowMissingColumns=True)


def apply_rate_encodings(jobs: DataFrame, encodings: DataFrame) -> DataFrame:
    """Add target and frequency encodings for account and queue. They are null in segments without training jobs."""
    lookup = SkewAwareLookup(encodings, LEVEL_KEY)
    default_key = ["segment", F.lit(CATEGORICAL_COLUMNS[0]), F.lit(None).cast("string")]
    encoded = lookup.attach(
        join_level_columns(jobs, lookup), default_key, prefix="unknown_"
    )
    encoding_cols = [
        F.coalesce(f"{column}_{measure}", f"unknown_{measure}").alias(
            f"{column}_{measure}"
        )
        for column in CATEGORICAL_COLUMNS
        for measure in ("rate", "frequency")
    ]
    return encoded.select(*jobs.columns, *encoding_cols)


def align_to_saved_schemas(
    features: DataFrame, saved_schemas: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assemble each job's feature vector using the column order and category codes of a previously saved model.

    Inputs missing from the feature table are filled with null and logged in a warning.
    """
    cols_by_segment = _collect_saved_feature_columns(saved_schemas, rules)
    available_cols = {
        name: F.col(name).cast("double")
        for name in get_numeric_feature_columns(features)
    }
    available_cols |= {
        name: F.col(f"{name}_code").cast("double") for name in CATEGORICAL_COLUMNS
    }
    vectors, n_absent = {}, {}
    for segment, feature_cols in cols_by_segment.items():
        if absent_cols := [name for name in feature_cols if name not in available_cols]:
            log.warning(
                "segment %s: the saved inputs %s are absent and count as missing",
                segment,
                absent_cols,
            )
        vectors[segment] = F.array(
            *[available_cols.get(name, F.lit(None)) for name in feature_cols]
        ).cast("array<double>")
        n_absent[segment] = len(absent_cols)

    encoded = join_level_columns(
        features.filter(F.col("segment").isin(*cols_by_segment)),
        SkewAwareLookup(_get_saved_category_codes(saved_schemas), LEVEL_KEY),
    )
    aligned = encoded.select(
        "segment",
        "jid",
        lookup_by_segment(vectors, "array<double>").alias("features"),
        lookup_by_segment(n_absent, "int").alias("n_absent"),
    )
    return aligned.withColumn("n_missing", F.size(F.filter("features", F.isnull)))


def _collect_saved_feature_columns(
    saved_schemas: DataFrame, rules: Rules
) -> Mapping[str, list[str]]:
    segment_schemas = saved_schemas.filter(
        F.col("segment").isin(*rules.segments)
    ).select("segment", "feature_cols")
    rows = segment_schemas.take(len(rules.segments) + 1)
    if len(cols_by_segment := dict(rows)) < len(rows):
        raise SettingsError("saved schemas must hold one row per segment")
    return cols_by_segment


def _get_saved_category_codes(saved_schemas: DataFrame) -> DataFrame:
    level_arrays = saved_schemas.select("segment", "categorical_levels.*").unpivot(
        "segment", list(CATEGORICAL_COLUMNS), "column_name", "all"
    )
    level_codes = level_arrays.select(
        "segment", "column_name", F.posexplode("all").alias("code", "level")
    )
    return (
        level_codes.filter(F.col("level").isNotNull())
        .groupBy(*LEVEL_KEY)
        .agg(F.min("code").alias("code"))
    )


def _unpivot_categories(jobs: DataFrame, id_cols: list[str]) -> DataFrame:
    return jobs.unpivot(
        id_cols, list(CATEGORICAL_COLUMNS), "column_name", "level"
    ).filter(F.col("level").isNotNull())
