"""Jobs that prepare features for modeling: temporal splits and categorical encodings fitted on training data only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobaugur.operators import encoding, splits
from jobaugur.plans import stages
from jobaugur.plans.dataset import Dataset
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources.tables import write_table
from jobaugur.workspace import checkpoint


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    *,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Split labeled jobs into training and validation sets by start time; write both to ``split`` with all features."""
    dataset = Dataset(spark, data_dir, rules, workdir)
    features_path = dataset.output("features")
    stages.build_features(spark, dataset.path("telemetry"), features_path, rules=rules)
    return stages.split_features(
        spark,
        features_path,
        dataset.path("split_ranges"),
        dataset.output("split"),
        rules=rules,
    )


def split_report(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each segment's split: row counts, validation source, failure rates and whether it is usable."""
    dataset = Dataset(spark, data_dir, rules)
    return splits.build_split_report(dataset.split(signals=False), dataset.ranges)


def category_levels(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign integer codes to the accounts and queues in each segment's training set."""
    return encoding.fit_category_codes(
        Dataset(spark, data_dir, rules).train(signals=False)
    )


def model_matrix(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build training, validation and scoring inputs, fitting category codes on training data only to avoid leakage."""
    dataset = Dataset(spark, data_dir, rules)
    split_jobs = dataset.split(signals=True)
    jobs = encoding.union_model_subsets(split_jobs, dataset.scoring_jobs(signals=True))
    return encoding.build_model_matrix(
        jobs,
        encoding.fit_category_codes(splits.select_split(split_jobs, "train")),
        rules,
    )


def unseen_categories(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the accounts and queues that appear in validation or scoring jobs but not in the training set."""
    dataset = Dataset(spark, data_dir, rules)
    scoring_jobs = checkpoint(
        dataset.scoring_jobs(signals=False).select(
            "segment", "start_time", *encoding.CATEGORICAL_COLUMNS
        )
    )
    return encoding.find_unseen_levels(
        encoding.union_model_subsets(dataset.split(signals=False), scoring_jobs)
    )


def category_rate_encoding(
    spark: SparkSession,
    data_dir: str,
    *,
    smoothing: float = 20,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Target- and frequency-encode account and queue from training data, saving the ``encodings`` table for scoring."""
    dataset = Dataset(spark, data_dir, rules, workdir)
    split_jobs = dataset.split(signals=False)
    fitted_encodings = encoding.fit_rate_encodings(
        splits.select_split(split_jobs, "train"), smoothing
    )
    stored_encodings = write_table(fitted_encodings, dataset.output("encodings"))
    jobs = encoding.union_model_subsets(split_jobs, dataset.scoring_jobs(signals=False))
    job_categories = jobs.select(
        "segment", "subset", "jid", *encoding.CATEGORICAL_COLUMNS
    )
    return encoding.apply_rate_encodings(job_categories, stored_encodings).drop(
        *encoding.CATEGORICAL_COLUMNS
    )


def saved_schema_alignment(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Align current scoring features with the column order and category levels saved with an older model."""
    dataset = Dataset(spark, data_dir, rules)
    return encoding.align_to_saved_schemas(
        dataset.scoring_jobs(signals=True), dataset.saved_schemas, rules
    )
