"""Jobs that turn model scores into complete prediction sets and early-warning lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobaugur.functions.identity import segment_of_row_id
from jobaugur.operators import assembly, calibration, fallbacks, scores, splits
from jobaugur.operators.joins import SkewAwareLookup
from jobaugur.plans.dataset import Dataset
from jobaugur.reporting import log, write_report, get_report_path
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources.csv import write_csv
from jobaugur.sources.tables import write_table
from jobaugur.workspace import checkpoint


def top_risk_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    per_day: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List the jobs with the highest failure probability per model, segment and day."""
    dataset = Dataset(spark, data_dir, rules)
    return scores.get_top_risk_jobs(
        scores.join_latest_scores(
            dataset.draft_scores, dataset.scoring_jobs(signals=False)
        ),
        per_day,
    )


def fallback_predictions(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign the segment base rate and a reason code to each required ID without early-window features."""
    dataset = Dataset(spark, data_dir, rules)
    unscorable = fallbacks.find_unscorable_jobs(
        dataset.scoring_telemetry, dataset.required_ids, rules
    )
    return fallbacks.assign_base_rate_fallbacks(
        unscorable, splits.base_rates(dataset.train(signals=False))
    )


def profile_fallback_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: int = 30,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign account and queue failure rates to IDs without early-window features, given enough training support."""
    dataset = Dataset(spark, data_dir, rules)
    unscorable = fallbacks.find_unscorable_jobs(
        dataset.scoring_telemetry, dataset.required_ids, rules
    )
    return fallbacks.assign_profile_fallbacks(
        checkpoint(unscorable), dataset.train(signals=False), min_support
    )


def fallback_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: int = 30,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare base-rate and profile fallbacks on finished validation-period jobs with no early-window readings."""
    dataset = Dataset(spark, data_dir, rules)
    columns = ["segment", "start_time", "label", "account", "queue"]
    jobs = checkpoint(dataset.labeled_jobs(signals=False).select(*columns))
    split_plan = splits.plan_split(jobs, dataset.ranges, rules)
    train_jobs = splits.select_split(split_plan.assign(jobs), "train")
    return fallbacks.evaluate_fallbacks(
        dataset.telemetry, train_jobs, split_plan, rules, min_support
    )


def calibrated_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    maps: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Calibrate each model's latest draft scores using the isotonic maps stored at ``maps`` or newly fitted ones."""
    dataset = Dataset(spark, data_dir, rules)
    isotonic_maps = (
        spark.read.parquet(maps)
        if maps
        else checkpoint(calibration.fit_isotonic(dataset.backtest()))
    )
    latest_scores = scores.get_latest_scores(dataset.draft_scores).withColumn(
        "segment", segment_of_row_id(rules)
    )
    return calibration.calibrate(latest_scores, isotonic_maps).select(
        "model_name", "row_id", "failure_probability", "calibrated"
    )


def prediction_source_counts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the required IDs that would get a model score or a base-rate fallback, per model and segment."""
    dataset = Dataset(spark, data_dir, rules)
    return assembly.source_counts_per_model(
        dataset.draft_scores, dataset.required_ids, _compute_base_rates(dataset), rules
    )


def prediction_assembly(
    spark: SparkSession,
    data_dir: str,
    *,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate each model's scores and fill in missing ones to produce exactly one prediction per required ID.

    Predictions of models with full coverage are written to ``model_predictions`` as CSV, partitioned by model.
    """
    dataset = Dataset(spark, data_dir, rules, workdir)
    base_rates = _compute_base_rates(dataset)
    predictions = checkpoint(
        assembly.assemble_per_model(
            dataset.draft_scores, dataset.required_ids, base_rates, rules
        )
    )
    output_path = dataset.output("model_predictions")
    write_report(
        "predictions",
        assembly.source_counts(predictions, rules, by=["model_name"]),
        get_report_path(output_path),
    )

    coverage = assembly.coverage(predictions, dataset.required_ids)
    failed_models = SkewAwareLookup(
        coverage.filter(~F.col("passes")).select("model_name"), ["model_name"]
    )
    if n_failed := failed_models.table.count():
        log.error(
            "%d models leave required ids without a probability and are not written",
            n_failed,
        )
    write_csv(
        failed_models.not_matching(predictions).drop("source"),
        output_path,
        ["model_name"],
    )
    return predictions


def prediction_coverage_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Check whether each model's scores, as submitted, cover the required IDs exactly.

    Missing and extra IDs are written to ``coverage_gaps``. With ``strict``, the job fails if any model fails the check.
    """
    dataset = Dataset(spark, data_dir, rules, workdir)
    coverage = checkpoint(assembly.coverage(dataset.draft_scores, dataset.required_ids))
    write_table(
        assembly.coverage_gaps(dataset.draft_scores, dataset.required_ids, coverage),
        dataset.output("coverage_gaps"),
    )
    if strict:
        assembly.require_coverage(coverage)
    return coverage


def _compute_base_rates(dataset: Dataset) -> dict[str, float]:
    return splits.base_rates(dataset.train(signals=False))
