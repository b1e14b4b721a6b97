"""Jobs that write, clean and update the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobaugur.operators import quality
from jobaugur.plans import maintenance, stages
from jobaugur.plans.dataset import Dataset
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources.csv import read_csv, write_csv
from jobaugur.sources.layouts import validate_file_schemas
from jobaugur.sources.schemas import feature_schema, telemetry_schema
from jobaugur.sources.tables import write_table
from jobaugur.sources.telemetry import with_segment


def feature_csv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    *,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the labeled features to ``features.csv`` and read them back. The round trip is lossless."""
    dataset = Dataset(spark, data_dir, rules, workdir)
    write_csv(dataset.labeled_jobs(signals=True), dataset.output("features.csv"))
    return read_csv(spark, dataset.output("features.csv"), feature_schema(rules))


def telemetry_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write valid readings to ``accepted`` and invalid ones to ``quarantine``, and return counts per verdict.

    Fails before writing anything if a file has a missing or wrongly typed column.
    """
    dataset = Dataset(spark, data_dir, rules, workdir)
    validate_file_schemas(spark, dataset.path("telemetry"), telemetry_schema(rules))
    validated_df = quality.validate_readings(dataset.telemetry, rules).drop("segment")
    is_valid = F.col("verdict") == quality.ACCEPTED
    accepted_df = write_table(
        validated_df.filter(is_valid).drop("verdict"), dataset.output("accepted")
    )
    rejected_df = write_table(
        validated_df.filter(~is_valid), dataset.output("quarantine")
    )
    combined_df = accepted_df.withColumn(
        "verdict", F.lit(quality.ACCEPTED)
    ).unionByName(rejected_df)
    return quality.count_verdicts(with_segment(combined_df, rules))


def reading_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate by job, host and time, keeping the latest delivery. Rows with null keys go to ``unidentified``."""
    dataset = Dataset(spark, data_dir, rules, workdir)
    write_table(
        dataset.telemetry.filter(~quality.has_complete_key()),
        dataset.output("unidentified"),
    )
    return quality.deduplicate(dataset.telemetry, rules)


def compact_telemetry(
    spark: SparkSession,
    data_dir: str,
    *,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write all readings to ``compacted``, partitioned by segment and month, and return per-partition counts."""
    dataset = Dataset(spark, data_dir, rules, workdir)
    return maintenance.compact(
        spark, dataset.path("telemetry"), dataset.output("compacted"), rules=rules
    )


def reissue_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the telemetry to ``compacted``, merge in the reissued files, and report the action taken per file."""
    dataset = Dataset(spark, data_dir, rules, workdir)
    maintenance.compact(
        spark, dataset.path("telemetry"), dataset.output("compacted"), rules=rules
    )
    return maintenance.merge_release(
        spark,
        dataset.output("compacted"),
        dataset.path("telemetry_reissue"),
        rules=rules,
    )


def feature_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    workdir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the labeled features to ``features``, then upsert the jobs affected by the reissued files."""
    dataset = Dataset(spark, data_dir, rules, workdir)
    telemetry_path = dataset.path("telemetry")
    features_path = dataset.output("features")
    stages.build_features(spark, telemetry_path, features_path, rules=rules)
    return maintenance.refresh_features(
        spark,
        features_path,
        telemetry_path,
        dataset.path("telemetry_reissue"),
        rules=rules,
    )
