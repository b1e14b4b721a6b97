"""Readers for telemetry stored as a directory tree of hourly files or as a consolidated table.

Every reader returns the declared columns followed by ``source_file`` and ``segment``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobaugur.functions.identity import segment_of_file
from jobaugur.settings import DEFAULT_RULES, SIGNALS, Rules
from jobaugur.sources.files import StoragePath
from jobaugur.sources.footers import (
    RECURSIVE_PARQUET_OPTIONS,
    validate_required_columns,
)
from jobaugur.sources.schemas import consolidated_schema, telemetry_schema

# No feature depends on these columns, so files may omit them. Files missing a required column are rejected.
OPTIONAL_COLUMNS = ("host_list", "unit", "jobname", "username")


def read_telemetry(
    spark: SparkSession,
    path: str,
    rules: Rules = DEFAULT_RULES,
    *,
    labeled: bool = True,
    segment: str | None = None,
) -> DataFrame:
    """Read telemetry from a file or directory tree. Files must be either all hourly or all consolidated."""
    if segment is not None and _has_hourly_files(spark, path, rules, segment):
        return read_tree(spark, path, rules, labeled=labeled, segment=segment)
    validate_required_columns(spark, path, _get_required_columns(rules, labeled))
    df = (
        spark.read.schema(consolidated_schema(rules, labeled=labeled))
        .options(**RECURSIVE_PARQUET_OPTIONS)
        .parquet(path)
    )
    return filter_by_segment(_with_source_columns(df, path, rules), segment, rules)


def read_tree(
    spark: SparkSession,
    root: str,
    rules: Rules = DEFAULT_RULES,
    *,
    labeled: bool = True,
    segment: str | None = None,
) -> DataFrame:
    """Read hourly files recursively. If ``segment`` is given, files from other segments are never opened."""
    segments = rules.chosen_segments(segment)
    validate_required_columns(
        spark,
        root,
        _get_required_columns(rules, labeled),
        lambda name: rules.segment_of(name) in segments,
    )
    df = (
        spark.read.schema(telemetry_schema(rules, labeled=labeled))
        .options(**RECURSIVE_PARQUET_OPTIONS)
        .parquet(root)
    )
    return filter_by_segment(_with_source_columns(df, root, rules), segment, rules)


def stream_telemetry(
    spark: SparkSession,
    path: str,
    rules: Rules = DEFAULT_RULES,
    *,
    labeled: bool = True,
    files_per_batch: int,
) -> DataFrame:
    """Streaming version of :func:`read_telemetry`. Columns are validated only for files that exist at startup."""
    validate_required_columns(spark, path, _get_required_columns(rules, labeled))
    stream_df = stream_files(
        spark, path, consolidated_schema(rules, labeled=labeled), files_per_batch
    )
    return _with_source_columns(stream_df, path, rules)


def stream_files(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream each Parquet file at or under ``path`` once, including files restored with an old modification time."""
    location = StoragePath(spark, path)
    if location.is_file():
        # The streaming file source only accepts a single file as a glob pattern.
        escaped_name = re.sub(r"([\\*?\[\]{},])", r"\\\1", location.name)
        path = f"{location.parent}/{{{escaped_name}}}"
    options = {
        **RECURSIVE_PARQUET_OPTIONS,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "100000d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def with_segment(readings_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a ``segment`` column derived from ``source_file``."""
    return readings_df.withColumn(
        "segment", segment_of_file(F.col("source_file"), rules)
    )


def filter_by_segment(
    df: DataFrame, segment: str | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter to one known segment, or return all rows if ``segment`` is None."""
    return (
        df
        if segment is None
        else df.filter(F.col("segment").isin(*rules.chosen_segments(segment)))
    )


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return the input file's path relative to ``root``, so it is stable across dataset releases."""
    location = StoragePath(spark, root)
    root_depth = location.depth - 1 if location.is_file() else location.depth
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"^[^:/]+:(//[^/]*+)?(/[^/]+){{{root_depth}}}/", ""
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))


def _get_required_columns(rules: Rules, labeled: bool) -> list[str]:
    unused_columns = {*OPTIONAL_COLUMNS, *SIGNALS} - set(rules.signals)
    return [
        name
        for name in telemetry_schema(rules, labeled=labeled).names
        if name not in unused_columns
    ]


def _with_source_columns(df: DataFrame, root: str, rules: Rules) -> DataFrame:
    """Add ``source_file`` and ``segment``. Spark can prune files when these depend only on file metadata."""
    source_columns = ["source_file"] if "source_file" in df.columns else []
    return df.withColumns(
        {
            "source_file": F.coalesce(
                *source_columns, relative_file_path(df.sparkSession, root)
            ),
            "segment": segment_of_file(
                F.coalesce(*source_columns, "_metadata.file_name"), rules
            ),
        }
    )


def _has_hourly_files(
    spark: SparkSession, path: str, rules: Rules, segment: str
) -> bool:
    """Check whether the files lack ``source_file``, by sampling a file named for ``segment`` or a Spark part file."""
    root = StoragePath(spark, path)
    sample_file = root.any_parquet_file(
        lambda name: name.startswith("part-") or rules.segment_of(name) == segment
    )
    return (
        sample_file is not None
        and "source_file" not in spark.read.parquet(sample_file).columns
    )
