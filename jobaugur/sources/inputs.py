"""Readers for non-telemetry input tables. Paths ending in ``.csv`` are read as CSV, all others as Parquet."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobaugur.errors import SchemaError, SettingsError
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources import schemas
from jobaugur.sources.changes import KeyedTable, get_change_log_path
from jobaugur.sources.csv import csv_schema, read_csv
from jobaugur.sources.files import StoragePath
from jobaugur.sources.footers import validate_required_columns

MAX_SEGMENTS = 1_000


@dataclass(frozen=True)
class SplitRange:
    """Inclusive job start ranges for a segment's training and validation sets. Dates are interpreted as midnight."""

    train_start: date
    train_end: date
    val_start: date
    val_end: date


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns from CSV or, recursively, from Parquet. Fail if any file is missing a column.

    Columns may also come from partition directories such as ``segment=S/``, if all files are partitioned that way.
    """
    if path.endswith(".csv"):
        return read_csv(spark, path, schema)
    partition_columns = _get_partition_columns(spark, path)
    data_columns = [name for name in schema.names if name not in partition_columns]
    validate_required_columns(spark, path, data_columns)
    reader = spark.read.schema(schema).option(
        "recursiveFileLookup", data_columns == schema.names
    )
    return reader.parquet(path).select(*schema.names)


def create_segments_df(spark: SparkSession, segments: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one row per ``segment``, so reports can include segments that have no data."""
    return spark.range(1).select(
        F.explode(F.lit(list(segments)).cast("array<string>")).alias("segment")
    )


def read_required_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the IDs that each require one prediction. Other columns are ignored."""
    return read_table(spark, path, schemas.REQUIRED_IDS)


def read_split_ranges(spark: SparkSession, path: str) -> dict[str, SplitRange]:
    """Read the split date ranges by segment. This is configuration, so each segment needs exactly one complete row."""
    rows = read_table(spark, path, schemas.SPLIT_RANGES).take(MAX_SEGMENTS + 1)
    ranges = {segment: SplitRange(*dates) for segment, *dates in rows}
    if len(rows) > min(len(ranges), MAX_SEGMENTS) or any(
        value is None for row in rows for value in row
    ):
        raise SettingsError(
            f"{path} must hold one complete row for each of at most {MAX_SEGMENTS} segments"
        )
    return ranges


def read_features(
    spark: SparkSession,
    path: str,
    rules: Rules = DEFAULT_RULES,
    *,
    labeled: bool = True,
    complete: bool = False,
) -> DataFrame:
    """Read a feature table and apply any pending updates.

    The stored schema is preserved, so extra features are available for analysis and training and missing ones can be
    detected. The job key columns are always required, as is the label if ``labeled`` is set. With ``complete``, all
    standard columns are required. An empty table derives its schema from the rules.
    """
    standard_schema = schemas.feature_schema(rules, labeled=labeled)
    stored_schema = _read_stored_schema(spark, path, standard_schema)
    required_columns = (
        standard_schema.names if complete else ["segment", "jid", *["label"] * labeled]
    )
    if missing_columns := [
        name for name in required_columns if name not in stored_schema.names
    ]:
        raise SchemaError(f"{path} lacks the columns {missing_columns}")
    if (
        not StoragePath(spark, path).is_file()
        and get_change_log_path(spark, path).exists()
    ):
        return KeyedTable(spark, path, stored_schema, ("segment", "jid")).read()
    return read_table(spark, path, stored_schema)


def read_split(
    spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read a feature table whose ``split`` column assigns each row to the training or validation set."""
    feature_schema = read_features(spark, path, rules).drop("split").schema
    return read_table(
        spark, path, StructType(list(feature_schema)).add("split", "string")
    )


def _get_partition_columns(spark: SparkSession, path: str) -> set[str]:
    """Infer partition columns from the ``key=value`` directories between ``path`` and a sample file."""
    root = StoragePath(spark, path)
    if root.is_file() or not (sample_file := root.any_parquet_file()):
        return set()
    folders = sample_file.split("/")[
        root.depth - StoragePath(spark, sample_file).depth : -1
    ]
    return {folder.partition("=")[0] for folder in folders if "=" in folder}


def _read_stored_schema(
    spark: SparkSession, path: str, standard_schema: StructType
) -> StructType:
    if path.endswith(".csv"):
        return csv_schema(spark, path, standard_schema)
    if (sample_file := StoragePath(spark, path).any_parquet_file()) is None:
        return standard_schema
    stored_fields = [
        field
        for field in spark.read.parquet(sample_file).schema
        if field.name != "segment"
    ]
    return StructType([standard_schema["segment"], *stored_fields])
