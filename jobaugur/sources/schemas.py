"""Explicit schemas. Types are never inferred from values, so an account such as ``007`` is not parsed as 7."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from jobaugur.settings import DEFAULT_RULES, SIGNALS, Rules

_TEXT = StringType()
_TIME = TimestampNTZType()
_DATE = DateType()
_COUNT = LongType()
_REAL = DoubleType()

# Only known after a job ends, so these columns are absent from inference data.
_OUTCOME_COLUMNS = ("end_time", "exitcode", "label")


def _build_schema(*, labeled: bool = True, **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, dtype)
            for name, dtype in columns.items()
            if labeled or name not in _OUTCOME_COLUMNS
        ]
    )


def telemetry_schema(
    rules: Rules = DEFAULT_RULES, *, labeled: bool = True
) -> StructType:
    """Return the hourly file schema: one row per reading of a job on a host. Extra signals from ``rules`` come last."""
    return _build_schema(
        labeled=labeled,
        time=_TIME,
        submit_time=_TIME,
        start_time=_TIME,
        end_time=_TIME,
        timelimit=_COUNT,
        nhosts=_COUNT,
        ncores=_COUNT,
        account=_TEXT,
        queue=_TEXT,
        host=_TEXT,
        host_list=_TEXT,
        jid=_TEXT,
        unit=_TEXT,
        jobname=_TEXT,
        exitcode=_TEXT,
        username=_TEXT,
        **dict.fromkeys((*SIGNALS, *rules.signals), _REAL),
    )


def consolidated_schema(
    rules: Rules = DEFAULT_RULES, *, labeled: bool = True
) -> StructType:
    """Return the schema for consolidated hourly files, which adds a ``source_file`` lineage column."""
    return telemetry_schema(rules, labeled=labeled).add("source_file", _TEXT)


def feature_schema(rules: Rules = DEFAULT_RULES, *, labeled: bool = True) -> StructType:
    """Return the feature table schema: one row per job with its early-window aggregates."""
    return _build_schema(
        labeled=labeled,
        segment=_TEXT,
        jid=_TEXT,
        exitcode=_TEXT,
        start_time=_TIME,
        submit_time=_TIME,
        timelimit_min=_COUNT,
        nhosts=_COUNT,
        ncores=_COUNT,
        account=_TEXT,
        queue=_TEXT,
        n_rows_in_window=_COUNT,
        n_hosts_in_window=_COUNT,
        **dict.fromkeys(rules.statistic_columns, _REAL),
        label=IntegerType(),
        wait_time_sec=_REAL,
    )


REQUIRED_IDS = _build_schema(row_id=_TEXT)
SCORES = _build_schema(
    row_id=_TEXT, failure_probability=_REAL, model_name=_TEXT, scored_at=_TIME
)
SPLIT_RANGES = _build_schema(
    segment=_TEXT, train_start=_DATE, train_end=_DATE, val_start=_DATE, val_end=_DATE
)
SAVED_SCHEMAS = _build_schema(
    segment=_TEXT,
    feature_cols=ArrayType(_TEXT),
    categorical_levels=_build_schema(account=ArrayType(_TEXT), queue=ArrayType(_TEXT)),
)
