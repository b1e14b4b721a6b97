"""Tests for temporal split boundaries, validation fallback and warnings."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from jobaugur.errors import SettingsError
from jobaugur.operators import splits
from jobaugur.sources.inputs import SplitRange
from jobaugur.sources.schemas import feature_schema
from jobaugur.sources.tables import write_table
from tests.builders import RANGE_DATES, make_df

SPLIT_RANGE = SplitRange(**RANGE_DATES)
JOBS_SCHEMA = "segment string, start_time timestamp_ntz, label int"


def test_split_boundaries_are_at_midnight_and_holdout_excludes_cutoff(spark):
    expected = {
        datetime(2015, 12, 31, 23, 59): "unassigned",
        datetime(2016, 1, 1): "train",
        datetime(2016, 11, 1): "train",
        datetime(2016, 11, 1, 0, 0, 1): "val",
        datetime(2016, 12, 31): "val",
        datetime(2016, 12, 31, 9): "unassigned",
        datetime(2017, 3, 31): "discarded",
    }
    jobs_df = make_df(
        spark, [("S", start_time, 0) for start_time in [*expected, None]], JOBS_SCHEMA
    )
    assert (
        dict(
            splits.temporal_split(jobs_df, {"S": SPLIT_RANGE})
            .select("start_time", "split")
            .collect()
        )
        == expected
    )


def test_validation_split_requires_500_jobs_and_both_classes(spark):
    labels_by_segment = {
        "small": [1] + [0] * 498,
        "enough": [1] + [0] * 499,
        "uniform": [0] * 500,
        "unranged": [0, 1] * 250,
    }
    rows = [
        (segment, datetime(2017, 2, 1), label)
        for segment, labels in labels_by_segment.items()
        for label in labels
    ]
    split_ranges = dict.fromkeys(["small", "enough", "uniform"], SPLIT_RANGE)
    actual_df = (
        splits.temporal_split(make_df(spark, rows, JOBS_SCHEMA), split_ranges)
        .select("segment", "split", "val_source")
        .distinct()
    )
    assert sorted(actual_df.collect()) == [
        ("enough", "val", "official"),
        ("small", "discarded", "fallback"),
        ("uniform", "discarded", "fallback"),
        ("unranged", "unassigned", "fallback"),
    ]


def test_overlapping_ranges_are_rejected(spark):
    with pytest.raises(SettingsError, match="validation must start after"):
        splits.plan_split(
            make_df(spark, [], JOBS_SCHEMA),
            {"S": replace(SPLIT_RANGE, val_start=date(2016, 12, 31))},
        )
