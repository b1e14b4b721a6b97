"""Tests for feature extraction using hand-crafted jobs with known expected values."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobaugur.errors import LeakageError
from jobaugur.operators import features
from jobaugur.settings import Rules
from jobaugur.sources.schemas import consolidated_schema
from tests.builders import START, make_reading, telemetry
from tests.compare import assert_same_rows

CPU_ONLY_RULES = Rules(signals=("value_cpuuser",))
CPU_STATISTIC_COLUMNS = CPU_ONLY_RULES.statistic_columns


def make_cpu_reading(seconds, value, **overrides):
    return make_reading(seconds, value_cpuuser=value, **overrides)


def test_computes_statistics_for_single_job(spark):
    rows = [
        make_cpu_reading(0, 10),
        make_cpu_reading(60, 20),
        make_cpu_reading(120, 30, host="h2"),
        make_cpu_reading(600, None, host="h2"),
        make_cpu_reading(600.5, 99, host="h3"),
    ]
    features_df = features.labeled_features(telemetry(spark, rows), CPU_ONLY_RULES)
    columns = [
        "n_rows_in_window",
        "n_hosts_in_window",
        *CPU_STATISTIC_COLUMNS,
        "wait_time_sec",
        "label",
    ]
    assert_same_rows(
        features_df.select(*columns).collect(),
        [(4, 2, 20, 30, 10, 10, 30, 1 / 6, 120, 1)],
    )


def test_statistics_handle_degenerate_and_non_finite_signals(spark):
    rows = [
        make_cpu_reading(0, 5, jid="single"),
        *[make_cpu_reading(0.7, value, jid="tied") for value in (5, 7, 6)],
        *[
            make_cpu_reading(seconds, value, jid="nan")
            for seconds, value in [(0, math.nan), (1, 1), (2, 2)]
        ],
        *[
            make_cpu_reading(seconds, value, jid="inf")
            for seconds, value in [(0, 1), (1, math.inf)]
        ],
        make_cpu_reading(0, None, jid="silent"),
    ]
    features_df = features.build_scoring_features(
        telemetry(spark, rows).repartition(5), CPU_ONLY_RULES
    )
    assert_same_rows(
        features_df.select("jid", *CPU_STATISTIC_COLUMNS).collect(),
        [
            ("single", 5.0, 5.0, 5.0, None, 5.0, None),
            ("tied", 6.0, 7.0, 5.0, 1.0, 7.0, None),
            ("nan", None, None, 1.0, None, 2.0, None),
            ("inf", None, None, 1.0, None, None, None),
            ("silent", None, None, None, None, None, None),
        ],
    )


def test_slope_of_requeued_job_uses_wall_clock_time(spark):
    rows = [
        make_cpu_reading(0, 0),
        make_cpu_reading(0, 36, start=START + timedelta(hours=1)),
    ]
    feature_row = features.labeled_features(
        telemetry(spark, rows), CPU_ONLY_RULES
    ).first()
    assert feature_row.value_cpuuser_slope == pytest.approx(0.01)


@pytest.mark.parametrize(
    ("pct", "expected"),
    [(10, [-60, 0, 15, 600, 10**6]), (0, [-60, 0]), (0.25, [-60, 0, 15, 10**6])],
)
def test_window_bounds(spark, pct, expected):
    rows = [make_reading(seconds) for seconds in (-60, 0, 15, 600, 600.000001)]
    rows += [
        make_reading(0, timelimit=None),
        make_reading(0, start_time=None),
        make_reading(10**6, timelimit=2**63 - 1),
    ]
    early_readings_df = features.filter_early_readings(
        telemetry(spark, rows), Rules(window_pct=pct)
    )
    assert (
        sorted(row.seconds_since_start for row in early_readings_df.collect())
        == expected
    )


def test_unlabeled_states_appear_only_in_scoring_features(spark):
    states = ["COMPLETED", "TIMEOUT", "CANCELLED", "UNKNOWN", "FAILED ", None]
    readings_df = telemetry(
        spark, [make_reading(jid=str(state), exitcode=state) for state in states]
    )
    assert dict(
        features.labeled_features(readings_df).select("jid", "label").collect()
    ) == {"COMPLETED": 0, "TIMEOUT": 1}
    assert features.build_scoring_features(readings_df).count() == len(states)


def test_banned_column_raises_leakage_error(spark):
    readings_df = telemetry(spark, [make_reading()])
    with pytest.raises(LeakageError, match="end_time"):
        features.labeled_features(readings_df, smallest=["end_time"])
    with pytest.raises(LeakageError, match="ncores"):
        features.build_scoring_features(readings_df, Rules(banned_columns=("NCORES",)))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    early=st.lists(
        st.tuples(st.integers(-60, 600), st.integers(0, 100), st.sampled_from("12")),
        min_size=3,
    ),
    late=st.lists(
        st.tuples(st.integers(601, 9_000), st.integers(0, 100), st.sampled_from("123")),
        min_size=1,
    ),
)
def test_features_are_independent_of_late_readings_and_row_order(spark, early, late):
    def collect_features(readings, n_partitions):
        readings_df = telemetry(
            spark,
            [
                make_cpu_reading(seconds, value, jid=jid)
                for seconds, value, jid in readings
            ],
        )
        return features.labeled_features(
            readings_df.repartition(n_partitions), CPU_ONLY_RULES
        ).collect()

    assert_same_rows(
        collect_features([*late, *reversed(early)], 3), collect_features(early, 1)
    )
