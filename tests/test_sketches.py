"""Tests that approximate quantiles and distinct counts stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from jobaugur.plans import audits, maintenance, studies
from jobaugur.plans.dataset_sql import EARLY, NUMERIC_FEATURES, READINGS, TRAIN, unpivot
from jobaugur.settings import SIGNALS
from tests.brute_force import is_near_quantile
from tests.compare import run_duckdb_query

DISTINCT_COUNTS_SQL = "count(*), " + ", ".join(
    f"count(DISTINCT {column})" for column in ("jid", "host", "account", "username")
)


@pytest.fixture(params=["tables", "hostile_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_sorted_values_by_key(
    folder: str, keys_sql: str, source_sql: str
) -> dict[tuple, np.ndarray]:
    rows = run_duckdb_query(
        folder,
        f"SELECT {keys_sql}, list(v ORDER BY v) FROM {source_sql} WHERE isfinite(v) GROUP BY ALL",
    ).fetchall()
    return {row[:-1]: np.array(row[-1]) for row in rows}


def assert_close_counts(actual: list, expected: list, n_keys: int) -> None:
    for actual_row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert actual_row[: n_keys + 1] == expected_row[: n_keys + 1]
        assert actual_row[n_keys + 1 :] == pytest.approx(
            expected_row[n_keys + 1 :], rel=0.05
        )


def test_signal_quantiles(spark, folder):
    phase_sql = f"CASE WHEN {EARLY} THEN 'early' ELSE 'other' END"
    values_by_key = get_sorted_values_by_key(
        folder, f"segment, {phase_sql}, signal", unpivot(READINGS, SIGNALS, "signal")
    )
    actual = audits.approx_signal_quantiles(spark, folder).collect()
    assert sorted(row[:4] for row in actual) == sorted(
        (*key, pct) for key in values_by_key for pct in (1, 25, 50, 75, 99)
    )
    for row in actual:
        assert row.n_values == len(values_by_key[row[:3]])
        assert is_near_quantile(
            values_by_key[row[:3]], row.approx_value, row.percent / 100
        )


def test_feature_bins(spark, folder):
    values_by_key = get_sorted_values_by_key(
        folder, "segment, feature", unpivot(TRAIN, NUMERIC_FEATURES, "feature")
    )
    actual = studies.approx_feature_bins(spark, folder).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, cut_no) for key in values_by_key for cut_no in range(1, 256)
    )
    for row in actual:
        assert row.n_values == len(values_by_key[row[:2]])
        assert is_near_quantile(values_by_key[row[:2]], row.cut_value, row.cut_no / 256)


def test_distinct_counts_by_month_overall_and_for_month_range(spark, folder, tmp_path):
    month_sql = "coalesce(strftime(time, '%Y-%m'), 'unknown')"
    periods_sql = f"(SELECT *, unnest([{month_sql}, 'all']) AS period FROM {READINGS})"
    assert_close_counts(
        audits.approx_distinct_census(spark, folder, workdir=str(tmp_path)).collect(),
        run_duckdb_query(
            folder,
            f"SELECT segment, period, {DISTINCT_COUNTS_SQL} FROM {periods_sql} GROUP BY ALL",
        ).fetchall(),
        n_keys=2,
    )
    in_range_sql = f"{READINGS} WHERE {month_sql} BETWEEN '2016-03' AND '2016-11'"
    assert_close_counts(
        maintenance.estimate_distinct(
            spark, str(tmp_path / "monthly_sketches"), "2016-03", "2016-11"
        ).collect(),
        run_duckdb_query(
            folder,
            f"SELECT segment, {DISTINCT_COUNTS_SQL} FROM {in_range_sql} GROUP BY ALL",
        ).fetchall(),
        n_keys=1,
    )
