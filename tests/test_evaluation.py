"""Tests for average precision metrics and calibration against brute-force reference implementations."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from jobaugur.operators import binned_precision, calibration, precision
from jobaugur.plans import dataset_sql, delivery, evaluation
from tests import brute_force
from tests.builders import START, make_df
from tests.compare import assert_same_rows, run_duckdb_query

PREDICTIONS_SCHEMA = "model_name string, segment string, start_time timestamp_ntz, label int, failure_probability double"
GROUP_KEYS = ["model_name", "segment"]


def create_predictions_df(spark, **models):
    rows = [
        (model, "S", START + timedelta(days=int(day)), int(label), float(score))
        for model, columns in models.items()
        for day, label, score in zip(*columns, strict=True)
    ]
    return make_df(spark, rows, PREDICTIONS_SCHEMA)


def generate_edge_case_predictions(n_rows: int) -> dict[str, tuple]:
    """Generate (days, labels, scores) per model, with scores that fixed-width binning handles poorly.

    Covers tightly clustered, heavily tied, drifting and inverted scores.
    """
    rng = np.random.default_rng(3)
    days = (rng.random(n_rows) ** 0.3 * 30).astype(int)
    labels = rng.random(n_rows) < 0.4
    base_scores = 1 / (1 + np.exp(-rng.normal(labels * 1.5, 1)))
    return {
        "crowded": (days, labels, 0.5 + base_scores * 1e-9),
        "tied": (days, labels, np.where(rng.random(n_rows) < 0.4, 0.7, base_scores)),
        "drifting": (days, labels, (base_scores + days) / 31),
        "inverted": (days, labels, 1 - base_scores),
    }


def test_average_precision_is_not_interpolated(spark):
    predictions_df = create_predictions_df(
        spark,
        plain=([0] * 4, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]),
        ties=([0] * 5, [1, 0, 1, 0, 0], [0.9, 0.9, 0.5, 0.5, 0.1]),
        positive=([0], [1], [0.5]),
        negative=([0], [0], [0.5]),
    )
    actual = (
        precision.average_precision(predictions_df)
        .select("model_name", "average_precision")
        .collect()
    )
    assert_same_rows(
        actual,
        [("plain", 5 / 6), ("ties", 0.5), ("positive", None), ("negative", None)],
    )


def assert_tracks_daily_precision(
    actual: list, jobs_pdf: pd.DataFrame, tolerance: float
) -> None:
    jobs_pdf = jobs_pdf.assign(day=jobs_pdf.start_time.dt.date)
    groups = dict(list(jobs_pdf.groupby(GROUP_KEYS)))
    assert sorted(row[:3] for row in actual) == sorted(
        jobs_pdf.groupby([*GROUP_KEYS, "day"]).groups
    )
    for model, segment, day, n_jobs, n_positive, estimate in actual:
        cumulative_pdf = groups[model, segment][lambda pdf, day=day: pdf.day <= day]
        expected = brute_force.average_precision(
            cumulative_pdf.label, cumulative_pdf.failure_probability
        )
        assert (n_jobs, n_positive) == (len(cumulative_pdf), cumulative_pdf.label.sum())
        assert estimate == pytest.approx(expected, abs=tolerance)


@pytest.mark.usefixtures("as_if_large")
def test_binned_running_precision_is_within_error_bound(spark):
    predictions_df = create_predictions_df(
        spark, **generate_edge_case_predictions(25_000)
    )
    assert_tracks_daily_precision(
        binned_precision.running_average_precision(predictions_df).collect(),
        predictions_df.toPandas(),
        0.01,
    )


def test_running_precision_is_exact_with_few_positives(spark, hostile_tables):
    actual = evaluation.approx_running_average_precision(
        spark, hostile_tables
    ).collect()
    assert_tracks_daily_precision(
        actual, run_duckdb_query(hostile_tables, dataset_sql.BACKTEST).df(), 1e-9
    )


@pytest.mark.parametrize("resolution", [binned_precision.BOOTSTRAP_RESOLUTION, 256])
def test_confidence_interval_matches_brute_force_bootstrap(spark, resolution):
    predictions = generate_edge_case_predictions(1_500)
    rng = np.random.default_rng(5)
    for row in binned_precision.average_precision_interval(
        create_predictions_df(spark, **predictions), resolution=resolution
    ).collect():
        _, labels, scores = predictions[row.model_name]
        bootstrap_indices = rng.integers(len(labels), size=(2_000, len(labels)))
        low, high = np.quantile(
            [
                brute_force.average_precision(labels[idx], scores[idx])
                for idx in bootstrap_indices
            ],
            [0.025, 0.975],
        )
        assert row.average_precision == pytest.approx(
            brute_force.average_precision(labels, scores)
        )
        assert (row.ap_low, row.ap_high) == pytest.approx(
            (low, high), abs=(high - low) / 8
        )


def test_confidence_interval_is_deterministic_and_requires_30_jobs_per_class(
    spark, tables, request
):
    first_run = sorted(evaluation.average_precision_interval(spark, tables).collect())
    request.getfixturevalue("as_if_large")
    assert (
        sorted(evaluation.average_precision_interval(spark, tables).collect())
        == first_run
    )

    labels = (
        run_duckdb_query(tables, dataset_sql.VALIDATION_BACKTEST)
        .df()
        .groupby(GROUP_KEYS)
        .label
    )
    has_min_samples = (labels.sum() >= 30) & (labels.size() - labels.sum() >= 30)
    assert {
        row[:2]: row.ap_low is not None for row in first_run
    } == has_min_samples.to_dict()
    assert set(has_min_samples) == {True, False}


@pytest.mark.usefixtures("as_if_large")
def test_isotonic_fit_is_exact_across_multiple_merge_levels(
    spark, hostile_tables, monkeypatch
):
    monkeypatch.setattr(calibration, "_FAN_IN", 2)
    expected = []
    for key, jobs_pdf in (
        run_duckdb_query(hostile_tables, dataset_sql.BACKTEST).df().groupby(GROUP_KEYS)
    ):
        counts_by_score = jobs_pdf.groupby("failure_probability").label.agg(
            ["size", "sum"]
        )
        fitted_values = brute_force.fit_isotonic(
            counts_by_score["size"], counts_by_score["sum"]
        )
        expected += [
            (*key, *row)
            for row in zip(
                counts_by_score.index,
                counts_by_score["size"],
                fitted_values,
                strict=True,
            )
        ]
    assert_same_rows(
        evaluation.isotonic_calibration(spark, hostile_tables).collect(), expected
    )


def test_calibrate_applies_fitted_map_to_new_scores(spark):
    calibration_map = calibration.fit_isotonic(
        create_predictions_df(spark, m=([0] * 4, [0, 1, 0, 1], [0.2, 0.4, 0.6, 0.8]))
    )
    predictions_df = create_predictions_df(
        spark, m=([0] * 5, [0] * 5, [0.1, 0.4, 0.4, 0.7, 0.9]), other=([0], [0], [0.5])
    )
    actual = (
        calibration.calibrate(predictions_df, calibration_map)
        .select("failure_probability", "calibrated")
        .collect()
    )
    assert sorted(actual) == [
        (0.1, 0),
        (0.4, 0.5),
        (0.4, 0.5),
        (0.5, None),
        (0.7, 0.5),
        (0.9, 1),
    ]


def test_draft_scores_are_calibrated_per_model_and_segment(
    spark, hostile_tables, tmp_path
):
    calibration_pdf = evaluation.isotonic_calibration(
        spark, hostile_tables, workdir=str(tmp_path)
    ).toPandas()
    select_clause = (
        f"SELECT model_name, row_id, failure_probability, {dataset_sql.ID_SEGMENT}"
    )
    expected = []
    for *row, segment in run_duckdb_query(
        hostile_tables,
        f"{select_clause} FROM {dataset_sql.latest_scores('draft_scores')}",
    ).fetchall():
        steps_pdf = calibration_pdf[
            (calibration_pdf.model_name == row[0])
            & (calibration_pdf.segment == segment)
        ]
        min_calibrated = min(steps_pdf.calibrated, default=None)
        expected.append(
            (
                *row,
                max(
                    steps_pdf.calibrated[steps_pdf.score <= row[2]],
                    default=min_calibrated,
                ),
            )
        )
    for maps_path in (None, str(tmp_path / "calibration")):
        assert_same_rows(
            delivery.calibrated_predictions(
                spark, hostile_tables, maps=maps_path
            ).collect(),
            expected,
        )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.approx_running_average_precision,
        evaluation.average_precision_interval,
        evaluation.isotonic_calibration,
        delivery.calibrated_predictions,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
