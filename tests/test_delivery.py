"""Test that only complete prediction sets are written."""

from __future__ import annotations

import pytest

from jobaugur.errors import CoverageError
from jobaugur.plans import delivery
from jobaugur.sources.csv import read_csv
from tests.builders import make_reading, score, write_folder


@pytest.fixture
def two_models(tmp_path) -> str:
    complete_scores = [
        score("S_1", 0.1, model="whole"),
        score("X_1", 0.2, model="whole"),
    ]
    return write_folder(
        tmp_path / "data",
        telemetry=[make_reading()],
        required_ids=[("S_1",), ("X_1",)],
        draft_scores=[
            *complete_scores,
            score("S_1", 0.3, model="partial"),
            score("S_9", 0.4, model="partial"),
        ],
    )


def test_assembly_writes_only_fully_covered_models(spark, two_models, tmp_path, caplog):
    delivery.prediction_assembly(spark, two_models, workdir=str(tmp_path))
    predictions_df = read_csv(spark, str(tmp_path / "model_predictions"))
    assert sorted(predictions_df.collect()) == [
        ("S_1", 0.1, "whole"),
        ("X_1", 0.2, "whole"),
    ]
    assert "1 models leave required ids without a probability" in caplog.text


def test_report_lists_every_model(spark, tmp_path):
    scores = [score("S_1", 0.5, model=f"model {number}") for number in range(60)]
    data_dir = write_folder(
        tmp_path / "data", required_ids=[("S_1",), ("C_1",)], draft_scores=scores
    )
    delivery.prediction_assembly(spark, data_dir, workdir=str(tmp_path))
    report = spark.read.parquet(str(tmp_path / "model_predictions_report")).collect()
    assert len(report) == 120
    assert sorted(report) == sorted(
        delivery.prediction_source_counts(spark, data_dir).collect()
    )


def test_strict_coverage_check_writes_gaps_before_raising(spark, two_models, tmp_path):
    with pytest.raises(CoverageError, match="partial"):
        delivery.prediction_coverage_gate(
            spark, two_models, strict=True, workdir=str(tmp_path)
        )
    gaps_df = spark.read.parquet(str(tmp_path / "coverage_gaps"))
    assert sorted(gaps_df.collect()) == [
        ("partial", "S_9", "extra"),
        ("partial", "X_1", "missing"),
    ]
