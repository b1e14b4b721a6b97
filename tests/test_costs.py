"""Test costs that must not grow with the number of partitions, fits or windows. All job data is synthetic."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta

import numpy as np
import pytest

from jobaugur.concurrency import map_concurrently
from jobaugur.functions.early import elapsed_since_start
from jobaugur.functions.timestamps import micros_between
from jobaugur.models import boosting
from jobaugur.models.boosting import TrainingSet
from jobaugur.models.training import LabelCounts
from jobaugur.operators import summaries
from jobaugur.operators.features import labeled_features, window_sweep_features
from jobaugur.plans import features, features_sql, storage
from jobaugur.settings import STATISTICS, Rules
from jobaugur.sources.tables import PartitionedTable
from tests.builders import (
    FAST_TRAINING_RULES,
    SMALL_BOOSTING_CONFIG,
    make_df,
    make_reading,
    telemetry,
    write_folder,
)
from tests.compare import assert_matches_sql

CPU_ONLY_RULES = FAST_TRAINING_RULES.override(signals=("value_cpuuser",))


@pytest.fixture(scope="module")
def jobs(spark):
    columns = [
        "'S' AS segment",
        "string(id) AS jid",
        "int(id % 7 < 2) AS label",
        "double(id % 7) AS load",
        "id AS age",
    ]
    return (
        spark.range(0, 600, 1, 20)
        .selectExpr(*columns, "'a' AS account", "'q' AS queue")
        .checkpoint()
    )


@pytest.fixture(scope="module")
def models(jobs):
    return TrainingSet(jobs, SMALL_BOOSTING_CONFIG).fit()


def test_small_fit_checkpoints_every_two_trees(models):
    assert models.models["S"].trees.getCheckpointInterval() == 2


def test_binning_rounds_to_nearest_grid_point_without_scanning_splits(spark, capsys):
    values = [boosting.MISSING_NUMBER, 0.0, 4.0, 5.0, 6.0, 10.0]
    df = make_df(
        spark,
        [([value, float(code)],) for code, value in enumerate(values)],
        "inputs array<double>",
    )
    binned_df = df.select(boosting._binned(df, ["load", "account"], 4))
    assert {row[0][1]: row[0][0] for row in binned_df.collect()} == dict(
        enumerate([values[0], 0, 0, 0, 10, 10])
    )
    binned_df.explain()
    assert "filter(" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (features.labeled_features, features_sql.LABELED_FEATURES),
        (features.window_sweep_features, features_sql.WINDOW_SWEEP_FEATURES),
    ],
    ids=["one window", "sweep"],
)
def test_features_match_sql_with_sharded_and_unsharded_jobs(
    spark, hostile_tables, monkeypatch, job, statement
):
    monkeypatch.setattr(summaries, "MAX_UNSHARDED_READINGS", 4)
    assert_matches_sql(job(spark, hostile_tables), hostile_tables, statement)


def test_window_sweep_adds_partitions_to_limit_task_size(spark, monkeypatch):
    monkeypatch.setattr(summaries, "MAX_READINGS_PER_TASK", 20)
    readings_df = telemetry(
        spark, [make_reading(jid=str(job_id)) for job_id in range(60)]
    )
    assert (
        window_sweep_features(
            readings_df, Rules(signals=("value_nfs",))
        ).rdd.getNumPartitions()
        == 60 * 4 // 20
    )


def test_reissue_merge_shuffles_only_incoming_readings(spark, tmp_path, monkeypatch):
    original_clustered = PartitionedTable.clustered
    shuffled_row_counts = []

    def clustered_spy(self, df, sort_by):
        shuffled_row_counts.append(df.count())
        return original_clustered(self, df, sort_by)

    monkeypatch.setattr(PartitionedTable, "clustered", clustered_spy)
    data_dir = write_folder(
        tmp_path,
        telemetry=[make_reading()] * 9,
        telemetry_reissue=[make_reading(source_file="b_S.parquet")],
    )
    assert dict(
        storage.reissue_merge(spark, data_dir).select("action", "n_after").collect()
    ) == {"kept": 9, "added": 1}
    assert shuffled_row_counts == [9, 1]


def test_fits_on_same_training_set_reuse_binned_inputs(spark, jobs, monkeypatch):
    original_binned, calls = boosting._binned, []
    monkeypatch.setattr(
        boosting, "_binned", lambda *args: calls.append(1) or original_binned(*args)
    )
    shared_models, _ = map_concurrently(
        spark, TrainingSet(jobs, SMALL_BOOSTING_CONFIG).fit, [["age"], ["age", "load"]]
    )
    assert len(calls) == 1
    standalone_models = TrainingSet(jobs.drop("load"), SMALL_BOOSTING_CONFIG).fit()
    assert dict(shared_models.score(jobs, ["jid"]).collect()) == dict(
        standalone_models.score(jobs, ["jid"]).collect()
    )


def test_fit_reserves_half_of_cores_for_other_segments(spark, jobs):
    training_set = TrainingSet(jobs, SMALL_BOOSTING_CONFIG)
    cores = spark.sparkContext.defaultParallelism
    training_set.label_counts["S"] = LabelCounts(50_000 * cores, 1)
    assert training_set._binned_jobs(
        "S", ("load",), 4
    ).rdd.getNumPartitions() == math.ceil(cores / 2)


def test_numeric_binning_is_vectorized(spark, capsys):
    df = spark.range(0, 20_001, 1, 1).selectExpr(
        "array(double(id), double(id % 11)) AS inputs"
    )
    binned_df = df.select(boosting._binned(df, ["account", "load"], 4))
    assert [row[0] for row in binned_df.collect()] == [
        [job_id, 10 * (job_id % 11 > 5)] for job_id in range(20_001)
    ]
    binned_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out


def test_fit_checkpoints_once_and_leaves_nothing_cached(jobs, monkeypatch):
    original_checkpoint = boosting.checkpoint
    original_binned = boosting._binned
    checkpointed_dfs = []
    unbinned_dfs = []
    monkeypatch.setattr(
        boosting,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        boosting,
        "_binned",
        lambda df, *args: unbinned_dfs.append(df) or original_binned(df, *args),
    )
    TrainingSet(jobs, SMALL_BOOSTING_CONFIG).fit()
    assert len(checkpointed_dfs) == 1
    assert [df.storageLevel.useDisk for df in unbinned_dfs] == [False]


def test_unweighted_and_weighted_fits_read_precomputed_vectors(
    jobs, monkeypatch, capsys
):
    original_fit = boosting.GBTClassifier.fit
    monkeypatch.setattr(
        boosting.GBTClassifier,
        "fit",
        lambda estimator, df: df.explain() or original_fit(estimator, df),
    )
    training_set = TrainingSet(jobs, SMALL_BOOSTING_CONFIG)
    training_set.fit()
    training_set.fit(balanced=True)
    plans = capsys.readouterr().out
    assert plans.count("ExistingRDD") == 2 and "UDF" not in plans


def test_wide_input_codegen_stays_under_jit_method_size_limit(spark, capsys):
    columns = [f"input{index}" for index in range(60)]
    values = [None, math.nan, -math.inf, 0.1 + 0.2]
    df = make_df(
        spark,
        [(value,) * 60 for value in values],
        ", ".join(f"{name} double" for name in columns),
    )
    prepared_df = df.checkpoint().select(
        boosting._input_array([*columns, "absent"], columns)
    )
    missing = boosting.MISSING_NUMBER
    assert sorted(row[0] for row in prepared_df.collect()) == [[missing] * 61] * 3 + [
        [0.3] * 60 + [missing]
    ]
    prepared_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_job_statistics_codegen_stays_under_jit_method_size_limit(spark, capsys):
    rows = [
        make_reading(0, value_nfs=1, value_block=math.inf),
        make_reading(60, value_nfs=4, value_block=2),
    ]
    features_df = labeled_features(telemetry(spark, rows))
    (job,) = features_df.collect()
    assert [job[f"value_nfs_{name}"] for name in STATISTICS] == pytest.approx(
        [2.5, 4, 1, math.sqrt(4.5), 4, 0.05]
    )
    assert [job[f"value_block_{name}"] for name in STATISTICS] == [
        None,
        None,
        2,
        None,
        2,
        None,
    ]
    features_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_timestamp_subtraction_is_numeric_and_ignores_dst(spark, capsys):
    dst_gap = datetime(2016, 3, 13, 2, 30, 0, 7)
    dst_overlap = datetime(2016, 11, 6, 1, 30)
    times = [
        datetime.min,
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        dst_gap,
        dst_overlap,
    ]
    sql_literals = ", ".join(
        ["NULL", *(f"timestamp_ntz'{time}'" for time in [*times, datetime.max])]
    )
    starts_df = spark.range(1).selectExpr(
        f"explode(array({sql_literals})) AS start_time"
    )
    pairs_df = starts_df.selectExpr("*", f"explode(array({sql_literals})) AS time")
    durations_df = pairs_df.select(
        "*", elapsed_since_start(), micros_between(pairs_df.start_time, pairs_df.time)
    )
    for start, time, duration, micros in durations_df.collect():
        expected = (
            (time - start, (time - start) // timedelta(microseconds=1))
            if start and time
            else (None, None)
        )
        assert (duration, micros) == expected
    durations_df.explain("codegen")
    generated_code = capsys.readouterr().out
    assert (
        "processNext" in generated_code and "subtractTimestamps" not in generated_code
    )
