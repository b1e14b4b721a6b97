"""Tests for skew-handling operators and the physical plan properties that keep large runs efficient."""

from __future__ import annotations

import math
import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobaugur.errors import SettingsError
from jobaugur.operators import joins
from jobaugur.operators.features import labeled_features, window_sweep_features
from jobaugur.operators.joins import SkewAwareLookup
from jobaugur.operators.ordered import (
    with_cumulative_aggregates,
    group_sum,
    with_range_blocks,
    running_max,
    running_sum,
)
from jobaugur.plans import delivery, evaluation, features, features_sql, studies
from jobaugur.plans.dataset import Dataset
from jobaugur.workspace import create_scratch_folder, ensure_checkpoint_folder
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 2 + ["b", "c", "d"]
    rows = [
        (rng.choice(keys), index, index // 7, rng.choice([None, -3, 1, 5, index]))
        for index in range(2_000)
    ]
    return make_df(spark, rows, "key string, position int, tied int, value int")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("order", "with_ties"), [("position", False), ("tied", True)])
def test_cumulative_aggregates_across_blocks_match_window_functions(
    skewed, order, with_ties
):
    actual_df = with_cumulative_aggregates(
        skewed,
        ["key"],
        [F.desc(order)],
        with_ties=with_ties,
        so_far=running_sum("value"),
        highest=running_max("value"),
        total=group_sum("value"),
    )
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy(F.desc(order))
    expected_df = skewed.select(
        "*",
        F.coalesce(F.sum("value").over(ordered_window), F.lit(0)),
        F.max("value").over(ordered_window),
        F.sum("value").over(group_window),
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.usefixtures("as_if_large")
def test_range_blocks_split_hot_key_across_partitions(skewed):
    assert (
        get_max_partition_size(with_range_blocks(skewed, ["key"], ["position"])) < 500
    )


@pytest.mark.parametrize("large", [False, True])
def test_skew_aware_lookup_matches_null_safe_joins(
    spark, skewed, request, plan_of, large
):
    if large:
        request.getfixturevalue("as_if_large")
    lookup_df = make_df(
        spark, [("hot", 1), (None, 2), ("b", 3), ("unused", 4)], "key string, extra int"
    )
    lookup = SkewAwareLookup(lookup_df, ["key"])
    join_condition = skewed.key.eqNullSafe(lookup_df.key)
    assert ("SortMergeJoin" in plan_of(lookup.attach(skewed))) == large
    assert_same_rows(
        lookup.attach(skewed).collect(),
        skewed.join(lookup_df, join_condition, "left").drop(lookup_df.key).collect(),
    )
    assert_same_rows(
        lookup.matching(skewed).collect(),
        skewed.join(lookup_df, join_condition, "left_semi").collect(),
    )
    assert_same_rows(
        lookup.not_matching(skewed).collect(),
        skewed.join(lookup_df, join_condition, "left_anti").collect(),
    )


@pytest.mark.usefixtures("as_if_large")
def test_skew_aware_lookup_splits_hot_key_across_partitions(spark, skewed):
    lookup = SkewAwareLookup(
        make_df(spark, [("hot", 1)], "key string, extra int"), ["key"]
    )
    assert get_max_partition_size(lookup.attach(skewed)) < 600


def test_filtering_late_readings_before_runtime_join_preserves_results(
    spark, hostile_tables, monkeypatch
):
    monkeypatch.setattr(
        joins,
        "_size_in_bytes",
        lambda df: math.inf if "start_time" in df.columns else 0,
    )
    features_df = features.typical_runtime_window_features(spark, hostile_tables)
    assert_matches_sql(
        features_df, hostile_tables, features_sql.TYPICAL_RUNTIME_WINDOW_FEATURES
    )


@pytest.mark.parametrize("build", [labeled_features, window_sweep_features])
def test_feature_plan_has_one_scan_one_shuffle_and_prunes_columns(
    spark, tables, plan_of, build
):
    plan = plan_of(build(Dataset(spark, tables).telemetry))
    nodes = [
        node
        for node in re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
        if node not in ("Filter", "Project")
    ]
    explode_nodes = ["Generate"] if build is window_sweep_features else []
    assert nodes[:-1] == [
        "Scan",
        "Exchange",
        *explode_nodes,
        "Sort",
        "Window",
        "HashAggregate",
        "HashAggregate",
    ]
    assert (
        nodes.count("Scan"),
        nodes.count("Exchange"),
        nodes.count("SortAggregate"),
    ) == (1, 1, 0)
    assert "Not(EqualTo(exitcode,CANCELLED))" in plan
    assert not re.search("Python|collect_|host_list|jobname|end_time", plan)


@pytest.mark.parametrize("job", [studies.label_balance, evaluation.score_calibration])
def test_label_only_jobs_prune_signal_and_host_columns(spark, tables, plan_of, job):
    assert not re.search(r"value_cpuuser|\bhost\b", plan_of(job(spark, tables)))


def test_daily_top_n_applies_partial_limit_before_shuffle(spark, tables, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(delivery.top_risk_jobs(spark, tables))
    )


def test_source_counts_avoid_cross_join_of_models_and_ids(spark, tables, plan_of):
    plan = plan_of(delivery.prediction_source_counts(spark, tables))
    assert re.findall(r"^Left keys \[\d+\]: \[(\w+)", plan, re.MULTILINE) == ["row_id"]
    assert not re.search("Cartesian|NestedLoop", plan)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_folder(spark)
    second_path = create_scratch_folder(spark)
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_checkpoint_dir_is_rejected():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
