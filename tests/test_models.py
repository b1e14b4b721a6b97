"""Tests that models learn a synthetic signal, are independent across segments, and can be persisted."""

from __future__ import annotations

import json
import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobaugur.errors import LeakageError
from jobaugur.models.boosting import MISSING_CATEGORY, TrainingSet
from jobaugur.operators.splits import select_split
from jobaugur.settings import Boosting, Rules
from tests import brute_force
from tests.builders import make_df

JOBS_SCHEMA = "segment string, jid string, split string, label int, account string, queue string, load double, gpu double"
BOOSTING_PARAMS = Boosting(
    trees=4, max_depth=3, learning_rate=0.3, min_leaf_jobs=2, max_bins=16
)
KEY_COLUMNS = ["segment", "jid"]
SINGLE_SIGNAL_RULES = Rules(signals=("value_nfs",))


@pytest.fixture(scope="module")
def split(spark):
    """Build train and validation jobs with a different failure pattern per segment.

    Jobs in S fail when load is null or low, jobs in C fail for every other one of 40 accounts, and jobs in A never fail.
    """
    rng, rows = random.Random(2), []
    for job_id in range(800):
        load, account = rng.choice([None, rng.random(), rng.random()]), rng.randrange(
            40
        )
        split_name, flip_label = (
            "val" if job_id % 4 == 0 else "train"
        ), rng.random() < 0.03
        labels = {
            "S": (load is None or load < 0.2) != flip_label,
            "C": (account % 2 == 0) != flip_label,
            "A": False,
        }
        rows += [
            (
                segment,
                str(job_id),
                split_name,
                int(label),
                str(account),
                None,
                load,
                None,
            )
            for segment, label in labels.items()
        ]
    return make_df(
        spark,
        [*rows, ("C", "rare", "train", 1, "seldom", None, math.nan, None)],
        JOBS_SCHEMA,
    ).checkpoint()


@pytest.fixture(scope="module")
def models(split):
    return TrainingSet(select_split(split, "train"), BOOSTING_PARAMS).fit()


def collect_scores(models, jobs_df) -> dict[tuple, float]:
    return {
        (segment, jid): score
        for segment, jid, score in models.score(jobs_df, KEY_COLUMNS).collect()
    }


def test_models_learn_segment_specific_signals(split, models):
    scored_pdf = models.score(
        select_split(split, "val"), [*KEY_COLUMNS, "label"]
    ).toPandas()
    assert scored_pdf.groupby("segment").size().to_dict() == {"C": 200, "S": 200}
    assert scored_pdf.failure_probability.between(0, 1).all()
    for _, segment_pdf in scored_pdf.groupby("segment"):
        assert (
            brute_force.average_precision(
                segment_pdf.label, segment_pdf.failure_probability
            )
            > 0.9
        )
    assert models.base_rates["A"] == 0


def test_each_categorical_level_has_unique_index(models):
    index_by_level = dict(
        models.levels.table.where("segment = 'C'").select("level", "category").collect()
    )
    assert "seldom" in index_by_level
    assert sorted([MISSING_CATEGORY, *index_by_level.values()]) == list(range(42))


def test_fits_segment_with_all_distinct_accounts(spark):
    jobs_df = make_df(
        spark,
        [
            ("S", str(job_id), "train", job_id % 2, str(job_id), None, None, None)
            for job_id in range(6)
        ],
        JOBS_SCHEMA,
    )
    scores = (
        TrainingSet(select_split(jobs_df, "train"), BOOSTING_PARAMS)
        .fit()
        .score(jobs_df, ["label"])
        .collect()
    )
    assert [score > 0.5 for _, score in scores] == [label == 1 for label, _ in scores]


def test_model_is_independent_of_other_segments_and_row_order(split, models):
    segment_df = split.where("segment = 'C'")
    single_segment_model = TrainingSet(
        select_split(segment_df, "train").repartition(3), BOOSTING_PARAMS
    ).fit()
    assert collect_scores(single_segment_model, segment_df) == collect_scores(
        models, segment_df
    )


def test_unseen_levels_and_absent_columns_are_treated_as_missing(split, models, caplog):
    val_df = select_split(split, "val")
    null_columns = {
        "account": F.lit(None).cast("string"),
        "load": F.lit(None).cast("double"),
    }
    expected = collect_scores(models, val_df.withColumns(null_columns))
    assert (
        collect_scores(
            models,
            val_df.withColumns({"account": F.lit("new"), "load": F.lit(math.nan)}),
        )
        == expected
    )
    assert (
        collect_scores(models, val_df.select("gpu", "queue", "jid", "segment"))
        == expected
    )
    assert "['account', 'load'] are absent" in caplog.text


def test_outcome_columns_are_rejected_as_features(split):
    train_df = select_split(split, "train")
    with pytest.raises(LeakageError, match="end_time"):
        TrainingSet(train_df.withColumn("end_time", F.lit(1)), BOOSTING_PARAMS)
    with pytest.raises(LeakageError, match="exitcode"):
        TrainingSet(
            train_df.withColumn("exitcode", F.lit("FAILED")), BOOSTING_PARAMS
        ).fit(["load", "exitcode"])


def test_balanced_fit_weights_classes_equally(split):
    balanced_model = TrainingSet(
        select_split(split, "train").where("segment = 'S'"), BOOSTING_PARAMS
    ).fit(["gpu"], balanced=True)
    assert list(collect_scores(balanced_model, split).values()) == pytest.approx(
        [0.5] * 800
    )


def create_order_dependent_steps(spark, job_ids: range):
    """Create one sequence per job, labeled as a failure if the low reading precedes the high reading."""
    rows = []
    for job_id in job_ids:
        sequence = random.Random(job_id).sample([10.0, 90.0, 50.0, 50.0], 4)
        rows.append(
            (
                "S",
                str(job_id),
                int(sequence.index(10.0) < sequence.index(90.0)),
                [None, *sequence],
            )
        )
    return make_df(
        spark,
        rows,
        "segment string, jid string, label int, value_nfs_seq array<double>",
    )
