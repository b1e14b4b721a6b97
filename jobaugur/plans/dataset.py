"""Access to a folder of ``<table>.parquet`` inputs and to the intermediate tables that many jobs share."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jobaugur.operators import features, splits
from jobaugur.operators.scores import join_latest_scores
from jobaugur.settings import DEFAULT_RULES, Rules
from jobaugur.sources import schemas
from jobaugur.sources.inputs import read_required_ids, read_split_ranges, read_table
from jobaugur.sources.telemetry import read_telemetry
from jobaugur.workspace import checkpoint, create_scratch_folder


@dataclass(frozen=True)
class Dataset:
    """The input tables in ``folder``, each a file or a folder of files, and a job's output location.

    Passing ``signals=False`` to a method omits the signal statistics, so the signal columns are never read.
    """

    spark: SparkSession
    folder: str
    rules: Rules = DEFAULT_RULES
    workdir: str | None = None

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{table}.parquet"

    def output(self, name: str) -> str:
        """Return the path of an output."""
        return f"{self._outputs}/{name}"

    @cached_property
    def _outputs(self) -> str:
        return self.workdir or create_scratch_folder(self.spark)

    @cached_property
    def telemetry(self) -> DataFrame:
        """Readings of finished jobs."""
        return read_telemetry(self.spark, self.path("telemetry"), self.rules)

    @cached_property
    def scoring_telemetry(self) -> DataFrame:
        """Unlabeled readings of the jobs to be scored."""
        return read_telemetry(
            self.spark, self.path("scoring_telemetry"), self.rules, labeled=False
        )

    @cached_property
    def required_ids(self) -> DataFrame:
        """The ids that each require exactly one prediction."""
        return read_required_ids(self.spark, self.path("required_ids"))

    @cached_property
    def backtest_scores(self) -> DataFrame:
        """Model scores for finished jobs."""
        return read_table(self.spark, self.path("backtest_scores"), schemas.SCORES)

    @cached_property
    def draft_scores(self) -> DataFrame:
        """Model scores for the jobs in the scoring data."""
        return read_table(self.spark, self.path("draft_scores"), schemas.SCORES)

    @cached_property
    def saved_schemas(self) -> DataFrame:
        """The input schemas of older models."""
        return read_table(self.spark, self.path("saved_schemas"), schemas.SAVED_SCHEMAS)

    @cached_property
    def ranges(self) -> splits.SplitRanges:
        """Each segment's training and validation date ranges."""
        return read_split_ranges(self.spark, self.path("split_ranges"))

    def labeled_jobs(self, *, signals: bool) -> DataFrame:
        """Build the labeled feature table."""
        return features.labeled_features(self.telemetry, self._feature_rules(signals))

    def scoring_jobs(self, *, signals: bool) -> DataFrame:
        """Build the feature table for the jobs to be scored."""
        return features.build_scoring_features(
            self.scoring_telemetry, self._feature_rules(signals)
        )

    def split(self, *, signals: bool) -> DataFrame:
        """Return the labeled feature table with split assignments, checkpointed to avoid rescanning telemetry.

        ``signals=False`` also drops the host count, because the checkpoint would compute it even if it is unused.
        """
        jobs = self.labeled_jobs(signals=signals)
        return self.split_of(jobs if signals else jobs.drop("n_hosts_in_window"))

    def split_of(self, jobs: DataFrame) -> DataFrame:
        """Checkpoint a labeled feature table and split it by this dataset's date ranges."""
        return splits.temporal_split(checkpoint(jobs), self.ranges, self.rules)

    def train(self, *, signals: bool) -> DataFrame:
        """Return the jobs in the training split."""
        return splits.select_split(self.split(signals=signals), "train")

    def backtest(self) -> DataFrame:
        """Join the labeled jobs to each model's latest valid score."""
        return join_latest_scores(
            self.backtest_scores, self.labeled_jobs(signals=False)
        )

    def validation_backtest(self) -> DataFrame:
        """Return :meth:`backtest` for the validation split only."""
        return join_latest_scores(
            self.backtest_scores, splits.select_split(self.split(signals=False), "val")
        )

    def _feature_rules(self, signals: bool) -> Rules:
        return self.rules if signals else replace(self.rules, signals=())
