"""Train and apply per-segment gradient-boosted trees with MLlib.

MLlib does not support missing values and uses one bin count for all features, so features are preprocessed as follows.

* Missing numeric values are replaced with a sentinel below all real values, which a tree split can isolate. No job is
  dropped.
* Accounts and queues are categorical. Every level seen in training gets its own category, however rare, and category 0
  is reserved for null and unseen levels. The bin count is derived from the cardinality.
* For training, numeric values are snapped to the nearest of a few quantiles, so that high account cardinality does not
  inflate the histograms of all other features. Split thresholds are midpoints between those quantiles, so the trees
  treat raw and binned values the same.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from jobaugur.concurrency import map_concurrently
from jobaugur.errors import SchemaError
from jobaugur.functions.numbers import round_probability
from jobaugur.models.training import LabelCounts, count_labels, repartition_for_training
from jobaugur.operators.encoding import (
    CATEGORICAL_COLUMNS,
    LEVEL_KEY,
    join_level_columns,
    fit_category_codes,
    get_model_input_columns,
    validate_model_inputs,
)
from jobaugur.operators.joins import SkewAwareLookup
from jobaugur.reporting import log
from jobaugur.settings import DEFAULT_RULES, Boosting, Rules
from jobaugur.workspace import checkpoint

MISSING_NUMBER = -1e300
MISSING_CATEGORY = 0

# MLlib requires a categorical feature to have at least this many categories.
_MIN_CATEGORIES = 2

# All trees since the last checkpoint, including their account category sets, are serialized into every training task.
# Checkpointing instead costs one row write per job, so smaller tasks benefit from more frequent checkpoints.
_TREES_PER_CHECKPOINT_OF_SMALL_TASKS = 2
_TREES_PER_CHECKPOINT_OF_LARGE_TASKS = 6
_MAX_JOBS_OF_SMALL_TASK = 60_000

# Limit the cores per fit: segments train concurrently, and each tree level needs an all-to-all shuffle of histograms.
_CORE_FRACTION_PER_FIT = 0.5


@dataclass(frozen=True)
class SegmentModel:
    """A segment's fitted GBT model and its ordered input columns."""

    trees: GBTClassificationModel
    inputs: tuple[str, ...]
    settings: Boosting
    val_auprc: float | None = None

    def predict(self, rows: DataFrame, inputs: Column) -> DataFrame:
        """Add ``failure_probability``, predicted from an array column of preprocessed features."""
        predictions_df = self.trees.transform(
            rows.withColumn("features", array_to_vector(inputs))
        )
        probability = round_probability(vector_to_array("probability")[1])
        return predictions_df.select(
            *rows.columns, probability.alias("failure_probability")
        )


@dataclass(frozen=True)
class ModelSet:
    """Per-segment models with their category lookup, training label counts and training job keys."""

    models: Mapping[str, SegmentModel]
    levels: SkewAwareLookup
    label_counts: Mapping[str, LabelCounts]
    training_jobs: DataFrame

    @property
    def base_rates(self) -> dict[str, float]:
        """The training failure rate of each segment, including segments without a model."""
        return {
            segment: counts.base_rate for segment, counts in self.label_counts.items()
        }

    def score(self, jobs: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score the jobs whose segment has a model, returning the ``keep`` columns and ``failure_probability``."""
        empty_df = jobs.select(*keep, F.lit(0.0).alias("failure_probability")).limit(0)
        scored_dfs = [
            self.models[segment].predict(segment_df, F.col("_inputs")).drop("_inputs")
            for segment, segment_df in self.prepare(jobs, keep).items()
        ]
        return reduce(DataFrame.unionByName, scored_dfs, empty_df)

    def prepare(self, jobs: DataFrame, keep: Sequence[str]) -> dict[str, DataFrame]:
        """Return each modeled segment's jobs with the ``keep`` columns and an ``_inputs`` array in model input order.

        Every task deserializes its own copy of all models in its stage, which takes far longer than scoring a small
        partition. The rebalance hint makes the task count scale with the data size.
        """
        encoded_df = join_level_columns(jobs, self.levels)
        segment_dfs = {}
        for segment, model in self.models.items():
            if missing_cols := [
                name for name in model.inputs if name not in jobs.columns
            ]:
                log.warning(
                    "segment %s: the model inputs %s are absent and count as missing",
                    segment,
                    missing_cols,
                )
            inputs = _input_array(model.inputs, jobs.columns).alias("_inputs")
            segment_dfs[segment] = (
                encoded_df.filter(F.col("segment") == segment)
                .select(*keep, inputs)
                .hint("rebalance")
            )
        return segment_dfs

    def n_categories(self, column: str) -> dict[str, int]:
        """Return the training cardinality of a categorical feature for each segment that has a model."""
        counts = dict(
            self.levels.table.filter(F.col("column_name") == column)
            .groupBy("segment")
            .count()
            .collect()
        )
        return {segment: counts.get(segment, 0) for segment in self.models}

    def with_validation(self, val_auprc: Mapping[str, float | None]) -> ModelSet:
        """Return a copy with each model's validation AUPRC set."""
        models = {
            segment: replace(model, val_auprc=val_auprc.get(segment))
            for segment, model in self.models.items()
        }
        return replace(self, models=models)


class TrainingSet:
    """Training data with fitted category encodings, reusable across fits. ``train_df`` is scanned several times."""

    def __init__(
        self, train_df: DataFrame, settings: Boosting, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.inputs = tuple(get_model_input_columns(train_df.columns, rules))
        numeric_cols = [
            field.name
            for field in train_df.schema
            if isinstance(field.dataType, NumericType | BooleanType)
        ]
        if unsupported := [
            name
            for name in self.inputs
            if name not in (*numeric_cols, *CATEGORICAL_COLUMNS)
        ]:
            raise SchemaError(
                f"the model inputs {unsupported} are neither numbers nor one of {list(CATEGORICAL_COLUMNS)}"
            )
        self.label_counts = count_labels(train_df)
        self._keys = train_df.select("segment", "jid")
        self._settings = settings
        self._rules = rules
        category = (F.col("code") + MISSING_CATEGORY + 1).alias("category")
        self._levels = SkewAwareLookup(
            fit_category_codes(train_df).select(*LEVEL_KEY, category), LEVEL_KEY
        )
        self._jobs = join_level_columns(train_df, self._levels)
        max_categories = (
            self._levels.table.groupBy("segment", "column_name")
            .agg(F.max("category"))
            .collect()
        )
        self._arities = {
            (segment, column): category + 1
            for segment, column, category in max_categories
        }
        self._binned: dict[tuple[str, tuple[str, ...], int], DataFrame] = {}
        self._binning = {segment: Lock() for segment in self.label_counts}

    def fit(
        self,
        inputs: Sequence[str] | None = None,
        *,
        balanced: bool = False,
        **overrides: float,
    ) -> ModelSet:
        """Fit a model for each segment that has both classes.

        Args:
            inputs: The feature columns to use. Defaults to all.
            balanced: Weight failures so that both classes have the same total weight.
            overrides: Hyperparameters that override the training set's settings, such as ``max_depth``.
        """
        inputs = self.inputs if inputs is None else tuple(dict.fromkeys(inputs))
        validate_model_inputs(inputs, self._rules)
        settings = replace(self._settings, **overrides)
        segments = [
            segment
            for segment, counts in self.label_counts.items()
            if counts.has_both_labels
        ]
        models = map_concurrently(
            self._jobs.sparkSession,
            lambda segment: self._fit_segment(segment, inputs, settings, balanced),
            segments,
        )
        return ModelSet(
            dict(zip(segments, models, strict=True)),
            self._levels,
            self.label_counts,
            self._keys,
        )

    def _fit_segment(
        self, segment: str, inputs: tuple[str, ...], settings: Boosting, balanced: bool
    ) -> SegmentModel:
        counts = self.label_counts[segment]
        categorical_cols = [name for name in CATEGORICAL_COLUMNS if name in inputs]
        arities = {
            name: self._arities.get((segment, name), _MIN_CATEGORIES)
            for name in categorical_cols
        }
        weight = F.when(
            F.col("label") == 1, counts.balancing_weight if balanced else 1.0
        ).otherwise(1.0)
        train_df = self._binned_jobs(segment, inputs, settings.max_bins).withColumn(
            "weight", weight
        )
        if max(arities.values(), default=0) > counts.n_jobs:
            # MLlib requires at least as many rows as categories, so pad with one zero-weight duplicate row.
            train_df = train_df.union(
                train_df.limit(1).withColumn("weight", F.lit(0.0))
            )
        has_small_tasks = (
            counts.n_jobs <= _MAX_JOBS_OF_SMALL_TASK * train_df.rdd.getNumPartitions()
        )
        interval = (
            _TREES_PER_CHECKPOINT_OF_SMALL_TASKS
            if has_small_tasks
            else _TREES_PER_CHECKPOINT_OF_LARGE_TASKS
        )
        estimator = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            seed=settings.seed,
            minInstancesPerNode=settings.min_leaf_jobs,
            maxBins=max([settings.max_bins + 1, *arities.values()]),
            weightCol="weight",
            checkpointInterval=interval,
        )
        features = F.col("inputs").alias(
            "features", metadata=_vector_metadata(inputs, arities)
        )
        return SegmentModel(
            estimator.fit(train_df.select(features, "label", "weight")),
            inputs,
            settings,
        )

    def _binned_jobs(
        self, segment: str, inputs: tuple[str, ...], max_bins: int
    ) -> DataFrame:
        """Return a segment's ``label`` and binned ``inputs`` vector. Vectors are built once and reused across fits."""
        columns = tuple(dict.fromkeys([*self.inputs, *inputs]))
        with self._binning[segment]:
            if (cache_key := (segment, columns, max_bins)) not in self._binned:
                segment_df = self._jobs.filter(F.col("segment") == segment)
                n_jobs = self.label_counts[segment].n_jobs
                partitioned_df = repartition_for_training(
                    segment_df, n_jobs, core_share=_CORE_FRACTION_PER_FIT
                )
                features_df = partitioned_df.select(
                    _input_array(columns, columns).alias("inputs"), "label"
                ).persist()
                try:
                    binned_vector = array_to_vector(
                        _binned(features_df, columns, max_bins)
                    )
                    self._binned[cache_key] = checkpoint(
                        features_df.withColumn("inputs", binned_vector)
                    )
                finally:
                    features_df.unpersist()
        if inputs == columns:
            return self._binned[cache_key]
        slicer = VectorSlicer(
            inputCol="inputs",
            outputCol="chosen",
            indices=[columns.index(name) for name in inputs],
        )
        return slicer.transform(self._binned[cache_key]).select(
            F.col("chosen").alias("inputs"), "label"
        )


def _vector_metadata(inputs: Sequence[str], arities: Mapping[str, int]) -> dict:
    """Build the vector attribute metadata that tells MLlib which features are categorical."""
    attrs = defaultdict(list)
    for index, name in enumerate(inputs):
        if name in arities:
            attrs["nominal"].append(
                {"idx": index, "name": name, "num_vals": arities[name]}
            )
        else:
            attrs["numeric"].append({"idx": index, "name": name})
    return {"ml_attr": {"attrs": attrs, "num_attrs": len(inputs)}}


def _binned(jobs: DataFrame, inputs: Sequence[str], max_bins: int) -> Column:
    """Return the ``inputs`` array with each numeric feature snapped to the nearest point of its quantile grid.

    Half of the grid points are quantiles over all rows. The other half are quantiles over the distinct values, which
    prevents a feature with one dominant value from collapsing to that value.
    """
    n_points = max_bins // 2
    probabilities = F.lit([i / (n_points - 1) for i in range(n_points)])
    numeric_slots = [
        slot for slot, name in enumerate(inputs) if name not in CATEGORICAL_COLUMNS
    ]
    values_df = jobs.select(F.posexplode("inputs").alias("slot", "value"))
    non_missing_df = values_df.filter(
        F.col("slot").isin(*numeric_slots) & (F.col("value") > MISSING_NUMBER)
    )
    grids = [
        {MISSING_NUMBER} if slot in numeric_slots else set()
        for slot in range(len(inputs))
    ]
    for source_df in (
        non_missing_df,
        non_missing_df.distinct().sortWithinPartitions("value"),
    ):
        for slot, points in (
            source_df.groupBy("slot")
            .agg(F.percentile_approx("value", probabilities))
            .collect()
        ):
            grids[slot].update(points)

    points = {slot: np.array(sorted(grids[slot])) for slot in numeric_slots}
    bin_edges = {slot: (grid[:-1] + grid[1:]) / 2 for slot, grid in points.items()}

    @F.arrow_udf("array<double>")
    def snap_to_grid(arrays: pa.Array) -> pa.Array:
        matrix = np.array(arrays.flatten()).reshape(len(arrays), len(inputs))
        for slot, grid in points.items():
            matrix[:, slot] = grid[np.searchsorted(bin_edges[slot], matrix[:, slot])]
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1, dtype=np.int32) * len(inputs), matrix.ravel()
        )

    return snap_to_grid("inputs")


def _input_array(inputs: Sequence[str], available_cols: Sequence[str]) -> Column:
    """Build the preprocessed feature array, rounded to nine decimals so summation-order noise cannot change a split.

    Rounding uses a single ``transform``, because one expression per feature generates a method too large for the JVM
    to compile.
    """

    def build_feature_sql(name: str) -> str:
        if name in CATEGORICAL_COLUMNS:
            return f"coalesce({name}_category, {MISSING_CATEGORY})"
        return f"`{name}`" if name in available_cols else "NULL"

    values_sql = ", ".join(f"double({build_feature_sql(name)})" for name in inputs)
    return F.expr(
        f"transform(array({values_sql}), x -> if(abs(x) < 1e290, rint(x * 1e9) / 1e9, {MISSING_NUMBER}D))"
    )
