"""Shared training utilities for the text classifiers: bounded sampling, held-out folds and calibration."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobaugur.errors import SettingsError

MAX_LABELS = 10_000

_HASH_RANGE = 1 << 40
_OVERSAMPLING = 2
_NEWTON_STEPS = 50
_RIDGE = 1e-2


class Sample(NamedTuple):
    """Sampled ``rows`` with ``label`` and ``rank`` (from 1, in hash order), and per-label counts before sampling."""

    rows: DataFrame
    counts: dict[Any, int]


def is_held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``folds``, equals ``fold``. A null id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def excerpt(text: Column, max_chars: int) -> Column:
    """Extract up to ``max_chars`` characters at a hash-derived offset, to bound the byte size of a training sample."""
    start = (
        F.pmod(F.xxhash64(text), F.greatest(F.length(text) - max_chars + 1, F.lit(1)))
        + 1
    )
    return F.make_valid_utf8(F.substring(text, start.cast("int"), max_chars))


def sample_per_label(
    df: DataFrame, size: int, truncate: Callable[[Column], Column] = lambda value: value
) -> Sample:
    """Draw a stratified sample of up to ``size`` distinct ``value`` entries per ``label``, applying ``truncate``.

    The sample is deterministic and independent of row order and partitioning. Null labels and values are dropped.
    """
    sample_hash = F.pmod(F.xxhash64("value", "label"), F.lit(_HASH_RANGE))
    hashed = df.select("label", "value").dropna().withColumn("draw", sample_hash)
    label_counts = (
        hashed.groupBy("label")
        .agg(F.count("*"), F.approx_count_distinct("draw"))
        .take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise SettingsError(f"a classifier takes at most {MAX_LABELS} labels")
    thresholds = [
        (label, min(_HASH_RANGE, _HASH_RANGE * _OVERSAMPLING * size // n))
        for label, _, n in label_counts
    ]
    threshold = (
        F.create_map(*map(F.lit, chain(*thresholds)))[F.col("label")]
        if thresholds
        else F.lit(0)
    )

    candidates = (
        hashed.filter(F.col("draw") < threshold)
        .withColumn("value", truncate(F.col("value")))
        .distinct()
    )
    ranked = candidates.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("label").orderBy("draw", "value")),
    )
    sampled = ranked.filter(F.col("rank") <= size).select("label", "rank", "value")
    return Sample(sampled, {label: count for label, count, _ in label_counts})


def sample_texts(labelled: DataFrame, size: int, max_chars: int) -> Sample:
    """Apply :func:`sample_per_label` to the ``text`` column, truncating long texts with :func:`excerpt`."""
    texts = labelled.select("label", F.col("text").alias("value"))
    sampled, counts = sample_per_label(
        texts, size, lambda text: excerpt(text, max_chars)
    )
    return Sample(sampled.withColumnRenamed("value", "text"), counts)


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_calibration(
    inputs: np.ndarray, is_positive: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Fit calibration coefficients such that ``logistic(inputs @ coefficients)`` is the positive-class probability.

    A small ridge penalty keeps the coefficients finite when the classes are separable.
    """
    targets = is_positive.astype(float)

    def loss(candidate: np.ndarray) -> float:
        margins = inputs @ candidate
        return (
            np.sum(weights * (np.logaddexp(0, margins) - targets * margins))
            + _RIDGE * candidate @ candidate / 2
        )

    coefficients = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = logistic(inputs @ coefficients)
        gradient = inputs.T @ (weights * (probs - targets)) + _RIDGE * coefficients
        hessian = (
            inputs.T * (weights * probs * (1 - probs))
        ) @ inputs + _RIDGE * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients = min(
            (
                coefficients - step * step_size
                for step_size in (1, 1 / 2, 1 / 8, 1 / 64, 0)
            ),
            key=loss,
        )
    return coefficients
