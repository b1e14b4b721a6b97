"""A text quality classifier based on two compression dictionaries.

One Zstandard dictionary is trained on good texts and one on bad texts. A text that resembles the good class compresses
better with the good dictionary. Both compressed sizes are normalized by text length, and a logistic model calibrated
on out-of-fold texts converts their weighted difference into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobaugur.llm.batches import add_columns_in_batches, temp_column_name, sanitize_text
from jobaugur.llm.fitting import excerpt, fit_calibration, logistic, sample_per_label
from jobaugur.operators.joins import SkewAwareLookup

THRESHOLD = 0.7

_BAD, _GOOD = 0, 1
_FOLDS = 4
_TEXT_PER_DICTIONARY_BYTE = 8
# Smoothing prior: score each text as if this many typical bytes were added, so short texts cannot get extreme scores.
_PRIOR_BYTES = 128
# Compress in chunks; otherwise a long text mostly back-references itself, masking the effect of the dictionary.
_CHUNK_BYTES = 1_024
# Segment size (k) and d-mer size (d) for Zstandard dictionary training.
_SEGMENT_BYTES, _SUBSTRING_BYTES = 256, 8


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier.

    Attributes:
        dictionaries: The compression dictionaries for the bad and good classes, in that order.
        typical_ratios: The median ratio of compressed to uncompressed size for good texts, per dictionary.
        coefficients: The weights of the two ratios, followed by the intercept.
    """

    dictionaries: tuple[bytes, bytes]
    level: int
    typical_ratios: tuple[float, float] = (0.0, 0.0)
    coefficients: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        features = _compression_features(
            _measure_text_sizes(texts, self.dictionaries, self.level),
            np.array(self.typical_ratios),
        )
        return logistic(features @ np.array(self.coefficients))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    texts_per_class: int = 3_000,
    max_chars: int = 8_000,
    dictionary_bytes: int = 112_640,
    level: int = 3,
) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``: 1 is good, 0 is bad).

    Training uses a bounded sample: ``texts_per_class`` texts of at most ``max_chars`` characters. For calibration, each
    text is compressed with out-of-fold dictionaries and reweighted to match its class's share of all labelled rows.

    Null ids, texts and labels are ignored, as are ids with conflicting labels; duplicate labels count once. If either
    class has fewer than two distinct texts, the model falls back to a constant score: the fraction of good rows, or 1
    if there are no labels, so that no document is rejected without evidence. Other columns are ignored.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(_BAD, _GOOD)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("label"), F.max("quality").alias("highest")
    )
    label_lookup = SkewAwareLookup(
        label_ranges.filter(F.col("label") == F.col("highest")).drop("highest"),
        ["doc_id"],
    )
    # Sample ids before reading any text, so that only the sampled texts are shuffled.
    ids, counts = sample_per_label(
        label_lookup.attach(docs.select("doc_id")).toDF("value", "label"),
        texts_per_class,
    )
    sampled_docs = (
        SkewAwareLookup(ids, ["value"])
        .attach(docs.select("doc_id", "text"), ["doc_id"])
        .dropna()
    )
    excerpts = sampled_docs.withColumn("text", excerpt(F.col("text"), max_chars))
    distinct_excerpts = excerpts.groupBy("label", "text").agg(
        F.min("rank").alias("rank")
    )
    rows = distinct_excerpts.orderBy("rank", "label", "text").take(2 * texts_per_class)
    bad, good = (
        [row.text.encode() for row in rows if row.label == label]
        for label in (_BAD, _GOOD)
    )

    if min(len(bad), len(good)) < 2:
        odds = counts.get(_GOOD, 0) / counts[_BAD] if _BAD in counts else np.inf
        return QualityModel(
            (b"", b""),
            level,
            coefficients=(0.0, 0.0, np.log(odds) if odds else -np.inf),
        )

    # Use the same size for both dictionaries; otherwise the class with more text would compress everything better.
    size = min(
        dictionary_bytes,
        *(sum(map(len, texts)) // _TEXT_PER_DICTIONARY_BYTE for texts in (bad, good)),
    )

    def train_dictionaries(held_out_fold: int | None) -> tuple[bytes, ...]:
        train_sets = (
            [text for i, text in enumerate(texts) if i % _FOLDS != held_out_fold]
            for texts in (bad, good)
        )
        return tuple(_train_dictionary(texts, size, level) for texts in train_sets)

    folds = [
        (bad[fold::_FOLDS], good[fold::_FOLDS], train_dictionaries(fold))
        for fold in range(_FOLDS)
    ]
    sizes = np.vstack(
        [
            _measure_text_sizes(fold_bad + fold_good, fold_dicts, level)
            for fold_bad, fold_good, fold_dicts in folds
        ]
    )
    is_good = np.concatenate(
        [np.repeat([False, True], [len(fold[0]), len(fold[1])]) for fold in folds]
    )
    typical_ratios = np.median(
        sizes[is_good, :2] / np.maximum(sizes[is_good, 2:], 1), axis=0
    )
    weights = np.where(is_good, counts[_GOOD] / len(good), counts[_BAD] / len(bad))
    coefficients = fit_calibration(
        _compression_features(sizes, typical_ratios), is_good, weights / weights.mean()
    )
    return QualityModel(
        train_dictionaries(None), level, tuple(typical_ratios), tuple(coefficients)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col``, the probability (0 to 1) that ``text`` is good. No other column affects the score.

    A null or empty text gets the score of a typical good text. Long texts are compressed in full, without truncation.
    Rows are scored independently, so duplicates are preserved and empty input produces empty output. If ``output_col``
    already exists it is overwritten; all other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.scores(texts.cast(pa.large_binary()).to_pylist())]

    return add_columns_in_batches(
        docs, sanitize_text(), score_batch, f"`{output_col}` double"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    score_col = temp_column_name()
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def _measure_text_sizes(
    texts: Sequence[bytes], dictionaries: Sequence[bytes], level: int
) -> np.ndarray:
    """Return each text's size in bytes: compressed with the bad dictionary, with the good one, and uncompressed."""
    return np.column_stack(
        [
            *(
                _compressed_sizes(texts, dictionary, level)
                for dictionary in dictionaries
            ),
            list(map(len, texts)),
        ]
    )


def _compression_features(sizes: np.ndarray, typical_ratios: np.ndarray) -> np.ndarray:
    """Return each compressed size's excess over typical, as a percentage of smoothed length, plus an intercept term."""
    excess_pct = (
        100
        * (sizes[:, :2] - sizes[:, 2:] * typical_ratios)
        / (sizes[:, 2:] + _PRIOR_BYTES)
    )
    return np.column_stack([excess_pct, np.ones(len(sizes))])


def _train_dictionary(texts: list[bytes], size: int, level: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little training data."""
    try:
        return zstandard.train_dictionary(
            size, texts, k=_SEGMENT_BYTES, d=_SUBSTRING_BYTES, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[:size]


def _compressed_sizes(
    texts: Sequence[bytes], dictionary: bytes, level: int
) -> np.ndarray:
    """Return the total compressed size of each text's chunks, excluding the fixed frame overhead."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        level, compression_dict, write_content_size=False, write_dict_id=False
    ).compress
    frame_overhead = len(compress(b""))

    def compressed_size(text: bytes) -> int:
        starts = range(0, len(text), _CHUNK_BYTES)
        return sum(
            len(compress(text[start : start + _CHUNK_BYTES])) - frame_overhead
            for start in starts
        )

    return np.array([compressed_size(text) for text in texts])
