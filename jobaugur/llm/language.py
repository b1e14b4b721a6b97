"""Hierarchical language identification: predict the language family, then the language within it.

Each stage uses one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The SVM for two closely
related languages is trained on only those two, so it can focus on the few features that distinguish them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobaugur.llm.batches import (
    add_columns_in_batches,
    cache_per_worker,
    utf8_bytes,
    sanitize_text,
)
from jobaugur.llm.fitting import fit_calibration, sample_texts

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 12
_FEATURES = 1 << _FEATURE_BITS
# Odd multipliers for hashing n-grams of one, two and three bytes.
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
# Translation table that keeps letters and non-ASCII bytes, and maps all other bytes to 0, the word separator.
_LETTER_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0 for byte in range(256)
)
_TEXTS_PER_BATCH = 128
_BYTES_PER_BATCH = 1 << 19
_SHORT_EXCERPT_WORDS = 12
_EPOCHS = 15
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One calibrated SVM per pair of class labels in ``entrants``, in :func:`itertools.combinations` order."""

    entrants: tuple[str, ...]
    weights: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predict each row's class and its probability by pairwise coupling (Price et al., 1994)."""
        log_odds = np.clip((features @ self.weights.T).astype(np.float64), -50, 50)
        inverse_probs = np.ones((len(features), len(self.entrants)))
        for pair_idx, (first, second) in enumerate(
            combinations(range(len(self.entrants)), 2)
        ):
            inverse_probs[:, first] += np.exp(-log_odds[:, pair_idx])
            inverse_probs[:, second] += np.exp(log_odds[:, pair_idx])
        return np.array(self.entrants, object)[
            inverse_probs.argmin(axis=1)
        ], 1 / inverse_probs.min(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Predict each text's language, with the joint probability of the family and the language."""
        predicted = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows_with_letters = (
            np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
            if self.languages
            else []
        )
        for start in range(0, len(rows_with_letters), _TEXTS_PER_BATCH):
            rows = rows_with_letters[start : start + _TEXTS_PER_BATCH]
            features = ngram_features(texts.take(rows))
            families, family_scores = self.families.play(features)
            for family in set(families):
                in_family = families == family
                predicted[rows[in_family]], language_scores = self.languages[
                    family
                ].play(features[in_family])
                scores[rows[in_family]] = family_scores[in_family] * language_scores
        return predicted, scores


def fit_language_model(
    docs: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_side: int = 1_000,
    max_chars: int = 4_000,
    cost: float = 1.0,
) -> LanguageModel:
    """Fit the model on ``text`` and ``lang``. The pairwise SVMs are trained in parallel, one per task.

    Each SVM trains on a bounded sample: ``texts_per_side`` texts of at most ``max_chars`` characters for each of its
    two classes, split evenly across that class's languages. ``cost`` is the penalty on margin violations.

    Rows with a null ``lang`` or a text without letters are dropped, and texts are deduplicated. A model fitted on
    empty input always predicts ``und``. Other columns are ignored.
    """
    spark = docs.sparkSession
    labelled = docs.filter(F.col("text").rlike(r"\p{L}")).select(
        F.col("lang").alias("label"), "text"
    )
    sample, counts = sample_texts(labelled, texts_per_side, max_chars)
    language_to_family = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    by_family = defaultdict(list)
    for language in sorted(counts):
        by_family[language_to_family.get(language, language)].append(language)

    class_groups = [
        by_family,
        *(
            {language: [language] for language in languages}
            for languages in by_family.values()
        ),
    ]
    class_pairs = [
        pair for classes in class_groups for pair in combinations(classes.values(), 2)
    ]
    quota_rows = [
        (language, pair_idx, class_idx == 0, -(-texts_per_side // len(languages)))
        for pair_idx, pair in enumerate(class_pairs)
        for class_idx, languages in enumerate(pair)
        for language in languages
    ]
    quotas = spark.createDataFrame(
        quota_rows, "label string, contest int, is_first boolean, quota int"
    )

    def fit_pair(examples: pa.Table) -> pa.Table:
        weights = _fit_pairwise_classifier(
            examples.sort_by([("rank", "ascending"), ("label", "ascending")]), cost
        )
        return pa.table(
            {
                "contest": examples["contest"][:1],
                "weights": pa.array([weights], pa.list_(pa.float32())),
            }
        )

    examples = sample.join(quotas, "label").filter(F.col("rank") <= F.col("quota"))
    by_pair = examples.repartitionById(max(1, len(class_pairs)), "contest").groupBy(
        "contest"
    )
    fitted_svms = iter(
        sorted(
            by_pair.applyInArrow(
                fit_pair, "contest int, weights array<float>"
            ).collect()
        )
    )

    def build_ovo(labels: Sequence[str]) -> OneVsOneClassifier:
        weights = [next(fitted_svms).weights for _ in combinations(labels, 2)]
        return OneVsOneClassifier(
            tuple(labels), np.array(weights, np.float32).reshape(-1, _FEATURES)
        )

    return LanguageModel(
        build_ovo(list(by_family)),
        {family: build_ovo(langs) for family, langs in by_family.items()},
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only the ``text`` column.

    A text that is null, empty or has no letters gets ``und`` and score 0. Ties are broken alphabetically by language.
    Rows are scored independently and without truncation, so duplicates are preserved and empty input yields empty
    output. Existing columns with these names are overwritten; all others are preserved.
    """
    get_model = cache_per_worker(docs.sparkSession, lambda: model)
    return add_columns_in_batches(
        docs,
        sanitize_text(),
        lambda texts: get_model().predict(texts),
        "lang_pred string, score double",
    )


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Encode each text as a unit vector of square-rooted n-gram frequencies, plus a constant bias of 1 at index 0."""
    padded = pc.utf8_replace_slice(
        pc.utf8_lower(texts), 0, 0, " " * (len(_MULTIPLIERS) - 1)
    )
    data, offsets = utf8_bytes(padded)
    letters = np.frombuffer(
        data.tobytes().translate(_LETTER_BYTES) + bytes(len(_MULTIPLIERS)), np.uint8
    )
    counts = np.zeros(len(texts) * _FEATURES, np.int64)
    for start in range(0, len(data), _BYTES_PER_BATCH):
        end = min(start + _BYTES_PER_BATCH, len(data))
        row_starts = np.repeat(
            np.arange(len(texts)) * _FEATURES, np.diff(offsets.clip(start, end))
        )
        ngrams = np.zeros(end - start, np.uint32)
        for shift, multiplier in enumerate(_MULTIPLIERS):
            ngrams = ngrams << 8 | letters[start + shift : end + shift]
            buckets = ngrams * np.uint32(multiplier) >> (32 - _FEATURE_BITS)
            counts += np.bincount(row_starts + buckets, minlength=len(counts))

    # Separator-only n-grams hash to bucket 0 and carry no language signal, so reuse that bucket for the bias term.
    features = counts.reshape(-1, _FEATURES).astype(np.float32)
    features[:, 0] = np.maximum(features[:, 1:].sum(axis=1), 1)
    return np.sqrt(features / features[:, :1])


def fit_svm(features: np.ndarray, is_positive: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights."""
    weights = np.zeros(features.shape[1], features.dtype)
    duals = [0.0] * len(features)
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    sq_norms = np.einsum("ij,ij->i", features, features).tolist()
    permute = np.random.default_rng(0).permutation
    for _ in range(_EPOCHS):
        for row in permute(len(features)).tolist():
            margin_violation = 1 - signs[row] * float(features[row] @ weights)
            dual = min(max(duals[row] + margin_violation / sq_norms[row], 0.0), cost)
            if dual != duals[row]:
                weights += (dual - duals[row]) * signs[row] * features[row]
                duals[row] = dual
    return weights


def _fit_pairwise_classifier(examples: pa.Table, cost: float) -> np.ndarray:
    """Fit an SVM for one class pair, scaled so that its margin is the log odds of the first class.

    The data is augmented with a short excerpt of each text, because short texts are the hardest to classify. The scale
    is calibrated on a second SVM's margins for held-out texts.
    """
    texts = examples["text"].to_pylist()
    augmented = pa.array(
        texts + [_short_excerpt(text, index) for index, text in enumerate(texts)]
    )
    features = np.empty((len(augmented), _FEATURES), np.float32)
    for start in range(0, len(augmented), _TEXTS_PER_BATCH):
        features[start : start + _TEXTS_PER_BATCH] = ngram_features(
            augmented[start : start + _TEXTS_PER_BATCH]
        )
    is_positive = np.tile(examples["is_first"].to_numpy(), 2)
    held_out = np.tile(examples["rank"].to_numpy() % _CALIBRATION_FOLDS == 0, 2)

    margins = features[held_out] @ fit_svm(
        features[~held_out], is_positive[~held_out], cost
    )
    scale = max(
        1.0,
        fit_calibration(margins[:, None].astype(np.float64), is_positive[held_out])[0],
    )
    return fit_svm(features, is_positive, cost) * np.float32(scale)


def _short_excerpt(text: str, index: int) -> str:
    words = text.split()
    middle = len(words) // 2
    return " ".join(words[middle : middle + 1 + index % _SHORT_EXCERPT_WORDS])
