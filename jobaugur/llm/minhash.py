"""Shingling, MinHash signatures, and sequential Bayesian pruning of candidate pairs.

The pruning test follows BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from jobaugur.errors import SettingsError
from jobaugur.llm.batches import lengths_to_offsets, concatenated_ranges
from jobaugur.llm.words import Words, split_words

WORD_BYTE = rb"[^\x20\x09-\x0D]"

_SHINGLES_PER_BATCH = 512
_POSTERIOR_POINTS = 2_000
# Signatures store only one byte per hash, so two different minima collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
# 2**64 divided by the golden ratio: an odd multiplier that mixes well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text yields one shingle, and a text without words yields none.
        percent: Minimum Jaccard similarity between shingle sets, in percent, for two texts to be near-duplicates.
        hashes: Number of hashes per signature.
        band_hashes: Hashes per LSH band. With the defaults, a pair exactly at the threshold shares no band with
            probability 3e-6, and a pair at 85 percent with probability 2e-9.
        batch_hashes: Number of hashes compared between posterior checks.
        miss_probability: A pair is pruned once its posterior probability of meeting the threshold falls below this.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 256
    band_hashes: int = 6
    batch_hashes: int = 32
    miss_probability: float = 1e-6
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent < 100
            or not 0 < self.miss_probability < 1
        ):
            raise SettingsError(
                f"shingle_words, percent or miss_probability is out of range: {self}"
            )
        if (
            not 1 <= self.band_hashes <= self.hashes
            or self.batch_hashes < 1
            or self.hashes % self.batch_hashes
        ):
            raise SettingsError(
                f"a signature must hold at least one band and whole batches: {self}"
            )


def compute_sketches(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[list[int], list[bytes], list[bytes], pa.Array]:
    """Return each text's distinct shingle count, shingle set digest, MinHash signature and LSH band keys."""
    multipliers = (
        np.random.default_rng(similarity.seed).integers(
            0, 1 << 32, similarity.hashes, np.uint32
        )
        | 1
    )
    min_hashes = np.full((len(texts), similarity.hashes), 0xFFFFFFFF, np.uint32)
    sizes, digests = [], []
    for text_min_hashes, shingles in zip(
        min_hashes, hashed_shingle_sets(texts, similarity.shingle_words), strict=True
    ):
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        hashes32 = shingles.astype(np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
            permuted = hashes32[start : start + _SHINGLES_PER_BATCH, None] * multipliers
            np.minimum(text_min_hashes, permuted.min(axis=0), out=text_min_hashes)

    n_bands = similarity.hashes // similarity.band_hashes
    band_keys = _mix_hashes(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(similarity.band_hashes):
        band_keys = _mix_hashes(
            band_keys ^ min_hashes[:, row :: similarity.band_hashes][:, :n_bands]
        )
    bands = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * n_bands, band_keys.view(np.int64).ravel()
    )
    return sizes, digests, [row.tobytes() for row in min_hashes.astype(np.uint8)], bands


def hashed_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Return each text's shingles as sorted, distinct 64-bit hashes."""
    words = split_words(texts, WORD_BYTE)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    columns, offsets = _shingle_columns(words, word_hashes[words.codes], shingle_words)
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes = _mix_hashes(hashes ^ column)
    return (_distinct(hashes[start:end]) for start, end in pairwise(offsets))


def exact_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[list[np.ndarray], int]:
    """Return each text's shingles as collision-free integer IDs, and the total number of distinct shingles."""
    words = split_words(texts, WORD_BYTE)
    columns, offsets = _shingle_columns(words, words.codes + 1, shingle_words)
    table = np.column_stack(columns)
    rows = pa.Array.from_buffers(
        pa.binary(table.itemsize * shingle_words),
        len(table),
        [None, pa.py_buffer(table)],
    )
    encoded = rows.dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    return [_distinct(shingle_ids[start:end]) for start, end in pairwise(offsets)], len(
        encoded.dictionary
    )


class SequentialTest:
    """Compares signatures in batches and prunes a pair as soon as it is very unlikely to meet the threshold.

    Attributes:
        fewest_matches: Minimum cumulative number of matching hashes required to retain a pair after each batch.
    """

    def __init__(self, similarity: SimilarityConfig) -> None:
        self._batch = similarity.batch_hashes
        hash_counts = range(self._batch, similarity.hashes + 1, self._batch)
        self.fewest_matches = [
            int(
                np.argmax(
                    link_posterior(n, similarity.percent) >= similarity.miss_probability
                )
            )
            for n in hash_counts
        ]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs ``left[i], right[i]`` (row indices into ``signatures``) that remain after pruning."""
        matches = np.zeros(len(left), np.int32)
        for step, min_matches in enumerate(self.fewest_matches):
            batch = np.ascontiguousarray(
                signatures[:, step * self._batch : (step + 1) * self._batch]
            )
            matches += (batch.take(left, axis=0) == batch.take(right, axis=0)).sum(
                axis=1, dtype=np.uint16
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def link_posterior(n_compared: int, percent: int) -> np.ndarray:
    """Return ``P(similarity >= percent | m of n_compared hashes match)`` for every ``m``, under a uniform prior."""
    similarity = (np.arange(_POSTERIOR_POINTS) + 0.5) / _POSTERIOR_POINTS
    match_probability = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    matches = np.arange(n_compared + 1)[:, None]
    log_likelihood = matches * np.log(match_probability) + (
        n_compared - matches
    ) * np.log1p(-match_probability)
    likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    return likelihood[:, similarity >= percent / 100].sum(axis=1) / likelihood.sum(
        axis=1
    )


def _shingle_columns(
    words: Words, values: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one column of word values per shingle position, zero-padded past a text's end, and per-text offsets."""
    n_words = np.diff(words.bounds)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    padded = np.insert(values, np.repeat(words.bounds[1:], width), 0)
    starts = concatenated_ranges(
        words.bounds[:-1] + width * np.arange(len(n_words)), n_shingles
    )
    return [padded[shift:][starts] for shift in range(width)], lengths_to_offsets(
        n_shingles
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))
