"""A word-level suffix array over one shard of documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from jobaugur.llm.batches import lengths_to_offsets, concatenated_ranges
from jobaugur.llm.words import Words

_NO_WORD = -1


class Matches(NamedTuple):
    """Query suffixes whose first ``length`` words occur in the shard, with suffix array ranges ``[low, high)``."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The sorted word suffixes of a set of texts. Each text ends in a unique sentinel, so matches never span texts.

    Attributes:
        starts: The offset of each text's first word, counting sentinels, followed by the total length.
        order: The start position of each suffix, in sorted order.
    """

    def __init__(self, words: Words) -> None:
        n_texts = len(words.bounds) - 1
        self._vocabulary = words.vocabulary
        self._symbols = np.insert(
            words.codes, words.bounds[1:], len(words.vocabulary) + np.arange(n_texts)
        )
        self.starts = words.bounds + np.arange(n_texts + 1)
        self.order = sort_suffixes(self._symbols)

    def search(self, queries: Words) -> Iterator[Matches]:
        """Binary-search every suffix of every query text, extending matches one word at a time until none remain.

        A suffix is identified by the position of its first word in ``queries.codes``.
        """
        code_map = (
            pc.index_in(queries.vocabulary, value_set=self._vocabulary)
            .fill_null(_NO_WORD)
            .to_numpy()
        )
        symbols = code_map[queries.codes]
        suffixes = np.arange(len(symbols))
        suffix_lengths = (
            np.repeat(queries.bounds[1:], np.diff(queries.bounds)) - suffixes
        )
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        length = 0
        while len(suffixes):
            targets = symbols[suffixes + length]
            low = self._first_slot(low, high, length, targets)
            high = self._first_slot(low, high, length, targets + 1)
            is_match, length = low < high, length + 1
            yield Matches(length, suffixes[is_match], low[is_match], high[is_match])
            can_extend = is_match & (suffix_lengths[suffixes] > length)
            suffixes = suffixes[can_extend]
            low = low[can_extend]
            high = high[can_extend]

    def positions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the suffix positions in each range ``[low, high)``, concatenated in order."""
        return self.order[concatenated_ranges(low, high - low)]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def _first_slot(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound of each target as the next word in a range of suffixes sharing ``depth`` words."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_less = self._symbols[self.order[mid] + depth] < targets[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
        return low


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of non-negative symbols. The last symbol must be unique.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    n = len(symbols)
    rank = lengths_to_offsets(np.bincount(symbols))[symbols]
    order = np.empty(n, np.int64)
    tied = np.arange(n)
    indices = np.arange(n)
    prefix_length = 1
    while len(tied):
        keys, tied = _sort_by_key(
            rank[tied] * n + rank[np.minimum(tied + prefix_length, n - 1)], tied, n
        )
        order[indices] = tied
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[tied] = np.maximum.accumulate(indices * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        indices = indices[still_tied]
        prefix_length = 2 * prefix_length
    return order


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys (below ``n * n``) with their positions. Pairs that fit in one integer are packed for a faster sort."""
    bits = n.bit_length()
    if 3 * bits > 63:
        sort_order = np.argsort(keys)
        return keys[sort_order], positions[sort_order]
    packed = np.sort(keys << bits | positions)
    return packed >> bits, packed & ((1 << bits) - 1)
