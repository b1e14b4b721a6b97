"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024. The construction starts from
one state with a self-loop on every base symbol, and applies each merge ``u v`` in priority order:

1. For every path ``u, v``, add a direct transition labelled ``uv``.
2. Redirect the transitions labelled ``u`` to a new copy of their target state that has no transition on ``v``.

All transitions with the same label share a target state, so the DFA is stored as two tables: the target of each label,
and the forbidden labels of each state. ``uv`` is allowed in exactly the states that allowed ``u`` at the time of the
merge. Labels are therefore ordered so that a token and its later extensions are contiguous, and each merge forbids a
single interval.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

import ahocorasick

from jobaugur.errors import SettingsError

START = 0

# Code point offset that marks a word's last symbol by shifting it into a Unicode plane that no base symbol uses.
_WORD_END_SHIFT = 0x100000


class TokenAutomaton:
    """The tokenization DFA for a BPE vocabulary and its merges. ``word_end`` is the end-of-word suffix, if any."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str = "",
    ) -> None:
        self._marks_word_end = bool(word_end)
        n_labels = max(vocabulary.values()) + 1
        token_strings = _base_spellings(vocabulary, word_end)
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        _validate_merges(rules, set(token_strings))
        self._position, removed_counts = _label_order(
            n_labels, rules, list(token_strings)
        )

        target = dict.fromkeys(token_strings, START)
        forbidden = [array("i")]
        for (left, right, merged), n_removed in zip(rules, removed_counts, strict=True):
            start = self._position[right]
            if (
                left in target
                and right in target
                and not bisect_right(forbidden[target[left]], start) & 1
            ):
                token_strings[merged] = token_strings[left] + token_strings[right]
                target[merged] = target[right]
                forbidden.append(
                    _with_interval(forbidden[target[left]], start, start + n_removed)
                )
                target[left] = len(forbidden) - 1

        reachable = {
            state: index
            for index, state in enumerate(sorted({START, *target.values()}))
        }
        self._lacking = [forbidden[state] for state in reachable]
        self._target = [
            reachable[target[token]] if token in target else None
            for token in range(n_labels)
        ]
        self._length = [len(token_strings.get(token, "")) for token in range(n_labels)]
        self._labels = ahocorasick.Automaton()
        for token, text in token_strings.items():
            self._labels.add_word(
                text, (token, len(text), self._position[token], self._target[token])
            )
        self._labels.make_automaton()

    @property
    def n_states(self) -> int:
        """The number of reachable states, all of which are accepting."""
        return len(self._lacking)

    def step(self, state: int, token: int) -> int | None:
        """Return the next state, or None if ``state`` has no transition on ``token``."""
        return (
            None
            if bisect_right(self._lacking[state], self._position[token]) & 1
            else self._target[token]
        )

    def encode(self, word: str) -> list[int]:
        """Encode ``word`` as token ids in a single left-to-right pass.

        Every prefix of the word corresponds to exactly one path. So among the tokens that end at a given symbol,
        exactly one has a transition from the state reached at that token's start.
        """
        symbols = _mark_word_end(word) if self._marks_word_end and word else word
        forbidden = self._lacking
        states, tokens, offset = [START], [], 0
        for end_index, (token, length, position, target) in self._labels.iter(symbols):
            if (
                end_index == offset
                and not bisect_right(forbidden[states[-length]], position) & 1
            ):
                states.append(target)
                tokens.append(token)
                offset += 1
        if offset < len(word):
            raise SettingsError(f"the vocabulary has no token for {word[offset]!r}")
        path = []
        while offset:
            path.append(token := tokens[offset - 1])
            offset -= self._length[token]
        return path[::-1]


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)


def _base_spellings(vocabulary: Mapping[str, int], word_end: str) -> dict[int, str]:
    """Map each single-symbol token id to its one-character string."""
    token_strings = {
        token: text for text, token in vocabulary.items() if len(text) == 1
    }
    for text, token in vocabulary.items():
        if word_end and text[1:] == word_end:
            token_strings[token] = _mark_word_end(text[0])
    return token_strings


def _validate_merges(
    rules: Sequence[tuple[int, int, int]], known_tokens: set[int]
) -> None:
    for rank, (left, right, merged) in enumerate(rules):
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise SettingsError(
                f"merge {rank} must join two earlier tokens into a new one"
            )
        known_tokens.add(merged)


def _label_order(
    n_labels: int, rules: Sequence[tuple[int, int, int]], base_tokens: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return each label's position, and the number of labels that each merge removes, starting at its right token.

    The order is a preorder traversal: each token is followed by its right extensions, latest merge first.
    """
    sizes = [1] * n_labels
    offsets = [0] * n_labels
    removed_counts = []
    for left, right, merged in reversed(rules):
        offsets[merged] = sizes[left]
        sizes[left] += sizes[merged]
        removed_counts.append(sizes[right])
    positions, next_position = [0] * n_labels, 0
    for token in base_tokens:
        positions[token], next_position = next_position, next_position + sizes[token]
    for left, _, merged in rules:
        positions[merged] = positions[left] + offsets[merged]
    return positions, removed_counts[::-1]


def _with_interval(endpoints: array, start: int, end: int) -> array:
    """Return a copy of an interval set, stored as sorted endpoints, with ``[start, end)`` added."""
    low = bisect_left(endpoints, start)
    high = bisect_right(endpoints, end)
    return (
        endpoints[:low]
        + array("i", [start] * (low % 2 == 0) + [end] * (high % 2 == 0))
        + endpoints[high:]
    )
