"""A character-level bidirectional LSTM with a conditional random field layer (BiLSTM-CRF), in NumPy.

The network runs on every character of a corpus, so it is kept small and uses hard sigmoid and softsign activations
to avoid computing exponentials. Tag 0 is "outside"; every other tag identifies a span type.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from jobaugur.llm.batches import lengths_to_offsets

OUTSIDE = 0
PADDING = 0
N_CODES = 130
WINDOW_CHARS = 512
CONTEXT_CHARS = 32

_STRIDE = WINDOW_CHARS - 2 * CONTEXT_CHARS
_WINDOWS_PER_BATCH = 1_024
_PADDING_MARGIN = -1e3
# Each ASCII character has its own code, except digits, which share one. All non-ASCII characters share another.
_CODES = np.array(
    [1 + (ord("0") if chr(point).isdigit() else point) for point in range(129)],
    np.uint8,
)


class Weights(NamedTuple):
    """Model parameters or their gradients. A leading axis of length 2 indexes the LSTM direction.

    Attributes:
        embedding: The embedding matrix, with one column per character code.
        cell: The LSTM weights, mapping the embedding, a constant 1 (for the bias) and the hidden state to the input,
            forget and output gates and the candidate cell state.
        output: The projection from the hidden state to emission scores.
        bias: The emission bias for each tag.
        transitions: The CRF transition scores, from the previous tag (row) to the next tag (column).
    """

    embedding: np.ndarray
    cell: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


class Step(NamedTuple):
    """The activations of both directions at one time step, with the batch on the last axis."""

    inputs: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    earlier_memory: np.ndarray
    squashed_memory: np.ndarray
    hidden: np.ndarray


def character_codes(text: str) -> np.ndarray:
    """Map each code point in ``text`` to its network input code."""
    return _CODES.take(np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip")


def unroll(weights: Weights, codes: np.ndarray) -> Iterator[Step]:
    """Run the BiLSTM over ``codes`` (position, window). Step ``t`` is at offset ``t`` from each direction's start."""
    width = len(weights.embedding)
    size = weights.output.shape[2]
    hidden = cell_state = np.zeros((2, size, codes.shape[1]), weights.cell.dtype)
    embedded = weights.embedding.T.copy().take(codes, axis=0).transpose(0, 2, 1)
    for forward, backward in zip(embedded, embedded[::-1], strict=True):
        inputs = np.empty((2, width + 1 + size, codes.shape[1]), hidden.dtype)
        (
            inputs[0, :width],
            inputs[1, :width],
            inputs[:, width],
            inputs[:, width + 1 :],
        ) = (forward, backward, 1, hidden)
        preacts = weights.cell @ inputs
        gates = preacts[:, : 3 * size].clip(0, 1, out=preacts[:, : 3 * size])
        candidate = _softsign(preacts[:, 3 * size :])
        prev_cell_state = cell_state
        cell_state = gates[:, size : 2 * size] * cell_state
        cell_state += gates[:, :size] * candidate
        cell_activation = _softsign(cell_state)
        hidden = gates[:, 2 * size :] * cell_activation
        yield Step(inputs, gates, candidate, prev_cell_state, cell_activation, hidden)


def tag_scores(
    weights: Weights, steps: Iterator[Step] | Sequence[Step], shape: tuple[int, int]
) -> np.ndarray:
    """Compute emission scores (position, tag, window) from the LSTM steps for input codes of the given shape."""
    scores = np.tile(weights.bias[:, None], (shape[0], 1, shape[1]))
    for position, step in enumerate(steps):
        forward, backward = weights.output @ step.hidden
        scores[position] += forward
        scores[-1 - position] += backward
    return scores


def tag_texts(
    weights: Weights, texts: Sequence[str]
) -> list[list[tuple[int, int, int]]]:
    """Return the predicted ``(start, end, tag)`` spans of each text, with offsets in code points.

    Texts are processed in overlapping windows. Each position takes its scores from the window in which it has context
    on both sides. Viterbi decoding then runs over the whole text, so a span may cross any number of windows.
    """
    # Each text starts a new window and is padded enough to keep the next text out of its context.
    starts = lengths_to_offsets(
        [-(-(len(text) + CONTEXT_CHARS) // _STRIDE) * _STRIDE for text in texts]
    )
    codes = np.full(starts[-1] + 2 * CONTEXT_CHARS, PADDING, np.uint8)
    for start, text in zip(starts.tolist(), texts, strict=False):
        codes[CONTEXT_CHARS + start :][: len(text)] = character_codes(text)

    positions, scores = map(
        np.concatenate, zip(*_candidate_span_positions(weights, codes), strict=True)
    )
    is_segment_start = np.diff(positions, prepend=-2) > 1
    tags = viterbi(scores, np.flatnonzero(is_segment_start), weights.transitions)

    spans = [[] for _ in texts]
    boundaries = np.append(
        np.flatnonzero(is_segment_start | (np.diff(tags, prepend=-1) != 0)), len(tags)
    )
    for run in np.flatnonzero(tags[boundaries[:-1]] != OUTSIDE):
        run_start, run_end = boundaries[run : run + 2]
        text = np.searchsorted(starts, positions[run_start], side="right") - 1
        start = int(positions[run_start] - starts[text])
        spans[text].append(
            (start, start + int(run_end - run_start), int(tags[run_start]))
        )
    return spans


def viterbi(
    scores: np.ndarray, segment_starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for each segment of ``scores`` (position, tag), assuming an outside tag on either side.

    Segments begin at ``segment_starts`` and are decoded as one batch, sorted by descending length.
    """
    lengths = np.diff(segment_starts, append=len(scores))
    length_order = np.argsort(-lengths)
    segment_starts = segment_starts[length_order]
    n_active = np.searchsorted(
        -lengths[length_order], -np.arange(lengths.max(initial=0))
    )
    best_scores = np.full((len(segment_starts), len(transitions)), -np.inf)
    best_scores[:, OUTSIDE] = 0
    backpointers = np.empty(scores.shape, np.int8)
    for offset, n in enumerate(n_active):
        candidate_scores = best_scores[:n, :, None] + transitions
        backpointers[segment_starts[:n] + offset] = candidate_scores.argmax(axis=1)
        best_scores[:n] = (
            candidate_scores.max(axis=1) + scores[segment_starts[:n] + offset]
        )

    tags = np.empty(len(scores), np.int8)
    current_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for offset, n in reversed(list(enumerate(n_active))):
        tags[segment_starts[:n] + offset] = current_tags[:n]
        current_tags[:n] = backpointers[segment_starts[:n] + offset, current_tags[:n]]
    return tags


def _candidate_span_positions(
    weights: Weights, codes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Score every position, and yield those where the optimal path could be inside a span, with their scores.

    No span on an optimal path has a prefix that scores worse than "outside"; otherwise the span would start later. So
    a position is pruned before Viterbi decoding if even the best segment ending there scores worse than "outside".
    """
    trans = weights.transitions
    stay_margin = trans[1:].max() - trans[OUTSIDE, OUTSIDE]
    entry_margin = trans[OUTSIDE, 1:].max() - trans[OUTSIDE].min()
    windows = np.lib.stride_tricks.sliding_window_view(codes, WINDOW_CHARS)[::_STRIDE]
    central = slice(CONTEXT_CHARS, -CONTEXT_CHARS)
    carry = 0.0
    for window_indices in np.array_split(
        np.arange(len(windows)), -(-len(windows) // _WINDOWS_PER_BATCH)
    ):
        batch = windows[window_indices].T.copy()
        scores = tag_scores(weights, unroll(weights, batch), batch.shape)[central]
        is_text = windows[window_indices, central].ravel() != PADDING
        margins = (
            scores[:, 1:].max(axis=1) - scores[:, OUTSIDE] + stay_margin
        ).T.ravel()
        prefix_sums = np.cumsum(
            np.concatenate([[0.0, carry], np.where(is_text, margins, _PADDING_MARGIN)])
        )
        max_segment_sums = prefix_sums[2:] - np.minimum.accumulate(prefix_sums[:-1])[1:]
        candidates = np.flatnonzero(is_text & (max_segment_sums >= -entry_margin))
        carry = max_segment_sums[-1]
        yield window_indices[0] * _STRIDE + candidates, scores[
            candidates % _STRIDE, :, candidates // _STRIDE
        ]


def _softsign(values: np.ndarray) -> np.ndarray:
    result = np.abs(values)
    result += 1
    return np.divide(values, result, out=result)
