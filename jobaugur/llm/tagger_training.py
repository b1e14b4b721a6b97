"""Tagger training: the CRF likelihood, backpropagation through time, and the Adam optimizer."""

from __future__ import annotations

import numpy as np

from jobaugur.llm.tagger import N_CODES, OUTSIDE, Step, Weights, tag_scores, unroll

_BATCH_WINDOWS = 48
_LEARNING_RATE = 0.02
_MAX_GRADIENT_NORM = 5.0
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def initial_weights(n_tags: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights, with gate biases near 0.5 and CRF scores that favour self-transitions."""
    embedding_dim = hidden - 1
    cell = rng.normal(0, 0.1, (2, 4 * hidden, embedding_dim + 1 + hidden))
    cell[:, 3 * hidden :] *= 4
    cell[:, :, embedding_dim] = np.repeat([0.5, 0.7, 0.5, 0.0], hidden)
    embedding = rng.normal(0, 1, (embedding_dim, N_CODES))
    output = rng.normal(0, 0.3, (2, n_tags, hidden))
    return Weights(
        embedding, cell, output, np.eye(n_tags)[OUTSIDE], 2 * np.eye(n_tags) - 2
    )


def fit_tagger(
    codes: np.ndarray,
    tags: np.ndarray,
    n_tags: int,
    *,
    hidden: int,
    steps: int,
    seed: int,
) -> Weights:
    """Train the tagger on character codes and their tags, both of shape (window, position)."""
    rng = np.random.default_rng(seed)
    weights = Weights(
        *(param.astype(np.float32) for param in initial_weights(n_tags, hidden, rng))
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(codes), size=_BATCH_WINDOWS)
        _, gradients = loss_and_gradients(weights, codes[batch].T, tags[batch].T)
        norm = np.sqrt(sum(np.sum(gradient**2) for gradient in gradients))
        clip_factor = _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += (1 - _MEAN_DECAY) * (clip_factor * gradient - m)
            v += (1 - _SQUARE_DECAY) * ((clip_factor * gradient) ** 2 - v)
            param -= (
                learning_rate
                * (m / (1 - _MEAN_DECAY**step))
                / (np.sqrt(v / (1 - _SQUARE_DECAY**step)) + 1e-8)
            )
    return weights


def loss_and_gradients(
    weights: Weights, codes: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean negative log-likelihood of ``tags`` (position, window) and its gradients."""
    steps = list(unroll(weights, codes))
    loss, d_scores, d_transitions = _crf_loss_and_gradients(
        tag_scores(weights, steps, codes.shape), weights.transitions, tags
    )
    d_scores_by_direction = np.stack([d_scores, d_scores[::-1]], axis=1).astype(
        weights.cell.dtype
    )
    history = Step(*map(np.stack, zip(*steps, strict=True)))
    d_preacts = _backprop_through_time(
        weights, history, weights.output.transpose(0, 2, 1) @ d_scores_by_direction
    )

    embedding_dim = len(weights.embedding)
    d_inputs = weights.cell[:, :, :embedding_dim].transpose(0, 2, 1) @ d_preacts
    d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(1, 0, 2)
    return loss, Weights(
        embedding=np.stack(
            [np.bincount(codes.ravel(), row.ravel(), N_CODES) for row in d_embedded]
        ),
        cell=(d_preacts @ history.inputs.transpose(0, 1, 3, 2)).sum(axis=0),
        output=(d_scores_by_direction @ history.hidden.transpose(0, 1, 3, 2)).sum(
            axis=0
        ),
        bias=d_scores.sum(axis=(0, 2)),
        transitions=d_transitions,
    )


def _backprop_through_time(
    weights: Weights, history: Step, d_hidden: np.ndarray
) -> np.ndarray:
    """Compute the LSTM pre-activation gradients at each step, given hidden state gradients from the output only."""
    hidden_size = weights.output.shape[2]
    input_gate, forget_gate, output_gate = np.split(history.gates, 3, axis=2)
    cell_deriv = output_gate * (1 - np.abs(history.squashed_memory)) ** 2
    candidate_deriv = input_gate * (1 - np.abs(history.candidate)) ** 2
    d_preacts = np.concatenate(
        [
            history.candidate,
            history.earlier_memory,
            history.squashed_memory,
            candidate_deriv,
        ],
        2,
    )
    d_preacts[:, :, : 3 * hidden_size] *= (history.gates > 0) & (history.gates < 1)

    recurrent_weights = weights.cell[:, :, -hidden_size:].transpose(0, 2, 1).copy()
    d_hidden_next = d_cell_state = np.zeros_like(d_hidden[0])
    for position in reversed(range(len(d_hidden))):
        d_hidden_total = d_hidden[position] + d_hidden_next
        d_cell_state = d_cell_state + d_hidden_total * cell_deriv[position]
        d_preacts[position] *= np.concatenate(
            [d_cell_state, d_cell_state, d_hidden_total, d_cell_state], axis=1
        )
        d_hidden_next = recurrent_weights @ d_preacts[position]
        d_cell_state = d_cell_state * forget_gate[position]
    return d_preacts


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean CRF loss and its score and transition gradients with the forward-backward algorithm."""
    potentials = np.exp(scores.astype(np.float64))
    transition_potentials = np.exp(transitions.astype(np.float64))
    forward = np.empty_like(potentials)
    backward = np.ones_like(potentials)
    normalizers = np.empty(tags.shape)
    for position, potential in enumerate(potentials):
        unnormalized = (
            potential * (transition_potentials.T @ forward[position - 1])
            if position
            else potential
        )
        normalizers[position] = unnormalized.sum(axis=0)
        forward[position] = unnormalized / normalizers[position]
    weighted_backward = potentials / normalizers[:, None]
    for position in range(len(tags) - 1, 0, -1):
        weighted_backward[position] *= backward[position]
        backward[position - 1] = transition_potentials @ weighted_backward[position]

    one_hot_tags = np.eye(len(transitions))[tags].transpose(0, 2, 1)
    observed_transitions = np.tensordot(
        one_hot_tags[:-1], one_hot_tags[1:], ([0, 2], [0, 2])
    )
    expected_transitions = transition_potentials * np.tensordot(
        forward[:-1], weighted_backward[1:], ([0, 2], [0, 2])
    )
    loss = (
        np.log(normalizers).sum()
        - np.sum(one_hot_tags * scores)
        - np.sum(observed_transitions * transitions)
    )
    n = tags.shape[1]
    return (
        loss / n,
        (forward * backward - one_hot_tags) / n,
        (expected_transitions - observed_transitions) / n,
    )
