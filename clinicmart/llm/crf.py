"""A linear-chain conditional random field over token shapes, vectorized across sequences.

A shape is a small integer that encodes a set of features. A token's emission score for a label is the
sum of the feature weights of the shapes in its context window. Label 0 is the background label, and
every sequence has an implicit background token at each end.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from clinicmart.llm import arrays

CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2, 3)
PADDING_SHAPE = 0

_CONTEXT_RADIUS = max(map(abs, CONTEXT_OFFSETS))


@dataclass(frozen=True)
class LinearChainCRF:
    """The weights of a linear-chain CRF.

    ``scores[i][shape]`` holds the per-label scores contributed by a shape at offset ``CONTEXT_OFFSETS[i]``.
    ``transitions[from, to]`` is the transition score between two labels.
    """

    scores: np.ndarray
    transitions: np.ndarray

    def emissions(self, shapes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and label."""
        return _sum_context_scores(self.scores, _context_shapes(shapes, offsets))

    def decode(self, shapes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict a label for each token with Viterbi decoding.

        Only tokens that could outscore the background label need decoding. The remaining tokens split
        the sequences into short segments, which are decoded as one batch.
        """
        emissions = self.emissions(shapes, offsets)
        candidates = _find_candidate_tokens(emissions, self.transitions)
        segment_offsets = arrays.run_offsets(
            candidates
            - np.arange(len(candidates))
            + arrays.segment_ids_at(offsets, candidates)
        )
        labels = np.zeros(len(shapes), np.int8)
        labels[candidates] = viterbi(
            emissions[candidates], self.transitions, segment_offsets
        )
        return labels


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the labels on the highest-scoring path through each sequence."""
    timesteps = _timestep_indices(offsets)
    path_scores = emissions.copy()
    for step, tokens in enumerate(timesteps):
        path_scores[tokens] += (
            (path_scores[tokens - 1, :, None] + transitions).max(axis=1)
            if step
            else transitions[0]
        )
    labels = np.zeros(len(emissions), np.int64)
    next_labels = np.zeros(len(offsets) - 1, np.int64)
    for tokens in reversed(timesteps):
        active_labels = next_labels[: len(tokens)]
        active_labels[:] = labels[tokens] = (
            path_scores[tokens] + transitions.T[active_labels]
        ).argmax(axis=1)
    return labels


def fit_crf(
    shapes: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    features: np.ndarray,
    label_count: int,
    penalty: float = 0.05,
    transition_penalty: float = 5.0,
    iterations: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized log-likelihood. ``features[shape, feature]`` is 0 or 1.

    Transitions are regularized more strongly; otherwise a label could extend across any number of unlikely tokens.
    """
    contexts = _context_shapes(shapes, offsets)
    timesteps = _timestep_indices(offsets)
    observed = np.eye(label_count)[labels]
    padded_labels = np.insert(labels, offsets[arrays.run_offsets(offsets)[:-1]], 0)
    observed_transitions = np.zeros((label_count, label_count))
    np.add.at(observed_transitions, (padded_labels[:-1], padded_labels[1:]), 1)
    penalties = np.repeat(
        [transition_penalty, penalty],
        [label_count, len(CONTEXT_OFFSETS) * features.shape[1]],
    )[:, None]

    def build_model(weights: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            features
            @ weights[label_count:].reshape(len(CONTEXT_OFFSETS), -1, label_count),
            weights[:label_count],
        )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(weights)
        emissions = _sum_context_scores(model.scores, contexts)
        log_partition, expected, expected_transitions = _forward_backward(
            emissions, model.transitions, timesteps
        )
        loss = (
            log_partition
            - np.vdot(emissions, observed)
            - np.vdot(model.transitions, observed_transitions)
        )
        errors = np.ascontiguousarray((expected - observed).T)
        shape_grads = [
            np.array([np.bincount(context, error, len(features)) for error in errors])
            for context in contexts
        ]
        gradient = np.concatenate(
            [
                expected_transitions - observed_transitions,
                *((grad @ features).T for grad in shape_grads),
            ]
        )
        return (
            loss + np.vdot(penalties * weights, weights) / 2,
            gradient + penalties * weights,
        )

    fitted = build_model(
        _minimize_lbfgs(
            loss_and_gradient, np.zeros((len(penalties), label_count)), iterations
        )
    )
    return LinearChainCRF(
        fitted.scores.astype(np.float32), fitted.transitions.astype(np.float32)
    )


def _find_candidate_tokens(
    emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the indices of tokens in any span that could outscore the background label.

    The upper bound on a span's score assumes the best label and transition at each step.
    """
    if len(transitions) == 1:
        return np.zeros(0, np.int64)
    relative = transitions - transitions[0, 0]
    max_entry = relative[0, 1:].max()
    max_inner = relative[1:, 1:].max()
    max_exit = relative[1:, 0].max()
    gains = np.append(
        0,
        np.cumsum(
            reduce(np.maximum, emissions.T[1:]) - emissions[:, 0] + max_inner,
            dtype=float,
        ),
    )
    max_span_gains = (
        np.maximum.accumulate(gains[::-1])[-2::-1] - np.minimum.accumulate(gains)[:-1]
    )
    return np.flatnonzero(max_span_gains + (max_entry + max_exit - max_inner) > -1e-3)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with a backtracking line search."""
    value, gradient = objective(point)
    history = deque(maxlen=20)
    for _ in range(iterations):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(np.vdot(step, direction) / np.vdot(step, grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            direction *= np.vdot(*history[-1]) / np.vdot(history[-1][1], history[-1][1])
        for step, grad_delta in history:
            direction += (
                alphas.pop()
                - np.vdot(grad_delta, direction) / np.vdot(step, grad_delta)
            ) * step

        direction /= max(np.abs(direction).max(), 1)
        while (trial := objective(point + direction))[0] > value + 1e-4 * np.vdot(
            gradient, direction
        ):
            direction /= 2
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point


def _sum_context_scores(
    scores: np.ndarray, contexts: Sequence[np.ndarray]
) -> np.ndarray:
    total = scores[0].take(contexts[0], axis=0)
    for table, shapes in zip(scores[1:], contexts[1:], strict=True):
        total += table.take(shapes, axis=0)
    return total


def _context_shapes(shapes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the shape at each context offset from every token, padding beyond sequence boundaries."""
    padded = np.insert(shapes, np.repeat(offsets, _CONTEXT_RADIUS), PADDING_SHAPE)
    positions = np.arange(
        len(shapes)
    ) + _CONTEXT_RADIUS * arrays.lengths_to_segment_ids(np.diff(offsets))
    return [
        padded[_CONTEXT_RADIUS + distance :].take(positions)
        for distance in CONTEXT_OFFSETS
    ]


def _timestep_indices(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep across all sequences, longest sequence first."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, timesteps: list[np.ndarray]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function, label marginals and expected transition counts."""
    max_emissions = emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions - max_emissions)
    exp_transitions = np.exp(transitions)
    log_partition = max_emissions.sum()
    background = np.eye(len(exp_transitions))[:1]
    forward = np.empty_like(exp_emissions)
    for step, tokens in enumerate(timesteps):
        unnormalized = (
            (forward[tokens - 1] if step else background)
            @ exp_transitions
            * exp_emissions[tokens]
        )
        scale = unnormalized.sum(axis=1, keepdims=True)
        forward[tokens] = unnormalized / scale
        log_partition += np.log(scale).sum()

    marginals = forward * exp_transitions[:, 0]
    expected_transitions = np.zeros_like(exp_transitions)
    n_continuing = 0
    marginals /= marginals.sum(axis=1, keepdims=True)
    for step, tokens in reversed(list(enumerate(timesteps))):
        expected_transitions[:, 0] += marginals[tokens[n_continuing:]].sum(axis=0)
        log_partition += np.log(
            forward[tokens[n_continuing:]] @ exp_transitions[:, 0]
        ).sum()
        n_continuing = len(tokens)
        if step:
            prev_forward = forward[tokens - 1]
            ratios = marginals[tokens] / (prev_forward @ exp_transitions)
            expected_transitions += exp_transitions * (prev_forward.T @ ratios)
            marginals[tokens - 1] = prev_forward * (ratios @ exp_transitions.T)
        else:
            expected_transitions[0] += marginals[tokens].sum(axis=0)
    return log_partition, marginals, expected_transitions
