"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized across sequences.

The tokens of all sequences are concatenated. Each token has one feature per template, stored as a row index into
the weight matrix, so the feature matrix has shape (templates, tokens).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lidowatch.llm.learning import Adam, softmax
from lidowatch.llm.texts import counts_to_offsets, ranges


def _pack_sequences(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the permutation that packs tokens in time-major order, longest sequence first within each time step.

    Also return a pair of slices per time step: the tokens that have a successor, and those successors.
    """
    starts = counts_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    order = starts[ranges(0, batch_sizes)] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    steps = zip(
        pairwise(counts_to_offsets(batch_sizes).tolist()), batch_sizes[1:].tolist()
    )
    return order, [
        (slice(prev, prev + size), slice(curr, curr + size))
        for (prev, curr), size in steps
    ]


class LinearChainCRF(NamedTuple):
    """CRF parameters: ``weights`` of shape (features, states) and ``transitions`` of shape (states, states)."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each token for each state."""
        scores = self.weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's state on the Viterbi path of its sequence. Ties go to the lower state index."""
        order, steps = _pack_sequences(lengths)
        best_scores = np.ascontiguousarray(self.scores(features).take(order, axis=0).T)
        transitions = self.transitions[:, :, None]
        for prev, curr in steps:
            best_scores[:, curr] += (best_scores[:, None, prev] + transitions).max(
                axis=0
            )
            # Only score differences between states matter, so keep them near zero to preserve precision on long sequences.
            best_scores[:, curr] -= best_scores[0, curr]
        path, states = np.zeros((2, len(order)), np.intp)
        is_last = np.zeros(len(order), bool)
        is_last[np.cumsum(lengths)[lengths > 0] - 1] = True
        path[is_last[order]] = best_scores[:, is_last[order]].argmax(axis=0)
        for prev, curr in reversed(steps):
            path[prev] = (
                best_scores[:, prev] + self.transitions.take(path[curr], axis=1)
            ).argmax(axis=0)
        states[order] = path
        return states

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, states: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the negative log-likelihood of ``states`` with the forward-backward algorithm."""
        order, steps = _pack_sequences(lengths)
        features, targets = (
            features[:, order],
            np.eye(len(self.transitions))[states[order]],
        )
        emissions = softmax(self.scores(features))
        exp_transitions = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        norms = np.ones((len(order), 1))
        for prev, curr in steps:
            forward[curr] *= forward[prev] @ exp_transitions
            norms[curr] = forward[curr].sum(axis=1, keepdims=True)
            forward[curr] /= norms[curr]
        transition_grads = np.zeros_like(exp_transitions)
        for prev, curr in reversed(steps):
            message = emissions[curr] * backward[curr] / norms[curr]
            backward[prev] = message @ exp_transitions.T
            transition_grads += (
                forward[prev].T @ message * exp_transitions
                - targets[prev].T @ targets[curr]
            )
        errors = (forward * backward - targets).T
        feature_ids = features.ravel()
        weight_grads = [
            np.bincount(feature_ids, np.tile(error, len(features)), len(self.weights))
            for error in errors
        ]
        return [np.stack(weight_grads, axis=1), transition_grads]


def train_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    states: np.ndarray,
    shape: tuple[int, int],
    num_steps: int,
    l2_penalty: float = 0.3,
    max_batch_size: int = 128,
) -> LinearChainCRF:
    """Train a CRF with mini-batch Adam, maximizing the log-likelihood of ``states`` with L2 regularization.

    The regularization term is ``l2_penalty / 2`` times the sum of squared parameters. ``shape`` is (features, states).
    With no training tokens, all weights stay 0 and every token decodes to state 0.
    """
    model = LinearChainCRF(np.zeros(shape), np.zeros((shape[1], shape[1])))
    rng = np.random.default_rng(0)
    optimizer = Adam(list(model), 0.1, num_steps)
    starts = counts_to_offsets(lengths)
    batch_size = min(max_batch_size, len(lengths))
    for _ in range(num_steps if len(states) else 0):
        batch_ids = rng.choice(len(lengths), batch_size, replace=False)
        token_indices = ranges(starts[batch_ids], lengths[batch_ids])
        gradients = model.gradients(
            features[:, token_indices], lengths[batch_ids], states[token_indices]
        )
        optimizer.step(
            [
                grad + l2_penalty * batch_size / len(lengths) * param
                for grad, param in zip(gradients, model)
            ]
        )
    return LinearChainCRF(*[param.astype(np.float32) for param in model])
