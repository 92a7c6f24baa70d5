"""Adam optimizer and sparse logistic regression shared by the classifiers."""

from typing import NamedTuple

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with in-place updates and a learning rate that decays to zero."""

    def __init__(self, parameters: list[np.ndarray], learning_rate: float, steps: int):
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = steps
        self.done = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        self.done += 1
        bias_correction = (1 - 0.99**self.done) ** 0.5 / (1 - 0.9**self.done)
        step_size = (
            self.rate
            * bias_correction
            * min(1.0, 2 * (self.steps + 1 - self.done) / self.steps)
        )
        for parameter, first_moment, second_moment, gradient in zip(
            self.parameters, self.means, self.squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column, given one weight per row."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def beside(self, dense: np.ndarray) -> "SparseRows":
        """Return a new matrix with the columns of ``dense`` appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseRows(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense.ravel()]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


class LogisticModel(NamedTuple):
    """A fitted logistic regression model."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return sigmoid(features.dot(self.weights) + self.bias)


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    penalty: float | np.ndarray,
    steps: int = 200,
) -> LogisticModel:
    """Fit an L2-regularized logistic regression, minimizing summed log loss plus ``sum(penalty * weights**2) / 2``.

    ``penalty`` is a scalar or one value per column. A pseudocount of 0.5 per class keeps the bias finite, so an empty
    training set gives probability 0.5.
    """
    weights = np.zeros(features.shape[1])
    bias = np.log([(labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)])
    optimizer = Adam([weights, bias], 0.2, steps)
    for _ in range(steps):
        errors = sigmoid(features.dot(weights) + bias) - labels
        optimizer.step(
            [
                features.column_sums(errors) + penalty * weights,
                errors.sum() + sigmoid(bias) - 0.5,
            ]
        )
    return LogisticModel(weights, float(bias[0]))
