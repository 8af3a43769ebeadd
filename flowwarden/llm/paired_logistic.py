"""Logistic regression with a penalty on logit differences, which MLlib's loss functions cannot express.

Training runs on a bounded, pre-aggregated sample and is deterministic for the same input rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from flowwarden.llm.batches import offsets_to_parent_indices

_MAX_NEWTON_STEPS = 40
_MAX_SOLVER_STEPS = 50
_TOLERANCE = 1e-5


@dataclass(frozen=True, eq=False)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_indicators(
        cls, columns: np.ndarray, offsets: np.ndarray, scales: np.ndarray
    ) -> SparseMatrix:
        """Build a scaled indicator matrix where each row has ``scales[column]`` in its listed columns."""
        return cls(
            (len(offsets) - 1, len(scales)),
            offsets_to_parent_indices(offsets),
            columns.astype(np.intp),
            scales[columns],
        )

    def __sub__(self, other: SparseMatrix) -> SparseMatrix:
        array_pairs = zip(
            (self.rows, self.columns, self.values),
            (other.rows, other.columns, -other.values),
        )
        return SparseMatrix(self.shape, *map(np.concatenate, array_pairs))

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per row."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    examples: SparseMatrix,
    labels: np.ndarray,
    example_weights: np.ndarray,
    differences: SparseMatrix,
    difference_weights: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the model with Newton's method and return the weights and the intercept.

    The objective is the weighted log loss, plus half the weighted sum of squared logits of
    ``differences``, plus half of ``l2_penalty`` times the squared L2 norm of the weights.
    """

    def compute_logits(theta: np.ndarray) -> np.ndarray:
        return examples.times(theta) + theta[-1]

    def backpropagate(logit_gradients: np.ndarray) -> np.ndarray:
        return np.append(
            examples.transposed_times(logit_gradients), logit_gradients.sum()
        )

    def compute_penalty_gradient(theta: np.ndarray) -> np.ndarray:
        pair_gradient = differences.transposed_times(
            difference_weights * differences.times(theta)
        )
        return np.append(pair_gradient + l2_penalty * theta[:-1], 0.0)

    def compute_loss(theta: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * compute_logits(theta))
        return (
            example_weights @ log_losses + theta @ compute_penalty_gradient(theta) / 2
        )

    def apply_hessian(curvature: np.ndarray, vector: np.ndarray) -> np.ndarray:
        return backpropagate(
            curvature * compute_logits(vector)
        ) + compute_penalty_gradient(vector)

    theta = np.zeros(examples.shape[1] + 1)
    current_loss = compute_loss(theta)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(compute_logits(theta))
        gradient = backpropagate(
            example_weights * (probs - labels)
        ) + compute_penalty_gradient(theta)
        step = _solve_conjugate_gradient(
            partial(apply_hessian, example_weights * probs * (1 - probs)), gradient
        )
        if gradient @ step <= _TOLERANCE * current_loss:
            break
        while (new_loss := compute_loss(theta - step)) > current_loss:
            step /= 2
        theta, current_loss = theta - step, new_loss
    return theta[:-1], float(theta[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, stopping at a relative residual of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_MAX_SOLVER_STEPS):
        if (residual_norm_sq := residual @ residual) <= 0.01 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
