"""L2-regularised logistic regression on a small sparse sample."""

from collections import deque
from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    train_mask: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Fit weights with L-BFGS, minimising the log loss on the `train_mask` rows plus the L2 penalty ||w||^2 / 2."""
    labels = np.where(train_mask, labels, 0)
    # Feature scales vary widely, so precondition with the inverse of the Hessian's diagonal.
    preconditioner = 1 / (
        1 + features._replace(value=features.value**2).transposed_times(train_mask / 16)
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        loss = (np.logaddexp(0, logits) - labels * logits)[
            train_mask
        ].sum() + weights @ weights / 2
        return (
            loss,
            features.transposed_times((sigmoid(logits) - labels) * train_mask)
            + weights,
        )

    weights, history = np.zeros(features.shape[1]), deque(maxlen=10)
    loss, gradient = loss_and_gradient(weights)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, preconditioner, history)
        new_loss, new_gradient = loss_and_gradient(weights + step)
        while new_loss > loss + 1e-4 * (gradient @ step) + 1e-9:
            step /= 2
            new_loss, new_gradient = loss_and_gradient(weights + step)
        weights += step
        if loss - new_loss <= 1e-6 * loss:
            break
        history.append((step, new_gradient - gradient))
        loss, gradient = new_loss, new_gradient
    return weights


def _lbfgs_direction(
    gradient: np.ndarray, preconditioner: np.ndarray, history: deque
) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    direction *= preconditioner
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ (preconditioner * grad_diff))
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction
