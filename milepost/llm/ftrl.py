"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., KDD 2013) and temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from milepost.llm.arrays import group_sums, bounds_to_group_ids, softmax


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` holds ``value[bounds[i]:bounds[i + 1]]`` at the corresponding ``feature`` indices."""

    feature: np.ndarray
    value: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        return group_sums(
            weights.take(self.feature, axis=0) * self.value[:, None], self.bounds
        )


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer with per-coordinate learning rates and an L1 penalty for sparsity."""

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self,
        batches: Sequence[tuple[SparseRows, np.ndarray]],
        n_features: int,
        n_classes: int,
    ) -> np.ndarray:
        """Train on mini-batches of rows and class labels, and return the weights per feature and class."""
        linear, grad_sq_sum = np.zeros((2, n_features, n_classes), np.float32)
        for _ in range(self.epochs):
            for rows, labels in batches:
                active, column = np.unique(rows.feature, return_inverse=True)
                old_sq_sum = grad_sq_sum[active]
                weights = self._weights(linear[active], old_sq_sum)
                errors = softmax(
                    SparseRows(column, rows.value, rows.bounds).times(weights)
                )
                errors[np.arange(len(labels)), labels] -= 1
                row = bounds_to_group_ids(rows.bounds)
                gradient = np.column_stack(
                    [np.bincount(column, error[row] * rows.value) for error in errors.T]
                )
                grad_sq_sum[active] = new_sq_sum = old_sq_sum + gradient**2
                linear[active] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.rate * weights
                )
        return self._weights(linear, grad_sq_sum)

    def _weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return soft_thresholded / (
            (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log loss on held-out logits (Guo et al., ICML 2017).

    Labels are smoothed with one pseudo-observation; otherwise, perfect accuracy would drive the temperature to zero.
    """
    n_rows, n_classes = logits.shape
    targets = (n_rows * np.eye(n_classes)[labels] + 1 / n_classes) / (n_rows + 1)
    candidates = np.geomspace(0.05, 20, 121)
    losses = [
        -(targets * np.log(softmax(logits.astype(float) / t) + 1e-300)).sum()
        for t in candidates
    ]
    return float(candidates[np.argmin(losses)])
