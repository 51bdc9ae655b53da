"""Logistic regression for a bounded sample with sparse features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_CONJUGATE_STEPS = 100
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format: non-zero ``values`` with row and column indices."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def squared(self) -> SparseMatrix:
        return SparseMatrix(self.rows, self.columns, self.values**2, self.shape)

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """Return a new matrix with the columns of ``dense`` appended on the right."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseMatrix(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense.ravel()]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit logistic regression by minimizing sample-weighted log loss with L2 regularization."""
    features_t = features.transposed()
    squared_features_t = features.squared().transposed()

    def compute_loss(weights: np.ndarray) -> float:
        margins = features @ weights
        losses = np.logaddexp(0, margins) - targets * margins
        return sample_weights @ losses + l2_penalty / 2 * weights @ weights

    def solve_newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Solve for the Newton step by conjugate gradients with a Jacobi (diagonal) preconditioner."""
        hessian_diag = squared_features_t @ curvature + l2_penalty
        step = np.zeros_like(gradient)
        residual = gradient
        direction = gradient / hessian_diag
        norm_sq = initial_norm_sq = residual @ direction
        for _ in range(_CONJUGATE_STEPS):
            if norm_sq <= 1e-4 * initial_norm_sq:
                break
            hessian_product = (
                features_t @ (curvature * (features @ direction))
                + l2_penalty * direction
            )
            step_size = norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            prev_norm_sq = norm_sq
            norm_sq = residual @ (residual / hessian_diag)
            direction = residual / hessian_diag + norm_sq / prev_norm_sq * direction
        return step

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = (
            features_t @ ((probabilities - targets) * sample_weights)
            + l2_penalty * weights
        )
        step = solve_newton_step(
            gradient, probabilities * (1 - probabilities) * sample_weights
        )
        if gradient @ step < _TOLERANCE:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
