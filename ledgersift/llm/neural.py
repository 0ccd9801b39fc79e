"""Shared utilities for the small NumPy neural networks in this package."""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weight_matrix(
    rng: np.random.Generator, n_rows: int, n_columns: int
) -> np.ndarray:
    """Sample normal weights scaled to preserve variance for a fan-in of ``n_columns``."""
    return rng.standard_normal((n_rows, n_columns), np.float32) / np.float32(
        n_columns**0.5
    )


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities that sum to 1 along ``axis``."""
    probs = logits - logits.max(axis, keepdims=True)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis, keepdims=True)
    return probs


def sum_by_row(row_indices: np.ndarray, vectors: np.ndarray, n_rows: int) -> np.ndarray:
    """Scatter-add ``vectors`` by row index into a matrix with ``n_rows`` rows."""
    return np.stack(
        [np.bincount(row_indices, column, n_rows) for column in vectors.T],
        1,
        dtype=np.float32,
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._moments: dict[str, np.ndarray] = {}
        self._n_steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step to the weights that have a gradient."""
        self._n_steps += 1
        learning_rate *= (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            if name not in self._moments:
                self._moments[name] = np.zeros((2, *gradient.shape), gradient.dtype)
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
