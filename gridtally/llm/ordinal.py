"""Cumulative-link (proportional odds) regression on sparse features.

P(grade > k) = sigmoid(score - threshold_k), with one weight vector shared across the ordered thresholds.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gridtally.llm.optimiser import Adam


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each non-zero entry."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.shape[0]
        ).astype(float)

    def transposed(self) -> "SparseRows":
        """Return the transpose."""
        return SparseRows(self.shape[::-1], self.columns, self.rows, self.values)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model with ascending `grades`, the `thresholds` between them, and the shared `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def predict(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected grade and the median grade for each row."""
        prob_above = _sigmoid(features.times(self.weights)[:, None] - self.thresholds)
        return (
            self.grades[0] + prob_above @ np.diff(self.grades),
            self.grades[np.count_nonzero(prob_above > 0.5, axis=1)],
        )


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, l2_penalty: float = 0.02, steps: int = 400
) -> OrdinalModel:
    """Fit by L2-regularised maximum likelihood. The model is constant for a single grade, and 0 for empty input."""
    unique_grades, levels = np.unique(grades, return_inverse=True)
    weights = np.zeros(features.shape[1])
    if len(unique_grades) < 2:
        return OrdinalModel(
            unique_grades if len(unique_grades) else np.zeros(1, int),
            np.zeros(0),
            weights,
        )

    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    # Parameterise the thresholds as the first value plus log gaps so that they stay ordered.
    threshold_params = np.append(thresholds[0], np.log(np.diff(thresholds)))
    optimiser = Adam([weights, threshold_params], rate=0.3, steps=steps)
    for _ in range(steps):
        score_grad, threshold_grad = _compute_gradients(
            features.times(weights), _compute_thresholds(threshold_params), levels
        )
        threshold_params_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        optimiser.step(
            [
                features.transposed().times(score_grad) + l2_penalty * weights,
                threshold_params_grad,
            ]
        )
    return OrdinalModel(unique_grades, _compute_thresholds(threshold_params), weights)


def _compute_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the scores and the thresholds."""
    edges = np.r_[-np.inf, thresholds, np.inf]
    lower_cdf = _sigmoid(edges[levels] - scores)
    upper_cdf = _sigmoid(edges[levels + 1] - scores)
    gap_term = 1 / np.expm1(np.diff(edges))[levels]
    edge_grad = np.bincount(levels, lower_cdf + gap_term, len(edges)) + np.bincount(
        levels + 1, upper_cdf - 1 - gap_term, len(edges)
    )
    return 1 - lower_cdf - upper_cdf, edge_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
