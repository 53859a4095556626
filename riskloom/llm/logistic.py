"""Sparse logistic regression on a bounded sample, using coordinate descent with a growing active set."""

from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import run_start_mask

_SCREENING_ROUNDS = 25
_COORDINATE_SWEEPS = 5
_INITIAL_CANDIDATES = 8
_TOLERANCE = 0.01


class Examples(NamedTuple):
    """A sparse matrix in COO format (row, feature, value), with per-row targets and sample weights.

    ``importance`` holds the sample weights. The bias is added to a row's margin only where
    ``biased`` is set.
    """

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    targets: np.ndarray
    importance: np.ndarray
    biased: np.ndarray

    def plus(self, other: "Examples") -> "Examples":
        shifted = other._replace(rows=other.rows + len(self.targets))
        return Examples(*map(np.append, self, shifted))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        nonzero_idx = np.flatnonzero((weights != 0)[self.features])
        terms = self.values[nonzero_idx] * weights[self.features[nonzero_idx]]
        return np.bincount(self.rows[nonzero_idx], terms, len(self.targets))

    def scaled(self, scales: np.ndarray) -> "Examples":
        return self._replace(values=self.values * scales[self.features])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    examples: Examples, base_margins: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a model on top of ``base_margins`` and return the selected features, weights and bias."""
    order = np.argsort(examples.features, kind="stable")
    rows, features, values = (array[order] for array in examples[:3])
    starts = np.flatnonzero(run_start_mask(features))
    ends = np.append(starts[1:], len(rows))
    features = features[starts]
    targets = examples.targets
    sample_weights = examples.importance
    has_bias = examples.biased
    weights = np.zeros(len(features))
    bias = 0.0
    margins = base_margins.astype(float)

    def update_weight(
        weight: float, feature_rows: np.ndarray, feature_values, l1_penalty: float
    ) -> float:
        """Take a clipped Newton step on one weight, update the margins and return the new weight."""
        probs = sigmoid(margins[feature_rows])
        weighted_values = sample_weights[feature_rows] * feature_values
        gradient = weighted_values @ (probs - targets[feature_rows]) + l2 * weight
        hessian = (weighted_values * feature_values) @ (probs * (1 - probs)) + l2
        newton_weight = weight - gradient / hessian
        soft_thresholded = np.sign(newton_weight) * max(
            abs(newton_weight) - l1_penalty / hessian, 0
        )
        step = min(max(soft_thresholded - weight, -0.5), 0.5)
        margins[feature_rows] += step * feature_values
        return weight + step

    for round_idx in range(_SCREENING_ROUNDS):
        residuals = sample_weights * (sigmoid(margins) - targets)
        abs_gradients = np.abs(np.add.reduceat(residuals[rows] * values, starts)) * (
            weights == 0
        )
        candidates = np.flatnonzero(abs_gradients > l1 * (1 + _TOLERANCE))
        max_candidates = _INITIAL_CANDIDATES + np.count_nonzero(weights) // 2
        active = np.append(
            np.flatnonzero(weights),
            candidates[np.argsort(-abs_gradients[candidates])[:max_candidates]],
        )
        for _ in range(_COORDINATE_SWEEPS):
            prev_margins = margins.copy()
            bias = update_weight(bias, has_bias, 1.0, 0.0)
            for feature in active:
                entries = slice(starts[feature], ends[feature])
                weights[feature] = update_weight(
                    weights[feature], rows[entries], values[entries], l1
                )
        if (
            round_idx
            and not len(candidates)
            and np.abs(margins - prev_margins).max(initial=0) < _TOLERANCE
        ):
            break
    nonzero_idx = np.flatnonzero(weights)
    return features[nonzero_idx], weights[nonzero_idx], float(bias)
