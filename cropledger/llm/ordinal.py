"""Cumulative-link (proportional odds) regression on sparse features.

All grades share one score ``s = w . x``. Given ordered thresholds, ``P(grade > k) = sigmoid(s - threshold[k])``.
See McCullagh, "Regression Models for Ordinal Data" (1980).
"""

from typing import NamedTuple

import numpy as np

from cropledger.llm.minimize import minimize

# Smooths the absolute value near zero so that the L1 penalty is differentiable.
_SMOOTHING = 0.01
# Keeps a threshold finite when the grades on one side of it have no training examples.
_THRESHOLD_PENALTY = 1e-4


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and each grade ``k`` except the highest."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    num_features: int,
    max_grade: int,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``num_features`` weights and ``max_grade`` thresholds by L1-penalised (lasso) maximum likelihood."""
    solution = minimize(
        lambda x: penalised_loss(x, features, grades, num_features, l1_penalty),
        np.zeros(num_features + max_grade),
    )
    return solution[:num_features], np.cumsum(
        _decode_threshold_gaps(solution[num_features:])
    )


def penalised_loss(
    params: np.ndarray,
    features: SparseRows,
    grades: np.ndarray,
    num_features: int,
    l1_penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient at ``params``: the weights, the first threshold, then the log threshold gaps."""
    weights = params[:num_features]
    gaps = _decode_threshold_gaps(params[num_features:])
    thresholds = np.cumsum(gaps)
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = features.times(weights)
    logit_above = scores - edges[grades + 1]
    logit_below = edges[grades] - scores
    gap_factor = -np.expm1(-np.concatenate([[np.inf], gaps[1:], [np.inf]]))[grades]
    smooth_abs = np.sqrt(weights**2 + _SMOOTHING)
    loss = np.sum(
        np.logaddexp(0, logit_above) + np.logaddexp(0, logit_below) - np.log(gap_factor)
    )
    loss += (
        l1_penalty * np.sum(smooth_abs - _SMOOTHING**0.5)
        + _THRESHOLD_PENALTY * thresholds @ thresholds
    )

    prob_above = _sigmoid(logit_above)
    prob_below = _sigmoid(logit_below)
    gap_term = 1 / gap_factor - 1
    grad_weights = np.bincount(
        features.columns,
        features.values * (prob_above - prob_below)[features.rows],
        num_features,
    )
    grad_edges = np.bincount(grades, prob_below + gap_term, len(edges))
    grad_edges -= np.bincount(grades + 1, prob_above + gap_term, len(edges))
    grad_gaps = np.cumsum(
        (grad_edges[1:-1] + 2 * _THRESHOLD_PENALTY * thresholds)[::-1]
    )[::-1]
    grad_gaps[1:] *= gaps[1:]
    return float(loss), np.concatenate(
        [grad_weights + l1_penalty * weights / smooth_abs, grad_gaps]
    )


def _decode_threshold_gaps(params: np.ndarray) -> np.ndarray:
    return np.concatenate([params[:1], np.exp(np.clip(params[1:], -30, 30))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
