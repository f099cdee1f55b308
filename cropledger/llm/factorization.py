"""A second-order factorisation machine for binary classification. See Rendle, "Factorization Machines" (2010).

Each feature has a linear weight and a latent vector, and a pairwise interaction is the dot product of
two latent vectors. The sum over all pairs is half the difference between the square of the sum and the
sum of the squares, so the cost per row is linear rather than quadratic in its number of features.
"""

from typing import NamedTuple

import numpy as np

from cropledger.llm.arrays import lengths_to_offsets, concat_ranges

_BATCH_ROWS, _LEAST_STEPS = 64, 300
_LEARNING_RATE = 0.1
_FIRST_SQUARE = 1.0
_FIRST_SPREAD = 0.02


class FeatureRows(NamedTuple):
    """Sparse rows in CSR format, delimited by ``offsets``. Rows must be non-empty and have no duplicate features."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "FeatureRows":
        """Return the rows at the given indices."""
        row_lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], row_lengths)
        return FeatureRows(
            lengths_to_offsets(row_lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry scalars or vectors within each row."""
        return np.add.reduceat(entry_values, self.offsets[:-1], dtype=np.float64)


class Machine(NamedTuple):
    """Model parameters: a one-element ``bias`` array, and per-feature linear ``weights`` and latent ``vectors``."""

    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, rows: FeatureRows) -> np.ndarray:
        """Return the log-odds of class 1 for each row."""
        return self._forward(rows)[0]

    def probabilities(self, rows: FeatureRows) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return _sigmoid(self.margins(rows))

    def gradient(
        self, rows: FeatureRows, labels: np.ndarray
    ) -> tuple[np.ndarray, "Machine"]:
        """Return the features active in ``rows`` and the gradient of the summed log-loss, restricted to those features."""
        margins, scaled_vectors, vector_sums = self._forward(rows)
        errors = _sigmoid(margins) - labels
        row_lengths = np.diff(rows.offsets)
        entry_weight_grads = np.repeat(errors, row_lengths) * rows.values
        entry_vector_grads = entry_weight_grads[:, None] * (
            np.repeat(vector_sums, row_lengths, axis=0) - scaled_vectors
        )
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        vector_grads = np.column_stack(
            [np.bincount(inverse, factor) for factor in entry_vector_grads.T]
        )
        return active_features, Machine(
            errors.sum(keepdims=True),
            np.bincount(inverse, entry_weight_grads),
            vector_grads,
        )

    def _forward(self, rows: FeatureRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled_vectors = self.vectors.take(rows.features, axis=0) * rows.values[:, None]
        vector_sums = rows.sums(scaled_vectors)
        interactions = (
            np.square(vector_sums).sum(axis=1)
            - rows.sums(np.einsum("ij,ij->i", scaled_vectors, scaled_vectors))
        ) / 2
        return (
            self.bias
            + rows.sums(self.weights[rows.features] * rows.values)
            + interactions,
            scaled_vectors,
            vector_sums,
        )


def fit_factorization_machine(
    rows: FeatureRows,
    labels: np.ndarray,
    num_features: int,
    rank: int,
    epochs: int,
    l2_penalty: float,
) -> Machine:
    """Fit a model to 0/1 ``labels`` with mini-batch AdaGrad, applying ``l2_penalty`` to each batch's active features.

    Unseen features stay at zero. Small datasets are trained for extra epochs. The result is deterministic.
    """
    rng = np.random.default_rng(0)
    model = Machine(
        *(
            np.zeros(shape, np.float32)
            for shape in (1, num_features, (num_features, rank))
        )
    )
    if not len(labels):
        return model
    seen_features = np.flatnonzero(np.bincount(rows.features))
    model.vectors[seen_features] = rng.normal(
        0, _FIRST_SPREAD, (len(seen_features), rank)
    )
    accumulators = [np.full_like(param, _FIRST_SQUARE) for param in model]
    num_batches = -(-len(labels) // _BATCH_ROWS)
    for _ in range(max(epochs, _LEAST_STEPS // num_batches)):
        for batch in np.array_split(rng.permutation(len(labels)), num_batches):
            active_features, grads = model.gradient(rows.take(batch), labels[batch])
            for idx, param, grad, accumulator in zip(
                (slice(None), active_features, active_features),
                model,
                grads,
                accumulators,
                strict=True,
            ):
                grad += l2_penalty * param[idx]
                accumulator[idx] += grad**2
                param[idx] -= _LEARNING_RATE * grad / np.sqrt(accumulator[idx])
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
