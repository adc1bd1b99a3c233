"""A second-order factorization machine over sparse rows (Rendle, 2010)."""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np

from rentlens.llm import ragged

_BATCH_ROWS = 64
_LEARNING_RATE = 0.1
_PENALTY = 0.02


class SparseRows(NamedTuple):
    """Feature indices and values in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = ragged.concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            self.features[indices],
            self.values[indices],
            ragged.lengths_to_offsets(lengths),
        )


class FactorizationMachine(NamedTuple):
    """Models the logit as `sum(w[i] x[i]) + sum(dot(v[i], v[j]) x[i] x[j] for i < j)`."""

    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Compute pairwise interactions as (square of the sum - sum of the squares) / 2,
        # which takes time linear in the number of features.
        terms = self.factors[rows.features] * rows.values[:, None]
        totals = ragged.segment_sums(terms, rows.offsets, np.float64)
        unary_terms = (
            self.weights[rows.features] * rows.values - (terms**2).sum(axis=1) / 2
        )
        logits = (
            ragged.segment_sums(unary_terms, rows.offsets, np.float64)
            + (totals**2).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, totals

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return each sparse entry's log-loss gradient with respect to its weight and factors."""
        probabilities, terms, totals = self._forward(rows)
        row_ids = ragged.segment_ids(rows.offsets)
        weight_gradients = ((probabilities - labels)[row_ids] * rows.values)[:, None]
        return np.hstack(
            [weight_gradients, weight_gradients * (totals[row_ids] - terms)]
        )


def iter_shuffled_batches(
    n_rows: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield mini-batches of shuffled row indices, running full epochs for at least `steps` batches."""
    n_epochs = max(ceil(steps * _BATCH_ROWS / n_rows), 1) if n_rows else 1
    order = np.concatenate([rng.permutation(n_rows) for _ in range(n_epochs)])
    return (
        order[start : start + _BATCH_ROWS]
        for start in range(0, len(order), _BATCH_ROWS)
    )


def fit(
    rows: SparseRows, labels: np.ndarray, n_features: int, rank: int, steps: int
) -> FactorizationMachine:
    """Minimize L2-regularized log loss with AdaGrad. Deterministic for the same rows and order."""
    rng = np.random.default_rng(0)
    parameters = np.pad(rng.normal(0, 0.01, (n_features, rank)), ((0, 0), (1, 0)))
    model = FactorizationMachine(parameters[:, 0], parameters[:, 1:])
    accumulator = np.ones_like(parameters)
    for batch_indices in iter_shuffled_batches(len(labels), steps, rng):
        batch = rows.take(batch_indices)
        feature_ids, inverse = np.unique(batch.features, return_inverse=True)
        entry_gradients = model.gradients(batch, labels[batch_indices])
        gradient = np.column_stack(
            [np.bincount(inverse, column) for column in entry_gradients.T]
        )
        gradient += _PENALTY * parameters[feature_ids]
        accumulator[feature_ids] += gradient**2
        parameters[feature_ids] -= (
            _LEARNING_RATE * gradient / np.sqrt(accumulator[feature_ids])
        )
    return FactorizationMachine(model.weights.copy(), model.factors.copy())
