"""A second-order factorisation machine for sparse rows (Rendle, 2010).

Each pairwise feature interaction is weighted by the dot product of the features' latent factors.
The sum over all pairs equals half of (the square of a sum minus a sum of squares), so scoring a
row takes time linear in its number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A row's feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]

_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SMOOTHING = 0.9, 0.99


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one column of ``parameters`` per feature: linear weight, then latent factors."""

    parameters: np.ndarray

    def probabilities(self, rows: Sequence[SparseRow]) -> np.ndarray:
        """Return the probability of label 1 for each row. Each row needs at least one feature."""
        return self._forward(*_flatten(rows))[0]

    def gradient(self, rows: Sequence[SparseRow], labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss."""
        features, values, sizes = _flatten(rows)
        probs, terms, sums = self._forward(features, values, sizes)
        grads = sums.repeat(sizes, axis=1) - terms
        grads[0] = 1
        grads *= values * ((probs - labels) / len(rows)).repeat(sizes)
        return np.array(
            [np.bincount(features, row, self.parameters.shape[1]) for row in grads]
        )

    def _forward(
        self, features: np.ndarray, values: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets = np.cumsum(sizes) - sizes
        terms = self.parameters.take(features, axis=1) * values
        sums = np.add.reduceat(terms, offsets, axis=1)
        sum_of_squares = np.add.reduceat((terms[1:] ** 2).sum(axis=0), offsets)
        log_odds = sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2
        return (1 + np.tanh(log_odds / 2)) / 2, terms, sums


def fit_factorization_machine(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    n_steps: int,
) -> FactorizationMachine:
    """Fit the model with Adam on seeded mini-batches, using a per-feature L2 penalty.

    If ``rows`` is empty, the model predicts a probability of 0.5 for every input.
    """
    rng = np.random.default_rng(0)
    parameters = np.zeros((1 + rank, len(penalties)))
    if not rows:
        return FactorizationMachine(parameters)
    parameters[1:] = rng.normal(0, 0.02, (rank, len(penalties)))
    first_moment, second_moment = np.zeros((2, *parameters.shape))
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(rows), size=_BATCH_SIZE)
        gradient = FactorizationMachine(parameters).gradient(
            [rows[i] for i in batch], labels[batch]
        )
        gradient += penalties * parameters
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
        step_size = _LEARNING_RATE * (1 - (step - 1) / n_steps) / (1 - _MOMENTUM**step)
        parameters -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - _SMOOTHING**step)) + 1e-4)
        )
    return FactorizationMachine(parameters)


def _flatten(rows: Sequence[SparseRow]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, values = zip(*rows)
    return (
        np.concatenate(features),
        np.concatenate(values),
        np.array(list(map(len, features))),
    )
