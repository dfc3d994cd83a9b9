"""A factorisation machine (Rendle, 2010) for sparse rows, trained on an in-memory sample."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse row: unique feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass
class FactorisationMachine:
    """A model with a weight and a latent vector per feature. Pairwise interactions are the vectors' dot products."""

    weights: np.ndarray
    factors: np.ndarray

    def _forward(
        self, indices: np.ndarray, values: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        scaled_factors = self.factors.take(indices, axis=0) * values[:, None]
        factor_sums = np.einsum("ik->k", scaled_factors)
        # The sum of pairwise interactions is (square of the sum - sum of the squares) / 2.
        interactions = (
            factor_sums @ factor_sums
            - np.einsum("ik,ik", scaled_factors, scaled_factors)
        ) / 2
        margin = self.weights.take(indices) @ values + interactions
        return (1 + np.tanh(float(margin) / 2)) / 2, scaled_factors, factor_sums

    def probability(self, row: SparseRow) -> float:
        """Predict the probability of label 1, in time linear in the row's number of features."""
        return self._forward(*row)[0]

    @classmethod
    def fit(
        cls,
        rows: Sequence[SparseRow],
        labels: Sequence[int],
        n_features: int,
        rank: int = 8,
        epochs: int = 3,
        learning_rate: float = 0.2,
        l2_penalty: float = 1e-4,
        min_steps: int = 10_000,
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with AdaGrad. Small samples get extra epochs to reach about `min_steps` steps."""
        rng = np.random.default_rng(0)
        model = cls(
            np.zeros(n_features, np.float32), np.zeros((n_features, rank), np.float32)
        )
        if not rows:
            return model
        active_features = np.unique(np.concatenate([indices for indices, _ in rows]))
        model.factors[active_features] = rng.normal(
            0, 0.01, (len(active_features), rank)
        )
        sum_squared_grads = np.full(n_features, 0.1, np.float32)
        for _ in range(max(epochs, min_steps // len(rows))):
            for row_index in rng.permutation(len(rows)):
                indices, values = rows[row_index]
                probability, scaled_factors, factor_sums = model._forward(
                    indices, values
                )
                grads = np.float32(probability - labels[row_index]) * values
                sum_squared_grads[indices] += grads**2
                step_sizes = learning_rate / np.sqrt(sum_squared_grads[indices])
                weights = model.weights.take(indices)
                factors = model.factors.take(indices, axis=0)
                model.weights[indices] = weights - step_sizes * (
                    grads + l2_penalty * weights
                )
                factor_grads = grads[:, None] * (factor_sums - scaled_factors)
                model.factors[indices] = factors - step_sizes[:, None] * (
                    factor_grads + l2_penalty * factors
                )
        return model
