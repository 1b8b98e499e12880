"""A second-order factorisation machine for sparse rows (Rendle, 2010).

Every feature has a weight and a low-dimensional latent vector, and each pair of features in a row
contributes the inner product of their vectors. The sum over all pairs is half the difference between
the squared sum and the sum of squares, so scoring and training are linear in a row's feature count.
"""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.tasks import lengths_to_offsets


@dataclass(frozen=True)
class SparseRows:
    """Feature rows in CSR format. No row is empty, since a constant feature serves as the bias."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_idx: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        starts = self.offsets[row_idx]
        stops = self.offsets[row_idx + 1]
        offsets = lengths_to_offsets(stops - starts)
        entry_idx = np.repeat(starts - offsets[:-1], stops - starts) + np.arange(
            offsets[-1]
        )
        return SparseRows(self.features[entry_idx], self.values[entry_idx], offsets)

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the per-entry values of each row along the last axis."""
        return np.add.reduceat(
            entry_values, self.offsets[:-1], axis=-1, dtype=np.float64
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one ``parameters`` column per feature: its weight, then its latent factors."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rank: int) -> "FactorisationMachine":
        """Initialise a model with zero weights and small random factors to break symmetry."""
        parameters = np.random.default_rng(0).normal(0, 0.01, (1 + rank, num_features))
        parameters[0] = 0
        return cls(parameters.astype(np.float32))

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the sigmoid of each row's summed linear terms and pairwise interactions."""
        return self._forward(rows)[0]

    def trained(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        learning_rates: np.ndarray,
        seed: int,
        steps: int = 120,
        batch_size: int = 24,
    ) -> "FactorisationMachine":
        """Return a copy trained with AdaGrad on the log loss, using per-feature learning rates."""
        model = FactorisationMachine(self.parameters.copy())
        grad_sq_sums = np.full_like(self.parameters, 1.0)
        for batch_idx in np.random.default_rng(seed).integers(
            len(labels), size=(steps, batch_size)
        ):
            features, grads = model.gradient(rows.take(batch_idx), labels[batch_idx])
            grad_sq_sums[:, features] += grads**2
            update = (
                learning_rates[features] * grads / np.sqrt(grad_sq_sums[:, features])
            )
            model.parameters[:, features] -= update
        return model

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and the gradient of the summed loss for their parameters."""
        probabilities, terms, sums = self._forward(rows)
        lengths = np.diff(rows.offsets)
        grads = np.repeat(sums, lengths, axis=1) - terms
        grads[0] = 1
        grads *= np.repeat(probabilities - labels, lengths) * rows.values
        features, inverse_idx = np.unique(rows.features, return_inverse=True)
        return features, np.array([np.bincount(inverse_idx, grad) for grad in grads])

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = rows.sums(terms)
        sum_squares = rows.sums(terms[1:] ** 2)
        logits = sums[0] + sum(sums[1:] ** 2 - sum_squares) / 2
        return (1 + np.tanh(logits / 2)) / 2, terms, sums
