"""A factorization machine for binary classification.

Based on Rendle, "Factorization Machines" (2010). Each feature has a linear weight and a latent
vector, and each pair of features contributes the dot product of their vectors. This models all
pairwise interactions in time linear in the number of features, including pairs unseen in training.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from feedweir.llm.adagrad import AdaGrad
from feedweir.llm.words import RaggedArray

LEARNING_RATE = 0.3
FACTOR_INIT_SCALE = 0.02

# Batches between L2 updates. Batch gradients are sparse, but the penalty updates every parameter.
REGULARIZATION_BATCHES = 10


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: each row's nonzero column indices in `columns`, and their flat `values`."""

    columns: RaggedArray
    values: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray) -> SparseRows:
        rows, columns = np.nonzero(dense)
        offsets = np.searchsorted(rows, np.arange(len(dense) + 1))
        return cls(RaggedArray(columns, offsets), dense[rows, columns])


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, rank: int, prior: float
    ) -> FactorizationMachine:
        """Initialize a model that predicts approximately `prior` for nearly every input."""
        factors = np.random.default_rng(0).normal(
            0, FACTOR_INIT_SCALE, (num_features, rank)
        )
        return cls(
            *map(
                np.float32,
                ([np.log(prior / (1 - prior))], np.zeros(num_features), factors),
            )
        )

    def probabilities(self, rows: SparseRows | np.ndarray) -> np.ndarray:
        return self._forward(
            rows if isinstance(rows, SparseRows) else SparseRows.of(rows)
        )[0]

    def fit(
        self, batches: Iterable[tuple[SparseRows, np.ndarray]], l2_penalty: float
    ) -> None:
        """Minimize log loss in place, with one AdaGrad step per (rows, labels) batch.

        `l2_penalty` is the L2 regularization strength relative to one batch's loss.
        """
        bias_optimizer, weight_optimizer = (
            AdaGrad(param, LEARNING_RATE) for param in (self.bias, self.weights)
        )
        factor_optimizer = AdaGrad(self.factors, LEARNING_RATE / 3)
        for step, (rows, labels) in enumerate(batches, 1):
            probabilities, factor_sums = self._forward(rows)
            errors = probabilities - labels
            active_features, weight_grads, factor_grads = self._gradients(
                rows, errors, factor_sums
            )
            bias_optimizer.descend(errors.sum(keepdims=True))
            weight_optimizer.descend_at(active_features, weight_grads)
            factor_optimizer.descend_at(active_features, factor_grads)
            if step % REGULARIZATION_BATCHES == 0:
                weight_optimizer.descend(
                    REGULARIZATION_BATCHES * l2_penalty * self.weights
                )
                factor_optimizer.descend(
                    REGULARIZATION_BATCHES * l2_penalty * self.factors
                )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability and the weighted sum of its features' latent vectors."""
        logits = np.zeros(len(rows.columns))
        factor_sums = np.zeros((len(logits), self.factors.shape[1]))
        row_entries = zip(
            rows.columns.lists(), RaggedArray(rows.values, rows.columns.offsets).lists()
        )
        for row, (columns, values) in enumerate(row_entries):
            vectors = self.factors.take(columns, axis=0)
            factor_sums[row] = values @ vectors
            logits[row] = (
                values @ self.weights.take(columns) - (values**2 @ vectors**2).sum() / 2
            )
        logits += self.bias + (factor_sums**2).sum(axis=1) / 2
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def _gradients(
        self, rows: SparseRows, errors: np.ndarray, factor_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active feature indices in `rows`, and their weight and factor gradients."""
        is_active = np.zeros(len(self.weights), bool)
        index_map = np.empty(len(self.weights), np.intp)
        is_active[rows.columns.values] = True
        active_features = np.flatnonzero(is_active)
        index_map[active_features] = np.arange(len(active_features))
        ids = index_map.take(rows.columns.values)
        sizes = rows.columns.sizes()
        entry_grads = np.repeat(errors, sizes) * rows.values
        interaction_terms = [
            np.bincount(ids, entry_grads * np.repeat(sums, sizes))
            for sums in factor_sums.T
        ]
        weighted_squares = np.float32(np.bincount(ids, entry_grads * rows.values))
        self_terms = (
            self.factors.take(active_features, axis=0) * weighted_squares[:, None]
        )
        factor_grads = (
            np.stack(interaction_terms, axis=1, dtype=np.float32) - self_terms
        )
        return active_features, np.float32(np.bincount(ids, entry_grads)), factor_grads
