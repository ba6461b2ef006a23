"""A sparse factorization machine (Rendle, 2010) for binary classification of feature sets.

Each feature has a weight and a latent factor vector. An L1 penalty (group lasso for the factors)
keeps both at exactly zero unless the loss gradient exceeds the noise level, so each training round
only optimizes a small active set. Gradients are recomputed before each round, for single features
and for pairs. No feature is permanently excluded, and the active set has no size limit.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from touchline.llm.batches import lengths_to_offsets, slice_by_size

# The first rounds train only the weights, so the factors fit the linear model's residuals.
_LINEAR_DESCENTS, _DESCENTS = 2, 5
_STEPS, _BATCH_ROWS = 200, 1024
# Learning rates of the bias, the weights and the factors.
_LEARNING_RATES = (0.2, 0.3, 0.1)
# The L1 penalty is one standard deviation of a feature's gradient noise. Candidate features and
# pairs must exceed this many standard deviations; features must do so by more than a single row
# can contribute.
_LEAST_PULL = 2.5
_LEAST_PAIR_PULL = 5.0
_OVER_ONE_ROW = 1.5
_L2_PENALTY = 0.1
# The interaction search only considers features with at least this share of the nonzero entries
# in an error-weighted sample of rows.
_PAIR_SHARE, _MISTAKEN_ROWS = 2**-15, 4096
_CELLS_PER_BATCH = 2**21


@dataclass(frozen=True)
class SparseRows:
    """A sparse binary matrix: per-row nonzero counts, and their ``columns`` in row-major order."""

    lengths: np.ndarray
    columns: np.ndarray
    width: int

    @cached_property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def row_sums(self, column_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, column_values[self.columns], len(self.lengths))

    def column_sums(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(row_values, self.lengths), self.width
        )

    def parts(self, row_slices: Iterable[slice]) -> list[tuple[slice, "SparseRows"]]:
        offsets = lengths_to_offsets(self.lengths)
        batches = (
            (s, self.columns[offsets[s.start] : offsets[s.stop]]) for s in row_slices
        )
        return [
            (s, SparseRows(self.lengths[s], columns, self.width))
            for s, columns in batches
        ]

    def only(self, mask: np.ndarray) -> "SparseRows":
        """Select columns by boolean mask and reindex them from zero."""
        selected = np.flatnonzero(mask[self.columns])
        lengths = np.diff(np.searchsorted(selected, lengths_to_offsets(self.lengths)))
        return SparseRows(
            lengths, np.cumsum(mask)[self.columns[selected]] - 1, int(mask.sum())
        )


def _norms(values: np.ndarray) -> np.ndarray:
    return np.abs(values) if values.ndim == 1 else np.linalg.norm(values, axis=1)


def _find_interacting_columns(rows: SparseRows, errors: np.ndarray) -> np.ndarray:
    """Return the indices of columns in a pair whose errors are significantly biased in sign.

    Zero factors have zero gradient, so training relies on this search to decide which to activate.
    """
    counts = np.bincount(rows.columns, minlength=rows.width)
    frequent = counts >= max(_LEAST_PAIR_PULL**2, len(rows.columns) * _PAIR_SHARE)
    rows = rows.only(frequent)
    dense = np.zeros((rows.width, len(errors)), np.float32)
    dense[rows.columns, rows.rows] = 1
    errors, significant = errors.astype(np.float32), np.zeros(rows.width, bool)
    for block in slice_by_size(np.full(rows.width, rows.width), _CELLS_PER_BATCH):
        gradient, variance = (
            (dense[block] * errors**power) @ dense.T for power in (1, 2)
        )
        np.fill_diagonal(gradient[:, block], 0)
        significant[block] = (gradient**2 > _LEAST_PAIR_PULL**2 * variance).any(axis=1)
    return np.flatnonzero(frequent)[significant]


def _find_factor_candidates(
    rows: SparseRows,
    errors: np.ndarray,
    factor_sums: list[np.ndarray],
    rng: np.random.Generator,
) -> np.ndarray:
    """Return a mask of columns that interact with the rows' ``factor_sums`` or another column.

    Rows are importance-sampled by absolute error and reweighted, which skips rows that contribute
    no gradient.
    """
    scale = max(0.5, np.abs(errors).sum() / _MISTAKEN_ROWS)
    sampled = rng.random(len(errors)) * scale < np.abs(errors)
    sample_columns = rows.columns[np.repeat(sampled, rows.lengths)]
    sample = SparseRows(rows.lengths[sampled], sample_columns, rows.width)
    weighted_errors = np.copysign(np.maximum(np.abs(errors), scale), errors)[sampled]
    candidates = np.zeros(rows.width, bool)
    candidates[_find_interacting_columns(sample, weighted_errors)] = True
    for row_grads in (
        weighted_errors * factor_sum[sampled] for factor_sum in factor_sums
    ):
        variance = sample.column_sums(row_grads**2)
        candidates |= (
            sample.column_sums(row_grads) ** 2 > _LEAST_PAIR_PULL**2 * variance
        )
    return candidates


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a global bias, plus a weight and a latent factor vector per column."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @property
    def in_use(self) -> np.ndarray:
        """Boolean mask of the columns with at least one nonzero parameter."""
        return (self.weights != 0) | self.factors.any(axis=1)

    def only(self, mask: np.ndarray) -> "FactorizationMachine":
        weights, factors = (
            param[mask].astype(float) for param in (self.weights, self.factors)
        )
        return FactorizationMachine(self.bias, weights, factors)

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row, in time linear in its nonzeros."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        sums = (
            [rows.row_sums(factor) for factor in self.factors.T]
            if self.factors.any()
            else []
        )
        unary_terms = rows.row_sums(self.weights - (self.factors**2).sum(axis=1) / 2)
        logits = self.bias + unary_terms + sum(factor_sum**2 for factor_sum in sums) / 2
        return (1 + np.tanh(logits / 2)) / 2, sums

    def _descend(
        self, rows: SparseRows, labels: np.ndarray, penalty: np.ndarray
    ) -> None:
        """Minimize the regularized logistic loss with proximal Adam, updating in place."""
        bounds = np.linspace(
            0, len(labels), math.ceil(len(labels) / _BATCH_ROWS) + 1
        ).astype(int)
        batches = rows.parts(slice(*pair) for pair in pairwise(bounds))
        parameters = (self.bias, self.weights, self.factors)
        moments = [(np.zeros_like(param), np.zeros(len(param))) for param in parameters]
        for step in range(1, _STEPS):
            row_slice, batch = batches[step % len(batches)]
            predicted, factor_sums = self._forward(batch)
            errors = (predicted - labels[row_slice]) * len(batches)
            weight_grad = batch.column_sums(errors)
            factor_grad = (_L2_PENALTY - weight_grad[:, None]) * self.factors
            for i, factor_sum in enumerate(factor_sums):
                factor_grad[:, i] += batch.column_sums(errors * factor_sum)
            weight_grad = weight_grad + _L2_PENALTY * self.weights
            gradients = (errors.sum(keepdims=True), weight_grad, factor_grad)
            lr_scale = (1 - step / _STEPS) * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for param, gradient, (first_moment, second_moment), lr, l1_penalty in zip(
                parameters, gradients, moments, _LEARNING_RATES, (0, penalty, penalty)
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (_norms(gradient) ** 2 - second_moment)
                step_size = lr_scale * lr / (np.sqrt(second_moment) + l1_penalty + 1e-8)
                param -= (step_size * first_moment.T).T
                param.T[:] *= np.maximum(
                    1 - step_size * l1_penalty / (_norms(param) + 1e-12), 0
                )

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, rank: int, seed: int
    ) -> "FactorizationMachine":
        """Fit to 0/1 labels. Rows must be in random order; ``rank`` 0 gives a linear model."""
        rng = np.random.default_rng(seed)
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
        model = cls(
            np.log([odds]),
            np.zeros(rows.width),
            np.zeros((rows.width, rank), np.float32),
        )
        batches = rows.parts(slice_by_size(rows.lengths, _CELLS_PER_BATCH))
        positives, negatives = (
            sum(batch.column_sums(labels[s] == label) for s, batch in batches)
            for label in (1, 0)
        )
        # Gradient noise is low for a feature that occurs with only one label.
        noise_std = np.sqrt(np.minimum(positives, negatives * odds) / (1 + odds) + 0.02)
        for round_index in range(_DESCENTS if rows.width else 0):
            active = model.in_use
            predicted, factor_sums = model.only(active)._forward(rows.only(active))
            errors = predicted - labels
            gradient = sum(batch.column_sums(errors[s]) for s, batch in batches)
            weight_candidates = (
                np.abs(gradient) > _LEAST_PULL * noise_std + _OVER_ONE_ROW
            )
            if rank and round_index >= _LINEAR_DESCENTS:
                active |= _find_factor_candidates(rows, errors, factor_sums, rng)
                needs_init = active & ~model.factors.any(axis=1)
                model.factors[needs_init] = rng.normal(0, 0.1, (needs_init.sum(), rank))
            active |= weight_candidates
            submodel = model.only(active)
            submodel._descend(rows.only(active), labels, noise_std[active])
            model.weights[active], model.factors[active] = (
                submodel.weights,
                submodel.factors,
            )
        return model
