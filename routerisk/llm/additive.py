"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Cyclic gradient boosting fits shallow trees on one feature at a time and sums them into a lookup table per feature.
The feature pairs that best explain the residuals are then fitted the same way. A score is the sum of the lookups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

from routerisk.llm.learning import sigmoid

# L2 regularisation added to each leaf's Hessian, which shrinks the values of leaves with few samples.
_L2_PENALTY = 3.0


@dataclass(frozen=True)
class AdditiveSettings:
    """Bin counts for main effects and interactions, number of interactions, boosting rounds and learning rate."""

    bins: int = 64
    pair_bins: int = 16
    n_pairs: int = 8
    cycles: int = 60
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature, indexed by the bins defined by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], edges_by_feature: Sequence[np.ndarray]
    ) -> Self:
        """Create a term with a zero-initialised lookup table."""
        edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's flat index into the lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def histogram(
        self, cell_ids: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
    ) -> np.ndarray:
        """Return per-cell sums of the log loss's negative gradient and Hessian, stacked along the first axis."""
        probs = sigmoid(log_odds)
        sums = [
            np.bincount(cell_ids, values, self.table.size)
            for values in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *self.table.shape))


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier with an intercept, one main effect per feature, and selected pairwise interactions."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        settings: AdditiveSettings = AdditiveSettings(),
    ) -> Self:
        """Fit on a feature matrix and 0/1 labels. With an empty training set, the model always predicts 0.5."""
        features = range(rows.shape[1])
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds = np.full(len(labels), intercept)

        main_edges = [_compute_bin_edges(column, settings.bins) for column in rows.T]
        main_effects = [Term.blank((feature,), main_edges) for feature in features]
        _boost(main_effects, rows, labels, log_odds, settings)

        interaction_edges = [
            _compute_bin_edges(column, settings.pair_bins) for column in rows.T
        ]
        interactions = [
            Term.blank(pair, interaction_edges) for pair in combinations(features, 2)
        ]
        interactions.sort(
            key=lambda term: -_fit_tree(
                term.histogram(term.cells(rows), labels, log_odds)
            )[0]
        )
        _boost(interactions[: settings.n_pairs], rows, labels, log_odds, settings)
        return cls(intercept, (*main_effects, *interactions[: settings.n_pairs]))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return sigmoid(
            self.intercept
            + sum(term.table.take(term.cells(rows)) for term in self.terms)
        )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges near the quantiles and in the widest gaps, each midway between two observed values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = np.quantile(
        values, np.linspace(0, 1, n_bins * 3 // 4, endpoint=False), method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 4]
    lower_indices = np.union1d(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2), widest_gaps
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: Sequence[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: AdditiveSettings,
) -> None:
    cell_ids_by_term = [term.cells(rows) for term in terms]
    for _ in range(settings.cycles):
        for term, cell_ids in zip(terms, cell_ids_by_term):
            update = (
                settings.learning_rate
                * _fit_tree(term.histogram(cell_ids, labels, log_odds))[1]
            )
            term.table[...] += update
            log_odds += update.take(cell_ids)


def _fit_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split per axis, and return its gain and per-cell Newton step."""
    axes = range(1, histogram.ndim)
    leaves = [histogram]
    for axis in axes:
        left_sums = [leaf.cumsum(axis) for leaf in leaves]
        leaves = [
            child
            for sums in left_sums
            for child in (sums, sums.take([-1], axis) - sums)
        ]
    gains = sum(gradient**2 / (hessian + _L2_PENALTY) for gradient, hessian in leaves)
    splits = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.array(
        [
            gradient[splits] / (hessian[splits] + _L2_PENALTY)
            for gradient, hessian in leaves
        ]
    )
    leaf_indices = [
        (np.arange(size) > split).astype(int)
        for size, split in zip(gains.shape, splits)
    ]
    return gains[splits], leaf_values.reshape([2] * len(axes))[np.ix_(*leaf_indices)]
