"""A generalized additive model with pairwise interactions, fitted by cyclic boosting.

See Lou et al., "Accurate Intelligible Models with Pairwise Interactions". Each feature is binned.
Boosting cycles through the terms, fits a shallow tree to each term's bins and adds the tree to
that term's lookup table. The fitted model consists of these tables, and scoring sums the lookups.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tagtide.llm.training import sigmoid

_FEATURE_BINS = 64
_PAIR_BINS = 16
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over the bins of a single feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the index into the flattened lookup table for each row of `feature_matrix`."""
        bin_indices = map(
            np.searchsorted, self.edges, feature_matrix[:, self.features].T
        )
        return np.ravel_multi_index(tuple(bin_indices), self.table.shape)

    def histogram(self, cell_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by cell, returning a 2D array even for a single feature."""
        return np.bincount(cell_indices, weights, self.table.size).reshape(
            len(self.table), -1
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log odds are an intercept plus one table lookup per term."""

    intercept: float
    terms: list[Term]

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of `feature_matrix`."""
        margins = np.full(len(feature_matrix), self.intercept)
        for term in self.terms:
            margins += term.table.take(term.cells(feature_matrix))
        return sigmoid(margins)


def fit_additive(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    max_interactions: int = 8,
    num_rounds: int = 60,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit all main effects, then the `max_interactions` pairs that best explain the residuals.

    A low `learning_rate` spreads the effect across correlated features regardless of their order.
    The intercept uses a prior biased towards label 1, so a model with no examples predicts 0.9.
    """
    positive_rate = (labels.sum() + 0.9) / (len(labels) + 1)
    intercept = float(np.log(positive_rate / (1 - positive_rate)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    margins = np.full(len(labels), intercept)
    feature_indices = range(feature_matrix.shape[1])

    fine_edges = [_bin_edges(column, _FEATURE_BINS) for column in feature_matrix.T]
    main_effects = [_init_term((index,), fine_edges) for index in feature_indices]
    _boost(main_effects, feature_matrix, labels, margins, num_rounds, learning_rate)

    def estimate_gain(term: Term) -> float:
        cell_indices = term.cells(feature_matrix)
        return _fit_shallow_tree(
            term.histogram(cell_indices, residual),
            term.histogram(cell_indices, hessian),
        )[0]

    residual, hessian = _derivatives(labels, margins)
    coarse_edges = [_bin_edges(column, _PAIR_BINS) for column in feature_matrix.T]
    candidates = [
        _init_term(pair, coarse_edges) for pair in combinations(feature_indices, 2)
    ]
    interactions = sorted(candidates, key=estimate_gain, reverse=True)[
        :max_interactions
    ]
    _boost(
        interactions, feature_matrix, labels, margins, num_rounds // 2, learning_rate
    )
    return AdditiveModel(intercept, main_effects + interactions)


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Combine quantile and equal-width bin edges so that gaps between clusters get edges too."""
    quantile_edges = np.quantile(column, np.linspace(0, 1, num_bins // 2 + 1)[1:-1])
    uniform_edges = np.linspace(*np.quantile(column, [0.005, 0.995]), num_bins // 2)
    return np.unique(np.append(quantile_edges, uniform_edges))


def _init_term(feature_indices: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[index] for index in feature_indices)
    return Term(
        feature_indices,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _derivatives(
    labels: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = sigmoid(margins)
    return labels - probabilities, probabilities * (1 - probabilities)


def _boost(
    terms: list[Term],
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
    num_rounds: int,
    learning_rate: float,
) -> None:
    """Fit one shallow tree per term per round, updating the term tables and `margins` in place."""
    indexed_terms = [(term, term.cells(feature_matrix)) for term in terms]
    for _ in range(num_rounds):
        for term, cell_indices in indexed_terms:
            histograms = [
                term.histogram(cell_indices, derivative)
                for derivative in _derivatives(labels, margins)
            ]
            tree = learning_rate * _fit_shallow_tree(*histograms)[1]
            term.table[...] += tree.reshape(term.table.shape)
            margins += tree.take(cell_indices)


def _fit_shallow_tree(
    residual: np.ndarray, hessian: np.ndarray, depth: int = 2
) -> tuple[float, np.ndarray]:
    """Fit a tree to residual and Hessian histograms; return its gain and per-cell predictions.

    The root split comes from the best four-quadrant split, as no single split shows an interaction.
    """
    if not depth or residual.size == 1:
        leaf_value = residual.sum() / (hessian.sum() + _LEAF_L2_PENALTY)
        return leaf_value * residual.sum(), np.full(residual.shape, leaf_value)
    gains = (
        _quadrant_sums(residual) ** 2 / (_quadrant_sums(hessian) + _LEAF_L2_PENALTY)
    ).sum(axis=0)
    if depth > 1:
        axis_gains = gains[:-1].max(axis=1), gains[:, :-1].max(axis=0)
    else:
        axis_gains = gains[:-1, -1], gains[-1, :-1]
    axis = int(axis_gains[1].max(initial=-1) > axis_gains[0].max(initial=-1))
    split_at = [axis_gains[axis].argmax() + 1]
    children = zip(
        np.split(residual, split_at, axis),
        np.split(hessian, split_at, axis),
        strict=True,
    )
    (left_gain, left_values), (right_gain, right_values) = (
        _fit_shallow_tree(*child, depth - 1) for child in children
    )
    return left_gain + right_gain, np.concatenate([left_values, right_values], axis)


def _quadrant_sums(grid: np.ndarray) -> np.ndarray:
    """Return the sum of each of the four quadrants around every cell's bottom-right corner."""
    top_left = grid.cumsum(axis=0).cumsum(axis=1)
    top_right = top_left[:, -1:] - top_left
    bottom_left = top_left[-1:] - top_left
    return np.stack(
        [
            top_left,
            top_right,
            bottom_left,
            top_left[-1, -1] - top_left - top_right - bottom_left,
        ]
    )
