"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair, so each term's
contribution can be inspected and plotted.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

NUM_BINS = 128
CYCLES = 60
LEARNING_RATE = 0.08
NUM_INTERACTIONS = 6
TREE_DEPTH = 2
# Added to a leaf's Hessian sum to shrink the values of leaves with few rows.
LEAF_L2_PENALTY = 2.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier. `edges` holds each feature's bin edges, and `tables` each term's log-odds per bin."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        Unless both classes are present, the model is constant: it predicts 0 if all labels are 0, and 1 otherwise.
        """
        if labels.all() or not labels.any():
            return cls(np.inf if labels.all() else -np.inf, [], {})
        model = cls(
            float(np.log(labels.mean() / (1 - labels.mean()))),
            [_compute_bin_edges(column) for column in features.T],
            {},
        )
        bins = model._bins(features)
        log_odds = np.full(len(labels), model.intercept)
        model.tables.update(
            _boost_terms(
                [(feature,) for feature in range(len(bins))], bins, labels, log_odds
            )
        )

        def score_interaction(pair: Term) -> float:
            return _interaction_gain(
                *_build_histograms(*_compute_cell_indices(pair, bins), labels, log_odds)
            )

        pairs = sorted(
            combinations(range(len(bins)), 2), key=score_interaction, reverse=True
        )[:NUM_INTERACTIONS]
        model.tables.update(_boost_terms(pairs, bins, labels, log_odds))
        return model

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        bins = self._bins(features)
        contributions = (
            table[tuple(bins[feature] for feature in term)]
            for term, table in self.tables.items()
        )
        return sigmoid(sum(contributions, np.full(len(features), self.intercept)))

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, each at the midpoint of two adjacent observed values."""
    values = np.unique(column)
    lower_idx = np.unique(
        np.searchsorted(
            values,
            np.quantile(column, np.arange(1, NUM_BINS) / NUM_BINS, method="lower"),
        )
    )
    lower_idx = lower_idx[lower_idx < len(values) - 1]
    return (values[lower_idx] + values[lower_idx + 1]) / 2


def _boost_terms(
    terms: list[Term], bins: list[np.ndarray], labels: np.ndarray, log_odds: np.ndarray
) -> dict:
    """Run cyclic gradient boosting with one shallow tree per term per cycle. Updates `log_odds` in place."""
    cells = {term: _compute_cell_indices(term, bins) for term in terms}
    tables = {term: np.zeros(shape) for term, (_, shape) in cells.items()}
    for _ in range(CYCLES):
        for term, (cell_idx, shape) in cells.items():
            update = LEARNING_RATE * _fit_tree(
                *_build_histograms(cell_idx, shape, labels, log_odds), TREE_DEPTH
            )
            tables[term] += update
            log_odds += update.ravel()[cell_idx]
    return tables


def _compute_cell_indices(
    term: Term, bins: list[np.ndarray]
) -> tuple[np.ndarray, tuple[int, ...]]:
    shape = tuple(bins[feature].max() + 1 for feature in term)
    return np.ravel_multi_index([bins[feature] for feature in term], shape), shape


def _build_histograms(
    cell_idx: np.ndarray, shape: tuple, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the log-likelihood's gradient and negated Hessian per cell."""
    probs = sigmoid(log_odds)
    return [
        np.bincount(cell_idx, weights, np.prod(shape)).reshape(shape)
        for weights in (labels - probs, probs * (1 - probs))
    ]


def _gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + LEAF_L2_PENALTY)


def _fit_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree to the histograms and return the leaf value for each cell."""
    total_gradient = gradient.sum()
    total_hessian = hessian.sum()
    best_gain = _gain(total_gradient, total_hessian)
    best_split = None
    for axis in range(gradient.ndim if depth else 0):
        other_axes = tuple(set(range(gradient.ndim)) - {axis})
        left_gradient, left_hessian = (
            histogram.sum(other_axes).cumsum()[:-1] for histogram in (gradient, hessian)
        )
        gains = _gain(left_gradient, left_hessian)
        gains += _gain(total_gradient - left_gradient, total_hessian - left_hessian)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(
            gradient.shape, total_gradient / (total_hessian + LEAF_L2_PENALTY)
        )
    children = zip(np.split(gradient, *best_split), np.split(hessian, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1) for child in children], best_split[1]
    )


def _interaction_gain(gradient: np.ndarray, hessian: np.ndarray) -> float:
    """Return the best gain from splitting both features once, which detects interactions that neither shows alone."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(0).cumsum(1)
        top, left = top_left[:, -1:], top_left[-1:]
        return np.stack(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    return _gain(sum_quadrants(gradient), sum_quadrants(hessian)).sum(0).max()
