"""Gradient-boosted trees for two classes (Friedman, 2001) that a task can apply as a few array operations."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from milepost.llm.arrays import sigmoid

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Oblivious trees: all nodes of a level ask one question, so the answers spell the number of the leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        rate: float = 0.3,
    ) -> Self:
        """Minimise the log loss by Newton steps, choosing splits from histograms of the gradients."""
        edges = np.quantile(
            rows, np.arange(_BINS - 1) / (_BINS - 1), axis=0, method="lower"
        ).T
        bins = np.array([np.searchsorted(*pair) for pair in zip(edges, rows.T)])
        splits = []
        leaves = []
        margins = np.zeros(len(rows))
        for _ in range(n_trees):
            chances, leaf = sigmoid(margins), np.zeros(len(rows), np.int64)
            moments = labels - chances, chances * (1 - chances)
            for level in range(depth):
                gains = [
                    _split_gains(leaf * _BINS + column, moments, 1 << level)
                    for column in bins
                ]
                feature, edge = np.unravel_index(np.argmax(gains), edges.shape)
                splits.append((feature, edge))
                leaf |= (bins[feature] > edge) << level
            pull, curvature = (
                np.bincount(leaf, moment, 1 << depth) for moment in moments
            )
            leaves.append(rate * pull / (curvature + 1))
            margins += leaves[-1][leaf]
        feature, edge = np.array(splits).T.reshape(2, n_trees, depth)
        return cls(feature, edges[feature, edge], np.array(leaves))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The uncalibrated log odds of each row."""
        leaf = (rows[:, self.feature] > self.threshold) @ (
            1 << np.arange(self.feature.shape[1])
        )
        return self.leaves[np.arange(len(self.leaves)), leaf].sum(axis=1)


def _split_gains(
    cell: np.ndarray, moments: tuple[np.ndarray, np.ndarray], n_leaves: int
) -> np.ndarray:
    pull, curvature = (
        np.bincount(cell, m, n_leaves * _BINS).reshape(n_leaves, _BINS).cumsum(axis=1)
        for m in moments
    )
    gains = pull**2 / (curvature + 1) + (pull[:, -1:] - pull) ** 2 / (
        curvature[:, -1:] - curvature + 1
    )
    return gains.sum(axis=0)[:-1]


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slope and intercept that turn held-back rows' margins into log odds (Platt, 1999)."""
    n_true = labels.sum()
    targets = np.where(
        labels, (n_true + 1) / (n_true + 2), 1 / (len(labels) - n_true + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    line = np.zeros(2)
    for _ in range(25):
        chances = sigmoid(design @ line)
        curvature = design.T * (chances * (1 - chances)) @ design + 1e-3 * np.eye(2)
        line += np.linalg.solve(curvature, design.T @ (targets - chances))
    return line
