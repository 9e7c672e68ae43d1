"""Gradient-boosted trees for a bounded sample, in a form that is quick to apply inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_LEAF_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Oblivious trees: all nodes of a level ask the same question, so the answers number the leaf.

    Row `t` of each array belongs to tree `t`.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        rate: float = 0.3,
    ) -> BoostedTrees:
        """Minimise the logistic loss by Newton steps, splitting at quantiles of each feature."""
        cuts = np.quantile(rows, np.linspace(0, 1, _BINS - 1), axis=0, method="lower").T
        bins = (rows[:, :, None] > cuts).sum(axis=2)
        margins, fitted = np.zeros(len(rows)), []
        for _ in range(trees):
            chances = sigmoid(margins)
            slopes, curvatures = labels - chances, chances * (1 - chances)
            leaf, features, thresholds = np.zeros(len(rows), np.int64), [], []
            for level in range(depth):
                feature, cut = _find_best_split(
                    bins, leaf, 1 << level, slopes, curvatures
                )
                leaf += (bins[:, feature] > cut) << level
                features.append(feature)
                thresholds.append(cuts[feature, cut])
            pull, weight = (
                np.bincount(leaf, each, 1 << depth) for each in (slopes, curvatures)
            )
            values = rate * pull / (weight + _LEAF_PENALTY)
            margins += values[leaf]
            fitted.append((features, thresholds, values))
        return cls(*map(np.array, zip(*fitted, strict=True)))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The uncalibrated log odds of each row."""
        places = 1 << np.arange(self.features.shape[1])
        trees = zip(self.features, self.thresholds, self.leaves, strict=True)
        return sum(
            leaves[(rows[:, asked] > limits) @ places]
            for asked, limits, leaves in trees
        )


def _find_best_split(
    bins: np.ndarray,
    leaf: np.ndarray,
    leaves: int,
    slopes: np.ndarray,
    curvatures: np.ndarray,
) -> tuple[int, int]:
    """The feature and the bin after which splitting all leaves lowers the loss most."""
    width = bins.shape[1]
    cells = ((leaf[:, None] * width + np.arange(width)) * _BINS + bins).ravel()

    def on_each_side(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(cells, np.repeat(values, width), leaves * width * _BINS)
        left = sums.reshape(leaves, width, _BINS).cumsum(axis=2)
        return np.stack([left[:, :, :-1], left[:, :, -1:] - left[:, :, :-1]])

    by_leaf = on_each_side(slopes) ** 2 / (on_each_side(curvatures) + _LEAF_PENALTY)
    gains = by_leaf.sum(axis=(0, 1))
    return divmod(int(gains.argmax()), _BINS - 1)


def fit_isotonic_calibration(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve from margin to probability that fits held-out labels best.

    Neighbouring groups of examples are pooled until their shares of positives rise.
    """
    distinct, group = np.unique(margins, return_inverse=True)
    sizes, pools = np.bincount(group), []
    for pool in np.column_stack([sizes, distinct * sizes, np.bincount(group, labels)]):
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, margin_sums, positives = np.array(pools).T
    return margin_sums / sizes, positives / sizes
