"""Gradient-boosted trees and isotonic calibration, for a bounded sample with a few dense features.

The sample is only a megabyte or two. Fitting it locally takes a second, whereas a distributed fit
would launch a Spark job for every level of every tree.
"""

from typing import NamedTuple, Self

import numpy as np

_BINS = 128
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return thresholds at midpoints between a feature's distinct values, ending with infinity."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS).round().astype(int)]


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and split bin with the highest gain for each node in a tree level."""
    num_features = bins.shape[1]
    histogram_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _BINS + bins
    ).ravel()

    def sum_left_right(row_values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            histogram_indices,
            row_values.repeat(num_features),
            num_nodes * num_features * _BINS,
        )
        left_sums = histogram.reshape(num_nodes, num_features, _BINS).cumsum(axis=2)
        return np.stack([left_sums, left_sums[:, :, -1:] - left_sums])

    gains = (
        sum_left_right(neg_gradients) ** 2 / (sum_left_right(hessians) + _L2_PENALTY)
    ).sum(axis=0)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _BINS)


class BoostedTrees(NamedTuple):
    """Full binary trees, one per row. The root is node 1, and node n has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, count: int, depth: int
    ) -> Self:
        """Minimise logistic loss with histogram-based Newton boosting (Chen and Guestrin, 2016)."""
        bin_thresholds = np.array(
            [_compute_bin_thresholds(values) for values in samples.T]
        )
        bins = np.column_stack(list(map(np.searchsorted, bin_thresholds, samples.T)))
        num_leaves = 1 << depth
        row_indices = np.arange(len(samples))
        margins = np.zeros(len(samples))
        trees = cls(
            np.zeros((count, num_leaves), int),
            np.zeros((count, num_leaves)),
            np.zeros((count, num_leaves)),
        )
        for features, thresholds, leaves in zip(*trees):
            probabilities = (1 + np.tanh(margins / 2)) / 2
            neg_gradients, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.ones(len(samples), int)
            for num_nodes in 1 << np.arange(depth):
                level = slice(num_nodes, 2 * num_nodes)
                features[level], split_bins = _find_best_splits(
                    bins, nodes - num_nodes, num_nodes, neg_gradients, hessians
                )
                thresholds[level] = bin_thresholds[features[level], split_bins]
                nodes = 2 * nodes + (
                    samples[row_indices, features[nodes]] > thresholds[nodes]
                )
            neg_gradient_sums, hessian_sums = (
                np.bincount(nodes - num_leaves, values, num_leaves)
                for values in (neg_gradients, hessians)
            )
            leaves[:] = (
                _LEARNING_RATE * neg_gradient_sums / (hessian_sums + _L2_PENALTY)
            )
            margins += leaves[nodes - num_leaves]
        return trees

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each sample."""
        row_indices = np.arange(len(samples))
        margins = np.zeros(len(samples))
        for features, thresholds, leaves in zip(*self):
            nodes = np.ones(len(samples), int)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    samples[row_indices, features[nodes]] > thresholds[nodes]
                )
            margins += leaves[nodes - len(leaves)]
        return margins


class IsotonicCalibrator(NamedTuple):
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Self:
        """Fit by pooling adjacent violators until the positive rate increases across pools."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for positives, count in zip(np.bincount(inverse, labels), counts):
            num_margins = 1
            while pools and pools[-1][0] * count >= positives * pools[-1][1]:
                prev_positives, prev_count, prev_num_margins = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
                num_margins = num_margins + prev_num_margins
            pools.append((positives, count, num_margins))
        positives, counts, num_margins = map(np.array, zip(*pools))
        return cls(unique_margins, np.repeat(positives / counts, num_margins))

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each margin."""
        return np.interp(margins, self.margins, self.chances).clip(0, 1)
