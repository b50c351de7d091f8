"""Gradient-boosted trees for binary classification, stored as NumPy arrays for scoring inside a UDF.

MLlib's trees can only score DataFrame rows. That would require exploding the candidates and joining
them back to their documents, which shuffles the whole corpus.
"""

from dataclasses import dataclass

import numpy as np

from copaylake.llm.calibration import sigmoid

_BINS = 64
_L2 = 1.0


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. The root is node 1; node n has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss, using level-wise, histogram-based splits."""
        bin_edges = np.quantile(
            samples, np.linspace(0, 1, _BINS), axis=0, method="lower"
        ).T
        for feature, values in enumerate(map(np.unique, samples.T)):
            if len(values) <= _BINS:
                bin_edges[feature] = np.pad(values, (0, _BINS - len(values)), "edge")
        bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T, strict=True)
            ]
        )

        trees = cls(
            np.zeros((num_trees, 2**depth), int), *np.zeros((2, num_trees, 2**depth))
        )
        margins = np.zeros(len(samples))
        for tree in range(num_trees):
            probabilities = sigmoid(margins)
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            node_indices = np.zeros(len(samples), int)
            for num_nodes in 2 ** np.arange(depth):
                feature, last_left_bin = _find_best_splits(
                    bins, node_indices, num_nodes, gradients, hessians
                )
                trees.features[tree, num_nodes : 2 * num_nodes] = feature
                trees.thresholds[tree, num_nodes : 2 * num_nodes] = bin_edges[
                    feature, last_left_bin
                ]
                node_indices = 2 * node_indices + (
                    bins[feature[node_indices], np.arange(len(samples))]
                    > last_left_bin[node_indices]
                )
            gradient_sums, hessian_sums = (
                np.bincount(node_indices, weights, 2**depth)
                for weights in (gradients, hessians)
            )
            trees.leaves[tree] = -learning_rate * gradient_sums / (hessian_sums + _L2)
            margins += trees.leaves[tree, node_indices]
        return trees

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each sample."""
        num_trees, num_leaves = self.leaves.shape
        trees = np.arange(num_trees)
        nodes = np.ones((len(samples), num_trees), int)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - num_leaves].sum(axis=1)


def _find_best_splits(
    bins: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-child bin of the highest-gain split for each node in a tree level."""
    histogram_indices = bins + node_indices * _BINS

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, num_nodes * _BINS).reshape(num_nodes, _BINS)
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_gradient = build_cumulative_histograms(gradients)
    left_hessian = build_cumulative_histograms(hessians)
    right_gradient = left_gradient[..., -1:] - left_gradient
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_gradient**2 / (left_hessian + _L2) + right_gradient**2 / (
        right_hessian + _L2
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _BINS)
