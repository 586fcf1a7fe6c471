"""Gradient-boosted decision trees with logistic loss, trained on a bounded in-memory sample."""

from dataclasses import dataclass

import numpy as np

from footfall.llm.numerics import sigmoid

_BINS = 32
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, with the children of node n at 2n + 1 and 2n + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble. Each tree takes a damped Newton step on the current residuals."""
        bin_edges = np.quantile(
            samples, np.linspace(0, 1, _BINS), axis=0, method="lower"
        ).T
        bins = np.column_stack(
            [np.searchsorted(*column) for column in zip(bin_edges, samples.T)]
        )
        margins, ensemble = np.zeros(len(samples)), []
        for _ in range(trees):
            probs = sigmoid(margins)
            features, splits, leaf_values, leaf_indices = _grow_tree(
                bins, labels - probs, probs * (1 - probs), depth
            )
            margins += learning_rate * leaf_values[leaf_indices]
            ensemble.append(
                (features, bin_edges[features, splits], learning_rate * leaf_values)
            )
        return cls(*map(np.array, zip(*ensemble)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class for each sample."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
):
    """Grow one tree level by level.

    Returns the split features, the split bins (the last bin sent left), the leaf values and each
    sample's leaf index.
    """
    num_samples, num_features = bins.shape
    feature_bins = bins + _BINS * np.arange(num_features)
    rows = np.arange(num_samples)
    node, features, splits = np.zeros(num_samples, np.int64), [], []
    for level in range(depth):
        histogram_indices = (
            feature_bins + (node * num_features * _BINS)[:, None]
        ).ravel()
        resid_sum, hess_sum = (
            np.bincount(
                histogram_indices,
                values.repeat(num_features),
                num_features * _BINS << level,
            )
            .reshape(-1, num_features, _BINS)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gain = resid_sum**2 / (hess_sum + _LEAF_PENALTY)
        gain += (resid_sum[..., -1:] - resid_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + _LEAF_PENALTY
        )
        feature, split = np.divmod(gain.reshape(len(gain), -1).argmax(axis=1), _BINS)
        node = 2 * node + (bins[rows, feature[node]] > split[node])
        features.append(feature)
        splits.append(split)
    resid_sum, hess_sum = (
        np.bincount(node, values, 1 << depth) for values in (residuals, hessians)
    )
    return (
        np.concatenate(features),
        np.concatenate(splits),
        resid_sum / (hess_sum + _LEAF_PENALTY),
        node,
    )
