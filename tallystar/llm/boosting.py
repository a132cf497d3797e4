"""Gradient-boosted trees that are fitted on a small sample and evaluated as one SQL expression.

The trees are symmetric (oblivious): all nodes at a level share the same split, so the split
outcomes form the bits of the leaf index.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_THRESHOLDS_PER_FEATURE = 15


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Tree:
    """A symmetric decision tree. `splits` holds one (feature index, threshold) pair per level."""

    splits: list[tuple[int, float]]
    leaves: np.ndarray

    def values(self, features: np.ndarray) -> np.ndarray:
        bits = (
            (features[:, i] > threshold) << level
            for level, (i, threshold) in enumerate(self.splits)
        )
        return self.leaves[sum(bits)]

    def sql(self, columns: Sequence[str]) -> str:
        index = " | ".join(
            f"if({columns[i]} > {threshold!r}D, {1 << level}, 0)"
            for level, (i, threshold) in enumerate(self.splits)
        )
        return f"get(array({', '.join(f'{leaf!r}D' for leaf in self.leaves.tolist())}), {index})"


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose log-odds are `slope * sum(tree outputs) + intercept`."""

    trees: list[Tree]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 4,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the ensemble using Newton boosting with logistic loss."""
        quantiles = np.linspace(0, 1, _THRESHOLDS_PER_FEATURE, endpoint=False)
        candidate_splits = [
            (index, float(threshold))
            for index, column in enumerate(features.T)
            for threshold in np.unique(np.quantile(column, quantiles, method="lower"))
        ]
        split_masks = [
            features[:, index] > threshold for index, threshold in candidate_splits
        ]
        margins, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            predicted = sigmoid(margins)
            residuals, hessians = labels - predicted, predicted * (1 - predicted)
            leaf_ids, splits = np.zeros(len(labels), np.int64), []
            for level in range(depth):
                split_results = [
                    _newton_step(leaf_ids | mask << level, residuals, hessians, depth)
                    for mask in split_masks
                ]
                best = int(np.argmax([gain for gain, _ in split_results]))
                leaf_ids |= split_masks[best] << level
                splits.append(candidate_splits[best])
            trees.append(Tree(splits, learning_rate * split_results[best][1]))
            margins += trees[-1].leaves[leaf_ids]
        return cls(trees)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out rows by Platt scaling with a small L2 penalty."""
        inputs = np.column_stack([self._tree_sums(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(25):
            predicted = sigmoid(inputs @ weights)
            hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + np.eye(2)
            weights += np.linalg.solve(
                hessian, inputs.T @ (labels - predicted) - weights
            )
        return BoostedTrees(self.trees, *weights.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self._tree_sums(features) + self.intercept)

    def sql(self, columns: Sequence[str]) -> str:
        """Return a SQL expression that predicts the probability from the given feature columns."""
        total = " + ".join(tree.sql(columns) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({total}) + {self.intercept!r}D)))"

    def _tree_sums(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.values(features) for tree in self.trees)


def _newton_step(
    leaf_ids: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[float, np.ndarray]:
    """Return the gain and optimal leaf values for an assignment of rows to leaves."""
    residual_sums = np.bincount(leaf_ids, residuals, 1 << depth)
    leaf_values = residual_sums / (np.bincount(leaf_ids, hessians, 1 << depth) + 1)
    return residual_sums @ leaf_values, leaf_values
