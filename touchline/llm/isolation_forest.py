"""An isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np


def _expected_path_length(n_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_points`` points."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


@dataclass(frozen=True)
class IsolationForest:
    """A forest with one array row per tree: node 1 is the root; node n has children 2n and 2n + 1.

    A point goes to the right child if its ``feature`` exceeds ``split``. Leaves have a NaN split,
    and ``path`` holds their depth plus the expected path length of their remaining points.
    """

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    tree_rows: int

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, tree_rows: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on ``tree_rows`` sampled points, up to the depth of a balanced tree."""
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(points))
        max_depth = max(tree_rows - 1, 0).bit_length()
        shape = (trees, 2 ** (max_depth + 1))
        forest = cls(
            np.zeros(shape, int), np.full(shape, np.nan), np.zeros(shape), tree_rows
        )
        for tree in range(trees):
            stack = [(1, points[rng.choice(len(points), tree_rows, replace=False)])]
            while stack:
                node, rows = stack.pop()
                depth = node.bit_length() - 1
                splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
                if depth == max_depth or not len(splittable_features):
                    forest.path[tree, node] = depth + _expected_path_length(len(rows))
                    continue
                feature = forest.feature[tree, node] = rng.choice(splittable_features)
                values = rows[:, feature]
                split = forest.split[tree, node] = rng.uniform(
                    values.min(), values.max()
                )
                stack += [
                    (2 * node, rows[values <= split]),
                    (2 * node + 1, rows[values > split]),
                ]
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1; inliers score about 0.5 or less.

        All scores are 0.5 if the trees were fitted on fewer than two points.
        """
        if self.tree_rows < 2:
            return np.full(len(points), 0.5)
        trees = np.arange(len(self.split))
        nodes = np.ones((len(points), len(trees)), int)
        while (is_internal := ~np.isnan(splits := self.split[trees, nodes])).any():
            values = np.take_along_axis(points, self.feature[trees, nodes], axis=1)
            nodes = np.where(is_internal, 2 * nodes + (values > splits), nodes)
        return 2 ** (
            -self.path[trees, nodes].mean(axis=1)
            / _expected_path_length(self.tree_rows)
        )
