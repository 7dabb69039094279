"""A balanced kd-tree over low-dimensional points, with construction and traversal vectorized per level."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class KdTree(NamedTuple):
    """A kd-tree stored as the split axis and split value of each node, level by level."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def fit(points: np.ndarray, min_leaves: float) -> KdTree:
        """Split each node at the median of its widest axis until there are at least ``min_leaves`` leaves."""
        levels, node = [], np.zeros(len(points), np.int64)
        for depth in range(math.ceil(math.log2(max(min_leaves, 1)))):
            lower = np.full((2**depth, points.shape[1]), np.inf)
            upper = np.full((2**depth, points.shape[1]), -np.inf)
            np.minimum.at(lower, node, points)
            np.maximum.at(upper, node, points)
            axes = (upper - lower).argmax(axis=1)
            sizes = np.bincount(node, minlength=2**depth)
            values = points[np.arange(len(points)), axes[node]]
            medians = values[np.lexsort((values, node))][
                np.cumsum(sizes) - sizes // 2 - 1
            ]
            levels.append((axes, medians))
            node = 2 * node + (values > medians[node])
        return KdTree(levels)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for axes, medians in self.levels:
            node = 2 * node + (
                points[np.arange(len(points)), axes[node]] > medians[node]
            )
        return node


class BoundingBoxes(NamedTuple):
    """Axis-aligned bounding boxes of kd-tree leaves, stored as lower and upper corners."""

    lower: np.ndarray
    upper: np.ndarray

    @staticmethod
    def around(points: np.ndarray, offsets: np.ndarray) -> BoundingBoxes:
        return BoundingBoxes(
            np.minimum.reduceat(points, offsets[:-1]),
            np.maximum.reduceat(points, offsets[:-1]),
        )

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each box, a lower bound for any point inside the box."""
        axes = zip(points.T[:, :, None], self.lower.T, self.upper.T)
        return sum(
            (values - values.clip(lower, upper)) ** 2 for values, lower, upper in axes
        )
