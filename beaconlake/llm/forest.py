"""Vectorized union-find for reducing a task's edges to at most one per node."""

import numpy as np


class UnionFind:
    """Disjoint sets over nodes 0 to `size` - 1. `root[i]` is the smallest node in node i's set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.root[left] != self.root[right]).any():
            left = self.root[left[roots_differ]]
            right = self.root[right[roots_differ]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents
