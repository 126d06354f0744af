"""Votes of a fitted forest as if its trees had been stopped at smaller depths.

Every inner node of a tree knows the classes of its training rows, so one deep
forest answers for all shallower ones. A grid search then fits one forest where it
would have fitted one for each depth.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from sitescope.ml.forest_trees import CLASS_COUNTS


class DepthVotes:
    """Adds up the class shares of the node that each row reaches within each depth."""

    def __init__(self, nodes: pd.DataFrame, depths: list[int]):
        nodes = nodes.sort_values(["tree", "id"], ignore_index=True)
        self.depths = depths
        self.roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
        first = self.roots[np.cumsum(nodes["id"].to_numpy() == 0) - 1]
        leaf = nodes["left"].to_numpy() < 0
        own = np.arange(len(nodes))
        # small numbers, since forests have millions of nodes
        self.left = np.where(leaf, own, first + nodes["left"].to_numpy()).astype(np.int32)
        self.right = np.where(leaf, own, first + nodes["right"].to_numpy()).astype(np.int32)
        self.feature = np.where(leaf, 0, nodes["feature"].to_numpy()).astype(np.int16)
        self.threshold = nodes["threshold"].fillna(np.inf).to_numpy()
        stats = nodes[list(CLASS_COUNTS)].to_numpy()
        self.shares = stats / stats.sum(axis=1, keepdims=True)

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        votes = np.zeros((len(inputs), len(self.depths), self.shares.shape[1]))
        rows = np.arange(len(inputs))
        for root in self.roots:
            at = np.full(len(inputs), root)
            for level in range(max(self.depths) + 1):
                for i, depth in enumerate(self.depths):
                    if depth == level:
                        votes[:, i] += self.shares[at]
                at = np.where(inputs[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return votes.reshape(len(inputs), -1)
