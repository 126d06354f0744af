"""Softmax boosting of small decision trees.

Boosting takes thousands of short steps, each of which needs the one before, so
it is fitted in one task on a table of bounded size; scoring runs wherever the
rows are. Values are cut at quantiles, and every round grows one tree per class
on the gradients of the softmax loss, level by level from histograms.

A fitted model is a table with one row per tree node. Rows with
``feature <= threshold`` go to node ``left``, others to ``left + 1``; a leaf
points to itself and has an infinite threshold. Tree t belongs to class
t modulo the number of classes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, value double, gain double")
BINS = 32
RIDGE = 1.0        # added to the curvature of each leaf
LEAST_WEIGHT = 1.0   # least curvature on either side of a split


def _best_splits(bins: list[np.ndarray], at: np.ndarray, slope: np.ndarray, curve: np.ndarray,
                 nodes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain, feature and last bin of the left side of each node's best split; bin -1 where none gains."""
    best, feature, cut = np.full(nodes, 1e-9), np.zeros(nodes, np.int64), np.full(nodes, -1)
    for f, column in enumerate(bins):
        key = at * BINS + column
        left_s = np.bincount(key, slope, nodes * BINS).reshape(nodes, BINS).cumsum(1)
        left_c = np.bincount(key, curve, nodes * BINS).reshape(nodes, BINS).cumsum(1)
        total_s, total_c = left_s[:, -1:], left_c[:, -1:]
        right_s, right_c = total_s - left_s, total_c - left_c
        gain = left_s ** 2 / (left_c + RIDGE) + right_s ** 2 / (right_c + RIDGE) - total_s ** 2 / (total_c + RIDGE)
        gain[(left_c < LEAST_WEIGHT) | (right_c < LEAST_WEIGHT)] = 0
        top = gain.argmax(1)
        found = gain[np.arange(nodes), top]
        better = found > best
        best[better], feature[better], cut[better] = found[better], f, top[better]
    return best, feature, cut


def _grow(bins: list[np.ndarray], cuts: list[np.ndarray], slope: np.ndarray, curve: np.ndarray,
          depth: int, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """One tree for the given gradients; returns its nodes, a row each, and each row's value."""
    rows, at = np.arange(len(slope)), np.zeros(len(slope), np.int64)
    fitted = np.zeros(len(slope))
    levels, first = [], 0
    for level in range(depth + 1):
        nodes = int(at.max()) + 1
        total_s, total_c = np.bincount(at, slope, nodes), np.bincount(at, curve, nodes)
        value = rate * total_s / (total_c + RIDGE)
        best, feature, cut = np.zeros(nodes), np.zeros(nodes, np.int64), np.full(nodes, -1)
        heavy = np.flatnonzero(total_c >= 2 * LEAST_WEIGHT) if level < depth else []
        if len(heavy):
            place = np.full(nodes, -1)
            place[heavy] = np.arange(len(heavy))
            inside = np.flatnonzero(place[at] >= 0)
            best[heavy], feature[heavy], cut[heavy] = _best_splits(
                [column[rows[inside]] for column in bins], place[at[inside]], slope[inside], curve[inside], len(heavy))
        split = cut >= 0
        children = np.cumsum(split) * 2 - 2
        own = first + np.arange(nodes)
        levels.append(np.column_stack([
            own, feature, [cuts[f][c] if c >= 0 else np.inf for f, c in zip(feature, cut)],
            np.where(split, first + nodes + children, own), np.where(split, 0.0, value), np.where(split, best, 0.0)]))
        ended = ~split[at]
        fitted[rows[ended]] = value[at[ended]]
        if not split.any():
            break
        rows, at, slope, curve = (a[~ended] for a in (rows, at, slope, curve))
        side = np.zeros(len(rows), np.int64)
        for f, column in enumerate(bins):
            of = feature[at] == f
            side[of] = column[rows[of]] > cut[at[of]]
        at, first = children[at] + side, first + nodes
    return np.concatenate(levels), fitted


def binned(inputs: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Cut each column at its quantiles; returns the upper bounds of the bins and each row's bin."""
    cuts, bins = [], []
    for column in inputs.T:
        inner = np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")
        cuts.append(np.append(np.unique(inner), np.inf))
        bins.append(np.searchsorted(cuts[-1], column).astype(np.int64))
    return cuts, bins


def fit_trees(inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, classes: int,
              rounds: int, depth: int, rate: float) -> pd.DataFrame:
    """Fit ``rounds`` trees per class; the first tree of each class is a leaf
    with the logarithm of the class's share. Equal arguments give equal trees."""
    cuts, bins = binned(inputs)
    counts = np.bincount(labels, weights, classes)
    shares = np.log((counts + 1) / (counts.sum() + classes))
    trees = [np.array([[0, 0, np.inf, 0, share, 0]]) for share in shares]
    raw = np.tile(shares, (len(labels), 1))
    for _ in range(rounds):
        chances = softmax(raw)
        for k in range(classes):
            p = chances[:, k]
            nodes, fitted = _grow(bins, cuts, weights * ((labels == k) - p), weights * p * (1 - p), depth, rate)
            raw[:, k] += fitted
            trees.append(nodes)
    table = pd.DataFrame(np.concatenate(trees), columns=["node", "feature", "threshold", "left", "value", "gain"])
    table.insert(0, "tree", np.repeat(np.arange(len(trees)), [len(t) for t in trees]))
    return table.astype({"node": int, "feature": int, "left": int})


def softmax(raw: np.ndarray) -> np.ndarray:
    powers = np.exp(raw - raw.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


class Scorer:
    """Class probabilities from a table of nodes."""

    def __init__(self, nodes: pd.DataFrame, classes: int):
        nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        trees = nodes["tree"].to_numpy()
        self.classes, self.roots = classes, np.flatnonzero(nodes["node"].to_numpy() == 0)
        self.left = nodes["left"].to_numpy() + self.roots[trees]
        self.feature, self.threshold, self.value = (nodes[c].to_numpy() for c in ("feature", "threshold", "value"))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        raw, flat = np.zeros((len(inputs), self.classes)), inputs.ravel()
        start = np.arange(len(inputs)) * inputs.shape[1]
        for tree, root in enumerate(self.roots):
            at = np.full(len(inputs), root)
            while True:
                after = self.left[at] + (flat[start + self.feature[at]] > self.threshold[at])
                if np.array_equal(after, at):
                    break
                at = after
            raw[:, tree % self.classes] += self.value[at]
        return softmax(raw)
