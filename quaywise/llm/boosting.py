"""Gradient-boosted trees on small whole-number features, scored as a SQL expression.

Fitted with numpy on the driver to a bounded sample; the fitted model is one sum of
nested conditions that Spark compiles, so scoring needs no code outside the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    start: float
    trees: list = field(default_factory=list)  # (feature, limit, tree if at most, tree if above) or a number

    def margins(self, x: np.ndarray) -> np.ndarray:
        def values(tree, rows: np.ndarray) -> np.ndarray:
            if isinstance(tree, float):
                return np.full(len(rows), tree)
            feature, limit, low, high = tree
            return np.where(rows[:, feature] <= limit, values(low, rows), values(high, rows))
        return self.start + sum((values(t, x) for t in self.trees), np.zeros(len(x)))

    def sql(self, features: str) -> str:
        """The margin as SQL over an array column or variable named ``features``."""
        def text(tree) -> str:
            if isinstance(tree, float):
                return f"{tree:.6f}D"
            feature, limit, low, high = tree
            return f"if({features}[{feature}] <= {limit}, {text(low)}, {text(high)})"
        return " + ".join([f"{self.start:.6f}D", *map(text, self.trees)])


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, step: float):
    """A regression tree for one boosting step, splitting where the loss falls most."""
    leaf = float(-step * slope.sum() / (curve.sum() + 1))
    best, cut = 1e-3, None
    for feature in range(x.shape[1] if depth else 0):
        for limit in np.unique(x[:, feature])[:-1].tolist():
            low = x[:, feature] <= limit
            g, h, all_g, all_h = slope[low].sum(), curve[low].sum(), slope.sum(), curve.sum()
            gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
            if gain > best:
                best, cut = gain, (feature, limit)
    if cut is None:
        return leaf
    low = x[:, cut[0]] <= cut[1]
    return (*cut, _grow(x[low], slope[low], curve[low], depth - 1, step), _grow(x[~low], slope[~low], curve[~low], depth - 1, step))


def fit_trees(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 20, depth: int = 3, step: float = 0.3) -> BoostedTrees:
    """Boost ``trees`` trees on the log loss of labels ``y`` (0 or 1)."""
    share = (y @ weight + 1) / (weight.sum() + 2)
    model = BoostedTrees(math.log(share / (1 - share)))
    margin = model.margins(x)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        tree = _grow(x, (p - y) * weight, p * (1 - p) * weight, depth, step)
        model.trees.append(tree)
        margin += BoostedTrees(0.0, [tree]).margins(x)
    return model


def precise_margin(margin: np.ndarray, y: np.ndarray, weight: np.ndarray, precision: float, least: int = 20) -> float:
    """Lowest margin above which at least ``precision`` of ``least`` or more rows have label 1; infinite if none."""
    order = np.argsort(-margin, kind="stable")
    m, n = margin[order], np.cumsum(weight[order])
    right = np.cumsum((y * weight)[order])
    ends = np.r_[m[1:] != m[:-1], True] & (n >= least) & (right >= precision * n)
    return float(m[ends][-1]) if ends.any() else math.inf
