"""Small gradient-boosted trees: fitted in numpy, applied as SQL.

Meant for a few thousand rows and a dozen features on the driver.  A fitted
model is plain text, so that Spark evaluates it like any other expression.
"""

from __future__ import annotations

import numpy as np

CUTS = 16  # thresholds tried per feature


def _leaf(slope: np.ndarray, bend: np.ndarray) -> float:
    return float(slope.sum() / (bend.sum() + 1.0))


def _grow(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int) -> tuple | float:
    """A tree that follows the slope of the log-likelihood: either a leaf's
    value or (feature, threshold, tree below it, tree above it)."""
    best = (1e-6, None, None)
    whole = slope.sum() ** 2 / (bend.sum() + 1.0)
    for feature in range(x.shape[1] if depth else 0):
        for cut in np.unique(np.quantile(x[:, feature], np.linspace(0, 1, CUTS + 1)[:-1], method="lower")):
            low = x[:, feature] <= cut
            if low.all():
                continue
            gain = sum(slope[m].sum() ** 2 / (bend[m].sum() + 1.0) for m in (low, ~low)) - whole
            if gain > best[0]:
                best = (gain, feature, float(cut))
    _, feature, cut = best
    if feature is None:
        return _leaf(slope, bend)
    low = x[:, feature] <= cut
    return feature, cut, _grow(x[low], slope[low], bend[low], depth - 1), _grow(x[~low], slope[~low], bend[~low], depth - 1)


def _apply(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, cut, below, above = tree
    return np.where(x[:, feature] <= cut, _apply(below, x), _apply(above, x))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 20, depth: int = 3, rate: float = 0.4) -> list:
    """Trees whose summed values are the log-odds of ``y`` being 1."""
    trees, odds = [], np.zeros(len(y))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        tree = _grow(x, rate * (y - p), p * (1 - p), depth)
        trees.append(tree)
        odds += _apply(tree, x)
    return trees


def log_odds(trees: list, x: np.ndarray) -> np.ndarray:
    return sum((_apply(tree, x) for tree in trees), np.zeros(len(x)))


def to_sql(trees: list, features: list[str]) -> str:
    """The log-odds as an SQL expression over the features' expressions."""

    def write(tree: tuple | float) -> str:
        if not isinstance(tree, tuple):
            return f"{tree!r}D"
        feature, cut, below, above = tree
        return f"(CASE WHEN {features[feature]} <= {cut!r}D THEN {write(below)} ELSE {write(above)} END)"

    return " + ".join(map(write, trees)) or "0D"


def threshold(odds: np.ndarray, y: np.ndarray, precision: float) -> float | None:
    """The lowest log-odds at and above which at least ``precision`` of the
    rows are positive; None if there is no such level."""
    order = np.argsort(-odds, kind="stable")
    share = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    last_of_level = np.append(odds[order][1:] < odds[order][:-1], True)
    good = np.flatnonzero((share >= precision) & last_of_level)
    return float(odds[order][good[-1]]) if len(good) else None
