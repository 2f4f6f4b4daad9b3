"""Brute-force reference implementations of the models, used to verify the Spark jobs."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np


def effects(rows, factors, penalties, mu):
    """Fit single-pass effects on rating dicts and return them by factor and level."""
    residuals = [row["rating"] - mu for row in rows]
    fitted = {}
    for factor, penalty in zip(factors, penalties, strict=True):
        groups = defaultdict(list)
        for row, residual in zip(rows, residuals, strict=True):
            groups[row[factor]].append(residual)
        fitted[factor] = {
            level: sum(rs) / (len(rs) + penalty) for level, rs in groups.items()
        }
        residuals = np.subtract(
            residuals, [fitted[factor][row[factor]] for row in rows]
        ).tolist()
    return fitted


def compute_residuals(rows, fitted, mu):
    """Subtract the global mean and fitted effects from each rating; unseen levels contribute 0."""
    predictions = [mu + sum(fitted[f].get(row[f], 0) for f in fitted) for row in rows]
    return np.array([row["rating"] for row in rows]) - predictions


def loess(x, y, query_x):
    """Evaluate a local quadratic fit at ``query_x``; return None with fewer than 3 neighbours."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    distance = np.abs(x - query_x)
    radius = np.sort(distance)[max(math.floor(0.75 * len(x)), 1) - 1]
    in_radius = distance < radius
    if in_radius.sum() < 3:
        return None
    weights = (1 - (distance[in_radius] / radius) ** 3) ** 3
    return float(
        np.polyfit(
            (x[in_radius] - query_x) / radius, y[in_radius], 2, w=np.sqrt(weights)
        )[-1]
    )


def fit_logistic_regression(x, y, weights):
    """Return the maximum-likelihood coefficients, intercept first."""
    x, coefficients = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        hessian = x.T * (weights * p * (1 - p)) @ x
        coefficients += np.linalg.solve(hessian, x.T @ (weights * (y - p)))
    return coefficients


def compute_knn_votes(x, y, weights, query, k_values, decimals=None):
    """Return the total and positive-class weight of the query's neighbours for each k."""
    distances = ((x - query) ** 2).sum(axis=1)
    if decimals is not None:
        distances = distances.round(decimals)
    _, distance_rank = np.unique(distances, return_inverse=True)
    total, positive = (
        np.cumsum(np.bincount(distance_rank, w)) for w in (weights, weights * y)
    )
    cutoff_rank = np.minimum(np.searchsorted(total, k_values), len(total) - 1)
    return total[cutoff_rank], positive[cutoff_rank]


class ReferenceDecisionTree:
    """A classification tree fitted by exhaustive split search in exact arithmetic."""

    def __init__(self, x, y, categorical=(), min_split=20, min_leaf=7, node_id=1):
        self.node_id = node_id
        self.n = len(y)
        self.positive = int(y.sum())
        self.errors = min(self.positive, self.n - self.positive)
        self.split, self.children = None, []
        if self.n < min_split or node_id >= 2**30:
            return
        candidates = []
        for split in _enumerate_splits(x, categorical):
            left = _goes_left(x, split)
            if min(left.sum(), (~left).sum()) >= min_leaf:
                split_impurity = _compute_gini_impurity(
                    y[left]
                ) + _compute_gini_impurity(y[~left])
                candidates.append(
                    (split_impurity, split[0], int(left.sum()), split[2] or [], split)
                )
        if candidates and min(candidates)[0] < _compute_gini_impurity(y):
            self.split = min(candidates)[-1]
            left = _goes_left(x, self.split)
            self.children = [
                ReferenceDecisionTree(
                    x[mask],
                    y[mask],
                    categorical,
                    min_split,
                    min_leaf,
                    2 * node_id + child_index,
                )
                for child_index, mask in enumerate((left, ~left))
            ]

    def pruned(self, cp):
        """Return the tree pruned at complexity ``cp`` as {node id: (split or None, n, positive)}."""
        return self._cheapest(Fraction(cp).limit_denominator(10**6) * self.errors)[1]

    def _cheapest(self, split_cost):
        subtrees = [child._cheapest(split_cost) for child in self.children]
        cost = split_cost + sum(cost for cost, _ in subtrees)
        if not subtrees or cost >= self.errors:
            return self.errors, {self.node_id: (None, self.n, self.positive)}
        return (
            cost,
            {self.node_id: (self.split, self.n, self.positive)}
            | subtrees[0][1]
            | subtrees[1][1],
        )


def find_leaf_id(nodes, features):
    """Return the id of the leaf that a feature vector reaches in a pruned tree."""
    node_id = 1
    while nodes[node_id][0]:
        node_id = 2 * node_id + (not _goes_left(features[None], nodes[node_id][0])[0])
    return node_id


def _enumerate_splits(x, categorical):
    for column in range(x.shape[1]):
        values = sorted(set(x[:, column].tolist()))
        if column in categorical:
            for size in range(len(values) - 1):
                for subset in combinations(values[1:], size):
                    yield column, None, [values[0], *subset]
        else:
            for lower, upper in zip(values, values[1:], strict=False):
                yield column, (lower + upper) / 2, None


def _goes_left(x, split):
    column, threshold, categories = split
    return (
        np.isin(x[:, column], categories) if categories else x[:, column] <= threshold
    )


def _compute_gini_impurity(y):
    positive = int(y.sum())
    return Fraction(positive * (len(y) - positive), len(y))
