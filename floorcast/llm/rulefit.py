"""Fit a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) on a bounded sample."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from floorcast.functions.sql import literal

Sample = Mapping[str, np.ndarray]

_COMPARISONS = {"<=": np.less_equal, ">": np.greater}
_MIN_LEAF_ROWS = 5
_LEARNING_RATE = 0.2


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of (feature, operator, threshold) conditions, where the operator is `<=` or `>`."""

    conditions: tuple[tuple[str, str, float], ...] = ()

    def narrowed(self, feature: str, op: str, threshold: float) -> Rule:
        """Return a copy with the condition added, replacing any on the same feature and operator."""
        other_conditions = (
            condition for condition in self.conditions if condition[:2] != (feature, op)
        )
        return Rule(tuple(sorted([*other_conditions, (feature, op, threshold)])))

    def holds(self, sample: Sample) -> np.ndarray:
        masks = [
            _COMPARISONS[op](sample[feature], threshold)
            for feature, op, threshold in self.conditions
        ]
        return np.logical_and.reduce(masks)

    def sql(self, stats_col: str = "statistics") -> str:
        predicates = (
            f"{stats_col}.{feature} {op} {literal(threshold)}"
            for feature, op, threshold in self.conditions
        )
        return " AND ".join(predicates)


def _find_best_split(values: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Return the largest reduction in squared error and the threshold that achieves it."""
    order = np.argsort(values, kind="stable")
    values, n_left = values[order], np.arange(1, len(values))
    n_right = len(values) - n_left
    gains = np.cumsum(targets[order] - targets.mean())[:-1] ** 2 * (
        1 / n_left + 1 / n_right
    )
    gains *= (values[:-1] < values[1:]) & (
        np.minimum(n_left, n_right) >= _MIN_LEAF_ROWS
    )
    best_index = gains.argmax()
    return gains[best_index], float(values[best_index : best_index + 2].mean())


def _paths(
    sample: Sample,
    targets: np.ndarray,
    row_mask: np.ndarray,
    depth: int,
    parent: Rule = Rule(),
) -> Iterator[Rule]:
    """Grow a regression tree on the selected rows and yield the path to each node in pre-order."""
    if not depth or row_mask.sum() < 2 * _MIN_LEAF_ROWS:
        return
    splits = (
        (*_find_best_split(sample[feature][row_mask], targets[row_mask]), feature)
        for feature in sample
    )
    gain, threshold, feature = max(splits)
    if gain > 1e-9:
        for op in _COMPARISONS:
            yield (rule := parent.narrowed(feature, op, threshold))
            yield from _paths(
                sample, targets, row_mask & rule.holds(sample), depth - 1, rule
            )


def generate_rules(
    sample: Sample, labels: np.ndarray, trees: int, depth: int, seed: int
) -> list[Rule]:
    """Extract rules from boosted trees. For diversity, each tree samples half the rows and features."""
    rng, rules = np.random.default_rng(seed), set()
    residuals = labels - labels.mean()
    for _ in range(trees):
        row_mask = rng.random(len(labels)) < 0.5
        features = rng.permutation(list(sample))[: -(-len(sample) // 2)].tolist()
        predictions = np.zeros(len(labels))
        for rule in _paths(
            {feature: sample[feature] for feature in features},
            residuals,
            row_mask,
            depth,
        ):
            matches = rule.holds(sample)
            predictions[matches] = residuals[row_mask & matches].mean()
            rules.add(rule)
        residuals = residuals - _LEARNING_RATE * predictions
    return sorted(rules)


def fit_lasso_logistic(
    rule_matrix: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    num_iterations: int = 2000,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus the lasso `penalty`.

    Runs accelerated proximal gradient descent on the few distinct combinations of rule matches and
    label, weighted by frequency.
    """
    packed = np.packbits(np.column_stack([labels > 0, rule_matrix]), axis=1)
    _, unique_indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    means = rule_matrix.mean(axis=0)
    frequencies = counts / len(labels)
    labels = labels[unique_indices]
    design = np.column_stack(
        [np.ones(len(unique_indices)), rule_matrix[unique_indices] - means]
    )
    step_size = 4 / np.linalg.eigvalsh((design.T * frequencies) @ design)[-1]
    soft_thresholds = step_size * penalty * (np.arange(design.shape[1]) > 0)
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(num_iterations):
        probabilities = (1 + np.tanh(design @ lookahead / 2)) / 2
        updated = (
            lookahead - step_size * (frequencies * (probabilities - labels)) @ design
        )
        thresholded = updated - np.clip(updated, -soft_thresholds, soft_thresholds)
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]
