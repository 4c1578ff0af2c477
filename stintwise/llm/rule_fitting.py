"""Fit a sparse rule ensemble to a bounded sample (RuleFit; Friedman and Popescu, 2008)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 2
_NEWTON_STEPS = 500
_SWEEPS = 50
_NEW_RULES_PER_STEP = 10


class Condition(NamedTuple):
    """A threshold test on the feature at index `statistic`: ``>`` if `above` is true, otherwise ``<=``."""

    statistic: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy every condition of the rule."""
    mask = np.ones(len(features), bool)
    for feature_idx, above, threshold in rule:
        mask &= (features[:, feature_idx] > threshold) == above
    return mask


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def base_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, with add-one smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _best_split(
    features: np.ndarray, residuals: np.ndarray, feature_indices: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature index and threshold that most reduce the squared error, or None if no split does."""
    n_rows = len(residuals)
    if n_rows < 2 * _MIN_LEAF_ROWS:
        return None
    order = np.argsort(features[:, feature_indices], axis=0, kind="stable")
    sorted_values = np.take_along_axis(features[:, feature_indices], order, axis=0)
    n_left = np.arange(1, n_rows)[:, None]
    gains = np.cumsum((residuals - residuals.mean())[order], axis=0)[:-1] ** 2 / (
        n_left * (n_rows - n_left)
    )
    gains *= (sorted_values[1:] > sorted_values[:-1]) & (
        np.minimum(n_left, n_rows - n_left) >= _MIN_LEAF_ROWS
    )
    split_idx, col_idx = np.unravel_index(gains.argmax(), gains.shape)
    if gains[split_idx, col_idx] < 1e-12:
        return None
    return int(feature_indices[col_idx]), float(
        sorted_values[split_idx : split_idx + 2, col_idx].mean()
    )


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    feature_indices: np.ndarray,
    depth: int,
    path: Rule = (),
) -> Iterator[tuple[Rule, bool]]:
    """Grow a regression tree, yielding ``(path, is_leaf)`` for every node."""
    split = (
        _best_split(features, residuals, feature_indices) if len(path) < depth else None
    )
    yield path, split is None
    for above in (False, True) if split else ():
        condition = Condition(split[0], above, split[1])
        mask = evaluate_rule((condition,), features)
        yield from _grow_tree(
            features[mask], residuals[mask], feature_indices, depth, (*path, condition)
        )


def extract_tree_rules(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
) -> list[Rule]:
    """Extract rules from gradient-boosted trees, keeping the shortest of those that split the sample identically."""
    rng = np.random.default_rng(seed)
    n_rows, n_features = features.shape
    log_odds = np.full(n_rows, base_log_odds(labels))
    paths = []
    for _ in range(trees):
        row_indices = rng.permutation(n_rows)[: int(100 + 12 * n_rows**0.5)]
        feature_indices = rng.permutation(n_features)[: (n_features + 1) // 2]
        probs = _sigmoid(log_odds)
        for path, is_leaf in _grow_tree(
            features[row_indices], (labels - probs)[row_indices], feature_indices, depth
        ):
            paths.append(path)
            if is_leaf:
                mask = evaluate_rule(path, features)
                step = (labels - probs)[mask].sum() / (
                    (probs * (1 - probs))[mask].sum() + 1
                )
                log_odds[mask] += _LEARNING_RATE * step
    unique_rules = {}
    for path in sorted(filter(None, paths), key=len):
        mask = evaluate_rule(path, features)
        unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), path)
    return list(unique_rules.values())


def _coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run coordinate descent on a quadratic approximation of the loss plus the lasso penalty."""
    weights = weights.copy()
    gradient = gradient.copy()
    for _ in range(_SWEEPS):
        for index, row in enumerate(hessian):
            rho = weights[index] * row[index] - gradient[index]
            new_weight = (
                max(rho - penalties[index], 0) + min(rho + penalties[index], 0)
            ) / row[index]
            gradient += row * (new_weight - weights[index])
            weights[index] = new_weight
    return weights


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss plus `penalty` times the weights' L1 norm.

    `rule_matrix` has one row per rule and one column per example. Each proximal Newton step updates the active
    set plus the few rules with the largest KKT violations, until no violation exceeds 1% of the penalty.
    """
    design = np.vstack([np.ones(len(labels), bool), rule_matrix])
    penalties = np.r_[0.0, np.full(len(rule_matrix), penalty)]
    weights = np.r_[base_log_odds(labels), np.zeros(len(rule_matrix))]

    def objective(
        active_design: np.ndarray, active: np.ndarray, trial_weights: np.ndarray
    ) -> float:
        log_odds = trial_weights @ active_design
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds) + penalties[
            active
        ] @ np.abs(trial_weights)

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(weights[weights != 0] @ design[weights != 0])
        gradient = np.einsum("ri,i->r", design, probs - labels) / len(labels)
        violations = np.where(
            weights == 0,
            np.abs(gradient) - penalties,
            np.abs(gradient + penalties * np.sign(weights)),
        )
        if violations.max() <= penalty / 100:
            return float(weights[0]), weights[1:]
        active = np.union1d(
            np.flatnonzero(weights),
            [0, *np.argsort(-violations, kind="stable")[:_NEW_RULES_PER_STEP]],
        )
        active_design, active_weights = (
            design[active].astype(np.float64),
            weights[active],
        )
        hessian = (active_design * (probs * (1 - probs))) @ active_design.T / len(
            labels
        ) + 1e-9 * np.eye(len(active))
        step = (
            _coordinate_descent(
                active_weights, gradient[active], hessian, penalties[active]
            )
            - active_weights
        )
        while objective(active_design, active, active_weights + step) > objective(
            active_design, active, active_weights
        ):
            step /= 2
        weights[active] = active_weights + step
    raise RuntimeError("The lasso didn't converge; try a larger penalty")
