"""Logistic regression with an L1 penalty, for a bounded sample of examples."""

import math
from typing import NamedTuple

import numpy as np

# Ratio between successive penalties on the regularisation path. The minimum is in nats per unit of weight.
_PENALTY_RATIO = 0.4
_MIN_PENALTY = 0.1

_NEW_FEATURES_PER_STEP = 32

# A fit has converged when a Newton step reduces the objective by fewer nats than this.
_CONVERGENCE_TOLERANCE = 1e-4


class LogisticModel(NamedTuple):
    """A logistic model whose log-odds of label 1 are `intercept + features @ weights`."""

    intercept: float
    weights: np.ndarray


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_loss(log_odds: np.ndarray, targets: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0, log_odds) - targets * log_odds))


def _solve_nonnegative_qp(
    hessian: np.ndarray, linear_term: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Minimise x @ hessian @ x / 2 - linear_term @ x over x >= 0, starting at `x` (Lawson and Hanson, 1974)."""
    free, tried = x > 0, np.zeros(len(x), bool)
    while True:
        candidate = np.zeros(len(x))
        candidate[free] = np.linalg.solve(
            hessian[np.ix_(free, free)], linear_term[free]
        )
        if len(infeasible := np.flatnonzero(candidate < 0)):
            step_limits = x[infeasible] / (x[infeasible] - candidate[infeasible])
            x = np.maximum(x + step_limits.min() * (candidate - x), 0)
            free[infeasible[step_limits.argmin()]] = False
            continue
        x = candidate
        neg_gradient = np.where(free | tried, 0, linear_term - hessian @ candidate)
        if neg_gradient.max(initial=0) <= 0:
            return x
        free[neg_gradient.argmax()] = tried[neg_gradient.argmax()] = True


def fit_at_penalty(
    features: np.ndarray, targets: np.ndarray, penalty: float, warm_start: LogisticModel
) -> LogisticModel:
    """Minimise the summed log loss plus `penalty` times the L1 norm of the weights, by proximal Newton steps.

    Each step's working set is the features with non-zero weights plus a few others with the largest absolute gradient.
    """
    intercept = warm_start.intercept
    weights = warm_start.weights.copy()
    log_odds = intercept + features[:, weights != 0] @ weights[weights != 0]
    while True:
        probs = sigmoid(log_odds)
        error = probs - targets
        variance = np.maximum(probs * (1 - probs), 1e-9)
        gradient = error.astype(features.dtype) @ features
        violation = np.where(weights != 0, np.inf, np.abs(gradient) - penalty)
        working_set = np.argsort(-violation, kind="stable")[
            : np.count_nonzero(weights) + _NEW_FEATURES_PER_STEP
        ]
        working_set = working_set[violation[working_set] > 0]
        signs = np.where(
            weights[working_set] != 0,
            np.sign(weights[working_set]),
            -np.sign(gradient[working_set]),
        )
        magnitudes = np.abs(weights[working_set])
        centred = features[:, working_set] * signs
        means = variance @ centred / variance.sum()
        centred -= means
        hessian = centred.T @ (centred * variance[:, None]) + 1e-6 * np.eye(
            len(working_set)
        )
        delta = (
            _solve_nonnegative_qp(
                hessian, hessian @ magnitudes - error @ centred - penalty, magnitudes
            )
            - magnitudes
        )
        intercept_delta = -error.sum() / variance.sum()
        log_odds_delta = centred @ delta + intercept_delta
        prev_loss = _log_loss(log_odds, targets)
        for step in 0.5 ** np.arange(40):
            if (
                decrease := prev_loss
                - _log_loss(log_odds + step * log_odds_delta, targets)
                - step * penalty * delta.sum()
            ) >= 0:
                break
        weights[working_set] = signs * (magnitudes + step * delta)
        intercept = intercept + step * (intercept_delta - means @ delta)
        log_odds = log_odds + step * log_odds_delta
        if decrease < _CONVERGENCE_TOLERANCE:
            return LogisticModel(float(intercept), weights)


def fit_lasso(features: np.ndarray, targets: np.ndarray) -> LogisticModel:
    """Fit `targets` between 0 and 1, selecting the penalty by the Bayesian information criterion.

    If no feature helps, return an intercept-only model of the smoothed rate of label 1, which is 0.5 for empty input.
    """
    num_positives = float(targets.sum())
    best_model = model = LogisticModel(
        math.log((num_positives + 0.5) / (len(targets) - num_positives + 0.5)),
        np.zeros(features.shape[1]),
    )
    if not 0 < num_positives < len(targets):
        return best_model
    best_bic = _log_loss(np.full(len(targets), best_model.intercept), targets)
    penalty = float(
        np.abs((targets - targets.mean()).astype(features.dtype) @ features).max(
            initial=0
        )
    )
    while (penalty := penalty * _PENALTY_RATIO) >= _MIN_PENALTY:
        model = fit_at_penalty(features, targets, penalty, model)
        active = model.weights != 0
        bic_penalty = active.sum() * math.log(len(targets)) / 2
        if bic_penalty > best_bic:
            break
        if (
            bic := _log_loss(
                model.intercept + features[:, active] @ model.weights[active], targets
            )
            + bic_penalty
        ) < best_bic:
            best_model, best_bic = model, bic
    return best_model
