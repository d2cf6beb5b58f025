"""Logistic regression for the small, bounded tables used to fit the corpus models."""

import numpy as np

_CONVERGENCE_TOLERANCE = 1e-9


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the weights that minimise logistic loss plus `ridge` / 2 times their squared L2 norm.

    Targets may be probabilities, and `counts` gives the sample weight of each row. The loss is
    strictly convex, so Newton's method with step halving always converges.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits) - targets * logits
        return np.sum(counts * log_loss) + ridge / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    while True:
        probs = probability(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * weights
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        prev_loss = loss(weights)
        while (new_loss := loss(weights - step)) > prev_loss:
            step /= 2
        weights -= step
        if not prev_loss - new_loss > _CONVERGENCE_TOLERANCE * (1 + prev_loss):
            return weights
