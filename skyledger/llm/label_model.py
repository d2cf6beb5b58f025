"""Estimate the reliability of noisy labelers from their agreement, without ground truth."""

import numpy as np

from skyledger.llm.logistic import probability

_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 10.0
_RELIABILITY_RANGE = (0.55, 0.99)
_CONVERGENCE_TOLERANCE = 1e-7


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's probability of voting correctly using expectation-maximisation.

    `votes` has one row per vote pattern (1 positive, -1 negative, 0 abstain), and `counts` holds
    the number of spans with each pattern. Labelers are assumed to make independent errors and to
    be better than random. A single vote carries no information about its labeler, so only spans
    with at least two votes are used. If there are none, the prior is returned.
    """
    has_multiple_votes = np.abs(votes).sum(axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    n_votes = counts @ np.abs(votes)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    while True:
        p_positive = posterior(votes, reliabilities, prior=0.5)
        n_correct = (counts * p_positive) @ (votes > 0) + (
            counts * (1 - p_positive)
        ) @ (votes < 0)
        estimate = (n_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            n_votes + _PRIOR_VOTES
        )
        estimate = estimate.clip(*_RELIABILITY_RANGE)
        if np.abs(estimate - reliabilities).max(initial=0) < _CONVERGENCE_TOLERANCE:
            return estimate
        reliabilities = estimate


def posterior(votes: np.ndarray, reliabilities: np.ndarray, prior: float) -> np.ndarray:
    """Return the probability that each span is positive, given its votes and the class prior."""
    weights = np.log(reliabilities / (1 - reliabilities))
    return probability(np.log(prior / (1 - prior)) + votes @ weights)
